"""End-to-end tests for common CLI workflows."""

import pytest

from ordermill import TextSource
from ordermill.cli import main
from ordermill.plans.filters import SELECTION_COLUMNS
from tests.corner_shop import LINES, TABLES, make_change, order
from tests.support import rows, write_dataset, write_table


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(*arguments, status: int = 0) -> str:
        warehouse_args = [
            "--warehouse",
            warehouse.folder.url,
            "--namespace",
            warehouse.namespace,
        ]
        assert main([*map(str, arguments), *warehouse_args]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_migrate_verify_and_report(run, shop_folder):
    assert "Run the migration first" in run("page", "overview", status=1)
    assert "rows_written" in run("migrate", "--source", shop_folder)
    assert "loaded" not in run("migrate", "--resume", "--source", shop_folder)
    assert "differs in: Gross Revenue" in run(
        "verify", "--source", shop_folder, status=1
    )

    page = run("page", "overview", "--country", "USA")
    assert "Discount ($)" in page and "USA" in page and "France" not in page
    assert "complete_lines" in run("snapshot")
    assert "kept" in run("snapshot")
    assert run("page", "overview", "--country", "USA", "--from-snapshot") == page
    assert "Lyon" not in run("options", "city", "--country", "USA")


def test_incremental_updates_after_migration(run, shop_folder, tmp_path):
    run("migrate", "--source", shop_folder)
    assert "unchanged" in run("merge-orders", "--source", shop_folder)
    assert "lines_after" in run("repair-lines", "--source", shop_folder)
    run("apply-changes", "--source", shop_folder)
    assert "no_order_date" in run("validate-lines", "--source", shop_folder)
    assert "|7 " in run("sql", "SELECT count(*) AS lines FROM order_lines")

    write_table(tmp_path / "order_details" / "new.parquet", "order_details", LINES)
    assert "|8|6|24|247|12|235|" in run("stream", "control_totals", tmp_path).replace(
        " ", ""
    )
    run("fold", "order_headers")
    assert "/order_headers/" in run("superseded")


def test_history_dashboards_and_compaction(run, tmp_path):
    select_all_filter = dict.fromkeys(SELECTION_COLUMNS, "All") | {"filter_id": 77}
    overrides = {
        "order_changes": [make_change(1, "D", order(1))],
        "report_filters": [select_all_filter],
    }
    source_dir = write_dataset(tmp_path / "source", TABLES | overrides)
    run("migrate", "--source", source_dir)
    assert "|false|1|" in run("history", "--source", source_dir).replace(" ", "")
    run("apply-changes", "--source", source_dir)
    assert "|77 " in run(
        "dashboards", f"{source_dir}/report_filters.parquet", tmp_path / "dashboards"
    )
    run("fold", "order_headers")
    assert "|4 " in run("sql", "SELECT count(*) AS lines FROM order_lines")


def test_text_export_round_trip(spark, run, shop, tmp_path):
    run("migrate", "--source", shop.folder)
    run("export", tmp_path)
    assert rows(TextSource(spark, str(tmp_path))["employees"]) == rows(
        shop["employees"]
    )
    assert "order_details" in run("migrate", "--text", "--source", tmp_path)


def test_jdbc_export_and_verify(run, warehouse, shop_folder, tmp_path):
    # Use an in-memory Derby database embedded in the Spark JVM.
    url = f"jdbc:derby:memory:{warehouse.namespace};create=true"
    config_path = tmp_path / "jdbc.json"
    config_path.write_text(
        '{"table_names": {"order_headers": "orders"}, "connections": 1}'
    )
    run("migrate", "--source", shop_folder)
    run("export", url, "--jdbc", config_path)
    file_verify_output = run("verify", "--source", shop_folder, status=1)
    assert (
        run("verify", "--source", url, "--jdbc", config_path, status=1)
        == file_verify_output
    )


def test_migrated_views_are_available_in_new_namespace(run, warehouse, shop_folder):
    run("migrate", "--source", shop_folder)
    new_namespace_args = [
        "--warehouse",
        warehouse.folder.url,
        "--namespace",
        "never_seen_before",
    ]
    assert main(["sql", "TABLE order_lines", *new_namespace_args]) == 0


def test_query_writes_full_result_to_parquet(spark, shop_folder, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "revenue_by_country", shop_folder, "--output", output_path]) == 0
    )
    assert rows(spark.read.parquet(output_path)) == [("France", 148), ("USA", 60)]
