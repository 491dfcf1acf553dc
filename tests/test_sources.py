"""Test table reads and writes: text files, databases, the warehouse and shared storage."""

import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as hypothesis_settings

from ordermill import ParquetSource, Warehouse
from ordermill.errors import (
    TableNameConflictError,
    NotPublishedError,
    SchemaMismatchError,
    SharedFolderError,
)
from ordermill.operators.columns import coerce_dates, conform_to_schema
from ordermill.plans.views import publish_in_place
from ordermill.schemas import CUSTOMERS, SHIPPERS
from ordermill.sources.shared import passing_stages, get_shared_folder
from ordermill.sources.text import export_text, read_text
from ordermill.sources.warehouse import drop_scratch_namespaces
from tests.awkward_tables import EDGE_CASE_NAMES
from tests.support import parse_date, create_dataframe, rows, settings, table

SPECIAL_CHAR_TEXT_STRATEGY = strategies.none() | strategies.text(
    ",;\"'\\\t\r\n\0 #nrN0\u2028\ufeff\U0001f375"
)


def test_conform_to_schema_selects_renames_and_casts_columns(spark):
    ddl = "PHONE string, EXTRA int, SHIPPER_ID string, Company_Name string"
    conformed_df = conform_to_schema(
        create_dataframe(spark, ddl, [("007", 1, "5", "Fast")]), SHIPPERS
    )
    assert dict(conformed_df.dtypes) == SHIPPERS.types
    assert rows(conformed_df) == [(5, "Fast", "007")]


def test_coerce_dates_casts_only_existing_date_columns(spark):
    converted_df = coerce_dates(
        create_dataframe(spark, "hire_date string, note string", [("2020-02-29",) * 2])
    )
    assert rows(converted_df) == [(parse_date("2020-02-29"), "2020-02-29")]


def test_strict_source_raises_on_missing_columns(spark, tmp_path):
    create_dataframe(spark, "shipper_id bigint", [(1,)]).write.parquet(
        str(tmp_path / "shippers.parquet")
    )
    with pytest.raises(SchemaMismatchError, match="company_name, phone"):
        ParquetSource(spark, str(tmp_path), strict=True)["shippers"]


@hypothesis_settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    strategies.lists(
        strategies.tuples(SPECIAL_CHAR_TEXT_STRATEGY, SPECIAL_CHAR_TEXT_STRATEGY),
        min_size=30,
    ),
    strategies.sampled_from(",;\t"),
)
def test_text_export_round_trips_special_characters(
    spark, tmp_path_factory, text_pairs, delimiter
):
    text_pairs = [
        *text_pairs,
        *zip(EDGE_CASE_NAMES, reversed(EDGE_CASE_NAMES)),
        ("x" * 100_000, '""'),
        ("\\", "\\\\n"),
    ]
    records = [(shipper_id, *pair) for shipper_id, pair in enumerate(text_pairs)]
    export_dir = str(tmp_path_factory.mktemp("text") / "shippers")
    export_text(table(spark, "shippers", records), export_dir, delimiter)
    assert rows(read_text(spark, export_dir, SHIPPERS, delimiter)) == records


def test_export_writes_uppercase_header_and_one_line_per_record(spark, tmp_path):
    export_text(
        table(spark, "shippers", [(1, "a\nb", None)]).coalesce(1), str(tmp_path / "out")
    )
    (csv_file,) = (tmp_path / "out").glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "SHIPPER_ID,COMPANY_NAME,PHONE",
        r"1,a\nb,\N",
    ]


# The file contents are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "content, complaint",
    [
        ("SHIPPER_ID,COMPANY_NAME,PHONE\none,Fast,1", "not a valid bigint"),
        ("SHIPPER_ID,PHONE,COMPANY_NAME\n1,1,Fast", "header does not conform"),
        ("SHIPPER_ID,COMPANY_NAME,PHONE\n1,Fast", "MALFORMED"),
    ],
)
@pytest.mark.parametrize("ansi", [True, False])
def test_read_text_raises_on_malformed_input(spark, tmp_path, content, complaint, ansi):
    (tmp_path / "part.csv").write_text(content)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match=complaint):
            read_text(spark, str(tmp_path), SHIPPERS).collect()


TEXT_KEYS = {
    "codes": [
        *EDGE_CASE_NAMES,
        *(f"{letter}{number}" for letter in "aBc" for number in range(30)),
    ],
    "uuids": [str(uuid.uuid5(uuid.NAMESPACE_OID, str(number))) for number in range(90)],
    "quotes and backslashes": [f"O'{number}\\'" for number in range(90)],
}


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", snapshot_df.selectExpr("id + 10 AS id"))
    assert rows(snapshot_df) == [(0,), (1,), (2,)]
    assert rows(warehouse.sql("SELECT * FROM numbers")) == [(10,), (11,), (12,)]


def test_warehouse_restores_state_from_storage_location(spark, tmp_path):
    location = str(tmp_path / "Jo's sales data")
    original = Warehouse(spark, location, "first_opening")
    original.replace(
        "numbers", spark.range(4).selectExpr("id", "id % 2 AS odd"), "odd", note="hi"
    )
    original.replace_partitions(
        "numbers", spark.range(1).selectExpr("7L AS id", "1L AS odd"), ["1"]
    )

    reopened = Warehouse(spark, location, "second_opening")
    assert reopened.properties("numbers") == {"note": "hi"}
    for stored_df in (
        reopened["numbers"],
        reopened.sql("TABLE numbers"),
        original.sql("TABLE numbers"),
    ):
        assert rows(stored_df) == [(0, 0), (2, 0), (7, 1)]
    with pytest.raises(NotPublishedError):
        reopened["letters"]


def test_opening_warehouse_refreshes_stale_catalog(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    Warehouse(spark, warehouse.folder.url, "other_catalog").replace(
        "numbers", spark.range(2)
    )
    assert warehouse.sql("TABLE numbers").count() == 1
    reopened = Warehouse(spark, warehouse.folder.url, warehouse.namespace)
    assert reopened.sql("TABLE numbers").count() == 2


def test_replace_does_not_overwrite_managed_table_with_same_name(spark, warehouse):
    spark.range(5).write.saveAsTable(warehouse.qualified("numbers"))
    with pytest.raises(TableNameConflictError):
        warehouse.replace("numbers", spark.range(1))
    assert warehouse.sql("TABLE numbers").count() == 5


def test_stale_writer_cannot_overwrite_newer_release(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    concurrent_writer = Warehouse(spark, warehouse.folder.url, warehouse.namespace)
    concurrent_writer.replace("numbers", spark.range(2))
    with pytest.raises(FileExistsError):
        warehouse.replace("numbers", spark.range(3))


def test_cleanup_removes_superseded_directories_of_current_run_only(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "earlier_run").replace("numbers", spark.range(1))
    current_warehouse = Warehouse(spark, str(tmp_path), "this_run")
    current_warehouse.replace("numbers", spark.range(2))
    (previous_run_dir,) = current_warehouse.superseded()
    current_warehouse.replace("numbers", spark.range(3))
    assert len(current_warehouse.superseded()) == 2

    current_warehouse.remove_own_superseded("numbers")
    assert current_warehouse.superseded() == [previous_run_dir]
    assert current_warehouse["numbers"].count() == 3


def test_drop_scratch_namespaces_preserves_other_data(spark, shop, tmp_path):
    persistent_warehouse = Warehouse(spark, str(tmp_path), "lasting")
    persistent_warehouse.replace("numbers", spark.range(1))
    scratch_warehouse = publish_in_place(shop)
    drop_scratch_namespaces()
    assert not spark.catalog.databaseExists(scratch_warehouse.namespace)
    assert (
        persistent_warehouse.sql("TABLE numbers").count() == 1
        and shop["order_details"].count() == 8
    )


def test_temporary_staging_files_are_deleted_on_context_exit(spark):
    with passing_stages(spark) as materialize:
        (file_uri,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert Path(urlparse(file_uri).path).exists()
    assert not Path(urlparse(file_uri).path).exists()


def test_repeated_appends_are_compacted_without_data_loss(spark, warehouse):
    warehouse.declare("numbers", "id bigint, batch bigint", partition_by="batch")
    dir_counts = []
    for row_id in range(50):
        warehouse.append("numbers", spark.range(row_id, row_id + 1, numPartitions=1))
        dir_counts.append(len(warehouse.release("numbers").folders))
    assert max(dir_counts) == 12 and dir_counts[-1] == 8
    assert rows(warehouse.sql("SELECT id FROM numbers")) == [
        (row_id,) for row_id in range(50)
    ]


def _stub_session_without_dir(master: str):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf={})


def test_checkpoint_dir_is_required_except_in_local_mode():
    with pytest.raises(SharedFolderError, match="spark.checkpoint.dir"):
        get_shared_folder(_stub_session_without_dir("yarn"))
    local_session = _stub_session_without_dir("local[2]")
    assert Path(get_shared_folder(local_session)).is_dir() and get_shared_folder(
        local_session
    ) == get_shared_folder(local_session)


def test_shared_folder_is_read_from_session_config():
    cluster_session = _stub_session_without_dir("yarn")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
