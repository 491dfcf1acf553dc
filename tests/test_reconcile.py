"""Test that reconciliation detects every injected discrepancy, with no false positives."""

from collections import ChainMap

import pytest
from ordermill.reconcile import queries
from ordermill.reconcile.dashboards import compare_dashboards
from ordermill.reconcile.double_entries import find_duplicate_orders
from ordermill.reconcile.profiles import compare_column_profiles
from ordermill.reconcile.rows import compare_by_key
from ordermill.reconcile.spellings import find_name_variants
from ordermill.reconcile.totals import (
    control_totals_statement,
    reconcile_metrics,
    source_control_totals,
    verify_migration,
)
from ordermill.reports.pages import Dashboard
from ordermill.schemas import SPECS
from tests.awkward_tables import generate_edge_case_tables
from tests.corner_shop import HEADERS, LINES, TABLES, order
from tests.support import (
    assert_rows,
    get_data_dir,
    rows,
    run_duckdb_sql,
    table,
    write_dataset,
)

ALL_METRICS = {"Gross Revenue", "Discount", "Net Revenue", "Orders", "Quantity"}
LINES_WITH_ORDERS = LINES[:-1]


@pytest.fixture
def clean_source(spark, shop):
    return ChainMap(
        {"order_details": table(spark, "order_details", LINES_WITH_ORDERS)}, shop
    )


def _reprice_order_line(price: float) -> list[tuple]:
    return [
        (4, 13, price, 1, 0.0) if line[0] == 4 else line for line in LINES_WITH_ORDERS
    ]


def test_reconciliation_does_not_depend_on_summation_order(spark):
    lines = [(1, 1, 1e15, 1, 0.0), *[(1, 1, 0.01, 1, 0.0)] * 500]
    source_totals, target_totals = (
        source_control_totals(table(spark, "order_details", records).coalesce(1))
        for records in (lines, lines[::-1])
    )
    assert {
        check.status
        for check in reconcile_metrics(source_totals, target_totals).collect()
    } == {"OK"}


@pytest.mark.parametrize("price", [1e10, 1e308])
def test_corrupt_price_is_reported_without_raising(spark, price):
    corrupt_totals, valid_totals = (
        source_control_totals(
            table(spark, "order_details", [(1, 1, unit_price, 2_000_000_000, 0.5)])
        )
        for unit_price in (price, 1.0)
    )
    failed_metrics_df = (
        reconcile_metrics(corrupt_totals, valid_totals)
        .filter("status != 'OK'")
        .select("metric")
    )
    assert rows(failed_metrics_df) == [
        ("Discount",),
        ("Gross Revenue",),
        ("Net Revenue",),
    ]
    assert {
        check.status
        for check in reconcile_metrics(corrupt_totals, corrupt_totals).collect()
    } == {"OK"}


def test_control_totals_statement_is_single_aggregate_query(shop_folder):
    quoted_columns = {
        column: f'"{column}"' for column in SPECS["order_details"].columns
    }
    statement = control_totals_statement("order_details", quoted_columns)
    assert statement.count("SELECT") == 1 and 'COUNT(DISTINCT "order_id")' in statement
    assert run_duckdb_sql(shop_folder, statement).fetchall() == [
        (247, 0, 12, 0, 235, 0, 6, 24)
    ]


def test_duplicate_orders_match_on_header_set_and_line_multiset(spark):
    headers = [order(order_id, "A") for order_id in (1, 2, 2, 3, 4, 5, 6)]
    headers += [order(4, "a"), order(7, "")]
    lines = [(order_id, 10, 2.0, 3, 0.5) for order_id in (1, 2, 3, 3, 4, 6, 7, 8)]
    duplicates_df = find_duplicate_orders(
        table(spark, "order_headers", headers), table(spark, "order_details", lines)
    )
    assert_rows(duplicates_df, [(2, 1, 3, 1, 3), (6, 1, 3, 1, 3)])


def test_compare_by_key_lists_differing_columns(spark):
    source_rows = [
        (1, "a", None),
        (2, "b", None),
        (3, "c", "x"),
        (4, "d", "x"),
        (5, None, None),
    ]
    target_rows = [
        (1, "a", None),
        (2, "b", ""),
        (3, "C", "x"),
        (3, "c", None),
        (6, None, None),
    ]
    target_rows += [(4, "d", "x")] * 2
    input_dfs = (
        table(spark, "shippers", records) for records in (source_rows, target_rows)
    )
    assert rows(compare_by_key(*input_dfs, "shipper_id")) == [
        (2, "changed", 1, "phone"),
        (3, "repeated", 2, "company_name,phone"),
        (4, "repeated", 2, ""),
        (5, "missing", 0, ""),
        (6, "extra", 1, ""),
    ]


def test_column_profiles_count_code_points_and_handle_empty_target(spark):
    source_df = table(spark, "shippers", [(1, "\U0001f375", None), (1, "", None)])
    assert rows(compare_column_profiles(source_df, table(spark, "shippers", []))) == [
        ("company_name", 0, 0, 2, 0, 1, 0, "MISMATCH"),
        ("phone", 2, 0, 0, 0, 0, 0, "MISMATCH"),
        ("shipper_id", 0, 0, 1, 0, None, None, "MISMATCH"),
    ]


def test_audits_report_every_column_and_foreign_key_for_empty_tables(
    spark, empty_folder
):
    profiles = queries.reconcile_column_profiles(spark, empty_folder).collect()
    assert [profile.status for profile in profiles] == ["OK"] * 19
    foreign_key_checks = rows(queries.reference_audit(spark, empty_folder))
    assert [check[3:] for check in foreign_key_checks] == [(0,) * 5] * 8


def test_compare_dashboards_detects_reassigned_order_when_totals_match(spark, shop):
    modified_headers_df = table(
        spark, "order_headers", [HEADERS[0] | {"customer_id": "C"}, *HEADERS[1:]]
    )
    target_tables = ChainMap({"order_headers": modified_headers_df}, shop)
    comparisons = compare_dashboards(
        Dashboard.of_tables(shop), Dashboard.of_tables(target_tables)
    ).collect()
    assert len({(row.page, row.report) for row in comparisons}) == 13
    assert sorted(row[:-1] for row in comparisons if row.status != "OK") == [
        ("overview", "country", "France", False, "net_revenue", 148, 95),
        ("overview", "country", "USA", False, "net_revenue", 60, 113),
    ]


def test_name_variants_normalize_case_whitespace_and_unicode_but_keep_accents(
    spark, shop
):
    # The misspellings are synthetic test data.
    variants = [" Caf\u00e9", "CAF\u00c9 ", "Cafe\u0301", "\uff23af\u00e9"]
    variants += ["\tCaf\u00e9\r\n", "\u00a0Caf\u00e9", "Caf\u00e9\u3000"]
    names = ["Caf\u00e9", "Caf\u00e9", *variants, "Cafe", "b", "B", None]
    tables = ChainMap({"shippers": table(spark, "shippers", enumerate(names))}, shop)
    expected = [(variant, 1, "Caf\u00e9", 2) for variant in variants] + [
        ("b", 1, "B", 1)
    ]
    assert_rows(find_name_variants(tables).drop("table_name", "column_name"), expected)


def _build_expected_ranges_sql(source_table: str, target_table: str) -> str:
    return f"""
        SELECT '{source_table}', order_id - (order_id % 100 + 100) % 100, sum(ours), sum(theirs),
               if(bool_and(ours = theirs), 'OK', 'MISMATCH')
        FROM (SELECT * EXCLUDE (side), sum(side) AS ours, sum(1 - side) AS theirs
              FROM (SELECT *, 1 AS side FROM {source_table} UNION ALL SELECT *, 0 FROM {target_table})
              GROUP BY ALL)
        GROUP BY ALL"""


@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
def test_fingerprints_differ_if_and_only_if_rows_differ(spark, tmp_path, tables):
    data_dir = get_data_dir("sf0.01")
    if tables == "awkward":
        data_dir = write_dataset(tmp_path, generate_edge_case_tables(seed=3))
    headers_sql = _build_expected_ranges_sql("order_headers", "warehouse_orders")
    details_sql = _build_expected_ranges_sql("order_details", "warehouse_details")
    result_df = queries.reconcile_fingerprints(spark, data_dir)
    expected = run_duckdb_sql(
        data_dir, f"{headers_sql} UNION ALL {details_sql}"
    ).fetchall()
    assert_rows(result_df.drop("source_fingerprint", "target_fingerprint"), expected)
    for row in result_df.collect():
        assert (row.source_fingerprint == row.target_fingerprint) == (
            row.status == "OK"
        )
        assert (row.source_fingerprint is None) == (row.source_rows == 0)
