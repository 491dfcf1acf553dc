"""Tests for full, resumed and incremental loads, including recovery from mid-job failures."""

from collections import ChainMap
from datetime import datetime

import pytest

from ordermill import Filters
from ordermill.load import snapshot, validation
from ordermill.load.history import build_order_history
from ordermill.load.incremental import apply_changes, merge_orders, repair_lines
from ordermill.plans import star
from ordermill.plans.views import load_order_lines, load_product_catalog
from ordermill.sources.keyed import OrderTable
from tests.corner_shop import HEADERS, LINES, make_change, order
from tests.support import (
    SimulatedJobFailure,
    assert_rows,
    parse_date,
    rows,
    fail_before_publishing,
    table,
)


def _get_partition_files(df, partition: str) -> set[str]:
    return {file for file in df.inputFiles() if f"={partition}/" in file}


def test_refresh_rewrites_only_changed_month_partitions(spark, shop, warehouse):
    stale_headers = [*HEADERS[:4], order(99, placed="2023-12-24")]
    stale_lines = [*LINES[:4], (3, 12, 20.0, 3, None), *LINES[5:]]
    stale_tables = {
        "order_headers": table(spark, "order_headers", stale_headers),
        "order_details": table(spark, "order_details", stale_lines),
    }
    initial_snapshot_df = snapshot.store_snapshot(
        star.order_lines(ChainMap(stale_tables, shop)), warehouse
    )
    lines_df = star.order_lines(shop)
    assert rows(snapshot.refresh_changed_months(lines_df, warehouse)) == [
        ("2023-12", "removed", 1, 0),
        ("2024-01", "kept", 4, 4),
        ("2024-03", "rewritten", 2, 2),
        ("unknown", "added", 0, 1),
    ]
    assert (
        _get_partition_files(warehouse[snapshot.SNAPSHOT_TABLE], "2024-01")
        == _get_partition_files(initial_snapshot_df, "2024-01")
        != set()
    )
    assert rows(
        warehouse.sql(f"TABLE {snapshot.SNAPSHOT_TABLE}").drop("month")
    ) == rows(lines_df)
    rerun_df = snapshot.refresh_changed_months(lines_df, warehouse)
    assert {row.action for row in rerun_df.collect()} == {"kept"}


def test_date_range_filter_prunes_month_partitions(shop, warehouse):
    snapshot.store_snapshot(star.order_lines(shop), warehouse)
    date_filters = Filters(
        start_date=parse_date("2024-02-01"), end_date=parse_date("2024-03-10")
    )
    filtered_df = snapshot.read_snapshot(warehouse, date_filters)
    assert [row.order_id for row in filtered_df.collect()] == [3]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1


def test_merge_writes_only_changed_orders(spark, shop, warehouse):
    stale_headers = [
        HEADERS[0],
        HEADERS[1] | {"freight": 1.0},
        *HEADERS[2:3] * 2,
        HEADERS[4],
        order(8),
    ]
    target = OrderTable(warehouse, "orders")
    target.create(table(spark, "order_headers", stale_headers))
    original_files = set(target.read().inputFiles())

    merge_report_df = merge_orders(
        shop["order_headers"], OrderTable(warehouse, "orders")
    )
    expected_actions = {2: "updated", 3: "updated", 4: "inserted", 8: "deleted"}
    expected_actions |= {1: "unchanged", 5: "unchanged"}
    assert {
        row.order_id: row.action for row in merge_report_df.collect()
    } == expected_actions
    assert rows(target.read()) == rows(shop["order_headers"])
    assert set(target.read().inputFiles()) > original_files != set()
    rerun_df = merge_orders(shop["order_headers"], target)
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}


def test_repair_lines_restores_source_rows_without_rewriting_existing_files(
    spark, shop, warehouse
):
    stale_lines = [
        *LINES[:4],
        LINES[3],
        (3, 12, 20.0, 3, None),
        *LINES[5:7],
        (50, 10, 1.0, 1, 0.0),
    ]
    target = OrderTable(warehouse, "lines")
    target.create(table(spark, "order_details", stale_lines))
    original_files = set(target.read().inputFiles())

    repair_report_df = repair_lines(shop["order_details"], target)
    assert rows(repair_report_df) == [(2, 2, 1), (3, 1, 1), (50, 1, 0), (99, 0, 1)]
    assert rows(target.read()) == LINES
    assert set(target.read().inputFiles()) > original_files != set()
    assert rows(repair_lines(shop["order_details"], target)) == []


NEWER_CHANGES = [
    make_change(5, "U", order(1)),
    make_change(6, "D", order(2, "X")),
    make_change(8, "I", order(3, "N")),
]
OLDER_CHANGES = [
    make_change(1, "U", order(1, "X")),
    make_change(2, "U", order(2, "X")),
    make_change(7, "D", order(3)),
]
OLDER_CHANGES += [make_change(3, "U", order(70, "U")), make_change(4, "D", order(71))]
EXPECTED_MERGED_ORDERS = [
    (1, None, 5),
    (3, "N", 8),
    (4, "ZZ", None),
    (5, "A", None),
    (70, "U", 3),
]


def _apply_changes(spark, target: OrderTable, changes: list[dict]) -> list[tuple]:
    orders_df = apply_changes(table(spark, "order_changes", changes), target)
    return rows(orders_df.select("order_id", "customer_id", "last_change_id"))


def test_apply_changes_ignores_stale_and_duplicate_changes(spark, shop, warehouse):
    target = OrderTable(warehouse, "orders")
    target.create(shop["order_headers"])
    _apply_changes(spark, target, NEWER_CHANGES * 2)
    assert _apply_changes(spark, target, OLDER_CHANGES) == EXPECTED_MERGED_ORDERS
    assert (
        _apply_changes(spark, target, OLDER_CHANGES + NEWER_CHANGES)
        == EXPECTED_MERGED_ORDERS
    )


@pytest.mark.parametrize("unfinished", ["orders_edits", "orders_applied_changes_edits"])
def test_apply_changes_can_be_retried_after_failure(spark, shop, warehouse, unfinished):
    target = OrderTable(warehouse, "orders")
    target.create(shop["order_headers"])
    _apply_changes(spark, target, OLDER_CHANGES)
    with fail_before_publishing(unfinished), pytest.raises(SimulatedJobFailure):
        _apply_changes(spark, target, NEWER_CHANGES)
    assert _apply_changes(spark, target, NEWER_CHANGES) == EXPECTED_MERGED_ORDERS


def test_changes_are_reapplied_after_full_reload(spark, shop, warehouse):
    for _ in range(2):
        warehouse.replace("orders", shop["order_headers"])
        assert (
            _apply_changes(
                spark, OrderTable(warehouse, "orders"), OLDER_CHANGES + NEWER_CHANGES
            )
            == EXPECTED_MERGED_ORDERS
        )


def test_sparse_changes_write_only_deltas_until_compaction(spark, warehouse):
    target = OrderTable(warehouse, "orders")
    target.create(table(spark, "order_headers", [order(n * 1000) for n in range(5000)]))
    base_folders = warehouse.release("orders").folders
    changes = [
        make_change(n, "UD"[n % 200 > 0], order(n * 1000, "new"))
        for n in range(0, 5000, 100)
    ]
    merged_rows = _apply_changes(spark, target, changes)
    assert len(merged_rows) == 4975
    assert (
        warehouse.release("orders").folders == base_folders
        and warehouse[target.edits].count() == 50
    )

    target.fold()
    assert not target.has_edits and warehouse[target.edits].count() == 0
    assert (
        _apply_changes(spark, target, [make_change(-1, "I", order(100_000, "late"))])
        == merged_rows
    )


def test_merged_edits_keep_only_latest_rows_per_order(spark, shop, warehouse):
    target, expected = OrderTable(warehouse, "lines"), list(LINES)
    target.create(shop["order_details"])
    for edit_number in range(1, 10):
        replaced_id, deleted_id = edit_number % 3, (edit_number + 1) % 3
        new_lines = [(replaced_id, edit_number, 1.0, 1, 0.0)] * 2
        delete_keys_df = table(spark, "order_details", [(replaced_id,), (deleted_id,)])
        target.upsert(table(spark, "order_details", new_lines), delete_keys_df)
        expected = [
            line for line in expected if line[0] not in (replaced_id, deleted_id)
        ] + new_lines
    assert sorted(warehouse.release(target.edits).folders) == ["8", "9"]
    assert warehouse[target.edits].count() == 7 + 4
    assert rows(target.read()) == rows(warehouse.sql("TABLE lines")) == sorted(expected)


def test_history_skips_noop_changes_and_handles_reinsert_after_delete(spark):
    def make_timestamp(hour: int | None) -> datetime | None:
        return hour and datetime(2024, 1, 1, hour)

    change_log = [
        (1, "U", order(1, "A"), 1),
        (2, "U", order(1, "B"), 9),
        (3, "D", order(1), 3),
        (4, "D", order(1), 4),
        (5, "I", order(1, "B"), 5),
        (6, "D", order(3), 6),
    ]
    changes = [
        make_change(*entry) | {"changed_at": make_timestamp(hour)}
        for *entry, hour in change_log * 2
    ]
    history_df = build_order_history(
        table(spark, "order_headers", [order(1, "A"), order(2)]),
        table(spark, "order_changes", changes),
    )
    assert rows(
        history_df.select("order_id", *history_df.columns[-5:], "customer_id")
    ) == [
        (1, 1, None, None, make_timestamp(9), False, "A"),
        (1, 2, 2, make_timestamp(9), make_timestamp(3), False, "B"),
        (1, 3, 5, make_timestamp(5), None, True, "B"),
        (2, 1, None, None, None, True, None),
    ]


def test_validation_writes_each_line_once_and_rerun_overwrites_both_tables(
    spark, shop, warehouse
):
    valid_lines = [(1, 10, -1.0, 0, 1.0)] * 2
    rejection_reasons = {
        (99, None, None, 1, 5.0): "no_order",
        (5, 404, 1.0, 1, 0.0): "no_order_date",
        (1, None, 1.0, None, 0.0): "no_product",
        (1, 10, None, 1, 5.0): "missing_amount",
        (1, 10, 1.0, 1, -0.1): "bad_discount",
    }
    for rejected_lines in (rejection_reasons, {}):
        lines_df = table(spark, "order_details", [*valid_lines, *rejected_lines])
        source = ChainMap({"order_details": lines_df}, shop)
        validation.load_validated_lines(source, warehouse)
        assert_rows(warehouse.sql(f"TABLE {validation.ACCEPTED_TABLE}"), valid_lines)
        quarantine_df = warehouse.sql(f"TABLE {validation.QUARANTINE_TABLE}")
        assert_rows(
            quarantine_df, [(*line, reason) for line, reason in rejected_lines.items()]
        )
