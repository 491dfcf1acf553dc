"""Streaming results must not depend on batch boundaries, batch order or restarts."""

from collections import ChainMap
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from ordermill import Warehouse
from ordermill.operators import joins
from ordermill.plans import star
from ordermill.streaming.control_totals import ControlTotals
from ordermill.streaming.job import LandingFolder
from ordermill.streaming.monthly_revenue import MonthlyOrdersRevenue
from ordermill.streaming.order_lines import (
    ORDER_FACTS,
    OrderFacts,
    compute_id_ranges,
    build_id_range_filter,
)
from ordermill.streaming.order_states import OrderStates
from ordermill.streaming.shipper_speed import ShipperSpeed
from tests.corner_shop import HEADERS, LINES, make_change, order
from tests.support import (
    NO_BROADCAST,
    SimulatedJobFailure,
    assert_rows,
    rows,
    get_total_rows_read,
    settings,
    fail_before_publishing,
    table,
    write_table,
)


class StreamingJobHarness:
    """Writes files to a landing folder and runs each job from persisted state only."""

    def __init__(self, warehouse: Warehouse, static_tables, folder: Path):
        self.warehouse = warehouse
        self.at_rest = static_tables
        self.folder = folder
        self.files = 0
        self.landing = LandingFolder(warehouse.spark, str(folder), files_per_batch=1)

    def deliver(self, **tables: list) -> None:
        for name, records in tables.items():
            self.files += 1
            # Files must appear atomically, so write to a hidden path and then rename.
            hidden_path = self.folder / name / f".{self.files}"
            write_table(hidden_path, name, records)
            hidden_path.rename(hidden_path.with_name(f"{self.files}.parquet"))

    def run(self, job_class, **tables: list):
        self.deliver(**tables)
        warehouse = self.warehouse
        reopened_warehouse = Warehouse(
            warehouse.spark, warehouse.folder.url, warehouse.namespace
        )
        return job_class(reopened_warehouse, self.at_rest).catch_up(self.landing)


@pytest.fixture
def stream(warehouse, shop, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(warehouse, shop, tmp_path)


def _fail_before_checkpoint_commit(job_class):
    """Return a job subclass that fails after writing a batch but before the checkpoint commit."""

    class FailingJob(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise SimulatedJobFailure

    return FailingJob


def test_fact_append_is_idempotent_on_batch_replay(stream, shop):
    stream.run(OrderFacts, order_details=LINES[::2])
    with pytest.raises(StreamingQueryException):
        stream.run(
            _fail_before_checkpoint_commit(OrderFacts), order_details=LINES[1::2]
        )
    expected = rows(star.order_lines(shop).select(*ORDER_FACTS.columns))
    assert_rows(stream.run(OrderFacts, order_details=LINES), expected * 2)


@pytest.mark.parametrize("unfinished", [OrderFacts.name, OrderFacts.waiting])
def test_restart_without_new_lines_emits_pending_lines_once(
    spark, stream, shop, unfinished
):
    stream.run(OrderFacts, order_details=[LINES[0], LINES[-1], (98, 10, 1.0, 1, 0.0)])
    stream.at_rest = ChainMap(
        {"order_headers": table(spark, "order_headers", [order(99)])}, shop
    )
    with fail_before_publishing(unfinished), pytest.raises(SimulatedJobFailure):
        stream.run(OrderFacts)
    for _ in range(2):
        assert rows(stream.run(OrderFacts).select("order_id")) == [(1,), (99,)]
    statuses_df = (
        OrderFacts(stream.warehouse).line_statuses().select("order_id", "status")
    )
    assert rows(statuses_df) == [(1, "direct"), (98, "waiting"), (99, "late")]


def test_hot_key_detection_runs_once_per_batch_for_facts_and_pending_lines(
    spark, stream
):
    spy = mock.patch.object(joins, "hot_hashes", side_effect=joins.hot_hashes)
    with settings(spark, NO_BROADCAST), spy as hot_hashes_spy:
        stream.run(OrderFacts, order_details=LINES)
    assert (
        sum(
            "quantity" in call.args[0].columns for call in hot_hashes_spy.call_args_list
        )
        == 1
    )


def test_line_statuses_handle_skewed_duplicate_and_null_order_ids(spark, stream, shop):
    # Synthetic data: very large orders, lines with a null order ID, and a duplicate header.
    lines = [
        (key, n % 3 or None, 1.0, n % 20, None)
        for key in (1, 99, None)
        for n in range(40)
    ]
    headers_df = table(
        spark, "order_headers", [*HEADERS, order(99), order(99), order(None)]
    )
    with settings(spark, NO_BROADCAST):
        stream.deliver(order_details=[])
        stream.run(OrderFacts, order_details=[*lines, (98, 10, 1.0, 1, 0.0)])
        stream.at_rest = ChainMap({"order_headers": headers_df}, shop)
        stream.run(OrderFacts)
    counts_df = (
        OrderFacts(stream.warehouse)
        .line_statuses()
        .groupBy("order_id", "status")
        .count()
    )
    expected = [
        (1, "direct", 40),
        (99, "late", 80),
        (98, "waiting", 1),
        (None, "waiting", 40),
    ]
    assert_rows(counts_df, expected)


def test_single_old_orphan_does_not_widen_header_scan(spark):
    order_ids_df = spark.range(90_000, 90_500).union(spark.range(7, 8))
    headers_df = spark.range(100_000).toDF("order_id")
    assert (
        headers_df.filter(build_id_range_filter(order_ids_df.toDF("order_id"))).count()
        == 501
    )


def test_large_old_orphan_order_does_not_widen_header_scan(spark):
    order_ids_df = (
        spark.range(90_000, 90_500)
        .union(spark.range(7, 30_000, 20_000))
        .toDF("order_id")
    )
    headers_df = spark.range(100_000).toDF("order_id")
    assert headers_df.filter(
        build_id_range_filter(compute_id_ranges(order_ids_df, middle=7))
    ).count() == (headers_df.filter(build_id_range_filter(order_ids_df)).count())


def test_batch_and_headers_are_not_rescanned_for_row_counts(spark, stream, shop):
    num_orders = 1000
    headers_df = table(spark, "order_headers", map(order, range(num_orders)))
    stream.at_rest = ChainMap({"order_headers": headers_df}, shop)
    rows_read_before = get_total_rows_read(spark)
    with settings(spark, NO_BROADCAST):
        facts_df = stream.run(
            OrderFacts, order_details=[(n, 10, 1.0, 1, 0.0) for n in range(num_orders)]
        )
    # Five passes over the lines, two over their order IDs and three over their headers.
    assert num_orders < get_total_rows_read(spark) - rows_read_before < 11 * num_orders
    assert facts_df.count() == num_orders


def test_state_is_updated_only_for_orders_in_batch(stream, warehouse):
    job = ControlTotals(warehouse)
    for step in (1, 100):
        stream.deliver(
            order_details=[(n, 10, 1.0, 1, 0.0) for n in range(0, 2000, step)]
        )
        query = job.start(stream.landing)
        query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (state_operator.numRowsTotal, state_operator.numRowsUpdated) == (2000, 20)
    assert_rows(job.result(), [(2020, 2000, 2020, 2020, 0, 2020)])


def test_control_totals_count_distinct_orders_across_batches(stream):
    assert_rows(stream.run(ControlTotals, order_details=[]), [(0, 0, 0, 0, 0, 0)])
    stream.deliver(order_details=LINES[::2])
    stream.deliver(order_details=LINES[1::2])
    totals_df = stream.run(ControlTotals, order_details=[(1, None, 3.0, 1, None)])
    assert_rows(totals_df, [(9, 6, 25, 250, 12, 235)])


@pytest.mark.parametrize("unfinished", ["control_totals", None])
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(stream, unfinished):
    stream.run(ControlTotals, order_details=LINES[::2])
    with fail_before_publishing(unfinished), pytest.raises(StreamingQueryException):
        stream.run(
            _fail_before_checkpoint_commit(ControlTotals), order_details=LINES[1::2]
        )
    totals_df = stream.run(ControlTotals, order_details=LINES)
    assert_rows(totals_df, [(16, 6, 48, 494, 24, 470)])


def test_monthly_revenue_buffers_unmatched_lines_and_applies_late_arrivals(stream):
    job_class = MonthlyOrdersRevenue
    assert_rows(
        stream.run(job_class, order_details=LINES[:2], order_headers=HEADERS[1:]), []
    )
    monthly_df = stream.run(job_class, order_details=LINES[3:])
    assert_rows(monthly_df, [("2024-01", 1, 100), ("2024-03", 2, 67)])
    monthly_df = stream.run(job_class, order_headers=HEADERS[:1])
    assert_rows(monthly_df, [("2024-01", 2, 140), ("2024-03", 2, 67)])
    monthly_df = stream.run(job_class, order_details=LINES[2:3])
    assert_rows(monthly_df, [("2024-01", 2, 160), ("2024-03", 2, 67)])


def test_stale_changes_do_not_overwrite_newer_state_or_restore_deleted_orders(stream):
    newer = [
        make_change(5, "U", order(1, "new")),
        make_change(6, "D", order(2, "ignored")),
    ]
    older = [make_change(1, "U", order(1, "old")), make_change(2, "I", order(2, "old"))]
    stream.run(
        OrderStates, order_changes=[*newer, *newer, make_change(3, "D", order(3))]
    )
    with pytest.raises(StreamingQueryException):
        stream.run(_fail_before_checkpoint_commit(OrderStates), order_changes=older)
    reinsert_change = make_change(9, "I", order(3, "back"))
    states_df = stream.run(OrderStates, order_changes=[*newer, *older, reinsert_change])
    assert_rows(
        states_df.select(
            "order_id", "customer_id", "last_change_id", "is_deleted", "change_count"
        ),
        [(1, "new", 5, False, 2), (2, None, 6, True, 2), (3, "back", 9, False, 2)],
    )


def test_stream_can_use_fewer_shuffle_partitions_than_session(spark, stream, warehouse):
    stream.deliver(order_changes=[make_change(1, "I", order(1))])
    query = OrderStates(warehouse).start(stream.landing, partitions=3)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_shipper_speed_excludes_superseded_order_versions(stream):
    expected_before = [("Fast", 4, 0, 4), ("Slow", 1, 1, None)]
    assert_rows(stream.run(ShipperSpeed, order_changes=[]), expected_before)

    update_change = make_change(
        5, "U", order(1, placed="2024-01-01", shipped="2024-01-07", shipper=2)
    )
    insert_change = make_change(
        6, "I", order(99, placed="2024-05-01", shipped="2024-04-29", shipper=2)
    )
    delete_change = make_change(7, "D", HEADERS[1])
    expected_after = [("Slow", 5, 1, 4)]
    publish_failure = fail_before_publishing("shipper_speed_orders_edits")
    with publish_failure, pytest.raises(StreamingQueryException):
        stream.run(
            ShipperSpeed, order_changes=[update_change, insert_change, delete_change]
        )
    assert_rows(stream.run(ShipperSpeed), expected_after)
    late_changes = [
        make_change(1, "U", HEADERS[0]),
        make_change(2, "U", HEADERS[1]),
        update_change,
    ]
    assert_rows(stream.run(ShipperSpeed, order_changes=late_changes), expected_after)
