"""Tests for shuffle volume and rows per task when tables are large."""

import datetime
import shutil
from collections.abc import Iterator
from typing import NamedTuple
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from ordermill import ParquetSource
from ordermill.cli import QUERIES
from ordermill.operators import joins
from ordermill.plain_sql import has_plain_sql, load_plain_sql
from ordermill.reports.queries import HOME_MARKET
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    get_total_rows_read,
    run_duckdb_sql,
    settings,
    write_dataset,
    write_table,
)

ORDERS, LINES, ROWS_PER_TASK = 600, 2400, 200
TWO_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": 2}
ORDER_COUNT_QUERIES = [
    "category_product_rollup",
    "supplier_performance",
    "category_product_page",
    "discount_performance",
    "orders_by_product",
    "top_bottom_products",
    "filter_cube",
    "category_performance",
    "top_products_per_country",
    "kpis_per_saved_filter",
    "saved_filter_dashboards",
]


class ShuffleStats(NamedTuple):
    columns: set[str]
    partitioning: str
    rows: int
    tasks: int


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a synthetic dataset in which one product accounts for a quarter of the order lines."""
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(n) for n in range(300)]
    default_filter = dict.fromkeys(
        ["category", "product", "country", "city", "title", "employee"], "All"
    )
    overrides = [{}, {"country": "Land 1"}, {"product": "Item 7", "title": "Job 1"}]
    overrides.append({"start_date": days[20], "end_date": days[90]})
    headers = [
        (n, f"C{n % 31}", n % 7, days[n % 290], None, days[n % 290 + n % 9], n % 2)
        for n in range(ORDERS)
    ]
    details = [
        (n // 4, n % 4 and n % 97, 1.0 + n % 11, 1 + n % 5, n % 3 / 4)
        for n in range(LINES)
    ]
    tables = {
        "categories": [(n, f"Kind {n}") for n in range(5)],
        "customers": [
            {"customer_id": f"C{n}", "country": f"Land {n % 3}"} for n in range(31)
        ],
        "employees": [(n, None, f"Name {n}", f"Job {n % 2}") for n in range(7)],
        "shippers": [(n, f"Carrier {n}") for n in range(2)],
        "suppliers": [(n, f"Maker {n}") for n in range(10)],
        "products": [(n, f"Item {n % 90}", n % 9, n % 5) for n in range(97)],
        "order_headers": headers,
        "order_details": details,
        "warehouse_orders": headers,
        "warehouse_details": details,
        "report_filters": [
            default_filter | override | {"filter_id": n}
            for n, override in enumerate(overrides)
        ],
    }
    return write_dataset(tmp_path_factory.mktemp("sized"), tables)


@pytest.fixture(scope="module")
def huge_orders_folder(folder, tmp_path_factory) -> str:
    """Write a skewed copy of the dataset, with every third line assigned to one of two orders."""
    dataset_dir = shutil.copytree(
        folder, tmp_path_factory.mktemp("huge"), dirs_exist_ok=True
    )
    lines = pq.read_table(dataset_dir / "order_details.parquet").to_pylist()
    for index, line in enumerate(lines[::3]):
        line["order_id"] = 22 if index % 5 < 2 else 43
    write_table(dataset_dir / "order_details.parquet", "order_details", lines)
    countries = [HOME_MARKET.country, "Land 1", "Land 2"]
    customers = [
        {"customer_id": f"C{n}", "country": countries[n % 3]} for n in range(31)
    ]
    write_table(dataset_dir / "customers.parquet", "customers", customers)
    return str(dataset_dir)


def _iter_shuffles(node) -> Iterator[ShuffleStats]:
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        rows_written = node.metrics().apply("shuffleRecordsWritten").value()
        columns = set(node.schema().fieldNames())
        yield ShuffleStats(
            columns,
            node.outputPartitioning().toString(),
            rows_written,
            node.numPartitions(),
        )
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_shuffles(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_shuffles(node.plan())
    for index in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(index))


def _spy(cls: type, method_name: str):
    return mock.patch.object(
        cls, method_name, autospec=True, side_effect=getattr(cls, method_name)
    )


@pytest.fixture
def shuffles_of(spark, folder):
    """Run a query as if its tables were large, check its result, and return all its shuffles."""

    def collect_shuffles(name: str, folder: str = folder) -> list[ShuffleStats]:
        query = QUERIES[name]
        df_class = type(spark.range(0))
        with _spy(DataFrameWriter, "parquet") as write_spy, _spy(
            df_class, "checkpoint"
        ) as checkpoint_spy:
            result_df = query(spark, folder)
        if has_plain_sql(query):
            assert_rows(
                result_df, run_duckdb_sql(folder, load_plain_sql(query)).fetchall()
            )
        dfs = [result_df, *(call.args[0]._df for call in write_spy.call_args_list)]
        dfs += [call.args[0].select("*") for call in checkpoint_spy.call_args_list]
        for df in dfs:
            df.collect()
        plans = (df._jdf.queryExecution().executedPlan() for df in dfs)
        return [shuffle for plan in plans for shuffle in _iter_shuffles(plan)]

    with settings(spark, NO_BROADCAST | TWO_PARTITIONS_CONF):
        with mock.patch.object(joins, "ROWS_PER_TASK", ROWS_PER_TASK):
            yield collect_shuffles


def _get_max_lines_per_task(shuffles: list[ShuffleStats], partition_key: str) -> float:
    line_shuffles = [
        s for s in shuffles if s.rows >= LINES and partition_key in s.partitioning
    ]
    return max(s.rows / s.tasks for s in line_shuffles)


@pytest.mark.parametrize(
    "name",
    [
        "order_lines_view",
        "supplier_performance",
        "category_product_rollup",
        "discount_performance",
        "orders_by_product",
        "top_bottom_products",
        "filter_cube",
        "category_performance",
        "top_products_per_country",
        "kpis_per_saved_filter",
        "validated_line_load",
    ],
)
def test_task_count_scales_with_line_count_regardless_of_session_config(
    shuffles_of, name
):
    shuffles = shuffles_of(name)
    assert _get_max_lines_per_task(shuffles, "order_id") <= ROWS_PER_TASK
    assert _get_max_lines_per_task(shuffles, "product_id") <= 4 * ROWS_PER_TASK


def _filter_order_id_shuffles(shuffles: list[ShuffleStats]) -> list[ShuffleStats]:
    return [s for s in shuffles if "order_id" in s.partitioning]


@pytest.mark.parametrize("name", ORDER_COUNT_QUERIES)
def test_skewed_orders_are_counted_once_without_reshuffling_all_orders(
    shuffles_of, huge_orders_folder, name
):
    shuffles = _filter_order_id_shuffles(shuffles_of(name, huge_orders_folder))
    assert max(s.rows / s.tasks for s in shuffles) <= ROWS_PER_TASK
    assert ["_salt" in s.partitioning for s in shuffles] == [True, True]


@pytest.mark.parametrize(
    "name",
    [
        "category_product_rollup",
        "discount_performance",
        "orders_by_product",
        "top_bottom_products",
        "category_performance",
    ],
)
def test_order_count_task_size_is_bounded_when_orders_are_broadcast(
    spark, shuffles_of, folder, name
):
    broadcast_threshold = (
        joins.estimate_size_bytes(ParquetSource(spark, folder)["order_details"]) - 1
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        shuffles = _filter_order_id_shuffles(shuffles_of(name))
    assert [(s.rows, s.tasks) for s in shuffles] == [(LINES, LINES / ROWS_PER_TASK)]


def test_saved_dashboards_do_not_replicate_shuffled_lines_per_report(shuffles_of):
    shuffles = shuffles_of("saved_filter_dashboards")
    assert max(s.rows for s in shuffles) < 1.1 * LINES
    assert _get_max_lines_per_task(shuffles, "order_id") <= ROWS_PER_TASK / 8


def test_saved_dashboards_are_unchanged_when_states_exceed_broadcast_limit(shuffles_of):
    with mock.patch("ordermill.reports.selections.MAX_BROADCAST_STATES", 3):
        shuffles = shuffles_of("saved_filter_dashboards")
    assert any("selection" in s.columns for s in shuffles)


def test_saved_dashboards_do_not_rescan_orders_per_report(spark, folder):
    rows_read_before = get_total_rows_read(spark)
    with settings(spark, NO_BROADCAST), mock.patch.object(
        joins, "ROWS_PER_TASK", ROWS_PER_TASK
    ):
        QUERIES["saved_filter_dashboards"](spark, folder)
    assert LINES < get_total_rows_read(spark) - rows_read_before < 9 * LINES


def test_saved_dashboards_retain_orders_with_null_attributes(
    shuffles_of, folder, tmp_path
):
    # Copy the synthetic dataset, adding duplicate lines and periodic nulls in all but the first column.
    dataset_dir = shutil.copytree(folder, tmp_path, dirs_exist_ok=True)
    for name in (
        "order_details",
        "order_headers",
        "customers",
        "employees",
        "products",
    ):
        records = pq.read_table(dataset_dir / f"{name}.parquet").to_pylist()
        for index, column in enumerate(list(records[0])[1:]):
            for record in records[index :: index + 5]:
                record[column] = None
        duplicates = records[::3] if name == "order_details" else []
        write_table(dataset_dir / f"{name}.parquet", name, records + duplicates)
    assert shuffles_of("saved_filter_dashboards", str(dataset_dir))


def test_pages_count_distinct_orders_with_bounded_task_size(shuffles_of):
    shuffles = shuffles_of("reconcile_dashboards")
    assert _get_max_lines_per_task(shuffles, "order_id") <= ROWS_PER_TASK
    order_shuffles = [s for s in shuffles if {"order_id", "ship_days"} <= s.columns]
    assert [(s.rows, s.tasks) for s in order_shuffles] == [
        (ORDERS, LINES / ROWS_PER_TASK)
    ] * 4


def test_dashboard_refresh_does_not_shuffle_snapshot_or_order_amounts(shuffles_of):
    shuffles = shuffles_of("dashboard_refresh")
    assert not [s for s in shuffles if {"order_id", "net_revenue"} <= s.columns]
    assert _get_max_lines_per_task(shuffles, "order_id") <= ROWS_PER_TASK
