"""Test the physical plans used when tables are too large to broadcast."""

import re
from unittest import mock

import pytest

from ordermill import Filters, ParquetSource
from ordermill.cli import QUERIES
from ordermill.models.recommendations import recommend_products
from ordermill.operators import joins
from ordermill.plans.views import publish_in_place
from ordermill.reports.pages import Dashboard
from tests.support import NO_BROADCAST, get_data_dir, get_executed_plan, settings


@pytest.fixture
def plan_of(spark):
    def get_query_plan(query_name: str) -> str:
        with settings(
            spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": 2000}
        ):
            return get_executed_plan(QUERIES[query_name](spark, get_data_dir("sf0.01")))

    return get_query_plan


def _get_scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"FileScan parquet .*?/(\w+)\.parquet\]", plan))


@pytest.mark.parametrize(
    "name, dimensions",
    [
        ("kpi_cards", []),
        ("revenue_by_country", ["customers"]),
        ("title_performance", ["employees"]),
        ("top_bottom_products", ["products"]),
        ("category_performance", ["categories", "products"]),
        (
            "view_loss_audit",
            ["categories", "customers", "employees", "products", "shippers"],
        ),
    ],
)
def test_report_scans_only_required_tables_once(plan_of, name, dimensions):
    plan = plan_of(name)
    assert _get_scanned_tables(plan) == sorted(
        ["order_details", "order_headers", *dimensions]
    )
    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.fixture
def searches(spark):
    """Spy on hot key detection calls with broadcast joins disabled."""
    with settings(spark, NO_BROADCAST):
        with mock.patch.object(
            joins, "hot_hashes", wraps=joins.hot_hashes
        ) as hot_hashes_spy:
            yield hot_hashes_spy


def test_dashboard_detects_hot_keys_once_per_table(spark, searches):
    dashboard = Dashboard.open(
        publish_in_place(ParquetSource(spark, get_data_dir("sf0.001")))
    )
    dashboard.category_product(Filters(country="Veldoria"))
    dashboard.employees(Filters(category="Hot Drinks"))
    assert sorted(call.args[1] for call in searches.call_args_list) == [
        ["order_id", "customer_id", "employee_id", "ship_via"],
        ["order_id", "product_id"],
        ["product_id", "category_id", "supplier_id"],
    ]


def test_recommender_reuses_hot_keys_across_iterations(spark, searches):
    purchases_df = spark.range(200).selectExpr(
        "id % 20 AS customer_id", "id % 31 AS product_id"
    )
    recommend_products(purchases_df.selectExpr("*", "1L AS weight"), groups=2, passes=2)
    assert sum("product_id" in call.args[1] for call in searches.call_args_list) == 1


def test_filters_are_pushed_down_to_scans(plan_of):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: \[.*?\]", plan_of("filtered_order_lines"))
    )
    for column in ("category_name", "product_name", "country", "first_name"):
        assert f"EqualTo({column}," in pushed_filters
    assert "GreaterThanOrEqual(order_date," in pushed_filters


def test_unused_columns_are_pruned(plan_of):
    assert sorted(
        re.findall(r"ReadSchema: struct<(.*?)>", plan_of("monthly_orders_revenue"))
    ) == [
        "order_id:bigint,order_date:date",
        "order_id:bigint,unit_price:double,quantity:int",
    ]


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of("top_products_per_country")
    )


def test_saved_filters_are_matched_by_equi_joins(plan_of):
    assert not re.search("NestedLoop|Cartesian", plan_of("kpis_per_saved_filter"))


def test_rollup_distinct_order_counts_reuse_join_partitioning(plan_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?)\)", plan_of("category_product_rollup")
    )
    assert not [
        keys for keys in shuffle_keys if "order_id" in keys and "category_name" in keys
    ]
