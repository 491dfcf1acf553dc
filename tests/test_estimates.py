"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ordermill import ParquetSource
from ordermill.estimates import queries
from ordermill.estimates.distributions import estimate_frequent_products
from ordermill.estimates.sampling import sample_orders
from ordermill.plans import star
from tests.awkward_tables import generate_edge_case_tables
from tests.support import get_data_dir, rows, write_dataset


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def folder(request, tmp_path_factory):
    if request.param == "awkward":
        return write_dataset(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=4)
        )
    return get_data_dir(request.param)


@pytest.fixture(scope="module")
def lines(spark, folder):
    sales_df = star.line_sales(
        ParquetSource(spark, folder), "category_name", "customer_country"
    )
    return (
        sales_df.selectExpr("*", "string(year(order_date)) AS year")
        .toArrow()
        .to_pandas()
    )


def test_approx_order_counts(spark, folder, lines):
    columns = {
        "category": "category_name",
        "country": "customer_country",
        "year": "year",
    }
    exact_counts = {
        (dimension, label): count
        for dimension, column in columns.items()
        for label, count in lines.groupby(column).order_id.nunique().items()
    }
    exact_counts["all", "All"] = lines.order_id.nunique()
    estimates = rows(queries.approx_order_counts(spark, folder))
    assert [estimate[:2] for estimate in estimates] == sorted(exact_counts)
    for dimension, label, estimate in estimates:
        assert estimate == pytest.approx(
            exact_counts[dimension, label], rel=0.05, abs=2
        )


def test_order_value_percentiles(spark, folder, lines):
    order_values = (
        lines.groupby(["customer_country", "order_id"]).net_revenue.sum().round(6)
    )
    estimates = rows(queries.approx_order_value_percentiles(spark, folder))
    assert len(estimates) == 3 * lines.customer_country.nunique()
    for country, percentile, order_count, estimate in estimates:
        sorted_values = sorted(order_values[country])
        lower_rank = bisect_left(sorted_values, estimate - 1e-6)
        upper_rank = bisect_right(sorted_values, estimate + 1e-6)
        assert order_count == len(sorted_values) and lower_rank < upper_rank
        assert 100 * lower_rank / order_count <= percentile + 0.5
        assert 100 * upper_rank / order_count >= percentile - 0.5


def _assert_frequent_product_estimates(result_df, details_df):
    exact_counts = dict(
        details_df.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .count()
        .collect()
    )
    total = sum(exact_counts.values())
    estimates = result_df.collect()
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        r[0] for r in estimates
    }
    for product_id, estimate, total_lines in estimates:
        assert total_lines == total and exact_counts[product_id] >= 0.004 * total
        assert abs(estimate - exact_counts[product_id]) <= 0.001 * total


def test_frequent_products(spark, folder):
    details_df = ParquetSource(spark, folder)["order_details"]
    _assert_frequent_product_estimates(
        queries.approx_frequent_products(spark, folder), details_df
    )


@pytest.mark.parametrize("tasks", [1, 600])
def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark, tasks):
    product_id_expr = """CASE WHEN id % 200 = 1 THEN -1 WHEN id % 3 = 0 THEN -2
                      WHEN id < 7600 THEN -3 WHEN id > 994100 THEN -4 ELSE id END AS product_id"""
    details_df = spark.range(1_000_000, numPartitions=tasks).selectExpr(product_id_expr)
    result_df = estimate_frequent_products(details_df)
    assert {row.product_id for row in result_df.collect()} == {-1, -2, -3}
    exact_counts = dict(
        details_df.where("product_id < 0").groupBy("product_id").count().collect()
    )
    assert all(
        abs(estimate - exact_counts[product_id]) <= 1000
        for product_id, estimate, _ in result_df.collect()
    )


def test_sampled_totals_lie_within_five_standard_errors(spark, folder, lines):
    metric_columns = ["quantity", "gross_revenue", "discount_amount", "net_revenue"]
    orders = lines.groupby("order_id")[metric_columns].sum().assign(orders=1)
    preview = queries.sampled_kpi_preview(spark, folder).collect()
    assert sorted(row.metric for row in preview) == sorted(orders.columns)
    for metric, estimate, sampled_orders in preview:
        assert (
            abs(estimate - orders[metric].sum())
            <= 15 * (orders[metric] ** 2).sum() ** 0.5
        )
        assert metric != "orders" or estimate == 10 * sampled_orders


def test_sampling_is_deterministic_and_keeps_whole_orders(spark):
    lines_df = spark.range(3000).selectExpr("id % 1000 AS order_id")
    sample = rows(sample_orders(lines_df, 0.1).groupBy("order_id").count())
    assert 60 < len(sample) < 140 and {line_count for _, line_count in sample} == {3}
    reordered_df = lines_df.orderBy("order_id", ascending=False)
    assert rows(sample_orders(reordered_df, 0.1).groupBy("order_id").count()) == sample
