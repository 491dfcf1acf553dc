"""Test that models beat a simple baseline on held-out data, without data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill import ParquetSource
from ordermill.models import queries
from ordermill.models.forecast import forecast_category_revenue
from ordermill.models.queries import LAST_HALF_YEAR, LAST_YEAR
from ordermill.models.recommendations import build_purchase_history, recommend_products
from ordermill.models.segments import compute_customer_activity, segment_customers
from ordermill.models.shipping_time import predict_days_to_ship
from ordermill.plans import star
from tests.corner_shop import HEADERS, LINES, TABLES, order
from tests.support import (
    assert_rows,
    get_data_dir,
    parse_date,
    create_dataframe,
    rows,
    table,
    write_dataset,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def source(request, spark):
    return ParquetSource(spark, get_data_dir(request.param))


def test_shipping_time_beats_median_baseline(spark, source):
    train_df = source["order_headers"].where(F.col("order_date") < LAST_YEAR)
    (median,) = train_df.selectExpr(
        "median(datediff(shipped_date, order_date))"
    ).first()
    predictions = queries.days_to_ship_model(spark, source.folder).toPandas()
    assert (
        len(predictions)
        == source["order_headers"].where(F.col("order_date") >= LAST_YEAR).count()
    )
    assert np.isfinite(predictions.predicted_days).all()
    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    assert mae <= 0.8 * (predictions.actual_days - median).abs().mean()


def test_shipping_time_does_not_leak_holdout_ship_dates(spark):
    orders_df = ParquetSource(spark, get_data_dir("sf0.001"))["order_headers"]
    masked_shipped_date = F.when(F.col("order_date") < LAST_YEAR, F.col("shipped_date"))
    unmasked_predictions_df, masked_predictions_df = (
        predict_days_to_ship(input_df, LAST_YEAR).drop("actual_days")
        for input_df in (
            orders_df,
            orders_df.withColumn("shipped_date", masked_shipped_date),
        )
    )
    assert_rows(masked_predictions_df, rows(unmasked_predictions_df))


@pytest.mark.parametrize("shipped, expected", [(None, 0), ("2023-06-04", 3)])
def test_shipping_time_handles_minimal_training_data(spark, shipped, expected):
    train_orders = [order(1, placed="2023-06-01", shipped=shipped, shipper=1)]
    holdout_orders = [order(2, placed="2024-01-01", shipper=77), order(3)]
    predictions_df = predict_days_to_ship(
        table(spark, "order_headers", train_orders + holdout_orders),
        parse_date("2024-01-01"),
    )
    assert_rows(predictions_df, [(2, None, expected)])


def test_forecast_beats_monthly_average_baseline(spark, source):
    train_df = star.line_sales(source, "category_name").where(
        F.col("order_date") < LAST_HALF_YEAR
    )
    revenue_by_category = dict(
        train_df.groupBy("category_name").sum("gross_revenue").dropna().collect()
    )
    num_months = train_df.select(F.trunc("order_date", "month")).distinct().count()
    result = queries.category_revenue_forecast(spark, source.folder).toPandas()
    assert (
        len(result) == 6 * len(revenue_by_category)
        and (result.forecast_revenue >= 0).all()
    )
    baseline_error = (
        (
            result.actual_revenue
            - result.category_name.map(revenue_by_category) / num_months
        )
        .abs()
        .sum()
    )
    assert (
        result.actual_revenue - result.forecast_revenue
    ).abs().sum() <= 0.9 * baseline_error


def test_forecast_extrapolates_trend_and_ignores_holdout_data(spark):
    trend_rows = [
        ("rising", parse_date(f"2023-{month:02d}-15"), 10.0 * month)
        for month in range(1, 13)
    ]
    edge_case_rows = [
        ("returns", parse_date("2023-05-01"), -5.0),
        ("unpriced", parse_date("2023-05-01"), None),
    ]
    holdout_rows = [
        ("rising", parse_date("2024-01-01"), 9e9),
        ("new", parse_date("2024-01-02"), 1.0),
    ]
    ddl = "category_name string, order_date date, gross_revenue double"
    lines_df = create_dataframe(spark, ddl, trend_rows + edge_case_rows + holdout_rows)
    assert_rows(
        forecast_category_revenue(lines_df, parse_date("2024-01-01"), months=1),
        [
            ("rising", "2024-01", 9e9, 130),
            ("returns", "2024-01", 0, 0),
            ("unpriced", "2024-01", 0, 0),
        ],
    )


def test_recency_is_relative_to_latest_order_line_overall(shop):
    activity_df = compute_customer_activity(star.order_sales(shop), shop["customers"])
    assert_rows(activity_df, [("A", 74, 1, 53), ("B", 44, 1, 95), ("C", 14, 1, 60)])


def test_segments_are_compact(spark, source):
    result = queries.customer_segments(spark, source.folder).toPandas()
    features = np.log1p(
        result[["recency_days", "orders", "net_revenue"]].clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = result.segment.to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (features**2).sum()


@pytest.mark.parametrize(
    "revenues, segments", [([5] * 3, [0, 0, 0]), ([-1, 9, 0], [0, 1, 0])]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, revenues, segments
):
    ddl = "customer_id string, recency_days int, orders bigint, net_revenue double"
    activity_df = create_dataframe(
        spark,
        ddl,
        [(customer_id, 3, 1, revenue) for customer_id, revenue in zip("abc", revenues)],
    )
    assert [row[-1] for row in rows(segment_customers(activity_df))] == segments


def _get_products_by_customer(source, date_filter) -> dict[str, set[int]]:
    lines_df = star.line_sales(source).where(date_filter)
    for dimension, join_key in (
        ("customers", "customer_id"),
        ("products", "product_id"),
    ):
        lines_df = lines_df.join(source[dimension], join_key, "left_semi")
    customer_products = (
        lines_df.groupBy("customer_id").agg(F.collect_set("product_id")).collect()
    )
    return {customer: set(products) for customer, products in customer_products}


def test_recommendations_beat_popularity_baseline(spark, source):
    train_purchases = _get_products_by_customer(
        source, F.col("order_date") < LAST_HALF_YEAR
    )
    holdout_purchases = defaultdict(
        set, _get_products_by_customer(source, F.col("order_date") >= LAST_HALF_YEAR)
    )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(list)
    for customer, _, product, score in rows(
        queries.product_recommendations(spark, source.folder)
    ):
        recommendations[customer].append((-score, product))

    assert recommendations.keys() <= train_purchases.keys()
    model_hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        baseline_products = [
            p for p in best_sellers[: len(purchased) + 10] if p not in purchased
        ][:10]
        products = {product for _, product in recommendations[customer]}
        assert (
            len(products) == len(baseline_products)
            and not products & purchased
            and products <= buyer_counts.keys()
        )
        assert recommendations[customer] == sorted(recommendations[customer])
        model_hits += len(holdout_purchases[customer] & products)
        baseline_hits += len(
            holdout_purchases[customer].intersection(baseline_products)
        )
    assert model_hits > baseline_hits


def test_recommendations_do_not_depend_on_row_order(spark):
    source = ParquetSource(spark, get_data_dir("sf0.001"))
    purchases_df = build_purchase_history(
        star.line_sales(source), source["customers"], source["products"]
    )
    shuffled_df = purchases_df.repartition(5, "product_id")
    assert rows(recommend_products(shuffled_df)) == rows(
        recommend_products(purchases_df)
    )


def test_recommendations_ignore_purchases_on_or_after_cutoff(spark, tmp_path):
    cutoff = parse_date("2024-03-10")
    updated_tables = {
        "order_headers": [
            *HEADERS,
            order(6, "B", 1, "2024-03-10"),
            order(7, "C", 1, "2024-12-24"),
        ],
        "order_details": [
            *LINES,
            (6, 12, 1.0, 9, 0.0),
            (7, 14, 1.0, 1, 0.0),
            (7, 11, 1.0, 1, 0.0),
        ],
    }
    before, after = (
        rows(
            queries.product_recommendations(
                spark, write_dataset(tmp_path / name, tables), cutoff
            )
        )
        for name, tables in (("before", TABLES), ("after", TABLES | updated_tables))
    )
    assert before == after != []


def test_recommends_all_unpurchased_products_when_few_remain(spark):
    purchase_rows = [("everything", product, 1) for product in range(3000)]
    purchase_rows += [("nearly", product, 1) for product in range(2997)]
    purchases_df = create_dataframe(
        spark, "customer_id string, product_id bigint, weight bigint", purchase_rows
    )
    recommendations_df = recommend_products(purchases_df).drop("score")
    assert rows(recommendations_df) == [
        ("nearly", 1, 2997),
        ("nearly", 2, 2998),
        ("nearly", 3, 2999),
    ]
