"""Approximate percentiles and frequent items, using fixed-size mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.grouping import drop_null_keys

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
# A frequent-items sketch overcounts by at most this factor times (rows / counters).
_OVERCOUNT_FACTOR = 3.5
# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 512


def estimate_order_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order net revenue percentiles per customer country. Expects one row per order."""
    quantiles = [percentile / 100 for percentile in percentiles]
    country_stats = (
        drop_null_keys(orders, ["customer_country"])
        .groupBy("customer_country")
        .agg(
            F.count("*").alias("orders"),
            F.percentile_approx("net_revenue", quantiles, RANK_ACCURACY).alias(
                "order_values"
            ),
        )
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "order_values")
    )
    return country_stats.select(
        "*", percentile_entries.alias("percentile", "order_value")
    ).select("customer_country", "percentile", "orders", "order_value")


def estimate_frequent_products(
    order_details: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find products on at least `min_share` of order lines, without shuffling product ids.

    Lines with a null product id are ignored. There are no false negatives, counts are off by at
    most `error` times the total line count, and no product below `min_share - error` is returned.
    """
    if not 0 < error < min_share:
        raise ValueError("The error must be positive and smaller than the share.")
    num_counters = math.ceil(2 * _OVERCOUNT_FACTOR / error)
    share_threshold = min_share - error / 2
    sketches = (
        drop_null_keys(order_details, ["product_id"])
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
            F.expr("count(*) AS lines"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an untyped sketch.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.expr("sum(lines) AS total_lines"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (product_id, approx_lines)",
        "total_lines",
    ).filter(F.col("approx_lines") >= F.col("total_lines") * share_threshold)
