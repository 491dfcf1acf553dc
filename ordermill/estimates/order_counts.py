"""Approximate distinct order counts for any filter selection, from stored HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import month_label
from ordermill.operators.grouping import drop_null_keys
from ordermill.sources.warehouse import Warehouse

SKETCH_TABLE = "order_sketches"
# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
PRECISION = 14


def store_order_sketches(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return one order id sketch per month, category and country, including null keys."""
    month = F.trunc("order_date", "month").alias("month")
    sketches = lines.groupBy(month, "category_name", "customer_country").agg(
        F.hll_sketch_agg("order_id", PRECISION).alias("sketch")
    )
    return warehouse.replace(
        SKETCH_TABLE, sketches.withColumn("month", month_label("month"))
    )


def estimate_orders(sketches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Estimate distinct orders per group. An order in several of a group's sketches counts once."""
    approx_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        drop_null_keys(sketches, group_cols)
        .groupBy(*group_cols)
        .agg(approx_count.alias("approx_orders"))
    )


def estimate_orders_by_dimension(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders per category, per country, per year and overall."""
    unpivoted = sketches.selectExpr(
        "sketch",
        """stack(4, 'category', category_name, 'country', customer_country,
                    'year', substring_index(month, '-', 1), 'all', 'All') AS (dimension, label)""",
    )
    return estimate_orders(unpivoted, ["dimension", "label"])
