"""Deterministic order-level sampling, for quick estimates of the headline totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import PERFORMANCE_MEASURES
from ordermill.operators.grouping import summarize
from ordermill.sources.warehouse import Warehouse

SAMPLE_TABLE = "sampled_order_lines"


def sample_orders(lines: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample a `fraction` of the orders and return all of their lines.

    Orders are selected by a seeded hash of `order_id` alone, so every run returns the same sample
    and Spark can push the filter down to headers and lines before joining them.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1.")
    order_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "order_id"), 11)
    return lines.filter(order_hash < round(fraction * 2**53))


def store_sample(
    lines: DataFrame, warehouse: Warehouse, fraction: float = 0.1
) -> DataFrame:
    """Overwrite the warehouse's sample table, record the sampling fraction and return the sample."""
    return warehouse.replace(
        SAMPLE_TABLE, sample_orders(lines, fraction), fraction=fraction
    )


def estimate_totals_from_sample(warehouse: Warehouse) -> DataFrame:
    """Extrapolate the five sales measures from the stored sample, and report the sample size."""
    scale = 1 / warehouse.release(SAMPLE_TABLE).properties["fraction"]
    stack_args = ", ".join(
        f"'{measure.name}', {measure.name} * {scale}D"
        for measure in PERFORMANCE_MEASURES
    )
    return summarize(warehouse[SAMPLE_TABLE], [], PERFORMANCE_MEASURES).selectExpr(
        f"stack({len(PERFORMANCE_MEASURES)}, {stack_args}) AS (metric, estimate)",
        "orders AS sampled_orders",
    )
