"""Approximate queries that run directly on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.estimates import distributions, order_counts, sampling
from ordermill.plans import star
from ordermill.sources.parquet import ParquetSource
from ordermill.sources.warehouse import Warehouse


def approx_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write order sketches and use them to estimate order counts per category, country and year."""
    lines = star.line_sales(
        ParquetSource(spark, folder), "category_name", "customer_country"
    )
    sketches = order_counts.store_order_sketches(
        lines, Warehouse.scratch(spark, "sketches")
    )
    return order_counts.estimate_orders_by_dimension(sketches)


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per customer country."""
    orders = star.order_sales(ParquetSource(spark, folder), "customer_country")
    return distributions.estimate_order_value_percentiles(orders)


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which products appear on at least 0.5% of order lines."""
    return distributions.estimate_frequent_products(
        ParquetSource(spark, folder)["order_details"]
    )


def sampled_kpi_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Write a 10% sample of orders and use it to estimate KPI totals."""
    warehouse = Warehouse.scratch(spark, "sample")
    sampling.store_sample(star.line_sales(ParquetSource(spark, folder)), warehouse)
    return sampling.estimate_totals_from_sample(warehouse)
