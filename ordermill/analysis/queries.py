"""Analysis queries that run directly on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analysis import assortment, baskets, cohorts, shipping, teams, trends
from ordermill.plans import star
from ordermill.sources.parquet import ParquetSource


def calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up orders and net revenue from day to year, by order, shipped and hire date."""
    return trends.calendar_rollup(
        star.order_sales(ParquetSource(spark, folder), "hire_date")
    )


def monthly_category_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly net revenue per category, with prior-month, prior-year and YTD values."""
    lines = star.line_sales(ParquetSource(spark, folder), "category_name")
    return trends.monthly_category_growth(lines)


def rolling_30_day_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute orders, active customers and net revenue over a rolling 30-day window."""
    return trends.compute_rolling_kpis(
        star.order_sales(ParquetSource(spark, folder)), days=30
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first order."""
    source = ParquetSource(spark, folder)
    return cohorts.compute_cohort_retention(
        star.order_sales(source), source["customers"]
    )


def supplier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate product sales by supplier."""
    source = ParquetSource(spark, folder)
    lines = star.line_sales(source, "supplier_id", by_order=True)
    return assortment.supplier_performance(lines, source["suppliers"])


def discount_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and discount amounts by category and discount rate."""
    lines = star.line_sales(
        ParquetSource(spark, folder), "category_name", by_order=True
    )
    return assortment.discount_performance(lines)


def product_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by net revenue, with their cumulative share of the total."""
    lines = star.line_sales(ParquetSource(spark, folder), "product_name")
    return assortment.compute_revenue_concentration(lines)


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's days of cover and whether it has reached its reorder level."""
    return assortment.stock_cover(ParquetSource(spark, folder))


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with their lift."""
    return baskets.find_frequent_product_pairs(
        ParquetSource(spark, folder)["order_details"]
    )


def shipper_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Count on-time, late and unshipped orders per shipping company and month."""
    orders = star.orders(ParquetSource(spark, folder), "shipping_company")
    return shipping.shipper_timeliness(orders)


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the end-of-day backlog of unshipped orders and units per shipping company."""
    source = ParquetSource(spark, folder)
    orders = star.orders(source, "shipping_company")
    return shipping.open_order_backlog(orders, source["order_details"])


def employee_reporting_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Find the root of each employee's reporting chain, flagging broken chains and cycles."""
    return teams.resolve_reporting_chains(ParquetSource(spark, folder)["employees"])


def manager_team_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up orders and net revenue through the reporting hierarchy."""
    source = ParquetSource(spark, folder)
    return teams.compute_team_performance(star.order_sales(source), source["employees"])
