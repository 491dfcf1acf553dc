"""Overview reports: KPIs, revenue by location and month, and shipping speed.

Each report takes filtered order lines, or pre-aggregated subtotals with its grouping columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import month_label
from ordermill.functions.labels import compact_label, format_decimal
from ordermill.functions.measures import (
    AVG_DAYS_TO_SHIP,
    GROSS_REVENUE,
    HEADLINE_MEASURES,
    NET_REVENUE,
    ORDERS,
    build_agg_columns,
)
from ordermill.operators.grouping import summarize
from ordermill.operators.ranking import with_position_single_partition

# KPI cards in display order, as (measure, title, number format). None selects the compact format.
CARDS = (
    ("gross_revenue", "Sum of Gross Revenue", None),
    ("discount_amount", "Sum of Discount ($)", None),
    ("net_revenue", "Sum of Net Revenue", None),
    ("orders", "Orders", "#,##0"),
    ("quantity", "Sum of Quantity", None),
    ("avg_days_to_ship", "Avg Days to Ship", "0.00"),
)


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Return the six KPIs in one row, all 0 if the input is empty."""
    return summarize(sales, [], HEADLINE_MEASURES)


def _card_label(value: Column, pattern: str | None) -> Column:
    return format_decimal(value, pattern) if pattern else compact_label(value)


def build_cards_column() -> Column:
    """Build an array of (position, metric, value, label) structs from a row of KPIs."""
    card_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(title).alias("metric"),
            F.expr(f"double({measure}) AS value"),
            _card_label(F.col(measure), pattern).alias("label"),
        )
        for position, (measure, title, pattern) in enumerate(CARDS, start=1)
    ]
    return F.array(*card_structs)


def kpi_cards(sales: DataFrame) -> DataFrame:
    """Return one row per KPI, with its title and display label."""
    return kpi_summary(sales).select(F.inline(build_cards_column()))


def revenue_by_country(sales: DataFrame) -> DataFrame:
    """Sum net revenue by customer country, which may differ from the shipping destination."""
    return summarize(sales, ["customer_country"], [NET_REVENUE])


def revenue_by_country_city(sales: DataFrame) -> DataFrame:
    """Sum net revenue by customer country and city."""
    return summarize(sales, ["customer_country", "customer_city"], [NET_REVENUE])


def monthly_orders_revenue(sales: DataFrame) -> DataFrame:
    """Return order count and gross revenue for each month with order lines, sorted by month."""
    sales_with_month = sales.withColumn("month", F.trunc("order_date", "month"))
    return (
        summarize(sales_with_month, ["month"], [ORDERS, GROSS_REVENUE])
        .withColumn("month", month_label("month"))
        .orderBy("month")
    )


def ship_days_by_shipper(sales: DataFrame) -> DataFrame:
    """Compute average days to ship per shipping company; null if it has no shipped orders."""
    return summarize(sales, ["shipping_company"], [AVG_DAYS_TO_SHIP])


def shippers_by_speed(sales: DataFrame) -> DataFrame:
    """Rank shipping companies from fastest to slowest. Those with no shipped orders sort last."""
    sort_keys = [F.asc_nulls_last("avg_days_to_ship"), "shipping_company"]
    return with_position_single_partition(ship_days_by_shipper(sales), sort_keys)


def ship_days_gauge(sales: DataFrame) -> DataFrame:
    """Compute the minimum, average and maximum days to ship from rows that have `days_to_ship`."""
    (avg_days,) = build_agg_columns([AVG_DAYS_TO_SHIP], sales)
    gauge = sales.agg(F.min("days_to_ship"), avg_days, F.max("days_to_ship"))
    return gauge.toDF("min_days", "avg_days", "max_days")
