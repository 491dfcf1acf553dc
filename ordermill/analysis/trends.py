"""Sales trends. Each analysis pre-aggregates sales to a time series bounded by the date range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import CALENDAR_FIELDS, with_date_attributes, month_label
from ordermill.functions.measures import NET_REVENUE, ORDERS, total
from ordermill.operators.calendar import get_date_range, fill_gaps
from ordermill.operators.grouping import (
    aggregate,
    hierarchy_rollup,
    drop_null_keys,
    summarize,
)
from ordermill.sources.shared import materialize

# Maps each role of the date dimension to its source column.
DATE_ROLES = {"order": "order_date", "shipped": "shipped_date", "hire": "hire_date"}


def calendar_rollup(sales: DataFrame) -> DataFrame:
    """Roll up orders and net revenue by year, quarter, month and day for each of `DATE_ROLES`."""
    measures = [ORDERS, NET_REVENUE]
    stack_args = ", ".join(f"'{role}', {column}" for role, column in DATE_ROLES.items())
    unpivoted = sales.selectExpr(
        "*", f"stack({len(DATE_ROLES)}, {stack_args}) AS (date_role, date)"
    )
    daily = with_date_attributes(
        summarize(unpivoted, ["date_role", "date"], measures), "date"
    )
    levels = {field: field for field in CALENDAR_FIELDS}
    return (
        hierarchy_rollup(daily, levels, measures, within=["date_role"])
        .filter("year IS NOT NULL")
        .select("date_role", "level", *CALENDAR_FIELDS, "orders", "net_revenue")
    )


def monthly_category_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly net revenue per category, with prior-month, prior-year and YTD values.

    Gaps are filled so that every category has a row for every month in the overall date range.
    """
    lines_with_month = lines.withColumn("month", F.trunc("order_date", "month"))
    monthly = materialize(
        summarize(lines_with_month, ["category_name", "month"], [NET_REVENUE])
    )
    series = fill_gaps(
        monthly, ["category_name"], "month", get_date_range(monthly, "month"), "month"
    )
    category_window = Window.partitionBy("category_name").orderBy("month")
    ytd_window = Window.partitionBy("category_name", F.year("month")).orderBy("month")
    growth = series.withColumns(
        {
            "previous_month": F.lag("net_revenue", 1).over(category_window),
            "previous_year": F.lag("net_revenue", 12).over(category_window),
            "year_to_date": F.sum("net_revenue").over(ytd_window),
        }
    )
    return growth.withColumn("month", month_label("month"))


def compute_rolling_kpis(sales: DataFrame, days: int = 30) -> DataFrame:
    """Compute orders, active customers and net revenue over a trailing `days`-day window per date.

    Each order date starts an active interval that lasts until the customer's next order date,
    capped at `days` days. A customer's intervals never overlap, so counting those that cover a date
    gives an exact distinct customer count without exploding each order into `days` rows.
    """
    measures = [ORDERS, NET_REVENUE]
    customer_days = aggregate(
        drop_null_keys(sales, ["order_date"]), ["customer_id", "order_date"], measures
    )
    next_order_date = (
        "lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)"
    )
    customer_days = customer_days.selectExpr(
        "*",
        f"least(datediff({next_order_date}, order_date), {days}) AS stretch",
        "int(customer_id IS NOT NULL) AS customers",
    )
    daily_measures = [*measures, total("customers")]
    daily = materialize(
        aggregate(customer_days, ["order_date", "stretch"], daily_measures)
    )
    exploded = daily.selectExpr(
        "*", f"explode(sequence(0, {days - 1})) AS age"
    ).selectExpr(
        "date_add(order_date, age) AS end_date",
        "orders",
        "IF(age < stretch, customers, 0) AS active_customers",
        "net_revenue",
    )
    return fill_gaps(exploded, [], "end_date", get_date_range(daily, "order_date"))
