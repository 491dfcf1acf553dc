"""Shipping timeliness and backlog. Shipping companies with the same name are grouped together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import month_label
from ordermill.functions.measures import QUANTITY
from ordermill.operators.calendar import get_date_range, fill_gaps
from ordermill.operators.grouping import aggregate, drop_null_keys
from ordermill.sources.shared import materialize


def shipper_timeliness(orders: DataFrame) -> DataFrame:
    """Count on-time, late and unshipped orders and sum freight per company and order month.

    A shipped order without a required date is neither on time nor late.
    """
    days_late = "datediff(shipped_date, required_date)"
    return (
        drop_null_keys(orders, ["shipping_company", "order_date"])
        .groupBy("shipping_company", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count_if(shipped_date IS NULL) AS unshipped"),
            F.expr(f"count_if({days_late} <= 0) AS on_time"),
            F.expr(f"count_if({days_late} > 0) AS late"),
            F.expr(f"avg({days_late}) FILTER (WHERE {days_late} > 0) AS avg_days_late"),
            F.expr("coalesce(sum(freight), 0) AS freight"),
        )
        .withColumn("month", month_label("month"))
    )


def open_order_backlog(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Compute the end-of-day backlog of unshipped orders and units per shipping company.

    Each order emits a positive delta when placed and a negative delta when shipped. The backlog is
    their running sum, so an order needs only two rows regardless of how long it stays open.
    """
    order_quantities = aggregate(order_details, ["order_id"], [QUANTITY])
    placed_orders = drop_null_keys(orders, ["shipping_company", "order_date"]).join(
        order_quantities, "order_id", "left"
    )
    # If the shipped date precedes the order date, close the order on its order date.
    close_date = "IF(shipped_date < order_date, order_date, shipped_date)"
    deltas = placed_orders.selectExpr(
        "shipping_company",
        "quantity",
        f"stack(2, order_date, 1, {close_date}, -1) AS (backlog_date, sign)",
    )
    daily_deltas = materialize(
        deltas.groupBy("shipping_company", "backlog_date").agg(
            F.expr("sum(sign) AS open_orders"),
            F.expr("sum(sign * quantity) AS open_quantity"),
            F.expr("bool_or(sign > 0) AS has_new_orders"),
        )
    )
    date_range = get_date_range(daily_deltas.filter("has_new_orders"), "backlog_date")
    series = fill_gaps(
        daily_deltas.drop("has_new_orders"),
        ["shipping_company"],
        "backlog_date",
        date_range,
    )
    cumulative_window = Window.partitionBy("shipping_company").orderBy("backlog_date")
    return series.withColumns(
        {
            column: F.sum(column).over(cumulative_window)
            for column in ("open_orders", "open_quantity")
        }
    )
