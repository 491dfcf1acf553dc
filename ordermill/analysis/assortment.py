"""Assortment analysis: supplier and discount performance, revenue concentration and stock cover."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.amounts import LINE_AMOUNTS
from ordermill.functions.measures import (
    LINE_COUNT,
    NET_REVENUE,
    PERFORMANCE_MEASURES,
    QUANTITY,
    Measure,
)
from ordermill.operators.calendar import get_date_range
from ordermill.operators.grouping import (
    aggregate,
    nullify_unused_columns,
    expand_grouping_sets,
    drop_null_keys,
    summarize,
)
from ordermill.operators.ranking import amount_sort_key, add_row_numbers
from ordermill.plans import star
from ordermill.plans.dimensions import SUPPLIER
from ordermill.plans.filters import Filters
from ordermill.schemas import Tables
from ordermill.sources.shared import materialize

_LAST_SALE = Measure("last_sale", "max(order_date)", "max(last_sale)")


def supplier_performance(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute products sold and sales per supplier. An order counts once for each supplier on it."""
    supplier_dim = suppliers.selectExpr(
        "supplier_id",
        *(
            f"{source_col} AS {alias}"
            for alias, source_col in SUPPLIER.attributes.items()
        ),
    )
    # Count products via grouping sets, since a second distinct count would reshuffle all lines.
    keys = ["supplier_id", "product_id"]
    expanded = expand_grouping_sets(lines, keys, [keys[:1], keys])
    expanded = nullify_unused_columns(
        expanded, ["quantity", *LINE_AMOUNTS], F.isnotnull("product_id")
    )
    aggregated = aggregate(expanded, keys, PERFORMANCE_MEASURES)
    sales = aggregated.groupBy("supplier_id").agg(
        F.count("product_id").alias("products_sold"),
        *(
            F.max(F.when(F.isnull("product_id"), F.col(m.name))).alias(m.name)
            for m in PERFORMANCE_MEASURES
        ),
    )
    return supplier_dim.join(sales, "supplier_id", "left").fillna(0)


def discount_performance(lines: DataFrame) -> DataFrame:
    """Aggregate sales by category and discount rate. Null discounts form their own group."""
    keys = ["category_name", "discount"]
    return aggregate(
        drop_null_keys(lines, ["category_name"]),
        keys,
        [LINE_COUNT, *PERFORMANCE_MEASURES],
    )


def compute_revenue_concentration(lines: DataFrame) -> DataFrame:
    """Rank product names by descending net revenue, with cumulative revenue and share of total."""
    revenue = summarize(lines, ["product_name"], [NET_REVENUE])
    sort_keys = [amount_sort_key("net_revenue", decimals=6).desc(), "product_name"]
    ranked = add_row_numbers(revenue, sort_keys, accumulate="net_revenue")
    (total_revenue,) = ranked.selectExpr("coalesce(sum(net_revenue), 0)").first()
    running_revenue = F.expr("sum_before + net_revenue")
    # If sales and returns cancel out, the total is just floating-point error, so the share is null.
    share = (
        running_revenue / total_revenue
        if round(total_revenue, 6)
        else F.lit(None).cast("double")
    )
    return ranked.select(
        "position",
        "product_name",
        "net_revenue",
        running_revenue.alias("running_revenue"),
        share.alias("running_share"),
    )


def stock_cover(tables: Tables, days: int = 90) -> DataFrame:
    """Compute days of cover per product from the `days`-day window ending at the latest sale.

    Available units include units on order. A product needs reordering when its available units
    are at or below its reorder level, unless it is discontinued.
    """

    def aggregate_recent_sales(end_date: datetime.date | None) -> DataFrame:
        date_filter = Filters(
            start_date=end_date and end_date - datetime.timedelta(days - 1),
            end_date=end_date,
        )
        recent_lines = star.line_sales(tables, filters=date_filter)
        return aggregate(recent_lines, ["product_id"], [QUANTITY, _LAST_SALE])

    # The latest order almost always has lines, in which case the lines are scanned only once.
    last_order_date = get_date_range(tables["order_headers"], "order_date").last
    recent_sales = materialize(aggregate_recent_sales(last_order_date))
    last_sale_date = get_date_range(recent_sales, _LAST_SALE.name).last
    if last_sale_date != last_order_date:
        recent_sales = aggregate_recent_sales(
            last_sale_date
            or get_date_range(star.order_sales(tables), "order_date").last
        )
    return (
        tables["products"]
        .join(recent_sales, "product_id", "left")
        .selectExpr(
            "product_id",
            "product_name",
            "coalesce(quantity, 0) AS recent_quantity",
            "coalesce(units_in_stock, 0L) + coalesce(units_on_order, 0L) AS available_units",
            f"try_divide(available_units * {days}, greatest(recent_quantity, 0)) AS days_of_cover",
            "(available_units <= reorder_level AND NOT discontinued <=> 1) IS TRUE AS needs_reorder",
        )
    )
