"""Measures: aggregates that are defined once and evaluated at any grain.

A measure works on two kinds of sales rows. *Lines* are individual order lines. *Subtotals* are
lines pre-aggregated so that each order is counted in only one row per group. They have an `orders`
column, which can be summed without a distinct count.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A named aggregate, with one SQL expression for lines and one for subtotals."""

    name: str
    over_lines: str
    over_subtotals: str

    def or_zero(self) -> "Measure":
        """Return a copy of this measure that coalesces null to 0."""
        return Measure(
            self.name,
            f"coalesce({self.over_lines}, 0)",
            f"coalesce({self.over_subtotals}, 0)",
        )


def total(column: str, over_lines: str | None = None) -> Measure:
    """Build an additive measure, by default the sum of `column`. Empty or all-null input gives 0."""
    return Measure(column, over_lines or f"sum({column})", f"sum({column})").or_zero()


def ratio(name: str, numerator: Measure, denominator: Measure) -> Measure:
    """Build the ratio of two measures, which is null when the denominator is 0."""
    return Measure(
        name,
        f"try_divide({numerator.over_lines}, {denominator.over_lines})",
        f"try_divide({numerator.over_subtotals}, {denominator.over_subtotals})",
    )


ORDERS = total("orders", "count(DISTINCT order_id)")
# For order-level rows from a table that may contain duplicate order headers.
DISTINCT_ORDERS = Measure(ORDERS.name, ORDERS.over_lines, ORDERS.over_lines)
LINE_COUNT = total("line_count", "count(*)")
QUANTITY = total("quantity")
GROSS_REVENUE = total("gross_revenue")
DISCOUNT_AMOUNT = total("discount_amount")
NET_REVENUE = total("net_revenue")
SHIPPED_LINES = total("shipped_lines", "count(days_to_ship)")
SHIP_DAYS = total("ship_days", "sum(days_to_ship)")
REVENUE_PER_ORDER = ratio("revenue_per_order", NET_REVENUE, ORDERS)
# Averaged over lines, so each order is weighted by its line count.
AVG_DAYS_TO_SHIP = ratio("avg_days_to_ship", SHIP_DAYS, SHIPPED_LINES)

LINE_SUM_MEASURES = (QUANTITY, GROSS_REVENUE, DISCOUNT_AMOUNT, NET_REVENUE)
PERFORMANCE_MEASURES = (ORDERS, *LINE_SUM_MEASURES)
HEADLINE_MEASURES = (*PERFORMANCE_MEASURES, AVG_DAYS_TO_SHIP.or_zero())
SUBTOTAL_MEASURES = (*PERFORMANCE_MEASURES, LINE_COUNT, SHIPPED_LINES, SHIP_DAYS)
STOCK_MEASURES = (total("units_in_stock"), total("units_on_order"))


def build_agg_columns(measures: Iterable[Measure], sales: DataFrame) -> list[Column]:
    """Build the aggregate columns for `measures`, whether `sales` holds lines or subtotals."""
    is_preaggregated = ORDERS.name in sales.columns
    return [
        F.expr(
            f"{measure.over_subtotals if is_preaggregated else measure.over_lines} AS {measure.name}"
        )
        for measure in measures
    ]
