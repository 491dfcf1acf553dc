"""Maintain monthly order counts and gross revenue from separate header and line streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.amounts import (
    EXACT_SUM,
    GROSS_REVENUE,
    exact_sum_to_double,
    make_exact_sum_struct,
    exact_sum,
)
from ordermill.functions.dates import month_label
from ordermill.operators.grouping import union_all
from ordermill.schemas import Tables
from ordermill.streaming.running_report import PerOrderReport


class MonthlyOrdersRevenue(PerOrderReport):
    """Attributes each line to its order's month once both the line and a dated header have arrived.

    They may arrive in either order. A stream-stream join would keep every line in state
    indefinitely, so lines awaiting their header are aggregated to one amount per order instead.
    """

    name = "monthly_orders_revenue"
    by = ("month",)
    amounts = ("gross_revenue",)
    remembered = {
        "known_date": "max(order_date)",
        "dates_so_far": "count(order_date)",
        "lines_so_far": "count(is_line)",
        "exact_so_far": f"{exact_sum('amount')}.exact",
        "rest_so_far": f"{exact_sum('amount')}.rest",
    }
    arrived = {
        "new_dates": "count(order_date)",
        "new_lines": "count(is_line)",
        "new_revenue": exact_sum("amount"),
    }

    def prepare(self) -> None:
        self.warehouse.declare(
            self.name, f"month string, orders bigint, gross_revenue {EXACT_SUM}"
        )

    def rows(self, streams: Tables) -> DataFrame:
        headers_df = streams["order_headers"]
        lines_df = streams["order_details"]
        amounts_df = lines_df.selectExpr(
            "order_id", f"{GROSS_REVENUE} AS amount", "true AS is_line"
        )
        return union_all([headers_df.select("order_id", "order_date"), amounts_df])

    def deltas(self, orders_df: DataFrame) -> DataFrame:
        already_counted = "dates_so_far > new_dates AND lines_so_far > new_lines"
        cumulative_revenue = make_exact_sum_struct("exact_so_far", "rest_so_far")
        return orders_df.filter("dates_so_far > 0 AND lines_so_far > 0").select(
            month_label("known_date").alias("month"),
            F.expr(f"IF({already_counted}, 0L, 1L) AS orders"),
            F.expr(
                f"IF({already_counted}, new_revenue, {cumulative_revenue}) AS gross_revenue"
            ),
        )

    def result(self) -> DataFrame:
        monthly_df = self.warehouse[self.name]
        return monthly_df.withColumn(
            "gross_revenue", F.expr(exact_sum_to_double("gross_revenue"))
        )
