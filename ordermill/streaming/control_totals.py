"""Maintain the source's row count and control totals for on-demand reconciliation."""

from pyspark.sql import DataFrame

from ordermill.functions.amounts import (
    EXACT_SUM,
    LINE_AMOUNTS,
    exact_sum_to_double,
    exact_sum,
)
from ordermill.schemas import Tables
from ordermill.streaming.running_report import PerOrderReport

_COUNT_COLUMNS = ("line_count", "orders", "quantity")


class ControlTotals(PerOrderReport):
    """One row of running totals over all lines. Orders that span batches are counted once."""

    name = "control_totals"
    amounts = tuple(LINE_AMOUNTS)
    remembered = {"lines_so_far": "count(is_line)"}
    arrived = {
        "line_count": "count(is_line)",
        "quantity": "sum(quantity)",
        **{name: exact_sum(sql) for name, sql in LINE_AMOUNTS.items()},
    }

    def prepare(self) -> None:
        columns = [f"{name} bigint" for name in _COUNT_COLUMNS]
        columns += [f"{name} {EXACT_SUM}" for name in self.amounts]
        self.warehouse.declare(self.name, ", ".join(columns))

    def rows(self, streams: Tables) -> DataFrame:
        return streams["order_details"].selectExpr("*", "true AS is_line")

    def deltas(self, orders_df: DataFrame) -> DataFrame:
        is_new_order = "bigint(line_count = lines_so_far) AS orders"
        return orders_df.selectExpr(
            "line_count", is_new_order, "quantity", *self.amounts
        )

    def result(self) -> DataFrame:
        return self.add_up(self.warehouse[self.name]).selectExpr(
            *(f"coalesce({name}, 0) AS {name}" for name in _COUNT_COLUMNS),
            *(f"{exact_sum_to_double(name)} AS {name}" for name in self.amounts),
        )
