"""Build the `order_totals` table, with one row per order."""

from pyspark.sql import DataFrame

from ordermill.functions.amounts import DAYS_TO_SHIP, with_amounts
from ordermill.functions.measures import LINE_COUNT, LINE_SUM_MEASURES, total
from ordermill.operators.grouping import aggregate
from ordermill.schemas import Tables
from ordermill.sources.warehouse import Warehouse

_MEASURES = (
    LINE_COUNT,
    total("product_count", "count(DISTINCT product_id)"),
    *LINE_SUM_MEASURES,
)


def order_totals(tables: Tables) -> DataFrame:
    """Return line totals per order, including orders without lines. Freight is counted once."""
    line_totals = aggregate(
        with_amounts(tables["order_details"]), ["order_id"], _MEASURES
    )
    orders = tables["order_headers"].join(line_totals, "order_id", "left")
    return orders.selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        *(f"coalesce({measure.name}, 0) AS {measure.name}" for measure in _MEASURES),
        "freight",
        f"{DAYS_TO_SHIP} AS days_to_ship",
    )


def store_order_totals(source: Tables, target: Warehouse) -> DataFrame:
    """Overwrite the warehouse's `order_totals` table and return it."""
    return target.replace("order_totals", order_totals(source))
