"""Sales and stock reports by category and product.

Products that share a name are grouped together, as are categories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import compact_label
from ordermill.functions.measures import (
    ORDERS,
    PERFORMANCE_MEASURES,
    QUANTITY,
    STOCK_MEASURES,
)
from ordermill.operators.grouping import hierarchy_rollup, summarize, with_total_row
from ordermill.operators.ranking import top_and_bottom, top_k

_LEVELS = {"category": "category_name", "product": "product_name"}


def orders_by_product(lines: DataFrame) -> DataFrame:
    """Count the orders that contain each product name."""
    return summarize(lines, ["product_name"], [ORDERS])


def top_bottom_products(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top and bottom `k` products by order count, among those with sales."""
    return top_and_bottom(orders_by_product(lines), "product_name", "orders", k)


def top_products_per_country(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` products by order count for each customer country."""
    order_counts = summarize(lines, ["customer_country", "product_name"], [ORDERS])
    top_products = top_k(
        order_counts, [F.desc("orders"), "product_name"], k, ["customer_country"]
    )
    return top_products.select("customer_country", "position", "product_name", "orders")


def category_performance(lines: DataFrame) -> DataFrame:
    """Aggregate orders, quantity, gross revenue, discount and net revenue by category."""
    return summarize(lines, ["category_name"], PERFORMANCE_MEASURES)


def category_performance_with_total(lines: DataFrame) -> DataFrame:
    """Return `category_performance` with a total row of column sums.

    The total counts an order once for each category it contains; use `category_product_rollup` for
    the distinct order count.
    """
    return with_total_row(category_performance(lines), "category_name")


def category_product_rollup(lines: DataFrame) -> DataFrame:
    """Roll up the performance measures by product, category and grand total.

    Order counts are distinct at every level.
    """
    return hierarchy_rollup(lines, _LEVELS, PERFORMANCE_MEASURES)


def inventory_by_category(catalog: DataFrame) -> DataFrame:
    """Sum units in stock and on order by category. Stock has no date, so filters don't apply."""
    return summarize(catalog, ["category_name"], STOCK_MEASURES)


def inventory_with_total(catalog: DataFrame) -> DataFrame:
    """Return `inventory_by_category` with a total row of column sums."""
    return with_total_row(inventory_by_category(catalog), "category_name")


def stock_by_category(catalog: DataFrame) -> DataFrame:
    """Sum units in stock by category, for the stock chart."""
    return inventory_by_category(catalog).drop("units_on_order")


def inventory_rollup(catalog: DataFrame) -> DataFrame:
    """Roll up units in stock and on order by product, category and grand total."""
    return hierarchy_rollup(catalog, _LEVELS, STOCK_MEASURES)


def labelled_price_list(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return every product's units sold and list price, with compact display labels."""
    units_sold = summarize(lines, ["product_id"], [QUANTITY])
    quantity = F.expr("coalesce(quantity, 0)")
    return products.join(units_sold, "product_id", "left").select(
        "product_id",
        quantity.alias("quantity"),
        compact_label(quantity).alias("quantity_label"),
        "unit_price",
        compact_label(F.col("unit_price"), prefix="$").alias("price_label"),
    )
