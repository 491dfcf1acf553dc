"""Market basket analysis: find products that are frequently ordered together.

Pair generation is quadratic in order size, so a single huge order could dominate the job. Three
optimizations handle this skew without changing the result:

* Products in fewer than `min_orders` orders are pruned first, as they cannot form a frequent pair.
* Each product's `min_orders - 1` largest bulk orders are deferred, i.e. excluded from candidate
  generation. A frequent pair is still generated from the smallest order containing both products.
  Deferred orders are only used in lookups that complete the counts of existing candidates.
* The remaining items of each order are split into blocks of bounded size, and each pair of blocks
  is processed independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.grouping import drop_null_keys, union_all
from ordermill.operators.joins import (
    find_keys_to_salt,
    lookup_join,
    get_shuffle_partitions,
)
from ordermill.operators.ranking import top_k
from ordermill.sources.shared import stage

# An order with more lines than this is a bulk order.
BLOCK_SIZE = 256

_PAIR_COLUMNS = ["product_a", "product_b"]


def find_frequent_product_pairs(
    order_details: DataFrame, min_orders: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with the lower id first.

    `lift` is the ratio of observed co-occurrences to those expected for independent products.
    """
    lines = drop_null_keys(order_details, ["product_id"]).select(
        "order_id", "product_id"
    )
    items = stage(lines.distinct())
    order_sizes = lines.groupBy("order_id").agg(F.count("*").alias("size"))
    num_orders, num_bulk_orders = order_sizes.selectExpr(
        "count(*)", f"count_if(size > {block_size})"
    ).first()
    frequent_products = stage(
        items.groupBy("product_id").count().filter(f"count >= {min_orders}")
    )
    frequent_items = lookup_join(
        items,
        frequent_products.drop("count"),
        "product_id",
        "inner",
        spread_by=["order_id"],
    )

    if num_bulk_orders:
        bulk_orders = stage(order_sizes.filter(f"size > {block_size}"))
        hot_keys = find_keys_to_salt(items, bulk_orders, "order_id")
        items_with_size = stage(
            lookup_join(
                frequent_items,
                bulk_orders,
                "order_id",
                spread_by=["product_id"],
                hot=hot_keys,
            )
        )
        max_deferred = min(min_orders - 1, num_bulk_orders)
        pair_counts = _count_pairs_with_bulk_orders(
            items_with_size, min_orders, max_deferred, block_size
        )
    else:
        pair_counts = _count_pairs(
            _generate_intra_block_pairs(
                _collect_product_blocks(frequent_items.withColumn("block", F.lit(0)))
            )
        )

    enriched_pairs = frequent_pairs = stage(
        pair_counts.filter(f"orders_both >= {min_orders}")
    )
    for product_col, count_col in zip(_PAIR_COLUMNS, ("orders_a", "orders_b")):
        product_counts = frequent_products.toDF(product_col, count_col)
        hot_keys = find_keys_to_salt(frequent_pairs, product_counts, product_col)
        enriched_pairs = lookup_join(
            enriched_pairs,
            product_counts,
            product_col,
            spread_by=_PAIR_COLUMNS,
            hot=hot_keys,
        )
    lift_expr = (
        f"double(orders_both) * {num_orders} / (double(orders_a) * orders_b) AS lift"
    )
    return enriched_pairs.selectExpr(
        *_PAIR_COLUMNS, "orders_both", "orders_a", "orders_b", lift_expr
    )


def _count_pairs_with_bulk_orders(
    items: DataFrame, min_orders: int, max_deferred: int, block_size: int
) -> DataFrame:
    """Count candidate pairs exactly, deferring up to `max_deferred` bulk orders per product.

    Deferred orders add at most `max_deferred` to any pair's count. The `size` column is non-null
    only for items in bulk orders.
    """
    bulk_items = items.filter("size IS NOT NULL")
    deferred_items = top_k(
        bulk_items, [F.desc("size"), "order_id"], max_deferred, ["product_id"]
    )
    deferred_items = stage(deferred_items.select("order_id", "product_id"))
    remaining_items = items.filter("size IS NULL").unionByName(
        bulk_items.join(deferred_items, ["order_id", "product_id"], "left_anti")
    )
    block_id = F.expr(f"coalesce(pmod(hash(product_id), ceil(size / {block_size})), 0)")
    blocks = _collect_product_blocks(remaining_items.withColumn("block", block_id))
    partial_counts = _count_pairs(
        _generate_intra_block_pairs(blocks).union(_generate_cross_block_pairs(blocks))
    )
    candidates = stage(
        partial_counts.filter(f"orders_both >= {min_orders - max_deferred}")
    )

    def find_deferred_matches(product_col: str, other_col: str) -> DataFrame:
        """Return each pair's orders that were deferred for `product_col` and contain `other_col`."""
        deferred_orders = lookup_join(
            candidates,
            deferred_items.toDF("order_id", product_col),
            product_col,
            "inner",
            spread_by=_PAIR_COLUMNS,
        )
        other_items = bulk_items.selectExpr("order_id", f"product_id AS {other_col}")
        return deferred_orders.join(
            other_items, ["order_id", other_col], "left_semi"
        ).select(*_PAIR_COLUMNS, "order_id")

    deferred_matches = union_all(
        [
            find_deferred_matches(*_PAIR_COLUMNS),
            find_deferred_matches(*reversed(_PAIR_COLUMNS)),
        ]
    ).distinct()
    counts = candidates.union(_count_pairs(deferred_matches))
    return counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("orders_both").alias("orders_both"))


def _collect_product_blocks(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id", "block").agg(
        F.sort_array(F.collect_list("product_id")).alias("products")
    )


def _generate_intra_block_pairs(blocks: DataFrame) -> DataFrame:
    exploded = blocks.selectExpr(
        "products", "posexplode(products) AS (place, product_a)"
    )
    return exploded.selectExpr(
        "product_a", "explode(slice(products, place + 2, size(products))) AS product_b"
    )


def _generate_cross_block_pairs(blocks: DataFrame) -> DataFrame:
    replicated_blocks = blocks.filter("block > 0").selectExpr(
        "order_id", "explode(sequence(0, block - 1)) AS block", "products AS others"
    )
    # There are few rows, but each is expensive, so prevent broadcasting and partition coalescing.
    repartitioned = replicated_blocks.repartition(
        get_shuffle_partitions(blocks), "order_id", "block"
    ).hint("merge")
    return (
        blocks.join(repartitioned, ["order_id", "block"])
        .selectExpr("explode(products) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr(
            "least(one, other) AS product_a", "greatest(one, other) AS product_b"
        )
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("orders_both"))
