"""Test the generic operators against brute-force results and on skewed data."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.analysis.baskets import find_frequent_product_pairs
from ordermill.operators.hierarchy import resolve_hierarchy
from ordermill.operators.joins import find_hot_keys, lookup_join
from ordermill.operators.ranking import add_row_numbers
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    get_executed_plan,
    create_dataframe,
    rows,
    settings,
    table,
)

NO_PARTITION_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 1 in a third of the rows and null in a quarter of the rest."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 4 = 0 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(24_000).selectExpr("id", key_expr)


def test_hot_keys_include_null(skewed):
    salted_df = skewed.filter(f"{find_hot_keys(skewed, 'key').salt(['id'])} > 0")
    assert rows(salted_df.select("key").distinct()) == [(None,), (1,)]
    assert not find_hot_keys(skewed, "id")


def test_hot_key_count_is_not_capped(spark):
    keys_df = spark.range(15_000).selectExpr("IF(id < 12000, id % 150, id) AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": 400}):
        hot_keys = find_hot_keys(keys_df, "key")
    assert len(hot_keys.hashes) == 150


def test_lookup_join_salts_keys_with_mismatched_types(spark, skewed):
    lookup_df = create_dataframe(spark, "key int, name string", [(1, "a"), (2, "b")])
    with settings(spark, NO_BROADCAST):
        salted_df = lookup_join(skewed, lookup_df, "key", "inner", spread_by=["id"])
        assert "_salt" in get_executed_plan(salted_df)
        assert rows(salted_df) == rows(skewed.join(lookup_df, "key"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_dataframe(
        spark, "key bigint, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    with settings(spark, NO_BROADCAST):
        salted_df = lookup_join(skewed, lookup_df, "key", how, spread_by=["id"])
        assert rows(salted_df) == rows(skewed.join(lookup_df, "key", how))


def test_lookup_join_reduces_partition_skew(spark, skewed):
    lookup_df = spark.range(1000).selectExpr("id AS key", "string(id) AS name")

    def get_max_partition_fraction(joined_df):
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("name"))
            .collect()
        )
        return max(size for _, size, _ in partition_sizes) / 24_000

    with settings(spark, NO_BROADCAST | NO_PARTITION_COALESCING_CONF):
        assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            get_max_partition_fraction(
                lookup_join(skewed, lookup_df, "key", spread_by=["id"])
            )
            < 1 / 5
        )


def test_aqe_skew_join_handles_duplicate_rows_that_salting_cannot_split(spark):
    keys_df = spark.range(1_000_000, numPartitions=8).selectExpr(
        "IF(id < 100, id, -1) AS key"
    )
    duplicates_df = keys_df.selectExpr("key", "string(key) AS content")
    lookup_df = spark.range(-1, 1000).selectExpr("id AS key", "id AS name")
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | low_skew_threshold_conf):
        joined_df = lookup_join(duplicates_df, lookup_df, "key", spread_by=["content"])
        assert "skew=true" in get_executed_plan(
            joined_df.selectExpr("max(content)", "max(name)")
        )


@pytest.mark.parametrize("single_task_rows", [0, 10_000])
@pytest.mark.parametrize("within", [[], ["shelf"]])
def test_row_numbers_and_running_sums_continue_across_range_partitions(
    spark, within, single_task_rows
):
    rng = random.Random(0)
    items = [
        (rng.choice("aaaabc"), number, rng.randrange(-5, 20)) for number in range(2000)
    ]
    expected = []
    row_counts = Counter()
    running_sums = Counter()
    for shelf, number, amount in sorted(items, key=lambda item: (-item[2], item[1])):
        group = shelf if within else None
        row_counts[group] += 1
        expected.append((shelf, number, amount, row_counts[group], running_sums[group]))
        running_sums[group] += amount

    items_df = create_dataframe(spark, "shelf string, number int, amount int", items)
    with settings(spark, NO_PARTITION_COALESCING_CONF):
        order_by = [F.desc("amount"), "number"]
        assert_rows(
            add_row_numbers(items_df, order_by, within, "amount", single_task_rows),
            expected,
        )


def _compute_expected_hierarchy(parents: dict) -> list[tuple]:
    traversals = {}
    for node in parents:
        path = {node: None}
        while (
            parent := parents[next(reversed(path))]
        ) in parents and parent not in path:
            path[parent] = None
        status = "rooted" if parent is None else "loop" if parent in path else "broken"
        traversals[node] = (status, list(path))
    subtree_sizes = Counter(
        visited_node for _, path in traversals.values() for visited_node in path
    )
    return [
        (
            node,
            status,
            len(path) - 1,
            None if status == "loop" else path[-1],
            subtree_sizes[node],
        )
        for node, (status, path) in traversals.items()
    ]


def _generate_random_parents(seed: int) -> dict:
    rng = random.Random(seed)
    return {node: rng.choice([None, 999, *range(150)]) for node in range(150)}


HIERARCHIES = {
    "deep chain": {node: node + 1 for node in range(700)},
    "one long loop": {node: (node + 1) % 64 for node in range(64)},
    "rising tail into a loop": {**{node: node + 1 for node in range(40)}, 40: 38},
    "falling tail into itself": {**{node: node - 1 for node in range(1, 34)}, 0: 0},
    "one boss of all": {**dict.fromkeys(range(1, 300), 0), 0: None},
    "random": _generate_random_parents(1),
    "another random": _generate_random_parents(2),
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_resolve_hierarchy_matches_brute_force_traversal(spark, shape):
    parents = HIERARCHIES[shape]
    nodes_df = create_dataframe(
        spark, "id bigint, parent bigint", parents.items()
    ).selectExpr("*", "1L AS size")
    assert_rows(
        resolve_hierarchy(nodes_df, ["size"]), _compute_expected_hierarchy(parents)
    )


@pytest.mark.parametrize(
    "min_orders, block_size", [(3, 256), (3, 39), (3, 4), (1, 4), (5, 29)]
)
def test_frequent_pairs_match_brute_force_for_any_block_size(
    spark, min_orders, block_size
):
    rng = random.Random(0)
    basket_sizes = [rng.randint(1, 7) for _ in range(60)] + [25, 25, 30, 38, 40]
    baskets = {
        order: rng.sample(range(40), size) for order, size in enumerate(basket_sizes)
    }
    lines = [
        (order, product) for order, basket in baskets.items() for product in basket
    ]
    product_counts = Counter(product for _, product in lines)
    pair_counts = Counter(
        pair
        for basket in baskets.values()
        for pair in itertools.combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            product_counts[a],
            product_counts[b],
            count * len(baskets) / (product_counts[a] * product_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_orders
    ]
    details_df = table(
        spark, "order_details", lines + lines[:30] + [(1, None), (777, None)]
    )
    assert_rows(
        find_frequent_product_pairs(details_df, min_orders, block_size), expected
    )


def test_frequent_pairs_avoid_pair_explosion_on_large_orders(spark):
    large_orders_df = spark.range(400_000).selectExpr(
        "id % 2 AS order_id", "id div 2 AS product_id"
    )
    small_order_df = create_dataframe(
        spark, "order_id bigint, product_id bigint", [(7, 5), (7, 6)]
    )
    assert_rows(
        find_frequent_product_pairs(large_orders_df.union(small_order_df)),
        [(5, 6, 3, 3, 3, 1)],
    )
