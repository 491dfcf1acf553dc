"""Resolve ancestor paths and subtree totals in parent-child hierarchies that may contain cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.sources.shared import stage

ROOTED, BROKEN, LOOP = "rooted", "broken", "loop"


def resolve_hierarchy(
    nodes: DataFrame, measure_columns: Sequence[str] = ()
) -> DataFrame:
    """Follow `parent` links from every `id` in `nodes`, to any depth.

    `status` is 'rooted' if the path ends at a node without a parent, 'broken' if it ends at one
    whose parent is unknown, and 'loop' if it enters a cycle. `top_id` is the last node of the path,
    and `depth` counts the other nodes on it. Each of `measure_columns` is replaced by its sum over
    the node and all its descendants.

    Uses pointer jumping: paths double in length with each iteration and every node keeps a single
    row, so the total work is O(nodes * log(depth)).
    """
    parent_lookup = nodes.selectExpr("id AS parent", "true AS has_parent")
    nodes = lookup_join(nodes, parent_lookup, "parent", spread_by=["id"]).selectExpr(
        "id",
        "parent",
        f"""CASE WHEN parent IS NULL THEN '{ROOTED}'
                 WHEN has_parent IS NULL THEN '{BROKEN}' END AS status""",
        *measure_columns,
    )
    initial_paths = stage(_init_paths(nodes, measure_columns))
    paths, num_cyclic = _traverse_paths(initial_paths, measure_columns)
    resolved = paths.filter("status IS NOT NULL").selectExpr(
        "id", "status", "steps AS depth", "reached AS top_id", *measure_columns
    )
    if not num_cyclic:
        return resolved
    return resolved.union(
        _resolve_cycles(initial_paths, paths.filter("status IS NULL"), measure_columns)
    )


def _init_paths(nodes: DataFrame, measure_columns: Sequence[str]) -> DataFrame:
    """Build paths of length one. A node that already has a `status` terminates its own path."""
    return nodes.selectExpr(
        "id",
        "status",
        "IF(status IS NULL, parent, id) AS reached",
        "IF(status IS NULL, 1L, 0L) AS steps",
        "id AS lowest",
        "true AS found_lower",
        *measure_columns,
    )


def _traverse_paths(
    paths: DataFrame, measure_columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Extend paths until each terminates or covers its cycle; return them and the cyclic count.

    Once doubling no longer changes the number of distinct nodes reached, those nodes are exactly
    the cycle members. Once no path finds a lower id, all members of a cycle have the same `lowest`,
    which serves as the cycle id.
    """
    previous_counts = None
    while True:
        paths = stage(_double_paths(paths, measure_columns))
        *counts, found_lower = (
            paths.filter("status IS NULL")
            .selectExpr("count(*)", "count(DISTINCT reached)", "bool_or(found_lower)")
            .first()
        )
        if counts[0] == 0 or (counts == previous_counts and not found_lower):
            return paths, counts[0]
        previous_counts = counts


def _double_paths(paths: DataFrame, measure_columns: Sequence[str]) -> DataFrame:
    """Extend each unresolved path by its end node's path, and add its measures to that node."""
    unresolved = paths.filter("status IS NULL")
    next_paths = paths.selectExpr(
        "id AS reached", "struct(status, reached, steps, lowest) AS next"
    )
    doubled = lookup_join(
        unresolved, next_paths, "reached", spread_by=["id"]
    ).selectExpr(
        "id",
        "next.status",
        "next.reached",
        "steps + next.steps",
        "least(lowest, next.lowest)",
        "next.lowest < lowest",
        *measure_columns,
    )
    paths = paths.filter("status IS NOT NULL").union(doubled)
    if measure_columns:
        sums_sql = ", ".join(f"sum({name}) AS {name}" for name in measure_columns)
        contributions = (
            unresolved.groupBy("reached")
            .agg(F.expr(f"struct({sums_sql})"))
            .toDF("id", "handed")
        )
        updated_measures = {
            name: F.expr(f"{name} + coalesce(handed.{name}, 0)")
            for name in measure_columns
        }
        paths = (
            paths.join(contributions, "id", "left")
            .withColumns(updated_measures)
            .drop("handed")
        )
    return paths.hint("rebalance")


def _resolve_cycles(
    initial_paths: DataFrame, cyclic_paths: DataFrame, measure_columns: Sequence[str]
) -> DataFrame:
    """Traverse cyclic paths again up to their cycle entry, then add each cycle's size and totals."""
    cycle_members = cyclic_paths.selectExpr("id", "lowest AS loop").join(
        cyclic_paths.selectExpr("reached AS id").distinct(), "id", "left_semi"
    )
    nodes = (
        initial_paths.join(cyclic_paths, "id", "left_semi")
        .join(cycle_members, "id", "left")
        .selectExpr(
            "id",
            "reached AS parent",
            f"nvl2(loop, '{LOOP}', NULL) AS status",
            *measure_columns,
        )
    )
    paths, _ = _traverse_paths(
        stage(_init_paths(nodes, measure_columns)), measure_columns
    )

    sums_sql = "".join(f", sum({name}) AS {name}" for name in measure_columns)
    cycle_totals = (
        paths.join(cycle_members, "id")
        .groupBy("loop")
        .agg(F.expr(f"struct(count(*) AS _members{sums_sql}) AS whole"))
    )
    entry_nodes = lookup_join(cycle_members, cycle_totals, "loop", spread_by=["id"])
    entry_nodes = entry_nodes.selectExpr("id AS reached", "whole")
    return lookup_join(
        paths, stage(entry_nodes), "reached", spread_by=["id"]
    ).selectExpr(
        "id",
        "status",
        "steps + whole._members - 1",
        "NULL",
        *(f"IF(steps = 0, whole.{name}, {name})" for name in measure_columns),
    )
