"""Connected components, using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import find_keys_to_salt, lookup_join
from ordermill.sources.shared import Stage


def find_connected_components(raw_edges: DataFrame, materialize: Stage) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    `raw_edges` has two node columns, in either order. The number of iterations is logarithmic in
    component size, and `materialize` stores the result of each. A node's neighbours are never
    collected in one task: their minimum is pre-aggregated and joined back, with hot keys salted.
    """
    edges = materialize(_canonicalize_edges(raw_edges))
    while True:
        neighbourhoods = materialize(_aggregate_neighbourhoods(edges))
        if neighbourhoods.filter("lowest < node AND degree > 1").isEmpty():
            return edges
        edges = materialize(_merge_roots(_shortcut_edges(edges, neighbourhoods), edges))


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    endpoints = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return edges.filter("node != root").distinct()


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's `degree` and the `lowest` node among itself and its neighbours."""
    endpoints = edges.selectExpr("explode(array(node, root)) AS node", "root")
    return endpoints.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("degree")
    )


def _shortcut_edges(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint's neighbourhood."""
    root_lookup = neighbourhoods.selectExpr("node AS root", "lowest")
    joined = lookup_join(edges, root_lookup, "root", "inner", spread_by=["node"])
    return joined.selectExpr("node", "lowest AS root")


def _merge_roots(edges: DataFrame, materialized_edges: DataFrame) -> DataFrame:
    """Connect each node, and every root it points to, to the smallest of those roots.

    `materialized_edges` has the same source nodes and is cheaper to scan for hot keys.
    """
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    hot_keys = find_keys_to_salt(materialized_edges, min_roots, "node")
    joined = lookup_join(
        edges, min_roots, "node", "inner", spread_by=["root"], hot=hot_keys
    )
    return _canonicalize_edges(
        joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest")
    )
