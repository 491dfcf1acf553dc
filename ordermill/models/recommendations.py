"""Recommend products based on the purchases of similar customers.

The model is a mixture of multinomials: customers are assigned to a few clusters (the `taste`
column), each with its own distribution over products. Products are ranked once per cluster, and a
customer gets the top-ranked ones they haven't bought. This avoids scoring every customer-product
pair.

Weights and log-likelihoods are integers, so the result doesn't depend on row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import ORDERS
from ordermill.operators.grouping import summarize
from ordermill.operators.joins import SkewProfile, lookup_join
from ordermill.operators.ranking import add_row_numbers, top_k
from ordermill.sources.shared import stage

# Weight of global popularity in a cluster's distribution, which smooths estimates for rare products.
# It is higher during fitting, while cluster assignments are still changing.
FITTING_BLEND, RANKING_BLEND = 0.5, 0.2
# Candidates are generated in blocks of this size, so no row has to hold a customer's full list.
_BLOCK_SIZE = 1024
_KEYS = ("customer_id", "product_id")


def build_purchase_history(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per customer and purchased product, excluding unknown customers and products.

    `weight` grows logarithmically with the number of orders.
    """
    matched = purchases = stage(
        summarize(lines, ["customer_id", "product_id"], [ORDERS])
    )
    skew = SkewProfile(purchases, _KEYS)
    for table, key in zip((customers, products), _KEYS):
        hot_keys = skew.to_salt(table.select(key), key)
        matched = lookup_join(
            matched,
            table.select(key),
            key,
            "inner",
            spread_by=purchases.columns,
            hot=hot_keys,
        )
    return matched.selectExpr(
        "customer_id", "product_id", "bigint(100 * log1p(orders)) AS weight"
    )


def recommend_products(
    purchases: DataFrame, k: int = 10, groups: int = 16, passes: int = 3
) -> DataFrame:
    """Return each customer's top `k` products among those that only other customers have bought."""
    purchases = stage(purchases)
    initial_assignments = _aggregate_by_customer(
        purchases, f"pmod(hash(customer_id), {groups})"
    )
    skew = SkewProfile(purchases, _KEYS)
    clusters = _CustomerClusters(skew, initial_assignments, groups)
    for _ in range(passes):
        clusters = _CustomerClusters(skew, clusters.reassigned(), groups)
    unpurchased = clusters.candidates(k).join(
        purchases, ["customer_id", "product_id"], "left_anti"
    )
    recommendations = top_k(
        unpurchased, [F.desc("score"), "product_id"], k, ["customer_id"]
    )
    return recommendations.select("customer_id", "position", "product_id", "score")


def _aggregate_by_customer(purchases: DataFrame, cluster_sql: str) -> DataFrame:
    return purchases.groupBy("customer_id").agg(
        F.expr(f"{cluster_sql} AS taste"),
        F.expr("sum(weight) AS own_weight"),
        F.expr("count(*) AS products"),
    )


class _CustomerClusters:
    """Customer cluster assignments, with each product's weight in each cluster."""

    def __init__(self, purchases: SkewProfile, members: DataFrame, groups: int):
        self.purchases = purchases
        self.members = stage(members)
        hot_keys = purchases.to_salt(self.members, "customer_id")
        self.grouped = lookup_join(
            purchases.rows,
            self.members,
            "customer_id",
            spread_by=["product_id"],
            hot=hot_keys,
        )
        cluster_weights_sql = ", ".join(
            f"sum(IF(taste = {cluster}, weight, 0))" for cluster in range(groups)
        )
        self.products = stage(
            self.grouped.groupBy("product_id").agg(
                F.expr(f"array({cluster_weights_sql}) AS in_group"),
                F.expr("sum(weight) AS overall"),
            )
        )
        cluster_totals = dict(self.members.groupBy("taste").sum("own_weight").collect())
        self.sizes = [cluster_totals.get(cluster, 0) for cluster in range(groups)]

    def reassigned(self) -> DataFrame:
        """Assign each customer to the cluster that maximizes the likelihood of their purchases.

        A customer's own purchases are excluded from their current cluster (leave-one-out);
        otherwise assignments would never change.
        """

        def log_likelihood_sql(cluster: int, cluster_total: int) -> str:
            product_weight_sql = (
                f"in_group[{cluster}] - IF(taste = {cluster}, weight, 0)"
            )
            total_weight_sql = f"{cluster_total} - IF(taste = {cluster}, own_weight, 0)"
            probability_sql = self._chance(
                product_weight_sql, total_weight_sql, FITTING_BLEND
            )
            return f"struct(sum(bigint(100 * weight * ln({probability_sql}))) AS fit, {cluster} AS taste)"

        scores_sql = ", ".join(
            log_likelihood_sql(cluster, total)
            for cluster, total in enumerate(self.sizes)
        )
        hot_keys = self.purchases.to_salt(self.products, "product_id")
        joined = lookup_join(
            self.grouped,
            self.products,
            "product_id",
            spread_by=["customer_id"],
            hot=hot_keys,
        )
        return _aggregate_by_customer(joined, f"array_max(array({scores_sql})).taste")

    def candidates(self, k: int) -> DataFrame:
        """Return the top n + k products of each customer's cluster, where n is how many they bought."""
        (max_purchased,) = self.members.selectExpr("coalesce(max(products), 0)").first()
        max_rank = min(max_purchased + k, self.products.count())
        last_rank_sql = f"least(products + {k}, {max_rank})"
        block_ranks_sql = (
            f"sequence(start, least(start + {_BLOCK_SIZE - 1}, {last_rank_sql}))"
        )
        join_key_sql = f"position * {len(self.sizes)} + taste AS slot"
        candidate_keys = (
            self.members.selectExpr(
                "*", f"explode(sequence(1, {last_rank_sql}, {_BLOCK_SIZE})) AS start"
            )
            .hint("rebalance")
            .selectExpr("*", f"explode({block_ranks_sql}) AS position")
            .selectExpr("customer_id", join_key_sql)
        )
        ranked = self._rankings().filter(f"position <= {max_rank}")
        product_lookup = stage(ranked.selectExpr(join_key_sql, "product_id", "score"))
        return lookup_join(
            candidate_keys, product_lookup, "slot", spread_by=["customer_id"]
        )

    def _rankings(self) -> DataFrame:
        """Return every product's `score` and rank (`position`) within each cluster."""
        total_weight_sql = f"array({', '.join(map(str, self.sizes))})[taste]"
        weights = self.products.selectExpr(
            "*", "posexplode(in_group) AS (taste, weight)"
        )
        score_sql = (
            f"{self._chance('weight', total_weight_sql, RANKING_BLEND)} AS score"
        )
        scores = weights.selectExpr("taste", "product_id", score_sql)
        return add_row_numbers(
            scores, [F.desc("score"), "product_id"], within=["taste"]
        )

    def _chance(
        self, product_weight_sql: str, total_weight_sql: str, blend: float
    ) -> str:
        """Return SQL for the smoothed probability of a product given a cluster."""
        cluster_term_sql = (
            f"{1 - blend}D * ({product_weight_sql}) / greatest({total_weight_sql}, 1)"
        )
        return f"{cluster_term_sql} + {blend}D * overall / {max(sum(self.sizes), 1)}"
