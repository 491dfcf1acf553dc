"""Cluster customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import NET_REVENUE, ORDERS, build_agg_columns
from ordermill.operators.calendar import get_date_range
from ordermill.session import run_concurrently
from ordermill.sources.shared import materialize

# All three features are heavily skewed, so they are log-transformed.
_FEATURE_EXPRS = [
    f"log1p(greatest({column}, 0))"
    for column in ("recency_days", "orders", "net_revenue")
]


def compute_customer_activity(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the recency, order count and net revenue of each known customer with sales.

    Recency is the number of days from the customer's last order to the latest order in `sales`.
    """
    last_order = F.max("order_date").alias("last_order")
    activity = materialize(
        sales.groupBy("customer_id").agg(
            last_order, *build_agg_columns([ORDERS, NET_REVENUE], sales)
        )
    )
    as_of_date = F.lit(get_date_range(activity, "last_order").last)
    return activity.join(customers, "customer_id", "left_semi").select(
        "customer_id",
        F.datediff(as_of_date, "last_order").alias("recency_days"),
        "orders",
        "net_revenue",
    )


def segment_customers(
    activity: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add each customer's `segment`, numbered from 0 in ascending order of revenue.

    Runs k-means on the standardized log features and keeps the best of `num_runs` seeded runs.
    """
    activity = materialize(activity.sortWithinPartitions("customer_id"))
    feature_stats = activity.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return activity.withColumn("segment", F.lit(0))

    scaled_features = (
        (F.expr(expr) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats)
    )
    features_df = activity.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    def fit_kmeans(seed: int):
        return KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)

    models = run_concurrently(activity.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_revenues = [
        (center[-1], cluster)
        for cluster, center in enumerate(best_model.clusterCenters())
    ]
    segment_by_cluster = F.lit(
        [sorted(cluster_revenues).index(entry) for entry in cluster_revenues]
    )
    return best_model.transform(features_df).select(
        *activity.columns, F.get(segment_by_cluster, "prediction").alias("segment")
    )
