"""Predict how many days an order will take to ship, using features available at order time."""

import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.amounts import DAYS_TO_SHIP
from ordermill.sources.shared import materialize

# All features are categorical: each value, including null, gets its own coefficient in days.
FEATURES = {
    "carrier": "ship_via",
    "destination": "ship_country",
    "season": "month(order_date)",
    "freight_band": "floor(log1p(abs(freight)))",
}
_FEATURE_EXPRS = [
    f"coalesce(string({sql}), '?') AS {name}" for name, sql in FEATURES.items()
]
# Feature hashing fixes the model size regardless of carrier and destination cardinality.
_NUM_FEATURES = 2**15
# Fraction of each tail that is winsorized. These outliers are mostly mistyped dates.
_TRIM_FRACTION = 0.005


def fit_shipping_time(orders: DataFrame) -> PipelineModel:
    """Fit a model that adds `predicted_days` to order headers. It predicts 0 if none has shipped.

    The orders are scanned once to compute the median shipping time per feature combination. The
    regression then iterates over those aggregates only, weighted by order count.
    """
    shipped = orders.selectExpr(*_FEATURE_EXPRS, f"{DAYS_TO_SHIP} AS days").filter(
        "days IS NOT NULL"
    )
    medians = shipped.groupBy(*FEATURES).agg(
        F.median("days").alias("days"), F.count("*").alias("orders")
    )
    medians = materialize(medians.sortWithinPartitions(*FEATURES))
    (bounds,) = medians.agg(
        F.percentile("days", [_TRIM_FRACTION, 1 - _TRIM_FRACTION], F.col("orders"))
    ).first()
    if bounds is None:
        zero_predictor = SQLTransformer(
            statement="SELECT *, 0D AS predicted_days FROM __THIS__"
        )
        return PipelineModel([zero_predictor])

    lower_bound, upper_bound = map(F.lit, bounds)
    winsorized = medians.withColumn(
        "days", F.least(F.greatest("days", lower_bound), upper_bound)
    )
    featurizer = SQLTransformer(
        statement=f"SELECT *, {', '.join(_FEATURE_EXPRS)} FROM __THIS__"
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_FEATURES
    )
    regression = LinearRegression(
        labelCol="days",
        weightCol="orders",
        predictionCol="predicted_days",
        regParam=0.01,
        tol=1e-4,
    )
    return PipelineModel(
        [featurizer, hasher, regression.fit(hasher.transform(winsorized))]
    )


def predict_days_to_ship(orders: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on orders before `cutoff`; return actual and predicted days for those on or after it."""
    model = fit_shipping_time(orders.filter(F.col("order_date") < cutoff))
    scored = model.transform(orders.filter(F.col("order_date") >= cutoff))
    return scored.selectExpr(
        "order_id", f"{DAYS_TO_SHIP} AS actual_days", "predicted_days"
    )
