"""Entry points that train and apply the models directly on a folder of source tables.

Each predictive model trains on the history up to a cutoff and can be evaluated on later data.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.models import forecast, recommendations, segments, shipping_time
from ordermill.plans import star
from ordermill.sources.parquet import ParquetSource

LAST_YEAR = datetime.date(1998, 1, 1)
LAST_HALF_YEAR = datetime.date(1998, 7, 1)


def days_to_ship_model(
    spark: SparkSession, folder: str, cutoff: datetime.date = LAST_YEAR
) -> DataFrame:
    """Train on the orders before `cutoff` and predict days to ship for those on or after it."""
    return shipping_time.predict_days_to_ship(
        ParquetSource(spark, folder)["order_headers"], cutoff
    )


def category_revenue_forecast(
    spark: SparkSession, folder: str, cutoff: datetime.date = LAST_HALF_YEAR
) -> DataFrame:
    """Return six months of forecast and actual gross revenue per category."""
    lines = star.line_sales(ParquetSource(spark, folder), "category_name")
    return forecast.forecast_category_revenue(lines, cutoff, months=6)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    source = ParquetSource(spark, folder)
    activity = segments.compute_customer_activity(
        star.order_sales(source), source["customers"]
    )
    return segments.segment_customers(activity)


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: datetime.date = LAST_HALF_YEAR
) -> DataFrame:
    """Recommend ten products to each customer that they hadn't ordered before `cutoff`."""
    source = ParquetSource(spark, folder)
    lines = star.line_sales(source).filter(F.col("order_date") < cutoff)
    purchases = recommendations.build_purchase_history(
        lines, source["customers"], source["products"]
    )
    return recommendations.recommend_products(purchases)
