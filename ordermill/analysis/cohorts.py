"""Customer retention analysis, with cohorts defined by month of first order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import month_label
from ordermill.functions.measures import NET_REVENUE, ORDERS, total
from ordermill.operators.grouping import aggregate, summarize, union_all
from ordermill.sources.shared import materialize

_COHORT_MEASURES = (total("active_customers"), ORDERS, NET_REVENUE)


def compute_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, retention, orders and net revenue per cohort and month.

    Only customers present in `customers` are counted. Months without orders are filled in, from
    the cohort's first month through the latest month with orders in any cohort.
    """
    sales_with_month = sales.withColumn("month", F.trunc("order_date", "month"))
    # Pre-aggregate to at most one row per customer and month, regardless of order volume.
    monthly_activity = summarize(
        sales_with_month, ["customer_id", "month"], [ORDERS, NET_REVENUE]
    )
    cohort_activity = monthly_activity.join(
        customers, "customer_id", "left_semi"
    ).withColumns(
        {
            "cohort": F.min("month").over(Window.partitionBy("customer_id")),
            "active_customers": F.lit(1),
        }
    )
    cohort_totals = materialize(
        aggregate(cohort_activity, ["cohort", "month"], _COHORT_MEASURES)
    )
    last_month = F.lit(cohort_totals.agg(F.max("month")).first()[0]).cast("date")
    months = F.explode(F.sequence("cohort", last_month, F.expr("INTERVAL 1 month")))
    month_spine = cohort_totals.select("cohort").distinct().withColumn("month", months)
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return aggregate(
        union_all([cohort_totals, month_spine]), ["cohort", "month"], _COHORT_MEASURES
    ).select(
        month_label("cohort").alias("cohort"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        cohort_size.alias("cohort_customers"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "orders",
        "net_revenue",
    )
