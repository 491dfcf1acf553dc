"""Forecast each category's monthly gross revenue as a linear trend times a seasonal index."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import month_label
from ordermill.functions.measures import GROSS_REVENUE
from ordermill.operators.calendar import DateRange, get_date_range, fill_gaps
from ordermill.operators.grouping import summarize
from ordermill.sources.shared import materialize

# Weight, in average months, of the prior that shrinks each seasonal index toward 1 (no seasonality).
SEASON_PRIOR = 0.5

_CATEGORY_WINDOW = "OVER (PARTITION BY category_name)"
_CALENDAR_MONTH_WINDOW = "OVER (PARTITION BY category_name, month(month))"


def _linear_trend_sql(value_sql: str) -> str:
    """Return SQL for each category's least-squares trend, or its mean if it has under 12 values."""
    slope_sql = f"regr_slope({value_sql}, time) {_CATEGORY_WINDOW}"
    trend_sql = (
        f"regr_intercept({value_sql}, time) {_CATEGORY_WINDOW} + time * {slope_sql}"
    )
    return f"greatest(IF(count({value_sql}) {_CATEGORY_WINDOW} < 12, avg({value_sql}) {_CATEGORY_WINDOW}, {trend_sql}), 0)"


def forecast_category_revenue(
    lines: DataFrame, first_month: datetime.date, months: int
) -> DataFrame:
    """Return forecast and actual revenue for `months` months, starting at `first_month`.

    The model is trained on earlier lines only, and categories without training data are excluded.
    The lines are aggregated to one row per category and month, and all categories are fitted at once.
    """
    first_month = first_month.replace(day=1)
    end_year, end_month_index = divmod(
        first_month.year * 12 + first_month.month - 1 + months - 1, 12
    )
    is_training = F.col("month") < first_month

    lines_with_month = lines.withColumn("month", F.trunc("order_date", "month"))
    monthly_revenue = materialize(
        summarize(lines_with_month, ["category_name", "month"], [GROSS_REVENUE])
    )
    train_df = monthly_revenue.filter(is_training)
    date_range = DateRange(
        get_date_range(train_df, "month").first,
        datetime.date(end_year, end_month_index + 1, 1),
    )
    eligible_df = monthly_revenue.join(train_df, "category_name", "left_semi")
    series = fill_gaps(
        eligible_df, ["category_name"], "month", date_range, "month"
    ).withColumns(
        {
            "time": F.months_between("month", F.lit(first_month)),
            "known": F.when(is_training, F.greatest("gross_revenue", F.lit(0))),
        }
    )

    prior_sql = f"{SEASON_PRIOR} * avg(known) {_CATEGORY_WINDOW}"
    observed_sql = f"sum(known) {_CALENDAR_MONTH_WINDOW} + {prior_sql}"
    expected_sql = (
        f"sum(IF(known IS NULL, NULL, trend)) {_CALENDAR_MONTH_WINDOW} + {prior_sql}"
    )
    # Refit the trend on deseasonalized values so that partial years don't bias the slope.
    return (
        series.selectExpr("*", f"{_linear_trend_sql('known')} AS trend")
        .selectExpr(
            "*", f"coalesce(try_divide({observed_sql}, {expected_sql}), 1) AS season"
        )
        .selectExpr(
            "*", f"season * {_linear_trend_sql('known / season')} AS forecast_revenue"
        )
        .filter(~is_training)
        .select(
            "category_name",
            month_label("month").alias("month"),
            F.col("gross_revenue").alias("actual_revenue"),
            "forecast_revenue",
        )
    )
