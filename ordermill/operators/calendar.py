"""Date ranges and gap filling for time series."""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DateRange(NamedTuple):
    """An inclusive date range. Both bounds are None if the range is empty."""

    first: datetime.date | None
    last: datetime.date | None


def get_date_range(df: DataFrame, date_column: str) -> DateRange:
    """Return the earliest and latest values of a date column."""
    return DateRange(*df.agg(F.min(date_column), F.max(date_column)).first())


def fill_gaps(
    series: DataFrame,
    by: Sequence[str],
    date_column: str,
    date_range: DateRange,
    step: str = "day",
) -> DataFrame:
    """Return one row per group for every `step` ('day' or 'month') in `date_range`.

    All other columns are treated as measures: they are summed per period and zero-filled for
    missing periods. Periods outside the range are dropped. `series` is read twice, so materialize
    it first.
    """
    measure_columns = [
        name for name in series.columns if name not in (*by, date_column)
    ]
    start, end = (F.lit(date).cast("date") for date in date_range)
    periods = F.explode(F.sequence(start, end, F.expr(f"INTERVAL 1 {step}")))
    date_spine = series.select(*by).distinct().withColumn(date_column, periods)
    return (
        series.filter(F.col(date_column).between(start, end))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*by, date_column)
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measure_columns)
        )
    )
