"""Calendar fields of a date column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_MONTH = "unknown"
CALENDAR_FIELDS = ("year", "quarter", "month", "day")


def month_label(date: Column | str) -> Column:
    """Format a date as yyyy-MM, which sorts chronologically."""
    return F.date_format(date, "yyyy-MM")


def order_month() -> Column:
    """Return the month of `order_date` as yyyy-MM, or 'unknown' if the date is null."""
    return F.coalesce(month_label("order_date"), F.lit(UNKNOWN_MONTH))


def with_date_attributes(df: DataFrame, date_column: str) -> DataFrame:
    """Add the year, quarter, month and day of the month of `date_column`."""
    return df.selectExpr(
        "*", *(f"{name}({date_column}) AS {name}" for name in CALENDAR_FIELDS)
    )
