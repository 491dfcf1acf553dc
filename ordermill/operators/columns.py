"""Normalize column names and types at system boundaries."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import SchemaMismatchError
from ordermill.schemas import TableSpec

DATE_COLUMNS = ("order_date", "required_date", "shipped_date", "hire_date")


def _strict_cast(column: str, data_type: str) -> str:
    """Return SQL for a cast that fails on invalid values, whether or not ANSI mode is enabled."""
    error_message_sql = f"concat('{column} is not a valid {data_type}: ', `{column}`)"
    return (
        f"CASE WHEN `{column}` IS NOT NULL "
        f"THEN coalesce(try_cast(`{column}` AS {data_type}), raise_error({error_message_sql})) END"
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, skipping missing columns. An invalid value fails the job."""
    casts = {
        column: F.expr(_strict_cast(column, types[column]))
        for column, current_type in df.dtypes
        if types.get(column, current_type) != current_type
    }
    return df.withColumns(casts) if casts else df


def coerce_dates(df: DataFrame, columns: Iterable[str] = DATE_COLUMNS) -> DataFrame:
    """Cast `columns` to the date type, skipping any that are missing."""
    return cast_columns(df, dict.fromkeys(columns, "date"))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase every column name; many databases report them in uppercase."""
    names = [column.lower() for column in df.columns]
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the columns of `spec` by name, in schema order, and cast them to the declared types."""
    df = lowercase_columns(df)
    missing = [column for column in spec.columns if column not in df.columns]
    if missing:
        raise SchemaMismatchError(
            f"The source of {spec.name} lacks {', '.join(missing)}."
        )
    return cast_columns(df.selectExpr(*spec.columns), spec.types)
