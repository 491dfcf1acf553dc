"""Compare source and target column profiles to detect corruption that does not affect totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.reconcile.rows import union_source_and_target
from ordermill.reconcile.status import status

_SIDES = ("source", "target")


def compare_column_profiles(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare each column's null count, exact distinct count and, for strings, character count.

    Each side is scanned once to compute per-column value counts, and all three metrics are
    derived from those counts.
    """
    columns = source.columns
    value_counts_df = (
        union_source_and_target(source, target)
        .groupingSets([[column] for column in columns], *columns)
        .agg(
            F.expr("count_if(_in_source) AS source"),
            F.expr("count_if(NOT _in_source) AS target"),
            F.coalesce(
                *(
                    F.expr(f"IF(grouping({column}) = 0, '{column}', NULL)")
                    for column in columns
                )
            ),
        )
        .toDF(*columns, "source", "target", "column_name")
    )
    string_columns = [column for column, dtype in source.dtypes if dtype == "string"]
    is_null = " AND ".join(f"{column} IS NULL" for column in columns)
    length_sql = f"length(coalesce({', '.join([*string_columns, 'NULL'])}))"
    metric_exprs = {
        **{f"{side}_nulls": f"sum({side}) FILTER (WHERE {is_null})" for side in _SIDES},
        **{
            f"{side}_distinct": f"count_if({side} > 0 AND NOT ({is_null}))"
            for side in _SIDES
        },
        **{f"{side}_chars": f"sum({side} * {length_sql})" for side in _SIDES},
    }
    profiles_df = value_counts_df.groupBy("column_name").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items())
    )

    # Include every column in the result, even if both sides are empty.
    values_sql = ", ".join(
        f"('{column}', {column in string_columns})" for column in columns
    )
    columns_df = source.sparkSession.sql(
        f"VALUES {values_sql} AS columns(column_name, is_text)"
    )
    is_match = " AND ".join(
        f"source_{metric} <=> target_{metric}"
        for metric in ("nulls", "distinct", "chars")
    )
    char_counts = {
        f"{side}_chars": F.expr(f"IF(is_text, {side}_chars, NULL)") for side in _SIDES
    }
    return (
        columns_df.join(profiles_df, "column_name", "left")
        .fillna(0)
        .withColumns(char_counts)
        .select("column_name", *metric_exprs, status(F.expr(is_match)).alias("status"))
    )
