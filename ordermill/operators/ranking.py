"""Scalable top-k, row number and running sum operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.sources.shared import materialize

SortOrder = Sequence[Column | str]

# Up to this row count, a single-task sort is faster than a distributed sort.
SINGLE_TASK_ROWS = 200_000


def amount_sort_key(column: Column | str, decimals: int = 9) -> Column:
    """Round a monetary sum for sorting, so sums that differ only by floating-point error tie."""
    return F.round(column, decimals)


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, within: Sequence[str]
) -> DataFrame:
    """Return the first `k` rows of each group, with their `position`.

    Spark limits each group to `k` rows per task before the shuffle, so groups can be any size.
    """
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {k}")


def top_and_bottom(df: DataFrame, name_col: str, value_col: str, k: int) -> DataFrame:
    """Return the top and bottom `k` rows by `value_col`, breaking ties by ascending `name_col`."""
    exploded_df = df.selectExpr(
        "explode(array('top', 'bottom')) AS side", name_col, value_col
    )
    sort_key = F.expr(f"IF(side = 'top', -{value_col}, {value_col})")
    return top_k(exploded_df, [sort_key, name_col], k, ["side"]).select(
        "side", "position", name_col, value_col
    )


def add_row_numbers(
    df: DataFrame,
    order_by: SortOrder,
    within: Sequence[str] = (),
    accumulate: str | None = None,
    single_task_max_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add `position`, a 1-based row number within each group. `order_by` must not produce ties.

    If `accumulate` is set, also add `sum_before`: that column's sum over the group's preceding rows.

    A plain window would sort each group in one task. Instead, large inputs are range-partitioned
    and numbered in parallel, with each partition offset by the preceding ones. Inputs of up to
    `single_task_max_rows` rows use a single range. The `within` columns must not be null.
    """
    # Materialize first: recomputed sums can differ in the last bit and move a row to another range.
    materialized_df = materialize(
        df.selectExpr("*", f"{accumulate or 0} AS _amount", "0 AS _range")
    )
    if materialized_df.count() <= single_task_max_rows:
        partitioned_df = materialized_df.selectExpr(
            "*", "0L AS _rows_before", "0 AS _sum_before"
        )
    else:
        partitioned_df = _with_range_offsets(materialized_df, order_by, within)

    range_window = Window.partitionBy(*within, "_range").orderBy(*order_by)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    new_columns = [
        (F.col("_rows_before") + F.row_number().over(range_window)).alias("position")
    ]
    if accumulate:
        running_sum = F.coalesce(F.sum("_amount").over(preceding_window), F.lit(0))
        new_columns.append((F.col("_sum_before") + running_sum).alias("sum_before"))
    return partitioned_df.select(*df.columns, *new_columns)


def _with_range_offsets(
    df: DataFrame, order_by: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Add the partition ID `_range`, plus each group's row count and sum over preceding ranges."""
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # This window processes at most one row per shuffle partition for each group.
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*within, "_range")
        .agg(F.count("*").alias("_rows"), F.sum("_amount").alias("_sum"))
        .select(
            *within,
            "_range",
            F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)).alias(
                "_rows_before"
            ),
            F.coalesce(F.sum("_sum").over(preceding_window), F.lit(0)).alias(
                "_sum_before"
            ),
        )
    )
    return partitioned_df.join(offsets_df, [*within, "_range"])


def with_position_single_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Prepend `position` using one partition, for small tables such as shippers or categories."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.select(position.alias("position"), "*")


def with_position(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Prepend each row's `position` within its group, cast to int for reports."""
    return add_row_numbers(df, order_by, within).selectExpr(
        "int(position) AS position", *df.columns
    )
