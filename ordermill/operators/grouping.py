"""Grouped aggregations, total rows and hierarchical rollups."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import (
    DISTINCT_ORDERS,
    HEADLINE_MEASURES,
    ORDERS,
    SUBTOTAL_MEASURES,
    Measure,
    build_agg_columns,
    total,
)

TOTAL_LABEL = "Total"

# These columns are present when some orders are split across tasks. They hold the part of its order
# that a line belongs to, and the order id (for split orders only).
ORDER_PART = "_order_part"
SPLIT_ORDER = "_split_order"

_SUM_MEASURES = tuple(measure for measure in SUBTOTAL_MEASURES if measure != ORDERS)
# Maps each line-level measure to the measure that computes it from subtotals.
_FROM_SUBTOTALS = {
    measure: measure for measure in (*SUBTOTAL_MEASURES, *HEADLINE_MEASURES)
} | {DISTINCT_ORDERS: ORDERS}


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`, using a filter that supports predicate pushdown."""
    if not columns:
        return df
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def aggregate(
    sales: DataFrame, by: Sequence[str], measures: Iterable[Measure]
) -> DataFrame:
    """Compute `measures` for each combination of `by`, keeping groups with null keys."""
    measures = list(measures)
    if ORDER_PART in sales.columns and all(
        measure in _FROM_SUBTOTALS for measure in measures
    ):
        sales = merge_order_partials(compute_order_partials(sales, by), by)
        measures = [_FROM_SUBTOTALS[measure] for measure in measures]
    return sales.groupBy(*by).agg(*build_agg_columns(measures, sales))


def compute_order_partials(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute partial aggregates per combination of `by` and order, or part of a split order.

    No shuffle is needed if the lines are already partitioned by order.
    """
    split_columns = [SPLIT_ORDER] if ORDER_PART in lines.columns else []
    partition_keys = ["order_id", ORDER_PART] if split_columns else ["order_id"]
    partials = lines.groupBy(
        *dict.fromkeys([*partition_keys, *by, *split_columns])
    ).agg(*build_agg_columns(_SUM_MEASURES, lines))
    return partials.select(
        *by,
        *split_columns,
        *(measure.name for measure in _SUM_MEASURES),
        F.expr("1L AS orders"),
    )


def merge_order_partials(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge `compute_order_partials` output into subtotals, counting a split order once per group.

    Only split orders keep their ids, so all other orders can be combined before the shuffle.
    """
    order_count = F.expr(f"IF({SPLIT_ORDER} IS NULL, count(*), 1L) AS orders")
    return partials.groupBy(*by, SPLIT_ORDER).agg(
        order_count, *build_agg_columns(_SUM_MEASURES, partials)
    )


def summarize(
    sales: DataFrame, by: Sequence[str], measures: Iterable[Measure]
) -> DataFrame:
    """Compute `measures` for each combination of `by`, excluding null keys as reports do."""
    return aggregate(drop_null_keys(sales, by), by, measures)


def compute_subtotals(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute additive sales measures for each combination of `by`.

    They can be rolled up further over any column that has a single value per order, such as its
    date, customer or employee.
    """
    return aggregate(sales, by, SUBTOTAL_MEASURES)


def expand_grouping_sets(
    df: DataFrame, columns: Sequence[str], grouping_sets: Iterable[Collection[str]]
) -> DataFrame:
    """Replicate each row for every grouping set (a subset of `columns`) in which it has no nulls.

    Columns outside the grouping set become null, which then means 'all'. Unlike SQL GROUPING SETS,
    this preserves partitioning by order, so a distinct count of orders needs no shuffle.
    """
    column_bits = {column: 1 << index for index, column in enumerate(columns)}
    masks = sorted(
        {
            sum(column_bits[column] for column in grouping_set)
            for grouping_set in grouping_sets
        }
    )
    non_null_mask_sql = " + ".join(
        f"nvl2({column}, {bit}, 0)" for column, bit in column_bits.items()
    )
    masked_columns = {
        name: F.expr(f"IF(_mask & {bit} > 0, {name}, NULL)")
        for name, bit in column_bits.items()
    }
    return (
        df.selectExpr(
            "*", f"explode(array({', '.join(map(str, masks))})::array<int>) AS _mask"
        )
        .filter(f"_mask & ({non_null_mask_sql}) = _mask")
        .withColumns(masked_columns)
        .drop("_mask")
    )


def nullify_unused_columns(
    df: DataFrame, columns: Iterable[str], is_unused: Column
) -> DataFrame:
    """Set `columns` to null in rows that match `is_unused`, to reduce shuffle size."""
    return df.withColumns({name: F.when(~is_unused, F.col(name)) for name in columns})


def hierarchy_rollup(
    sales: DataFrame,
    levels: Mapping[str, str],
    measures: Iterable[Measure],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute `measures` at each of `levels`, a mapping of level name to column, coarsest first.

    The `level` column holds each row's level name, or 'total'. Rows with a null in any level column
    are excluded from all levels, and distinct orders are counted separately at each level.
    """
    columns = list(levels.values())
    grouping_sets = [columns[:depth] for depth in range(len(columns) + 1)]
    expanded = expand_grouping_sets(
        drop_null_keys(sales, columns), columns, grouping_sets
    )
    when_clauses = " ".join(
        f"WHEN {column} IS NOT NULL THEN '{level}'"
        for level, column in reversed(levels.items())
    )
    rolled_up = aggregate(expanded, [*within, *columns], measures)
    return rolled_up.selectExpr(f"CASE {when_clauses} ELSE 'total' END AS level", "*")


def with_total_row(report: DataFrame, label_column: str) -> DataFrame:
    """Append a grand total row that sums every column but `label_column`, even to an empty report.

    `is_total` distinguishes it from a group that happens to be named 'Total'.
    """
    measure_columns = [column for column in report.columns if column != label_column]
    # A union with the report's totals would compute it twice, so use a rollup. A rollup of empty
    # input returns no rows, hence the placeholder row.
    placeholder = report.sparkSession.sql(f"SELECT NULL AS {label_column}")
    return (
        union_all([report, placeholder])
        .rollup(label_column)
        .agg(
            F.expr("grouping_id() = 1 AS is_total"),
            *build_agg_columns(map(total, measure_columns), report),
        )
        .filter(f"is_total OR {label_column} IS NOT NULL")
        .fillna({label_column: TOTAL_LABEL})
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, adding each one's label in a leading `label_column`."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
