"""Compute KPIs for many filter combinations at once.

Distinct order counts are not additive across categories or products, but they are additive across
order-level attributes. Orders are therefore counted once per category and product combination,
and all other filter combinations are rolled up from those counts.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.amounts import LINE_AMOUNTS
from ordermill.functions.measures import HEADLINE_MEASURES, ORDERS, total
from ordermill.operators.grouping import (
    SPLIT_ORDER,
    aggregate,
    nullify_unused_columns,
    expand_grouping_sets,
    merge_order_partials,
    compute_order_partials,
    compute_subtotals,
    union_all,
)
from ordermill.operators.joins import SkewProfile, repartition_if_needed, lookup_join
from ordermill.plans import star
from ordermill.plans.dimensions import CATEGORY, CUSTOMER, EMPLOYEE, PRODUCT, Dimension
from ordermill.plans.filters import ALL, SELECTION_COLUMNS
from ordermill.plans.skew import TableOverlay, get_table_skew
from ordermill.schemas import Tables
from ordermill.session import run_concurrently
from ordermill.sources.shared import stage, stage_partitioned

CUBE_DIMENSIONS = ("category_name", "customer_country", "employee_title", "order_year")

_LINE_FILTER_COLUMNS = ("category_name", "product_name")
_ORDER_FILTER_COLUMNS = (
    "customer_country",
    "customer_city",
    "employee_title",
    "employee_name",
)
_FILTER_COLUMNS = (*_LINE_FILTER_COLUMNS, *_ORDER_FILTER_COLUMNS)
# Placeholder for all order-level breakdowns, which share the same per-order subtotals.
_SHARED = "_shared"

# This many saved filters take a few megabytes, far less than the subtotals they are joined to.
MAX_BROADCAST_STATES = 50_000

# The date predicate of `Filters`, with the bounds read from columns.
_IN_DATE_RANGE = """
    CASE WHEN start_date IS NULL AND end_date IS NULL THEN order_date IS NOT NULL
         WHEN start_date IS NULL OR end_date IS NULL THEN true
         ELSE order_date BETWEEN start_date AND end_date END
"""


def filter_cube(lines: DataFrame) -> DataFrame:
    """Compute the KPIs for each combination of `CUBE_DIMENSIONS`, where null means all values."""
    category, *order_dimensions = CUBE_DIMENSIONS
    lines = lines.withColumn("order_year", F.year("order_date"))
    subtotals = compute_subtotals(
        _expand_filter_combinations(lines, [category]), CUBE_DIMENSIONS
    )
    return aggregate(
        _expand_filter_combinations(subtotals, order_dimensions),
        CUBE_DIMENSIONS,
        HEADLINE_MEASURES,
    )


def cube_lookup(cube: DataFrame, **filters: str | int) -> DataFrame:
    """Return one row of KPIs from a stored cube, e.g. for `customer_country="Chile"`."""
    unknown = filters.keys() - set(CUBE_DIMENSIONS)
    if unknown:
        raise ValueError(f"The cube has no dimension {', '.join(sorted(unknown))}.")
    for dimension in CUBE_DIMENSIONS:
        cube = cube.filter(F.col(dimension).eqNullSafe(filters.get(dimension)))
    return aggregate(cube, [], [total(measure.name) for measure in HEADLINE_MEASURES])


def kpis_per_saved_filter(tables: Tables, saved_filters: DataFrame) -> DataFrame:
    """Compute the KPIs for every saved filter in one pass over the unfiltered order lines."""
    kpis = aggregate(
        sales_per_saved_filter(tables, saved_filters), ["filter_id"], HEADLINE_MEASURES
    )
    return saved_filters.select("filter_id").join(kpis, "filter_id", "left").fillna(0)


def sales_per_saved_filter(
    tables: Tables,
    saved_filters: DataFrame,
    breakdowns: Mapping[str, Column] | None = None,
    high_cardinality: Collection[str] = (),
    order_level: Collection[str] = (),
) -> DataFrame:
    """Compute subtotals of the order lines that match each `filter_id`.

    `breakdowns` maps names to expressions over the lines' name and date columns. If given, there is
    one row per filter, `breakdown` and expression value (`label`). Breakdowns in `high_cardinality`,
    such as product, only get the `orders` measure. List in `order_level` the breakdowns whose label
    is constant within an order, so that they can share the per-order subtotals.

    To avoid testing every line against every filter, lines are pre-aggregated into daily subtotals.
    Each subtotal is expanded into the filter combinations that would include it, then equi-joined
    to the saved filters on those combinations.
    """
    states = saved_filters.selectExpr(
        "*",
        *(
            f"nullif({name}, '{ALL}') AS {column}"
            for name, column in SELECTION_COLUMNS.items()
        ),
    )
    join_filters = partial(
        _join_saved_filters, states=states, state_count=states.count()
    )
    marked_tables = _mark_selected_values(tables, states)
    if not breakdowns:
        lines = _expand_line_filters(
            star.order_lines(marked_tables, _FILTER_COLUMNS, by_order=True)
        )
        return join_filters(
            stage(compute_subtotals(lines, ["order_date", *_FILTER_COLUMNS]))
        )

    shared_label_columns = {
        name: f"_label_{i}"
        for i, name in enumerate(order_level)
        if name not in high_cardinality
    }
    details_skew = get_table_skew(marked_tables, "order_details")
    num_tasks = details_skew.tasks(weight=len(breakdowns))
    lines = star.order_lines(
        marked_tables, [*_FILTER_COLUMNS, "shipping_company"], num_tasks, by_order=True
    )
    lines = _expand_line_filters(
        _expand_breakdowns(lines, _FILTER_COLUMNS, breakdowns, shared_label_columns)
    )
    return _aggregate_sales_by_label(
        lines,
        join_filters,
        high_cardinality,
        shared_label_columns,
        details_skew.notes.get("row_count"),
    )


def _aggregate_sales_by_label(
    lines: DataFrame,
    join_filters: Callable[[DataFrame], DataFrame],
    high_cardinality: Collection[str],
    shared_label_columns: Mapping[str, str],
    line_count: int | None,
) -> DataFrame:
    """Aggregate labelled lines per saved filter, without shuffling a copy for every breakdown.

    Lines are partitioned by order, so per-order aggregation is partition-local. After the filter
    join, each task partially aggregates its rows by label. Map-side aggregation saves little for
    high-cardinality breakdowns, so those are repartitioned by label first. Subtotals shared by the
    breakdowns in `shared_label_columns` are expanded per breakdown only after the filter join.
    """
    keys = ["order_date", *_FILTER_COLUMNS, "breakdown", "label"]
    all_keys = [*keys, *shared_label_columns.values()]
    is_high_cardinality = F.col("breakdown").isin(list(high_cardinality))
    lines = nullify_unused_columns(
        lines, ["quantity", *LINE_AMOUNTS, "days_to_ship"], is_high_cardinality
    )
    orders = stage_partitioned(compute_order_partials(lines, all_keys), "breakdown")
    if SPLIT_ORDER in orders.columns:
        is_unsplit = F.isnull(SPLIT_ORDER)
        orders = union_all(
            [
                orders.filter(is_unsplit),
                merge_order_partials(orders.filter(~is_unsplit), all_keys),
            ]
        )

    group_keys = ["filter_id", "breakdown", "label"]
    is_shared = F.col("breakdown") == _SHARED
    low_cardinality_dfs = [
        join_filters(orders.filter(~is_high_cardinality & ~is_shared))
    ]
    if shared_label_columns:
        labels = _stack_labels(
            {name: F.col(column) for name, column in shared_label_columns.items()}
        )
        matched_df = join_filters(orders.filter(is_shared).drop("breakdown", "label"))
        low_cardinality_dfs.append(
            matched_df.select("*", labels).filter("label IS NOT NULL")
        )
    subtotals = [compute_subtotals(df, group_keys) for df in low_cardinality_dfs]
    # A line appears at most once per high-cardinality breakdown and category/product grouping set.
    max_rows = line_count and line_count * len(high_cardinality) * 2 ** len(
        _LINE_FILTER_COLUMNS
    )
    high_cardinality_df = _repartition_by_label(
        orders.filter(is_high_cardinality).select(*keys, "orders"), max_rows
    )
    return union_all(
        [*subtotals, aggregate(join_filters(high_cardinality_df), group_keys, [ORDERS])]
    )


def _repartition_by_label(staged_df: DataFrame, max_rows: int | None) -> DataFrame:
    """Repartition a large DataFrame by label, salting hot labels by order date.

    Rows are counted only if there is no `max_rows` upper bound to derive the task count from.
    """
    skew = SkewProfile(
        staged_df, ["label"], {"row_count": max_rows} if max_rows else {}, stored=True
    )
    num_tasks = skew.tasks()
    hot_keys = num_tasks and skew.hot("label")
    salted_df = staged_df.selectExpr(
        "*", f"{hot_keys.salt(['order_date']) if hot_keys else 0} AS _salt"
    )
    return repartition_if_needed(salted_df, num_tasks, "label", "_salt").drop("_salt")


def _expand_line_filters(lines: DataFrame) -> DataFrame:
    """Null out unselected filter values and expand lines into category/product grouping sets."""
    selected_values = {column: F.col(f"{column}.chosen") for column in _FILTER_COLUMNS}
    return _expand_filter_combinations(
        lines.withColumns(selected_values), _LINE_FILTER_COLUMNS
    )


def _join_saved_filters(
    sales: DataFrame, states: DataFrame, state_count: int
) -> DataFrame:
    """Join each daily subtotal to the `filter_id` of every saved filter that matches it."""
    join_key_expr = f"struct({', '.join(_FILTER_COLUMNS)}) AS selection"
    expanded_df = _expand_filter_combinations(sales, _ORDER_FILTER_COLUMNS).selectExpr(
        "*", join_key_expr
    )
    filters_df = states.selectExpr(join_key_expr, "filter_id", "start_date", "end_date")
    if state_count <= MAX_BROADCAST_STATES:
        matched_df = expanded_df.join(F.broadcast(filters_df), "selection")
    else:
        matched_df = lookup_join(
            expanded_df, filters_df, "selection", "inner", spread_by=["order_date"]
        )
    return matched_df.filter(_IN_DATE_RANGE)


def _expand_filter_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand rows into a grouping set for each subset of `columns`, leaving the rest unfiltered."""
    subsets = (
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    )
    return expand_grouping_sets(df, columns, subsets)


def _mark_selected_values(tables: Tables, states: DataFrame) -> Tables:
    """Return the tables with each filterable column replaced by a struct of `name` and `chosen`.

    `chosen` holds the value if any saved filter selects it, and null otherwise. Grouping by it
    gives the same results with far fewer subtotals.
    """

    def mark_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        key = dimension.table.id_column
        attributes = dimension.attributes
        source_columns = {
            c: attributes[c] for c in SELECTION_COLUMNS.values() if c in attributes
        }
        foreign_keys = [CATEGORY.foreign_key] if dimension == PRODUCT else []
        df = tables[dimension.table.name].select(
            key, *foreign_keys, *source_columns.values()
        )
        for filter_column, source_column in source_columns.items():
            selected_df = states.selectExpr(
                f"{filter_column} AS {source_column}", f"{filter_column} AS chosen"
            ).distinct()
            df = lookup_join(df, selected_df, source_column, spread_by=[key])
            df = df.withColumn(
                source_column, F.expr(f"struct({source_column} AS name, chosen)")
            ).drop("chosen")
        return dimension.table.name, stage(df)

    dimensions = (CATEGORY, PRODUCT, CUSTOMER, EMPLOYEE)
    return TableOverlay(
        dict(run_concurrently(states.sparkSession, mark_dimension, dimensions)), tables
    )


def _expand_breakdowns(
    lines: DataFrame,
    marked_columns: Sequence[str],
    breakdowns: Mapping[str, Column],
    shared_label_columns: Mapping[str, str],
) -> DataFrame:
    """Expand each line into one row per breakdown with a non-null label.

    Breakdowns in `shared_label_columns` share a single row, with their labels in the mapped columns.
    """
    unwrapped_df = lines.withColumn("_marked", F.struct(*marked_columns)).withColumns(
        {column: F.col(f"{column}.name") for column in marked_columns}
    )
    label_exprs = {
        name: label
        for name, label in breakdowns.items()
        if name not in shared_label_columns
    }
    if shared_label_columns:
        unwrapped_df = unwrapped_df.withColumns(
            {column: breakdowns[name] for name, column in shared_label_columns.items()}
        )
        label_exprs[_SHARED] = F.coalesce(*shared_label_columns.values())
    labelled_df = unwrapped_df.select("*", _stack_labels(label_exprs)).filter(
        "label IS NOT NULL"
    )
    labelled_df = nullify_unused_columns(
        labelled_df, shared_label_columns.values(), F.col("breakdown") != _SHARED
    )
    return labelled_df.withColumns(
        {column: F.col(f"_marked.{column}") for column in marked_columns}
    )


def _stack_labels(labels: Mapping[str, Column]) -> Column:
    """Return a generator expression that unpivots `labels` into (`breakdown`, `label`) rows."""
    stack_args = (arg for name, label in labels.items() for arg in (F.lit(name), label))
    return F.stack(F.lit(len(labels)), *stack_args).alias("breakdown", "label")
