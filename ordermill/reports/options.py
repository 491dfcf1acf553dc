"""Dashboard filter options, taken from the distinct values in the unfiltered order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.grouping import drop_null_keys, union_all
from ordermill.operators.ranking import with_position
from ordermill.plans.filters import SELECTION_COLUMNS, Filters

SIDEBAR_FILTERS = ("category", "product", "country", "employee")
# Maps each cascading filter to the parent filter that restricts its options.
PARENT_FILTERS = {"product": "category", "city": "country", "employee": "title"}


def filter_options(
    lines: DataFrame, filter_name: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the sorted options for `filter_name`, restricted by any parent value in `filters`."""
    column = SELECTION_COLUMNS[filter_name]
    parent = PARENT_FILTERS.get(filter_name)
    if parent and getattr(filters, parent) is not None:
        lines = lines.filter(
            F.col(SELECTION_COLUMNS[parent]) == getattr(filters, parent)
        )
    return drop_null_keys(lines, [column]).select(column).distinct().orderBy(column)


def order_date_bounds(lines: DataFrame) -> DataFrame:
    """Return the earliest and latest order dates, which define the default date range."""
    return lines.selectExpr(
        "min(order_date) AS min_date", "max(order_date) AS max_date"
    )


def sidebar_options(lines: DataFrame) -> DataFrame:
    """Compute each sidebar filter's numbered options and the default date range in one pass."""
    stack_rows = [
        f"'{name}', {SELECTION_COLUMNS[name]}, NULL" for name in SIDEBAR_FILTERS
    ]
    stack_rows += [f"'{bound}', NULL, order_date" for bound in ("min_date", "max_date")]
    unpivoted = lines.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (filter_name, name, day)"
    ).filter("name IS NOT NULL OR day IS NOT NULL")
    date_placeholders = lines.sparkSession.sql(
        "SELECT explode(array('min_date', 'max_date')) AS filter_name"
    )
    date_bound_expr = "string(IF(filter_name = 'min_date', min(day), max(day)))"
    options = (
        union_all([unpivoted, date_placeholders])
        .groupBy("filter_name", "name")
        .agg(F.expr(f"coalesce(name, {date_bound_expr}) AS value"))
    )
    numbered = with_position(options, ["value"], within=["filter_name"])
    return numbered.select("filter_name", "position", "value")


def cascading_options(lines: DataFrame) -> DataFrame:
    """Return each cascading filter's numbered options for every value of its parent."""
    stack_args = ", ".join(
        f"'{name}', {SELECTION_COLUMNS[parent]}, {SELECTION_COLUMNS[name]}"
        for name, parent in PARENT_FILTERS.items()
    )
    stack_expr = (
        f"stack({len(PARENT_FILTERS)}, {stack_args}) AS (filter_name, parent, value)"
    )
    unpivoted = lines.selectExpr(stack_expr)
    options = drop_null_keys(unpivoted, ["parent", "value"]).distinct()
    numbered = with_position(options, ["value"], within=["filter_name", "parent"])
    return numbered.select("filter_name", "parent", "value", "position")
