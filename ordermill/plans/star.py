"""Join order lines, orders and products to only the dimensions a job needs.

Spark does not eliminate a left join whose columns are unused, so this module prunes unneeded
dimensions. Customers, employees and shippers are joined to orders rather than to the much larger
order lines table. Lines are joined to orders last, leaving them partitioned by order, so distinct
order counts need no further shuffle of the lines. Join parallelism for large tables scales with row
count, so per-task memory for the sorts and distinct counts does not grow with the data.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from ordermill.functions.amounts import DAYS_TO_SHIP, with_amounts
from ordermill.functions.measures import LINE_COUNT, LINE_SUM_MEASURES
from ordermill.operators.grouping import (
    ORDER_PART,
    SPLIT_ORDER,
    aggregate,
    drop_null_keys,
    union_all,
)
from ordermill.operators.joins import (
    SORT_WEIGHT,
    HotKeys,
    SkewProfile,
    can_broadcast,
    lookup_join,
)
from ordermill.plans import dimensions
from ordermill.plans.dimensions import ORDER_COLUMNS, Dimension
from ordermill.plans.filters import Filters, apply_filters, build_filter_condition
from ordermill.plans.skew import get_table_skew, build_skew_profile, choose_salt_columns
from ordermill.schemas import ORDER_DETAILS, Tables
from ordermill.sources.shared import stage


def join_dimensions(
    source: DataFrame | SkewProfile,
    tables: Tables,
    dims: Sequence[Dimension],
    attributes: Collection[str],
) -> DataFrame:
    """Left join the requested `attributes` available in `dims`. Unmatched rows get nulls.

    For a stored table, pass its `get_table_skew` profile to avoid detecting hot keys again.
    """
    skew = source if isinstance(source, SkewProfile) else build_skew_profile(source)
    required_columns = set(attributes)
    for dim in reversed(dims):
        if required_columns & dim.attributes.keys():
            required_columns.add(dim.foreign_key)

    joined_df = skew.rows
    source_columns = skew.rows.columns
    for dim in dims:
        dim_columns = required_columns & dim.attributes.keys()
        if not dim_columns:
            continue
        key = dim.foreign_key
        hot_keys = HotKeys(dim.foreign_key)
        num_tasks = None
        dim_df = tables[dim.table.name].selectExpr(*dim.select_list(dim_columns))
        if not can_broadcast(dim_df):
            # Join subdimensions to the large dimension first, so `source` is shuffled only once.
            subdims = [other for other in dims if other.foreign_key in dim_columns]
            subdim_columns = [
                name
                for subdim in subdims
                for name in subdim.attributes
                if name in required_columns
            ]
            dim_df = join_dimensions(
                get_table_skew(tables, dim.table.name),
                tables,
                subdims,
                required_columns,
            )
            dim_df = dim_df.selectExpr(*dim.select_list(dim_columns), *subdim_columns)
            hot_keys = (
                skew if key in skew.keys else SkewProfile(joined_df, [key])
            ).to_salt(dim_df, key)
            num_tasks = skew.tasks_to_join(dim_df, SORT_WEIGHT)
            required_columns -= set(dim_df.columns)
        salt_columns = choose_salt_columns(skew, hot_keys, source_columns)
        joined_df = lookup_join(
            joined_df,
            dim_df,
            key,
            spread_by=salt_columns,
            hot=hot_keys,
            tasks=num_tasks,
        )
    return joined_df


def orders(tables: Tables, *attributes: str) -> DataFrame:
    """Return all order headers with the requested customer, employee and shipper attributes."""
    headers_skew = get_table_skew(tables, "order_headers")
    return join_dimensions(
        headers_skew, tables, dimensions.ORDER_DIMENSIONS, attributes
    )


def _enrich_orders(tables: Tables, attributes: Sequence[str]) -> DataFrame:
    """Select the header columns and order-level `attributes` to join to order lines."""
    orders_df = orders(tables, *attributes)
    available_columns = set(orders_df.columns)
    return orders_df.selectExpr(
        "order_id", *ORDER_COLUMNS, *filter(available_columns.__contains__, attributes)
    )


def _join_orders(
    lines_df: DataFrame,
    details_skew: SkewProfile,
    headers_df: DataFrame,
    num_tasks: int | None = None,
    by_order: bool = False,
) -> DataFrame:
    num_tasks = num_tasks or (
        details_skew.tasks() if by_order else details_skew.tasks_to_join(headers_df)
    )
    hot_keys = (
        details_skew.hot("order_id")
        if num_tasks
        else details_skew.to_salt(headers_df, "order_id")
    )
    salt_columns = choose_salt_columns(details_skew, hot_keys, ORDER_DETAILS.columns)
    salt_alias = ORDER_PART if by_order and hot_keys else None
    joined_df = lookup_join(
        lines_df,
        headers_df,
        "order_id",
        "inner",
        spread_by=salt_columns,
        hot=hot_keys,
        tasks=num_tasks,
        salt_as=salt_alias,
    )
    return (
        joined_df.selectExpr("*", f"{hot_keys.value_if_hot()} AS {SPLIT_ORDER}")
        if salt_alias
        else joined_df
    )


def order_lines(
    tables: Tables,
    attributes: Sequence[str] = dimensions.LINE_ATTRIBUTES,
    num_tasks: int | None = None,
    by_order: bool = False,
) -> DataFrame:
    """Return lines with a matching order, dated or not, plus `attributes`, amounts and days to ship.

    Jobs that fan out the lines downstream can increase parallelism with `num_tasks`.

    Jobs that count orders should set `by_order`, which repartitions the lines even if the orders
    are broadcast. If an order is too large for one task, `ORDER_PART` and `SPLIT_ORDER` columns
    are added to all lines so that `aggregate` can count orders without reshuffling the lines.
    """
    details_skew = get_table_skew(tables, "order_details")
    lines_df = join_dimensions(
        details_skew, tables, dimensions.LINE_DIMENSIONS, attributes
    )
    lines_df = _join_orders(
        lines_df, details_skew, _enrich_orders(tables, attributes), num_tasks, by_order
    )
    split_columns = [ORDER_PART, SPLIT_ORDER] if ORDER_PART in lines_df.columns else []
    lines_df = lines_df.selectExpr(
        *ORDER_DETAILS.columns, *ORDER_COLUMNS, *attributes, *split_columns
    )
    return with_amounts(lines_df).selectExpr("*", f"{DAYS_TO_SHIP} AS days_to_ship")


def line_sales(
    tables: Tables,
    *attributes: str,
    filters: Filters = Filters(),
    by_order: bool = False,
) -> DataFrame:
    """Return order lines matching `filters` (by default, all dated lines), with `attributes`."""
    required_columns = list(dict.fromkeys([*attributes, *filters.selections]))
    return apply_filters(
        order_lines(tables, required_columns, by_order=by_order), filters
    )


def order_sales(
    tables: Tables, *attributes: str, filters: Filters = Filters()
) -> DataFrame:
    """Aggregate the lines matching `filters` by order, for reports with no product breakdown.

    Lines are pre-aggregated before the shuffle, so large orders do not cause skew. The result has
    one row per header, so an order can appear more than once; see `measures.DISTINCT_ORDERS`.
    """
    lines_df = tables["order_details"]
    line_selections = filters.line_selections
    if line_selections:
        details_skew = get_table_skew(tables, "order_details")
        lines_df = join_dimensions(
            details_skew, tables, dimensions.LINE_DIMENSIONS, line_selections
        )
        lines_df = lines_df.filter(build_filter_condition(line_selections))
    subtotals_df = aggregate(
        with_amounts(lines_df), ["order_id"], [LINE_COUNT, *LINE_SUM_MEASURES]
    )
    order_filters = replace(filters, category=None, product=None)
    headers_df = apply_filters(
        orders(tables, *attributes, *order_filters.selections), order_filters
    ).selectExpr(
        "order_id", *ORDER_COLUMNS, *attributes, f"{DAYS_TO_SHIP} AS days_to_ship"
    )
    return headers_df.join(subtotals_df, "order_id").selectExpr(
        "*",
        "1L AS orders",
        "IF(days_to_ship IS NULL, 0, line_count) AS shipped_lines",
        "days_to_ship * line_count AS ship_days",
    )


def get_used_dimension_values(tables: Tables, *attributes: str) -> DataFrame:
    """Return the values of `attributes` and `order_date` that are referenced by order lines.

    Each row holds one sold product, customer, employee, shipper or date; other columns are null.
    Keys are deduplicated before the dimension joins, so attributes are never shuffled with lines.
    """
    details_skew = get_table_skew(tables, "order_details")
    columns = [*(dim.foreign_key for dim in dimensions.ORDER_DIMENSIONS), "order_date"]
    lines_df = _join_orders(
        details_skew.rows,
        details_skew,
        tables["order_headers"].select("order_id", *columns),
    )
    columns.append("product_id")
    grouped = lines_df.groupingSets([[column] for column in columns], *columns)
    keys_df = stage(grouped.count().drop("count"))

    value_dfs = [keys_df.select("order_date")]
    for hierarchy in (
        *([dim] for dim in dimensions.ORDER_DIMENSIONS),
        dimensions.LINE_DIMENSIONS,
    ):
        key = hierarchy[0].foreign_key
        value_dfs.append(
            join_dimensions(
                drop_null_keys(keys_df.select(key), [key]),
                tables,
                hierarchy,
                attributes,
            )
        )
    return union_all(value_dfs).select(*attributes, "order_date")


def product_catalog(tables: Tables, *attributes: str) -> DataFrame:
    """Return all products, sold or not, with their category and requested supplier attributes."""
    columns = [*dimensions.CATALOG_COLUMNS, *attributes]
    dims = [dimensions.CATEGORY, dimensions.SUPPLIER]
    return join_dimensions(tables["products"], tables, dims, columns).selectExpr(
        *columns
    )
