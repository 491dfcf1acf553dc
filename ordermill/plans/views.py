"""The two warehouse views exposed to dashboards and SQL users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import NotPublishedError
from ordermill.functions.amounts import DAYS_TO_SHIP, LINE_AMOUNTS
from ordermill.operators.columns import coerce_dates, lowercase_columns
from ordermill.operators.joins import SORT_WEIGHT, HotKeys, can_broadcast
from ordermill.plans import dimensions
from ordermill.plans.dimensions import CATEGORY, PRODUCT, Dimension
from ordermill.plans.skew import get_table_skew, choose_salt_columns
from ordermill.schemas import ORDER_DETAILS, ORDER_HEADERS, SOURCE_TABLES, TableSpec
from ordermill.session import run_concurrently
from ordermill.sources.parquet import ParquetSource
from ordermill.sources.warehouse import Warehouse

ORDER_LINES = "order_lines"
PRODUCT_CATALOG = "product_catalog"


def _join_sql(
    left_sql: str,
    join_type: str,
    right_sql: str,
    hot_keys: HotKeys,
    salt_columns: Sequence[str],
    num_tasks: int | None,
) -> str:
    """Build the SQL equivalent of `lookup_join` for two subqueries."""
    columns, join_keys = "*", hot_keys.key
    if hot_keys:
        columns = "* EXCEPT (salt)"
        join_keys = f"{hot_keys.key}, salt"
        left_sql = f"SELECT *, {hot_keys.salt(salt_columns)} AS salt FROM ({left_sql})"
        right_sql = f"SELECT *, {hot_keys.every_salt()} AS salt FROM ({right_sql})"
    if num_tasks:
        repartition_sql = f"SELECT /*+ REPARTITION({num_tasks}, {join_keys}) */ * FROM"
        left_sql = f"{repartition_sql} ({left_sql})"
        right_sql = f"{repartition_sql} ({right_sql})"
    return f"SELECT {columns} FROM ({left_sql}) {join_type} JOIN ({right_sql}) USING ({join_keys})"


def _join_dimensions_sql(
    warehouse: Warehouse, spec: TableSpec, dims: Sequence[Dimension]
) -> str:
    """Build the SQL equivalent of `star.join_dimensions` for all attributes of `dims`."""
    query = f"SELECT * FROM {warehouse.qualified(spec.name)}"
    joined_subdims = []
    for dim in dims:
        if dim in joined_subdims:
            continue
        key = dim.foreign_key
        columns = dim.select_list(dim.attributes)
        dim_df = warehouse[dim.table.name].selectExpr(*columns)
        subdims, hot_keys, salt_columns, num_tasks = [], HotKeys(key), [], None
        if key in spec.columns and not can_broadcast(dim_df):
            subdims = [other for other in dims if other.foreign_key in dim.attributes]
            skew = get_table_skew(warehouse, spec.name)
            hot_keys = skew.to_salt(dim_df, key)
            num_tasks = skew.tasks_to_join(dim_df, SORT_WEIGHT)
            salt_columns = choose_salt_columns(skew, hot_keys, spec.columns)
        columns += [name for subdim in subdims for name in subdim.attributes]
        enriched_sql = _join_dimensions_sql(warehouse, dim.table, subdims)
        dim_sql = f"SELECT {', '.join(columns)} FROM ({enriched_sql})"
        query = _join_sql(query, "LEFT", dim_sql, hot_keys, salt_columns, num_tasks)
        joined_subdims = joined_subdims + subdims
    return query


def _order_lines_sql(warehouse: Warehouse) -> str:
    metric_exprs = {**LINE_AMOUNTS, "days_to_ship": DAYS_TO_SHIP}
    columns = [
        *ORDER_DETAILS.columns,
        *dimensions.ORDER_COLUMNS,
        *dimensions.LINE_ATTRIBUTES,
        *(f"{sql} AS {name}" for name, sql in metric_exprs.items()),
    ]
    lines_sql = _join_dimensions_sql(warehouse, ORDER_DETAILS, [PRODUCT, CATEGORY])
    orders_sql = _join_dimensions_sql(
        warehouse, ORDER_HEADERS, dimensions.ORDER_DIMENSIONS
    )
    details_skew = get_table_skew(warehouse, ORDER_DETAILS.name)
    headers_df = warehouse[ORDER_HEADERS.name]
    hot_keys = details_skew.to_salt(headers_df, "order_id")
    num_tasks = details_skew.tasks_to_join(headers_df)
    joined_sql = _join_sql(
        lines_sql, "INNER", orders_sql, hot_keys, ORDER_DETAILS.columns, num_tasks
    )
    return f"SELECT {', '.join(columns)} FROM ({joined_sql})"


def _product_catalog_sql(warehouse: Warehouse) -> str:
    products_sql = _join_dimensions_sql(warehouse, PRODUCT.table, [CATEGORY])
    return f"SELECT {', '.join(dimensions.CATALOG_COLUMNS)} FROM ({products_sql})"


_DEFINITIONS = {ORDER_LINES: _order_lines_sql, PRODUCT_CATALOG: _product_catalog_sql}
_INPUTS = {
    ORDER_LINES: [spec for spec in SOURCE_TABLES if spec.name != "suppliers"],
    PRODUCT_CATALOG: [PRODUCT.table, CATEGORY.table],
}
VIEWS = tuple(_DEFINITIONS)


def publish_views(warehouse: Warehouse, views: Sequence[str] = VIEWS) -> None:
    """Create or replace the views over the warehouse tables.

    Joins with large tables are sized and salted for the current table releases. If a reload adds
    rows or changes the hot keys, the views stay correct; republish them to rebalance the joins.
    """
    for view in views:
        query = _DEFINITIONS[view](warehouse)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.qualified(view)} AS {query}"
        )


def open_warehouse(
    spark: SparkSession, location: str, namespace: str = "sales"
) -> Warehouse:
    """Open a warehouse and recreate missing views, which do not persist without a metastore."""
    warehouse = Warehouse(spark, location, namespace)
    if all(spec.name in warehouse for spec in SOURCE_TABLES):
        existing_views = {
            view
            for view in VIEWS
            if spark.catalog.tableExists(warehouse.qualified(view))
        }
        publish_views(warehouse, [view for view in VIEWS if view not in existing_views])
    return warehouse


def publish_in_place(source: ParquetSource, views: Sequence[str] = VIEWS) -> Warehouse:
    """Publish views over the source files in a new namespace, without copying the data."""
    warehouse = Warehouse.scratch(source.spark, "views")
    required_specs = [
        spec for spec in SOURCE_TABLES if any(spec in _INPUTS[view] for view in views)
    ]
    run_concurrently(
        source.spark,
        lambda spec: warehouse.attach(spec, source.path(spec.name)),
        required_specs,
    )
    publish_views(warehouse, views)
    return warehouse


def require_views(warehouse: Warehouse, views: Sequence[str] = VIEWS) -> None:
    """Raise NotPublishedError if a view is missing, such as before the initial load completes."""
    for view in views:
        if not warehouse.spark.catalog.tableExists(warehouse.qualified(view)):
            raise NotPublishedError(
                f"The view {view} is missing from {warehouse.namespace}. Run the migration first."
            )


def load_view(warehouse: Warehouse, view: str) -> DataFrame:
    """Load a view by name, lowercasing column names and casting date columns to the date type."""
    require_views(warehouse, [view])
    return coerce_dates(
        lowercase_columns(warehouse.spark.table(warehouse.qualified(view)))
    )


def load_order_lines(warehouse: Warehouse) -> DataFrame:
    """Load all order lines with their order, customer, employee, shipper, product and amounts."""
    return load_view(warehouse, ORDER_LINES)


def load_product_catalog(warehouse: Warehouse) -> DataFrame:
    """Load all products with their price, stock and category."""
    return load_view(warehouse, PRODUCT_CATALOG)
