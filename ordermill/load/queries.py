"""Dry runs of the load jobs, which read a folder of source tables and write to a scratch warehouse.

Jobs that update an existing table work on a copy, so the source folder is never modified.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.load import history, incremental, snapshot, validation
from ordermill.load.order_totals import store_order_totals
from ordermill.plans import star, views
from ordermill.plans.dimensions import ORDER_COLUMNS
from ordermill.schemas import ORDER_DETAILS, ORDER_HEADERS, WAREHOUSE_COPIES, Tables
from ordermill.sources.keyed import OrderTable
from ordermill.sources.parquet import ParquetSource
from ordermill.sources.shared import new_scratch_path
from ordermill.sources.text import export_text, read_text
from ordermill.sources.warehouse import Warehouse

UNSOLD_PRODUCTS_SQL = f"""
    SELECT product_id, product_name, category_name, units_in_stock
    FROM {views.PRODUCT_CATALOG}
    LEFT ANTI JOIN (SELECT DISTINCT product_id FROM {views.ORDER_LINES}) USING (product_id)
"""


def _source(spark: SparkSession, folder: str) -> ParquetSource:
    return ParquetSource(spark, folder, strict=True)


def _get_stale_warehouse_source(spark: SparkSession, folder: str) -> ParquetSource:
    return ParquetSource(spark, folder, file_names=WAREHOUSE_COPIES)


def text_export_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Export the orders as delimited text and read them back. The round trip is lossless."""
    export_path = new_scratch_path(spark, "export")
    export_text(ParquetSource(spark, folder)["order_headers"], export_path)
    return read_text(spark, export_path, ORDER_HEADERS)


def order_lines_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order-line view and read it by name."""
    warehouse = views.publish_in_place(
        ParquetSource(spark, folder), [views.ORDER_LINES]
    )
    return views.load_order_lines(warehouse)


def product_catalog_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the product view and read it by name."""
    warehouse = views.publish_in_place(
        ParquetSource(spark, folder), [views.PRODUCT_CATALOG]
    )
    return views.load_product_catalog(warehouse)


def sql_over_views(
    spark: SparkSession, folder: str, statement: str = UNSOLD_PRODUCTS_SQL
) -> DataFrame:
    """Run SQL against the published views; by default, find the products that never sold."""
    return views.publish_in_place(ParquetSource(spark, folder)).sql(statement)


def order_lines_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write a snapshot of the order-line view, partitioned by month, and return its summary."""
    lines = star.order_lines(ParquetSource(spark, folder))
    stored_snapshot = snapshot.store_snapshot(
        lines, Warehouse.scratch(spark, "snapshot")
    )
    return snapshot.summarize_snapshot(stored_snapshot)


def refresh_changed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the stale warehouse, then refresh the monthly partitions that have changed."""

    def join_lines_to_orders(tables: Tables) -> DataFrame:
        return star.order_lines(tables, []).select(
            *ORDER_DETAILS.columns, *ORDER_COLUMNS
        )

    warehouse = Warehouse.scratch(spark, "snapshot")
    snapshot.store_snapshot(
        join_lines_to_orders(_get_stale_warehouse_source(spark, folder)), warehouse
    )
    current_lines = join_lines_to_orders(ParquetSource(spark, folder))
    return snapshot.refresh_changed_months(current_lines, warehouse)


def merge_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the source orders into the stale warehouse table and report each order's action."""
    target = OrderTable(Warehouse.scratch(spark, "merge"), "order_headers")
    target.create(_get_stale_warehouse_source(spark, folder)["order_headers"])
    return incremental.merge_orders(_source(spark, folder)["order_headers"], target)


def repair_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the warehouse's order lines only for orders whose lines differ from the source."""
    target = OrderTable(Warehouse.scratch(spark, "repair"), "order_details")
    target.create(_get_stale_warehouse_source(spark, folder)["order_details"])
    return incremental.repair_lines(_source(spark, folder)["order_details"], target)


def apply_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the source's change log to the loaded orders."""
    source = ParquetSource(spark, folder)
    target = OrderTable(Warehouse.scratch(spark, "catch_up"), "orders")
    target.create(source["order_headers"])
    return incremental.apply_changes(source["order_changes"], target)


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of every order, with its validity period."""
    source = ParquetSource(spark, folder)
    warehouse = Warehouse.scratch(spark, "history")
    return history.store_order_history(
        source["order_headers"], source["order_changes"], warehouse
    )


def validated_line_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order lines, quarantining invalid ones, and count them by outcome."""
    warehouse = Warehouse.scratch(spark, "validation")
    return validation.load_validated_lines(ParquetSource(spark, folder), warehouse)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Store one row per order with its line totals, freight and days to ship."""
    return store_order_totals(
        ParquetSource(spark, folder), Warehouse.scratch(spark, "totals")
    )
