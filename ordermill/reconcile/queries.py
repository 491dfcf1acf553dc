"""Reconciliation queries for a folder containing source tables and their warehouse copies."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.grouping import union_with_labels
from ordermill.plans.views import publish_in_place
from ordermill.reconcile import (
    audits,
    dashboards,
    double_entries,
    profiles,
    rows,
    spellings,
    totals,
)
from ordermill.reports.pages import Dashboard
from ordermill.schemas import SUPPLIERS, WAREHOUSE_COPIES
from ordermill.sources.parquet import ParquetSource


def _load_source_and_target(
    spark: SparkSession, folder: str
) -> tuple[ParquetSource, ParquetSource]:
    return ParquetSource(spark, folder), ParquetSource(
        spark, folder, file_names=WAREHOUSE_COPIES
    )


def _compare_each_table(
    spark: SparkSession,
    folder: str,
    compare: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    source, target = _load_source_and_target(spark, folder)
    results_by_table = {
        name: compare(source[name], target[name]) for name in WAREHOUSE_COPIES
    }
    return union_with_labels(results_by_table, "table_name")


def verify_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the warehouse against eight row counts and five control totals, and report status."""
    source, target = _load_source_and_target(spark, folder)
    warehouse = publish_in_place(target)
    warehouse.attach(SUPPLIERS, target.path(SUPPLIERS.name))
    return totals.verify_migration(source, warehouse)


def reconcile_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the five control totals between source and warehouse for each order month."""
    return totals.reconcile_by_month(*_load_source_and_target(spark, folder))


def reconcile_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that are missing, extra, duplicated or changed in the warehouse."""
    source, target = _load_source_and_target(spark, folder)
    return rows.compare_by_key(
        source["order_headers"], target["order_headers"], "order_id"
    )


def reconcile_line_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines whose occurrence counts differ between source and warehouse."""
    source, target = _load_source_and_target(spark, folder)
    return rows.compare_keyless(source["order_details"], target["order_details"])


def reconcile_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and warehouse null counts, distinct counts and string lengths per column."""
    return _compare_each_table(spark, folder, profiles.compare_column_profiles)


def reconcile_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and warehouse content fingerprints for each range of 100 order IDs."""
    return _compare_each_table(
        spark, folder, lambda *dfs: rows.compare_id_ranges(*dfs, "order_id")
    )


def reconcile_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """Compare every dashboard metric between source and warehouse."""
    return dashboards.compare_dashboards(
        *map(Dashboard.of_tables, _load_source_and_target(spark, folder))
    )


def double_entered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find warehouse orders duplicated under a different ID, each with its original order ID."""
    _, target = _load_source_and_target(spark, folder)
    return double_entries.find_duplicate_orders(
        target["order_headers"], target["order_details"]
    )


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants that split a report group, each with its most common spelling."""
    return spellings.find_name_variants(ParquetSource(spark, folder))


def reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and dangling foreign keys for every relationship in the schema."""
    return audits.audit_relationships(ParquetSource(spark, folder))


def view_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lines and revenue retained in the view, headline metrics and each breakdown."""
    return audits.audit_view_losses(ParquetSource(spark, folder))
