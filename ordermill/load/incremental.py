"""Incrementally update stored orders and order lines without a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.changes import get_latest_changes, filter_newer_changes
from ordermill.operators.joins import lookup_join
from ordermill.reconcile.rows import compare_by_key, compare_fingerprints
from ordermill.reconcile.status import OK
from ordermill.sources.edits import KEY
from ordermill.sources.keyed import OrderTable
from ordermill.sources.shared import stage


def merge_orders(source: DataFrame, target: OrderTable) -> DataFrame:
    """Sync the target table to match the source exactly, writing only the orders that differ.

    Returns the merged table with each order's `action` ('inserted', 'updated' or 'unchanged'), and
    the ids of the 'deleted' orders. Deduplicating an order's rows counts as an update.
    """
    differences = stage(
        compare_by_key(source, target.read(), KEY).selectExpr(
            KEY,
            "decode(status, 'missing', 'inserted', 'extra', 'deleted', 'updated') AS action",
        )
    )
    upserts = source.join(differences, KEY, "left_semi")
    target.upsert(upserts, deleting=differences.filter("action = 'deleted'"))
    merged = target.read().select(*source.columns).join(differences, KEY, "full")
    return merged.withColumn("action", F.expr("coalesce(action, 'unchanged')"))


def repair_lines(source: DataFrame, target: OrderTable) -> DataFrame:
    """Sync an order-line table to match the source exactly, writing only the orders that differ.

    Lines have no primary key, so any mismatch replaces all of that order's lines. Returns the
    repaired orders with their stored line counts before and after.
    """
    comparison = compare_fingerprints(source, target.read(), KEY, F.col(KEY))
    mismatched_orders = stage(
        comparison.filter(f"status != '{OK}'").selectExpr(
            KEY, "target_rows AS lines_before"
        )
    )
    upserts = lookup_join(
        source, mismatched_orders.select(KEY), KEY, "inner", spread_by=source.columns
    )
    target.upsert(upserts, deleting=mismatched_orders)
    line_counts = target.read().groupBy(KEY).agg(F.count("*").alias("lines_after"))
    return mismatched_orders.join(line_counts, KEY, "left").fillna(0)


def apply_changes(changes: DataFrame, target: OrderTable) -> DataFrame:
    """Apply a full or partial change log and return the target table with `last_change_id`.

    A tracking table records the last change applied to each order, including deleted orders, so
    duplicate or late-arriving changes can't overwrite newer data or restore deleted orders, even
    across runs. It is written last: if the job fails between the two writes, a rerun reapplies the
    same changes.
    """
    tracking_table = OrderTable(target.warehouse, f"{target.name}_applied_changes")
    # A full reload clears this flag, which invalidates the previously tracked changes.
    is_tracked = target.properties.get("tracks_changes", False)
    tracking_table.declare(
        f"{KEY} bigint, last_change_id bigint", keep_existing=is_tracked
    )
    latest_changes = stage(
        filter_newer_changes(get_latest_changes(changes), tracking_table.read())
    )
    upserts = latest_changes.filter("NOT is_deleted").drop("is_deleted")
    target.upsert(
        upserts, deleting=latest_changes.filter("is_deleted"), tracks_changes=True
    )
    tracking_table.upsert(latest_changes.select(KEY, "last_change_id"))
    return target.read()
