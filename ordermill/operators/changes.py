"""Derive each order's state from a change data capture (CDC) log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ranking import top_k

DELETE = "D"
_LOG_COLUMNS = ("change_id", "changed_at", "change_type")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each order's latest state by `change_id`, ignoring timestamps and arrival order."""
    return changes_to_states(
        top_k(changes, [F.desc("change_id")], 1, ["order_id"]).drop("position")
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each change to the resulting order state, with `last_change_id` and `is_deleted`.

    A delete becomes a tombstone whose value columns are null.
    """
    value_columns = [
        column
        for column in changes.columns
        if column not in (*_LOG_COLUMNS, "order_id")
    ]
    is_deleted = f"change_type <=> '{DELETE}'"
    return changes.selectExpr(
        "order_id",
        *(f"IF({is_deleted}, NULL, {column}) AS {column}" for column in value_columns),
        "change_id AS last_change_id",
        f"{is_deleted} AS is_deleted",
    )


def filter_newer_changes(updates: DataFrame, current_state: DataFrame) -> DataFrame:
    """Keep the `updates` for new orders or with a higher `last_change_id` than in `current_state`."""
    applied_ids = current_state.selectExpr("order_id", "last_change_id AS _applied")
    return (
        updates.join(applied_ids, "order_id", "left")
        .filter("_applied IS NULL OR last_change_id > _applied")
        .drop("_applied")
    )
