"""Order history (SCD Type 2), preserving the versions that reloads and upserts overwrite."""

from pyspark.sql import DataFrame

from ordermill.operators.changes import DELETE
from ordermill.operators.grouping import union_all
from ordermill.operators.ranking import add_row_numbers
from ordermill.schemas import ORDER_HEADERS
from ordermill.sources.warehouse import Warehouse

HISTORY_TABLE = "order_history"

_STATE_STRUCT_SQL = f"struct({', '.join(ORDER_HEADERS.columns[1:])})"


def build_order_history(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per order version, with its validity period.

    An order's initial state is its row in `headers`, if any, and `changes` are applied in
    `change_id` order. No-op changes are ignored. Consecutive states are matched by a self-join on
    sequence number rather than a window, to handle changes that are heavily skewed to one order.
    """
    initial_states = headers.selectExpr("order_id", f"{_STATE_STRUCT_SQL} AS state")
    change_events = changes.selectExpr(
        "order_id",
        "change_id",
        "changed_at",
        f"IF(change_type = '{DELETE}', NULL, {_STATE_STRUCT_SQL}) AS state",
    ).distinct()
    changed_ids = changes.select("order_id").distinct()
    events = _with_sequence_numbers(
        union_all(
            [initial_states.join(changed_ids, "order_id", "left_semi"), change_events]
        )
    )
    previous_states = events.selectExpr(
        "order_id", "position + 1 AS position", "state AS earlier"
    )
    transitions = events.join(previous_states, ["order_id", "position"], "left")
    state_changes = transitions.filter("NOT state <=> earlier")
    states = _with_sequence_numbers(
        state_changes.drop("position", "earlier"), accumulate="int(state IS NOT NULL)"
    )
    end_times = states.selectExpr(
        "order_id",
        "position - 1 AS position",
        "changed_at AS valid_to",
        "true AS has_ended",
    )
    versions = states.join(end_times, ["order_id", "position"], "left").filter(
        "state IS NOT NULL"
    )
    return union_all(
        [versions, initial_states.join(changed_ids, "order_id", "left_anti")]
    ).selectExpr(
        "order_id",
        "state.*",
        "int(coalesce(sum_before, 0) + 1) AS version",
        "change_id",
        "changed_at AS valid_from",
        "valid_to",
        "has_ended IS NULL AS is_current",
    )


def store_order_history(
    headers: DataFrame, changes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the warehouse's history table and return the stored table."""
    return warehouse.replace(HISTORY_TABLE, build_order_history(headers, changes))


def _with_sequence_numbers(
    events: DataFrame, accumulate: str | None = None
) -> DataFrame:
    """Number each order's events by `change_id`. It is null for header rows, which sort first."""
    return add_row_numbers(events, ["change_id"], ["order_id"], accumulate)
