"""Merge-on-read SQL that applies a small edits table to a large, immutable base table.

Each edit has a sequence number. For every affected order it holds all of the new rows, or a
tombstone if none remain. An order's latest edit supersedes its rows in the base table.
"""

from collections.abc import Sequence

KEY = "order_id"
EDIT_NUMBER = "edit_number"
IS_MARKER = "is_marker"
# Release property that holds the name of the edits table. A full reload doesn't preserve it.
EDITS_PROPERTY = "edits"


def latest_edits_sql(edits_table: str) -> str:
    """Return SQL that selects the rows of each order's latest edit, including tombstones."""
    latest_sql = f"SELECT {KEY}, max({EDIT_NUMBER}) AS {EDIT_NUMBER} FROM {edits_table} GROUP BY {KEY}"
    return f"SELECT * FROM {edits_table} LEFT SEMI JOIN ({latest_sql}) USING ({KEY}, {EDIT_NUMBER})"


def apply_edits_sql(base_table: str, edits_table: str, columns: Sequence[str]) -> str:
    """Return SQL that selects `columns` from `base_table` with `edits_table` applied."""
    select_list = ", ".join(f"`{column}`" for column in columns)
    edited_orders_sql = f"SELECT DISTINCT {KEY} FROM {edits_table}"
    return (
        f"SELECT {select_list} FROM {base_table} LEFT ANTI JOIN ({edited_orders_sql}) USING ({KEY}) UNION ALL "
        f"SELECT {select_list} FROM ({latest_edits_sql(edits_table)}) WHERE NOT {IS_MARKER}"
    )
