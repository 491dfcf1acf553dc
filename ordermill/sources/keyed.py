"""Warehouse tables that support per-order upserts and deletes without a full rewrite."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.grouping import union_all
from ordermill.sources.edits import (
    EDIT_NUMBER,
    EDITS_PROPERTY,
    IS_MARKER,
    KEY,
    latest_edits_sql,
)
from ordermill.sources.warehouse import Release, Warehouse

_PARTITION = "append"


@dataclass(frozen=True)
class OrderTable:
    """A merge-on-read table that stores changed orders in a small, separate edits table.

    Write volume is proportional to the orders affected, however scattered their IDs are, and the
    base files are left untouched. Both DataFrame and SQL reads see the merged table. Reads require
    a join with the edits until `fold` compacts them into the base table.
    """

    warehouse: Warehouse
    name: str

    @property
    def edits(self) -> str:
        return f"{self.name}_edits"

    @property
    def has_edits(self) -> bool:
        return EDITS_PROPERTY in self.warehouse.properties(self.name)

    @property
    def properties(self) -> dict:
        """The base table's properties, overridden by those of its edits table."""
        edits_properties = (
            self.warehouse.properties(self.edits) if self.has_edits else {}
        )
        return self.warehouse.properties(self.name) | edits_properties

    def declare(self, ddl: str, keep_existing: bool = True) -> None:
        """Create an empty table, by default only if it doesn't already exist."""
        if self.name not in self.warehouse or not keep_existing:
            self.warehouse.publish(self.name, Release(ddl, {}))

    def create(self, rows: DataFrame, **properties) -> None:
        """Create or overwrite the table with `rows`."""
        self.warehouse.replace(self.name, rows, **properties)

    def read(self) -> DataFrame:
        return self.warehouse[self.name]

    def upsert(
        self, rows: DataFrame, deleting: DataFrame | None = None, **properties
    ) -> None:
        """Atomically replace all rows of the orders in `rows` and delete the orders in `deleting`.

        If an order is in both, `rows` takes precedence. New columns are null for existing rows.
        """
        base_release = self.warehouse.release(self.name)
        base_df = self.warehouse.read(base_release)
        aligned_df = union_all([base_df.filter("false"), rows])
        parts = [aligned_df.withColumn(IS_MARKER, F.lit(False))]
        if deleting is not None:
            parts.append(deleting.selectExpr(KEY, f"true AS {IS_MARKER}"))
        edit_number = self.properties.get("appends", 0) + 1
        edit_df = union_all(parts).selectExpr("*", f"{edit_number}L AS {EDIT_NUMBER}")
        if not self.has_edits or aligned_df.columns != base_df.columns:
            self._open_edits(
                replace(base_release, ddl=_to_nullable_ddl(aligned_df)),
                f"{_to_nullable_ddl(edit_df)},{_PARTITION} BIGINT",
            )
        self.warehouse.append(self.edits, edit_df, _drop_superseded_edits, **properties)

    def fold(self) -> None:
        """Compact the edits into the base table, so that reads no longer need a merge."""
        if self.has_edits:
            stale_keys = (EDITS_PROPERTY, "appends", "notes")
            retained_properties = {
                name: value
                for name, value in self.properties.items()
                if name not in stale_keys
            }
            self.create(self.read(), **retained_properties)
            empty_release = replace(self.warehouse.release(self.edits), folders={})
            self.warehouse.publish(self.edits, empty_release)

    def _open_edits(self, base_release: Release, edits_ddl: str) -> None:
        """Publish both tables' schemas for the next edit, discarding edits from an earlier load."""
        empty_release = Release(edits_ddl, {}, _PARTITION)
        edits_release = (
            self.warehouse.release(self.edits) if self.has_edits else empty_release
        )
        self.warehouse.publish(self.edits, replace(edits_release, ddl=edits_ddl))
        self.warehouse.publish(self.name, base_release, **{EDITS_PROPERTY: self.edits})


def _to_nullable_ddl(rows: DataFrame) -> str:
    return rows.schema.toNullable().toDDL()


def _drop_superseded_edits(edits: DataFrame) -> DataFrame:
    return edits.sparkSession.sql(latest_edits_sql("{edits}"), edits=edits).select(
        *edits.columns
    )
