"""Maintain the latest state of each changed order from a CDC stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.changes import changes_to_states
from ordermill.schemas import ORDER_HEADERS, Tables
from ordermill.sources.keyed import OrderTable
from ordermill.sources.shared import materialize
from ordermill.streaming.job import StreamJob, skip_batch

_STATE_DDL = f"{ORDER_HEADERS.ddl}, last_change_id bigint, is_deleted boolean, change_count bigint"


class OrderStates(StreamJob):
    """Upserts changes into one row per order, keeping the version with the highest `change_id`.

    Deleted orders remain as tombstones so that an older, late-arriving change can't restore them.
    Spark's state store holds each order's state and every change ID seen, so `change_count` counts
    duplicate deliveries once. There is no watermark because late changes must never be dropped.
    Each batch writes only the orders it changes and reads no tables.
    """

    name = "order_states"

    @property
    def _table(self) -> OrderTable:
        return OrderTable(self.warehouse, self.name)

    @property
    def tables(self) -> list[str]:
        return [self._table.edits]

    def prepare(self) -> None:
        self._table.declare(_STATE_DDL)

    def events(self, streams: Tables) -> DataFrame:
        versions_df = changes_to_states(
            streams["order_changes"].dropDuplicates(["change_id"])
        )
        state = F.struct(*versions_df.drop("order_id").columns)
        latest_df = versions_df.groupBy("order_id").agg(
            F.max_by(state, "last_change_id").alias("state"),
            F.count("*").alias("change_count"),
        )
        return latest_df.select("order_id", "state.*", "change_count")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.lacks(self.name, batch_id):
            self._table.upsert(materialize(batch_df), batch_id=batch_id)
        else:
            skip_batch(batch_df)

    def result(self) -> DataFrame:
        return self._table.read()
