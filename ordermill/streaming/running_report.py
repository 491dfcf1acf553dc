"""Reports that are maintained incrementally by applying per-batch deltas."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.amounts import merge_exact_sums
from ordermill.operators.grouping import union_all
from ordermill.schemas import Tables
from ordermill.streaming.job import StreamJob, skip_batch


class RunningReport(StreamJob):
    """A report of additive measures grouped by the `by` columns. `amounts` are exact sums."""

    by: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()

    def add_up(self, df: DataFrame) -> DataFrame:
        sums = (
            F.expr(
                merge_exact_sums(name) if name in self.amounts else f"sum({name})"
            ).alias(name)
            for name in df.columns
            if name not in self.by
        )
        return df.groupBy(*self.by).agg(*sums)

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Merge deltas into the stored report."""
        combined_df = self.warehouse[self.name].unionByName(deltas_df)
        self.warehouse.replace(self.name, self.add_up(combined_df), batch_id=batch_id)


class PerOrderReport(RunningReport):
    """A running report that depends on per-order state held in Spark's state store.

    An order's rows can arrive arbitrarily late, so state is never evicted. However, each batch is
    pre-aggregated to one row per order before the shuffle and only accesses those orders' state.

    `remembered` defines cumulative SQL aggregates over all of an order's rows, and `arrived`
    defines aggregates over its rows in the current batch.
    """

    remembered: dict[str, str]
    arrived: dict[str, str]

    @abstractmethod
    def rows(self, streams: Tables) -> DataFrame:
        """Return the input stream, which must have an `order_id` column."""

    @abstractmethod
    def deltas(self, orders_df: DataFrame) -> DataFrame:
        """Compute report deltas from the cumulative and batch aggregates of a batch's orders."""

    def events(self, streams: Tables) -> DataFrame:
        input_df = self.rows(streams)
        state_aggregates = (
            F.expr(sql).alias(name) for name, sql in self.remembered.items()
        )
        return union_all(
            [input_df.groupBy("order_id").agg(*state_aggregates), input_df]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.lacks(self.name, batch_id):
            skip_batch(batch_df)
            return
        orders_df = batch_df.groupBy("order_id").agg(
            *(F.max(name).alias(name) for name in self.remembered),
            *(F.expr(sql).alias(name) for name, sql in self.arrived.items()),
        )
        self.add(self.deltas(orders_df), batch_id)
