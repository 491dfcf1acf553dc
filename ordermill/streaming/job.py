"""Shared streaming infrastructure: typed file sources, checkpointing and exactly-once batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.schemas import SPECS, Tables
from ordermill.sources.keyed import OrderTable
from ordermill.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class LandingFolder:
    """A landing zone for Parquet files, with one subfolder named after each table.

    The subfolders must exist when a job starts, and each file must be added atomically.
    """

    def __init__(self, spark: SparkSession, folder: str, files_per_batch: int = 1000):
        self.spark = spark
        self.folder = folder
        self.files_per_batch = files_per_batch

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(SPECS[name].ddl)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path(name)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def skip_batch(batch_df: DataFrame) -> None:
    """Discard a replayed batch. It must still be evaluated, or the state store won't advance."""
    batch_df.write.format("noop").mode("append").save()


class StreamJob(ABC):
    """Base class for jobs that apply a stream to the warehouse table `name` in micro-batches.

    Spark replays an incomplete batch after a restart. Each table commits its last batch ID
    atomically with the data, which makes replays idempotent. The checkpoint is also stored in the
    warehouse, so it stays with the tables.
    """

    name: str

    def __init__(self, warehouse: Warehouse, static_tables: Tables | None = None):
        """`static_tables` provides the non-streaming tables and defaults to `warehouse`."""
        self.warehouse = warehouse
        self.at_rest = warehouse if static_tables is None else static_tables

    @property
    def tables(self) -> list[str]:
        """The warehouse tables that the job writes."""
        return [self.name]

    @abstractmethod
    def prepare(self) -> None:
        """Create the job's tables if they don't exist. Called on every start."""

    @abstractmethod
    def events(self, streams: Tables) -> DataFrame:
        """Return the stream to consume. For aggregations, each batch holds the updated rows."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the batch to each table that has not yet committed it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def lacks(self, table: str, batch_id: int) -> bool:
        return (
            OrderTable(self.warehouse, table).properties.get("batch_id", -1) < batch_id
        )

    def start(
        self,
        streams: Tables,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Process available data and stop, or run at a `trigger_interval` such as '5 minutes'.

        The shuffle partition count is fixed on a stream's first run, and stateful partitions can't
        be coalesced. Set `partitions` if the session's setting is tuned for larger jobs.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Defer cleanup by one batch so readers of the previous snapshot have time to finish.
            for table in self.tables:
                self.warehouse.remove_own_superseded(table)
            self.apply(batch_df, batch_id)

        self.prepare()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        update_writer = self.events(streams).writeStream.outputMode("update")
        writer = update_writer.foreachBatch(process_batch).trigger(**trigger)
        checkpoint_path = f"{self.warehouse.folder.url}/streams/{self.name}"
        if partitions is None:
            return writer.start(checkpointLocation=checkpoint_path)
        conf = self.warehouse.spark.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, partitions)
        try:
            return writer.start(checkpointLocation=checkpoint_path)
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def catch_up(self, streams: Tables) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(streams).awaitTermination()
        return self.result()
