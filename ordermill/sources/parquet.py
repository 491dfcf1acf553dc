"""Read source tables from a folder of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.columns import conform_to_schema
from ordermill.schemas import SPECS


@dataclass(frozen=True)
class ParquetSource:
    """A source that reads each table from `<name>.parquet`, either a file or a folder of files.

    Tables are read with their declared schemas, so no file is opened until a job runs and missing
    columns are read as null. With `strict`, which loads should use, the file schema is validated
    first and a missing column raises an error. `file_names` overrides the file name for tables
    stored under a different name.
    """

    spark: SparkSession
    folder: str
    strict: bool = False
    file_names: Mapping[str, str] = field(default_factory=dict)
    _notes: dict[str, dict] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def notes(self, name: str) -> dict:
        """Return the dict in which jobs cache a table's statistics, such as its hot keys."""
        return self._notes.setdefault(name, {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{self.file_names.get(name, name)}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        spec = SPECS[name]
        if self.strict:
            return conform_to_schema(self.spark.read.parquet(self.path(name)), spec)
        return self.spark.read.schema(spec.ddl).parquet(self.path(name))
