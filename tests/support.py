"""Helpers for building small tables and comparing results."""

import datetime
import math
import os
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordermill import Warehouse
from ordermill.plain_sql import load_plain_sql
from ordermill.schemas import SPECS, WAREHOUSE_COPIES

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
_FILE_SPECS = SPECS | {copy: SPECS[name] for name, copy in WAREHOUSE_COPIES.items()}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_date(text: str | None) -> datetime.date | None:
    return text and datetime.date.fromisoformat(text)


def _build_arrow_table(column_types: Mapping[str, str], records: Iterable) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_dataframe(spark: SparkSession, ddl: str, records: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a record are null."""
    column_types = dict(column.split() for column in ddl.split(","))
    return spark.createDataFrame(_build_arrow_table(column_types, records), ddl)


def table(spark: SparkSession, name: str, records: Iterable) -> DataFrame:
    """Create a DataFrame with the named source table's schema from tuples or dicts."""
    return create_dataframe(spark, SPECS[name].ddl, records)


def write_table(path: Path, name: str, records: Iterable) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(_FILE_SPECS[name].types, records), path)


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write every table as Parquet and return the directory. Tables not in `tables` are empty."""
    for name in _FILE_SPECS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _sort_key(row: tuple) -> tuple:
    def non_float_key(value) -> tuple:
        return (0, "") if value is None or isinstance(value, float) else (1, value)

    float_keys = tuple(
        round(value, 4) if isinstance(value, float) else -math.inf for value in row
    )
    return tuple(map(non_float_key, row)), float_keys


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert rows match in any order, including duplicates, allowing for float summation error."""
    double_mask = [dtype == "double" for _, dtype in df.dtypes]
    coerced_rows = (
        tuple(
            float(value) if is_double and value is not None else value
            for value, is_double in zip(row, double_mask, strict=True)
        )
        for row in expected
    )
    actual_rows = rows(df)
    expected_rows = sorted(coerced_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def run_duckdb_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for name in _FILE_SPECS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement)


def assert_matches_plain_sql(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    """Assert the query returns the same schema and rows as its plain SQL equivalent in DuckDB."""
    result_df = query(spark, data_dir)
    expected = run_duckdb_sql(data_dir, load_plain_sql(query))
    duckdb_types = (str(dtype).lower() for dtype in expected.types)
    expected_dtypes = [
        (name, _DUCKDB_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_rows(result_df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def get_total_rows_read(spark: SparkSession) -> int:
    """Return the cumulative number of rows read from storage by all tasks in the local session."""
    executor_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    return executor_sources.head().metricRegistry().counter("recordsRead").getCount()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def fail_before_publishing(failing_table: str | None):
    """Return a patch that fails a job after it writes `failing_table` but before publishing it."""
    original_publish = Warehouse.publish

    def publish_or_fail(warehouse, name, release, **properties):
        if name == failing_table:
            raise SimulatedJobFailure
        original_publish(warehouse, name, release, **properties)

    return mock.patch.object(Warehouse, "publish", publish_or_fail)
