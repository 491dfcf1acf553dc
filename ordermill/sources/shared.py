"""Store intermediate results in the shared folder so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import SharedFolderError
from ordermill.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Once a task has this many files open, it falls back to sorting its remaining rows.
MAX_OPEN_FILES = 8

Stage = Callable[[DataFrame], DataFrame]

_RUN_ID = uuid.uuid4().hex
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise SharedFolderError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="ordermill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


@cache
def _get_scratch_root(spark: SparkSession) -> str:
    root = Folder(
        spark, f"{get_shared_folder(spark)}/ordermill_{_RUN_ID}_{uuid.uuid4().hex[:8]}"
    )
    root.create_until_exit()
    return root.url


def is_scratch_path(url: str) -> bool:
    """Return whether a path is inside a scratch folder owned by this process."""
    return f"/ordermill_{_RUN_ID}_" in url


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder. It is deleted on application exit.

    The last path component is also a valid SQL identifier.
    """
    return f"{_get_scratch_root(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table.

    This costs slightly more than `materialize` but suits data that is joined repeatedly: Spark knows
    a table's actual size, whereas a checkpoint inherits an estimate that grows with every join.
    """
    return _read_staged(rows, new_scratch_path(rows.sparkSession, "stage"))


def stage_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Stage `rows` partitioned by a low-cardinality column to enable partition pruning.

    Tasks use concurrent output writers, because sorting by the column would buffer all their rows.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    original_setting = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        with releasing_shuffles(spark):
            rows.write.parquet(folder, partitionBy=partition_column, compression="zstd")
    finally:
        spark.conf.set(OPEN_FILES_SETTING, original_setting)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[Stage]:
    """Yield a staging function whose tables are deleted when the context exits.

    Use it for intermediate steps. A job's result must not depend on them, so write it with `stage`.
    """
    subfolder = f"steps_{uuid.uuid4().hex}"
    root = Folder(spark, _get_scratch_root(spark))
    try:
        yield lambda rows: _read_staged(
            rows, f"{root.url}/{subfolder}/{uuid.uuid4().hex}"
        )
    finally:
        root.remove(subfolder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in this context, without waiting for JVM GC."""
    # Contexts may overlap across threads, so they are counted. The last to exit restores the setting.
    with _shuffle_cleanup_lock:
        ref_count, original_setting = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_SETTING),
        )
        _shuffle_cleanup_state[spark] = ref_count + 1, original_setting
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_setting = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_setting
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_setting)


def _read_staged(rows: DataFrame, folder: str) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
