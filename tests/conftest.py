"""Shared pytest fixtures for the Spark session and test datasets."""

import os
import sys

import pytest

from ordermill import ParquetSource, Warehouse, build_session
from tests import corner_shop
from tests.support import write_dataset

# The tests run thousands of tiny jobs that finish before the optimizing JIT compiler pays off.
JVM_OPTIONS = (
    "-Xms2g -XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages "
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


def pytest_configure():
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1."
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_folder(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("shop"), corner_shop.TABLES)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def shop(spark, shop_folder) -> ParquetSource:
    return ParquetSource(spark, shop_folder)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark, "test")
