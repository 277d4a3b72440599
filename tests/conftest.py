from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from findspot.session import create_local_session
from findspot.sources.tables import DATA_FOLDER_TABLES, table_path
from tests import odd_tables
from tests.support import BROADCAST_SETTINGS, write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Test queries are too short to benefit from the optimizing JIT compiler or large buffers.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.buffer.pageSize": "1m",
    }
    session = create_local_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_path("sf0.01")


def _write_data_folder(folder, tables: dict[str, list[dict]]) -> str:
    for table, schema in DATA_FOLDER_TABLES.items():
        write_parquet(table_path(str(folder), table), tables.get(table, []), schema)
    return str(folder)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return _write_data_folder(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return _write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def nothing_fits_broadcast(spark) -> Iterator[None]:
    """Disable broadcasting so that operators use their large-table code paths."""
    for key in BROADCAST_SETTINGS:
        spark.conf.set(key, "-1")
    yield
    for key in BROADCAST_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture
def tiny_splits(spark) -> Iterator[None]:
    """Split even small files into many input partitions."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
