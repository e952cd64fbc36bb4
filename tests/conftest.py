"""Shared pytest fixtures for the Spark session and the sample tables."""

import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillhouse.session import create_local_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a SparkSession that retries failed tasks and uses a time zone with daylight saving."""
    spark_conf = {
        "spark.master": "local[4,2]",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.local.dir": str(tmp_path_factory.mktemp("spark")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = create_local_session(4, **spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def folder(tmp_path) -> str:
    """Return an empty temporary directory for test output."""
    return str(tmp_path)


@pytest.fixture
def shuffled_bytes(spark) -> Callable[[], int]:
    """Return a function that reports the total size of the test's shuffle files so far."""
    local_dir = Path(spark.conf.get("spark.local.dir"))

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in local_dir.glob("*/*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    return lambda: sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
