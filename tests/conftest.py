from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.builders import build_table_with_defaults
from trackloom.schemas import TABLE_SCHEMAS
from trackloom.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # An unusual UTC offset with daylight saving time exposes time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Use four cores and retry failed tasks once, to mimic a cluster.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the ten-network sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path to the single-network sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def folder(tmp_path) -> str:
    """Return the path to an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds an input DataFrame from partial rows, using defaults for omitted columns."""
    return lambda name, *rows: spark.createDataFrame(
        build_table_with_defaults(name, rows), TABLE_SCHEMAS[name]
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
