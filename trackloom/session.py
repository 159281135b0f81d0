"""Spark session setup, the shared working directory, and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.types import StructType

from trackloom.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Static configuration that can only be set at session startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job overflows the default codegen cache, so loops would recompile their classes on every iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Directories of the tables created in the innermost temporary_tables() block, or None outside such a block.
_temp_folders: ContextVar[list[Folder] | None] = ContextVar("temporary", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the library's jobs. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("trackloom").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Streaming state grows with the number of pairs, so default to RocksDB to keep it off-heap.
    if not spark.sparkContext.getConf().contains(_STATE_STORE_PROVIDER_KEY):
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    # One listing task per path helps on an object store, but only adds overhead in local mode.
    if _is_local(spark) and not spark.sparkContext.getConf().contains(
        _LISTING_PARALLELISM_KEY
    ):
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="trackloom-"))
    return configured_dir or sc.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, for reuse or to truncate a long lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and, in the same pass, count the rows that match the SQL ``condition``."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(expr(condition)).alias("n"))
    )
    return materialized_df, observation.get["n"]


def materialize_as_parquet(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` to the shared directory as Parquet; return the reloaded DataFrame and its row count.

    A checkpoint inherits the optimizer's size estimate. In iterative self-joins, that estimate gains digits
    exponentially until query planning alone takes hours. Reading back from Parquet resets it to the actual size.
    """
    spark = df.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, "table")
    df.observe(observation, count("*").alias("n")).write.parquet(path)
    if (created_folders := _temp_folders.get()) is not None:
        created_folders.append(Folder(spark, path))
    return spark.read.schema(df.schema).parquet(path), observation.get["n"]


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize_as_parquet` created inside the block.

    DataFrames used after the block must not depend on those tables; call :func:`materialize` to truncate their lineage.
    """
    created_folders: list[Folder] = []
    token = _temp_folders.set(created_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If an action fails, the others run to completion before its exception is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty and prune joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
