"""Readers for the input tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from trackloom.schemas import TABLE_SCHEMAS
from trackloom.session import empty_dataframe
from trackloom.sources.folders import Folder

# Below this many on-disk bytes per core, Spark's default file splits leave cores idle.
_BYTES_PER_BUSY_CORE = 16 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(_table_path(folder, name))


def read_optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet (such as the log on a first run)."""
    if Folder(spark, _table_path(folder, name)).exists():
        return read_table(spark, folder, name)
    return empty_dataframe(spark, TABLE_SCHEMAS[name])


def read_pages(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of pages for parsing, repartitioning it if it is small."""
    return repartition_if_small(read_table(spark, folder, name), folder, name)


def repartition_if_small(
    df: DataFrame, folder: str, name: str, bytes_per_core: int | None = None
) -> DataFrame:
    """Repartition ``df`` across all cores if its source table is too small to keep them busy.

    HTML compresses so well that one small file can take minutes to parse. Large tables keep their input
    partitioning to avoid a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    threshold_bytes = n_cores * (bytes_per_core or _BYTES_PER_BUSY_CORE)
    is_small = Folder(df.sparkSession, _table_path(folder, name)).is_smaller_than(
        threshold_bytes
    )
    return df.repartition(n_cores) if is_small else df


def split_into_batches(df: DataFrame, id_col: str, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by consecutive ranges of ``id_col`` that cover all rows.

    Rows with the same ID go to the same batch, and null IDs go to the last one. The range filters are pushed down
    to the Parquet scan, so each batch reads only its own range.
    """
    if n_batches < 2:
        return [df]
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = df.agg(percentile_approx(id_col, quantiles, 100)).first()[0]
    if not bounds:
        return [df]
    row_id = col(id_col)
    inner_ranges = [(row_id > low) & (row_id <= high) for low, high in pairwise(bounds)]
    return [
        df.filter(cond)
        for cond in (
            row_id <= bounds[0],
            *inner_ranges,
            (row_id > bounds[-1]) | row_id.isNull(),
        )
    ]


def _table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"
