"""Response caches partitioned into one store per shard: ``<root>/commit=.../store_index=<i>/``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from trackloom.functions.text import detect_charset, decode_body
from trackloom.schemas import PAIR_KEY, TABLE_SCHEMAS
from trackloom.sources.datasets import Dataset


def open_shard_stores(spark: SparkSession, root: str) -> Dataset:
    """Open the shard stores under ``root``. Sorting by pair key lets lookups skip most of a store's row groups."""
    return Dataset(
        spark,
        root,
        TABLE_SCHEMAS["page_store"],
        partition_by="store_index",
        sort_by=PAIR_KEY,
        gather=False,
    )


def read_previous_stores(spark: SparkSession, root: str, n_shards: int) -> DataFrame:
    """Read the responses cached under ``root`` by a previous run with ``n_shards`` shards, with ``tier`` set to 'old'.

    Only those shards' partitions are scanned. Missing stores and a missing root are treated as empty.
    """
    stores = (
        open_shard_stores(spark, root)
        .read()
        .filter(col("store_index").between(0, n_shards - 1))
    )
    return stores.withColumn("tier", lit("old"))


def with_decoded_body(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with its length (``n_bytes``), detected ``charset`` and decoded text (``html``)."""
    body = col("body")
    decoded = {
        "n_bytes": length(body).cast("long"),
        "charset": detect_charset(body),
        "html": decode_body(body),
    }
    return responses.withColumns(decoded).drop("body")
