"""Exact deduplication against a persistent index of previously seen texts.

The index is a Parquet table bucketed and sorted by digest. Each load is reduced to its distinct digests and compared
with the index in a sort-merge anti-join, and the new digests are appended. Only the load is shuffled, never the index.
"""

from __future__ import annotations

import hashlib
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from trackloom.llm.survivors import row_fingerprint, keep_by_fingerprint
from trackloom.operators.keyed import first_per_key, skew_join
from trackloom.session import materialize_as_parquet, get_shuffle_partitions
from trackloom.sources.folders import Folder

# Matches every whitespace run except a single space, which is the common case and needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(col_name: str = "text") -> Column:
    """Return the SHA-256 of the UTF-8 text, with ASCII whitespace runs collapsed to one space and null as empty."""
    normalized = regexp_replace(
        coalesce(col(col_name).cast("string"), lit("")), _IRREGULAR_WHITESPACE, " "
    )
    return unhex(sha2(normalized, 256))


class DigestIndex:
    """Persistent index of each distinct text's ``digest``, first document (``keep_id``) and originating ``load``.

    The index is stored under ``path`` and can be reopened by later sessions. Concurrent writers are not supported.
    As a context manager, it drops its table from the session catalog on exit; the data files remain, and DataFrames
    derived from them stay valid.

    Args:
        n_buckets: Bucket count for a new index, defaulting to the session's shuffle partitions. Ignored for an
            existing index. Each task merges one bucket, so allow one per few million texts at the index's final size.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        root = Folder(spark, path)
        bucket_counts = [
            int(name.removeprefix("buckets-"))
            for name in root.names()
            if name.startswith("buckets-")
        ]
        self.n_buckets = (
            bucket_counts[0]
            if bucket_counts
            else n_buckets or get_shuffle_partitions(spark)
        )
        folder = root / f"buckets-{self.n_buckets}"
        folder.mark("_index")
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(folder.uri().encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT, load STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION :location""",
            args={"location": folder.full_path()},
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def entries(self) -> DataFrame:
        """Return all index entries, preserving their bucketing by digest."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, docs: DataFrame, digest: Column | None = None) -> DataFrame:
        """Return each ``digest`` in ``docs`` that is not yet indexed, with its smallest doc_id as ``keep_id``."""
        distinct_df = (
            _with_digests(docs, digest)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("keep_id"))
        )
        # Materialize first: with a small index, Spark would join before aggregating and send all duplicates of a
        # text to one task.
        return materialize_as_parquet(distinct_df)[0].join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def record(
        self, docs: DataFrame, load_id: str, digest: Column | None = None
    ) -> None:
        """Append a load's new digests to the index. Idempotent: a retry after a crash adds only the missing entries.

        Args:
            load_id: Unique name of the load.
            digest: Precomputed document digests, if available. Defaults to :func:`text_digest`.
        """
        new_entries_df = self.unseen(docs, digest).withColumn("load", lit(load_id))
        new_entries_df.repartition(self.n_buckets, "digest").write.insertInto(
            self._table
        )

    def add(self, docs: DataFrame, load_id: str) -> DataFrame:
        """:meth:`record` a load and return the full row with the smallest doc_id for each of its new texts.

        Texts indexed by an earlier load are dropped regardless of doc_id. Null doc_ids sort last, duplicate rows
        collapse to one, and an empty load returns no rows. Re-adding the same documents with the same ``load_id``
        returns the same rows. Each text is hashed once, and deduplication uses only the digests.
        """
        digests_df, _ = materialize_as_parquet(
            docs.select("doc_id", row_fingerprint(), text_digest().alias("digest"))
        )
        self.record(digests_df, load_id, col("digest"))
        deduplicated_df = first_per_key(
            digests_df, ["digest"], asc_nulls_last("identity.doc_id"), "identity.hash"
        )
        load_entries_df = self.entries().filter(col("load") == load_id)
        return keep_by_fingerprint(
            docs,
            digests_df,
            deduplicated_df.join(load_entries_df.hint("merge"), "digest"),
        )

    def report(self, docs: DataFrame, digest: Column | None = None) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each added document.

        ``group_size`` is the number of rows in ``docs`` with the same digest. Only one of a set of duplicate rows is
        marked as kept. Empty input returns no rows.
        """
        numbered_df = (
            _with_digests(docs, digest)
            .drop("row")
            .withColumn("number", monotonically_increasing_id())
        )
        materialized_df, _ = materialize_as_parquet(numbered_df)
        first_number = min_by("number", struct(isnull("doc_id"), "doc_id", "number"))
        groups_df = materialized_df.groupBy("digest").agg(
            count("*").alias("group_size"), first_number.alias("first_number")
        )
        indexed_groups_df = groups_df.join(
            self.entries().hint("merge"), "digest", "left"
        )
        return skew_join(materialized_df, indexed_groups_df, ["digest"]).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "number = first_number AND doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )


def _with_digests(docs: DataFrame, digest: Column | None) -> DataFrame:
    digest = text_digest() if digest is None else digest
    # A non-nullable join key stops the optimizer from recomputing the digest for an inferred null filter.
    return docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        coalesce(digest, lit(b"")).alias("digest"),
    )
