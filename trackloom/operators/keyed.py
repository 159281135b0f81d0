"""Deduplication and join helpers that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from trackloom.session import get_shuffle_partitions

# This many narrow rows (a few numeric columns each) fit comfortably in executor memory.
BROADCAST_ROW_LIMIT = 500_000
_NARROW_ROW_BYTES = 32

# Maximum Bloom filter size in 64-bit words, enough for roughly ten million keys.
_MAX_FILTER_WORDS = 2**21


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark also applies the limit within each input partition, so a hot key shuffles only one row per task.
    Unlike with ``dropDuplicates``, the retained row does not depend on task scheduling.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return all rows with the highest ``version`` for their key, including ties."""
    max_versions = rows.groupBy(*keys).agg(F.max(version).alias(version))
    return skew_join(rows, max_versions, [*keys, version], "left_semi")


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join whose skewed partitions adaptive query execution (AQE) can split.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. A side that was just grouped by the key, as most lookup tables are, prevents
    this. A null-safe condition gives the join its own key expressions, and therefore its own shuffles. It also
    means that null keys match each other.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    rows_per_salt: int = 128,
) -> DataFrame:
    """Run a salted many-to-many equi-join, for outputs that are much larger than their inputs.

    AQE sizes partitions by input size, so it would run such a join in too few tasks. Instead, each key's left rows
    are hashed into salt buckets in proportion to their count, and the right rows are replicated to every bucket.
    The result keeps the salt column ``lane`` and is partitioned by key and salt. Left rows with the same key and
    ``salt_by`` value get the same salt.
    """
    salt_counts = left.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("n_lanes")
    )
    n_partitions = get_shuffle_partitions(left.sparkSession)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            skew_join(df, salt_counts, keys).withColumn("lane", salt).drop("n_lanes")
        )
        return salted.repartition(n_partitions, *keys, "lane")

    salted_left = salt_and_repartition(left, pmod(xxhash64(salt_by), "n_lanes"))
    replicated_right = salt_and_repartition(
        right, explode(sequence(lit(0), col("n_lanes") - 1))
    )
    return salted_left.join(replicated_right.hint("merge"), [*keys, "lane"])


def broadcast_if_small(
    rows: DataFrame, n_rows: int, row_bytes: int = _NARROW_ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` rows of at most ``row_bytes`` each fit within the broadcast limit."""
    return (
        broadcast(rows)
        if n_rows * row_bytes <= BROADCAST_ROW_LIMIT * _NARROW_ROW_BYTES
        else rows
    )


def prune_with_bloom_filter(
    rows: DataFrame, other: DataFrame, n_other: int, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` before a join, dropping most rows with no match in ``other`` without shuffling ``rows``.

    ``n_other`` is an upper bound on the number of keys in ``other``. A small key set is broadcast directly, and a
    large one as a Bloom filter of bounded size. Matching rows are never dropped; once the filter reaches its
    maximum size, additional keys only raise the false positive rate.
    """
    if n_other <= BROADCAST_ROW_LIMIT:
        return skew_join(rows, broadcast(other.select(*keys)), keys, "left_semi")
    return _join_bloom_filter(rows, other, n_other, keys, "left_semi")


def anti_join_with_bloom_filter(
    rows: DataFrame, other: DataFrame, n_other: int, keys: Sequence[str]
) -> DataFrame:
    """Run an exact anti join against ``other``, optimized for wide rows that mostly have no match.

    Only possible matches in the Bloom filter (see :func:`prune_with_bloom_filter`) are shuffled. No rows are
    shuffled if the keys are few enough to broadcast.
    """
    if n_other <= BROADCAST_ROW_LIMIT:
        return skew_join(rows, broadcast(other.select(*keys)), keys, "left_anti")
    unmatched, candidates = (
        _join_bloom_filter(rows, other, n_other, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched.union(
        skew_join(candidates, other.select(*keys), keys, "left_anti")
    )


def _join_bloom_filter(
    rows: DataFrame, other: DataFrame, n_other: int, keys: Sequence[str], how: str
) -> DataFrame:
    n_words = min(n_other // 2 + 1, _MAX_FILTER_WORDS)
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    word_index = shiftrightunsigned(key_hash, 24) % n_words
    bits = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), bit) for bit in bits),
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_match = (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_match, how)
