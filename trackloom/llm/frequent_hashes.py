"""Find and count the most frequent hashes in a corpus with too many distinct hashes for a lookup table.

Each task pre-aggregates its hashes and partitions them by their leading bits into stripes, whose number scales with
the corpus size. Each stripe is aggregated by a single task, which uses the next 32 bits of a hash as its fingerprint.
A hash therefore takes four bytes in the shuffle, frequent hashes do not become hot keys, and collisions stay rare at
any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from trackloom.llm.batches import (
    bytes_and_offsets,
    iter_chunk_slices,
    split_at_offsets,
    run_start_mask,
)
from trackloom.llm.hashing import top_bits
from trackloom.session import (
    materialize_as_parquet,
    get_shuffle_partitions,
    temporary_tables,
)

# A hash is considered rare if it occurs in at most this many texts.
_MAX_RARE_COUNT = 2
_TEXT_BYTES_PER_STRIPE = 2**23
_HASHES_AT_ONCE = 2**20
_FINGERPRINT_BITS = 32


class FrequentHashes:
    """A sorted lookup table of hash counts, keyed by the leading ``key_bits`` of each hash.

    Hashes are uniformly distributed, so a directory indexed by leading bits starts each linear probe at most a few
    entries before its key.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, key_bits: int) -> None:
        sort_order = np.argsort(keys)
        self._key_bits = key_bits
        self._cell_bits = len(keys).bit_length()
        self._keys = np.append(keys[sort_order], 2**key_bits)
        self._counts = counts[sort_order].astype(np.float32)
        cell_starts = np.arange(2**self._cell_bits) << (key_bits - self._cell_bits)
        self._directory = np.searchsorted(self._keys, cell_starts).astype(np.int32)

    def counts_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the count of each hash, defaulting to 1 for hashes that are not in the table."""
        counts = np.ones(len(hashes), np.float32)
        for start in range(0, len(hashes), _HASHES_AT_ONCE):
            keys = top_bits(hashes[start : start + _HASHES_AT_ONCE], self._key_bits)
            positions = self._directory.take(
                keys >> (self._key_bits - self._cell_bits)
            ).astype(np.intp)
            pending = np.flatnonzero(self._keys.take(positions) < keys)
            while len(pending):
                positions[pending] += 1
                pending = pending[self._keys.take(positions[pending]) < keys[pending]]
            hits = np.flatnonzero(self._keys.take(positions) == keys)
            counts[start + hits] = self._counts.take(positions[hits])
        return counts


def count_frequent_hashes(
    texts_df: DataFrame,
    hash_fn: Callable[[pa.Array], list[np.ndarray]],
    max_entries: int,
) -> FrequentHashes:
    """Count the 64-bit hashes that ``hash_fn`` extracts from ``text`` and return the most frequent non-rare ones.

    Hashes with equal counts are kept or dropped together, so the table may have fewer than ``max_entries`` entries.
    """
    spark = texts_df.sparkSession
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    stripe_bits = max(
        n_bytes // _TEXT_BYTES_PER_STRIPE, spark.sparkContext.defaultParallelism
    ).bit_length()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_arrays = (
            arr
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
            for arr in hash_fn(batch["text"][rows])
        )
        return (
            _partition_by_stripe(hashes, stripe_bits)
            for hashes in _rebatch_hashes(hash_arrays)
        )

    def merge_counts(stripe: tuple[pa.Scalar], partials: pa.Table) -> pa.Table:
        marks, counts = (
            bytes_and_offsets(partials[name].combine_chunks())[0].view("<u4")
            for name in ("marks", "counts")
        )
        return _merge_stripe_counts(stripe[0].as_py(), marks, counts)

    partial_counts_df = texts_df.mapInArrow(
        count_partition, "stripe long, marks binary, counts binary"
    )
    stripe_groups = partial_counts_df.repartition(
        get_shuffle_partitions(spark), "stripe"
    ).groupBy("stripe")
    with temporary_tables():
        counts_df, n_entries = materialize_as_parquet(
            stripe_groups.applyInArrow(merge_counts, "key long, n long")
        )
        if n_entries > max_entries:
            counts, n_hashes = (
                counts_df.groupBy("n").count().orderBy(desc("n")).toArrow().columns
            )
            counts_df = counts_df.filter(
                col("n")
                > counts[np.searchsorted(np.cumsum(n_hashes), max_entries + 1)].as_py()
            )
        table = counts_df.toArrow()
    return FrequentHashes(
        table["key"].to_numpy(), table["n"].to_numpy(), stripe_bits + _FINGERPRINT_BITS
    )


def _rebatch_hashes(hash_arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for chunk in (
        arr[start : start + _HASHES_AT_ONCE]
        for arr in hash_arrays
        for start in range(0, len(arr), _HASHES_AT_ONCE)
    ):
        buffer.append(chunk)
        if (n_buffered := n_buffered + len(chunk)) >= _HASHES_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _partition_by_stripe(hashes: np.ndarray, stripe_bits: int) -> pa.RecordBatch:
    keys, counts = np.unique(
        top_bits(hashes, stripe_bits + _FINGERPRINT_BITS), return_counts=True
    )
    offsets = np.append(
        np.flatnonzero(run_start_mask(keys >> _FINGERPRINT_BITS)), len(keys)
    )
    fingerprints, counts = (
        split_at_offsets(values.astype("<u4"), offsets) for values in (keys, counts)
    )
    return pa.record_batch(
        {
            "stripe": keys[offsets[:-1]] >> _FINGERPRINT_BITS,
            "marks": fingerprints,
            "counts": counts,
        }
    )


def _merge_stripe_counts(
    stripe: int, marks: np.ndarray, counts: np.ndarray
) -> pa.Table:
    entries = np.column_stack([counts, marks])
    entries.view("<u8").sort(axis=0)
    run_starts = np.flatnonzero(run_start_mask(entries[:, 1]))
    totals = np.add.reduceat(entries[:, 0], run_starts, dtype=np.int64)
    frequent = np.flatnonzero(totals > _MAX_RARE_COUNT)
    return pa.table(
        {
            "key": entries[run_starts[frequent], 1]
            + np.int64(stripe << _FINGERPRINT_BITS),
            "n": totals[frequent],
        }
    )
