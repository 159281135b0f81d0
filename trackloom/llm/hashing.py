"""Vectorized word hashing and corpus-wide counting of hashed features."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackloom.llm.batches import (
    bytes_and_offsets,
    iter_chunk_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    stretches,
)

WHITE_SPACE = b" \t\n\v\f\r"

# An odd multiplier for chaining hashes: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_N_STRIPES = 256
_LONG_WORD_BYTES = 2**16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Map each hash to one of ``2**n_bits`` buckets using its leading bits."""
    return (hashes >> hashes.dtype.type(8 * hashes.itemsize - n_bits)).astype(np.intp)


def split_by_byte_class(
    data: bytes, offsets: np.ndarray, byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts in ``data`` into maximal runs of bytes with the same class in ``byte_classes``.

    Returns the run offsets and a mask of the runs that are words. Class 0 marks separators.
    """
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return boundaries, classes[boundaries[:-1]] != 0


def hash_words(
    data: bytes, offsets: np.ndarray, byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word from :func:`split_by_byte_class`, and each text's offset into the hashes."""
    boundaries, is_word = split_by_byte_class(data, offsets, byte_classes)
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    return _hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


class WordHashBatch(NamedTuple):
    """Word ``hashes`` for the texts starting at ``first_row``, with per-text ``offsets`` into them.

    If the batch continues a long text, its first ``n_old`` hashes overlap with the end of the previous batch.
    """

    first_row: int
    hashes: np.ndarray
    offsets: np.ndarray
    n_old: int


class WordHasher:
    """Hashes the words of arbitrarily long texts in bounded chunks, tokenizing with :func:`split_by_byte_class`."""

    def __init__(self, byte_classes: bytes, lower_case: bool = False) -> None:
        class_members = (
            bytes(byte for byte in range(256) if byte_classes[byte] == class_id)
            for class_id in set(byte_classes)
        )
        self._edge = re.compile(
            b"|".join(
                b"(?<=[%b])[^%b]" % (chars, chars)
                for chars in map(re.escape, class_members)
            )
        )
        self._byte_classes = byte_classes
        self._lower_case = lower_case

    def read(self, texts: pa.Array, overlap: int) -> Iterator[WordHashBatch]:
        """Yield batches of word hashes.

        Consecutive batches of a long text share ``overlap`` words. Each has more than ``overlap`` words unless it is
        the text's only batch.
        """
        buffer, n_carried = np.empty(0, np.uint64), 0
        for first_row, chunk, has_more in stretches(texts, self._edge):
            data, offsets = bytes_and_offsets(chunk)
            data = data.tobytes().lower() if self._lower_case else data.tobytes()
            hashes, offsets = hash_words(data, offsets, self._byte_classes)
            offsets[1:] += len(buffer)
            buffer = np.concatenate([buffer, hashes])
            if len(buffer) > overlap or not (has_more or n_carried):
                yield WordHashBatch(first_row, buffer, offsets, n_carried)
                buffer = buffer[len(buffer) - overlap :]
                n_carried = overlap
            if not has_more:
                buffer, n_carried = buffer[:0], 0


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span. Very long spans are hashed individually to avoid large temporary arrays."""
    hashes = _sum_block_hashes(
        data, starts, np.minimum(ends, starts + _LONG_WORD_BYTES)
    )
    for span in np.flatnonzero(ends - starts > _LONG_WORD_BYTES):
        hashes[span] = int.from_bytes(
            hashlib.sha256(memoryview(data)[starts[span] : ends[span]]).digest()[:8]
        )
    return hashes


def _sum_block_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the hashes of each span's 8-byte blocks, mixing in each block's distance from the end of the span."""
    block_offsets = lengths_to_offsets((ends - starts + 7) >> 3)
    span_ids = offsets_to_segment_ids(block_offsets)
    positions = (starts - 8 * block_offsets[:-1])[span_ids] + 8 * np.arange(
        len(span_ids)
    )
    bytes_left = ends[span_ids] - positions
    blocks = (
        _sliding_uint64_blocks(data)[positions]
        & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]
    )
    prefix_sums = np.cumsum(mix64(mix64(blocks) + bytes_left.astype(np.uint64)))
    return np.diff(prefix_sums[block_offsets[1:] - 1], prepend=np.uint64(0))


def hash_prefix_and_suffix(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a fast hash of each value's first and last eight bytes, for hash tables that also compare full values."""
    blocks = _sliding_uint64_blocks(data.tobytes())
    starts = offsets[:-1]
    ends = offsets[1:]
    masks = _BYTE_PREFIX_MASKS[np.minimum(ends - starts, 8)]
    return (
        mix64(blocks[starts] & masks) + (blocks[np.maximum(ends - 8, starts)] & masks)
    ) * HASH_MULTIPLIER


def _sliding_uint64_blocks(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def count_features(
    df: DataFrame,
    feature_fn: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    n_features: int,
) -> np.ndarray:
    """Count how often ``feature_fn`` yields each of ``n_features`` indices over a DataFrame with a ``text`` column.

    Each task accumulates a local count vector. The vectors are split into stripes and summed per stripe on the
    executors, so the shuffle has no hot key and only the final vector is collected to the driver.
    """
    stripe_size = -(-n_features // _N_STRIPES)
    schema = "stripe int, counts binary"

    def compress_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
        blobs = [
            pa.compress(counts.tobytes(), "zstd", asbytes=True)
            for counts in stripes.values()
        ]
        return pa.record_batch(
            {
                "stripe": pa.array(list(stripes), pa.int32()),
                "counts": pa.array(blobs, pa.binary()),
            }
        )

    def decompress_stripe(blob: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(blob, 8 * stripe_size, "zstd"), np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_N_STRIPES, stripe_size), np.int64)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            for feature_indices in feature_fn(chunk):
                np.add.at(counts.ravel(), feature_indices, 1)
        yield compress_stripes(
            {
                stripe_id: stripe
                for stripe_id, stripe in enumerate(counts)
                if stripe.any()
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe_id, blob in zip(batch["stripe"].to_pylist(), batch["counts"]):
                sums[stripe_id] = sums.get(stripe_id, 0) + decompress_stripe(
                    blob.as_buffer()
                )
        yield compress_stripes(sums)

    totals = np.zeros((_N_STRIPES, stripe_size), np.int64)
    for stripe_id, blob in (
        df.mapInArrow(count_partition, schema)
        .repartition("stripe")
        .mapInArrow(merge_counts, schema)
        .collect()
    ):
        totals[stripe_id] = decompress_stripe(blob)
    return totals.ravel()[:n_features]
