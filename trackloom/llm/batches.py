"""Utilities for running NumPy code over text columns in size-bounded chunks."""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Intermediate arrays are tens of times larger than the input text; this size keeps them in the CPU cache.
CHUNK_BYTES = 2**18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Each task holds several off-heap copies of its batch, which amounts to hundreds of MB with Spark's default.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add fields of a UDF's struct result as columns, replacing columns of the same name. The UDF runs once."""
    return df.withColumns({name: struct_col[name] for name in field_names})


@dataclass
class _PickledByValue:
    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size model along with its class definition. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a string or binary column, chunked by :func:`iter_chunk_slices`."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(batch[row_slice])
                for row_slice in iter_chunk_slices(batch, chunk_bytes)
            )

    return arrow_udf(map_chunks, return_type)


def iter_chunk_slices(
    values: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. An oversized value gets its own slice."""
    _, offsets = bytes_and_offsets(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
    # Python workers are reused across tasks, so memory they retain is unavailable to the executor in later stages.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class TextChunk(NamedTuple):
    """Complete ``texts`` starting at ``first_row``, or part of that row's text, with ``goes_on`` set if more follows."""

    first_row: int
    texts: pa.Array
    goes_on: bool


def stretches(
    texts: pa.Array, boundary: re.Pattern[bytes], max_bytes: int | None = None
) -> Iterator[TextChunk]:
    """Chunk like :func:`iter_chunk_slices`, but split oversized texts at the first ``boundary`` after ``max_bytes``."""
    max_bytes = max_bytes or CHUNK_BYTES
    for row_slice in iter_chunk_slices(texts, max_bytes):
        data, _ = bytes_and_offsets(texts[row_slice])
        if len(data) <= max_bytes:
            yield TextChunk(row_slice.start, texts[row_slice], False)
            continue
        while len(data):
            end = (
                match.start()
                if (match := boundary.search(data, max_bytes))
                else len(data)
            )
            yield TextChunk(
                row_slice.start,
                split_at_offsets(data, np.array([0, end])).view(pa.string()),
                end < len(data),
            )
            data = data[end:]


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, and their start offsets plus the final end offset."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at the given offsets into an Arrow binary array with one element per segment."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
