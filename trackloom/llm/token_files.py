"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

Each doc_id range is written as one part consisting of three little-endian arrays::

    part-00007-<random>.ids       concatenated token ids: uint16, or uint32 for larger vocabularies
    part-00007-<random>.offsets   uint64: start offset of each document, plus the end offset of the last
    part-00007-<random>.docs      int64: doc_ids; documents with a null doc_id sort last and have no entry
    manifest/                     Parquet, one row per part

A part's ``base`` in the manifest is the token count of all preceding parts, so ``base + offset`` is a global offset
into the corpus. Each task attempt writes to a unique file name, and only parts listed in the manifest are committed.
Failed or retried tasks therefore do not affect the result, and the corpus becomes visible only once it is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, xxhash64

from trackloom.llm.batches import (
    bytes_and_offsets,
    iter_chunk_slices,
    split_at_offsets,
    share,
    sanitize_text,
)
from trackloom.llm.tokenizing import ENCODE_BYTES, TOKEN_ID_DTYPE, TextEncoder
from trackloom.sources.folders import Folder

_OFFSET, _DOC_ID = "<u8", "<i8"
_IDS_PER_BATCH = 2**21


def write_token_files(docs_df: DataFrame, path: str, encoder: TextEncoder) -> None:
    """Tokenize ``text`` and write the ids in ascending ``doc_id`` order. ``path`` must not already contain a corpus.

    Null text is treated as empty and encodes to just the encoder's end id. All rows are written, including duplicates.
    Ties on doc_id are broken by a hash of the text, and null doc_ids sort last. Empty input produces a corpus with no
    parts. Other columns are ignored. The cost of very long texts depends on the encoder.

    Args:
        path: Output directory accessible to all executors, on a file system supported by both Spark and PyArrow.
    """
    spark = docs_df.sparkSession
    dir_uri = Folder(spark, path).arrow_uri()
    encoder_broadcast = share(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield pa.RecordBatch.from_pylist(
                [
                    _write_part(
                        chain([first_batch], batches), dir_uri, encoder_broadcast.value
                    )
                ]
            )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    parts_df = (
        docs_df.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text())
        .mapInArrow(
            write_partition,
            "part long, name string, id_type string, n_docs long, n_tokens long",
        )
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts_df.withColumn(
        "base", coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    ).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per ``part`` with its file ``name``, NumPy ``id_type``, ``n_docs``, ``n_tokens`` and ``base``."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``."""
    dir_uri = Folder(spark, path).arrow_uri()
    manifest_df = read_manifest(spark, path)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(
                    f"{dir_uri}/{part['name']}", np.dtype(part["id_type"]), part["base"]
                )

    repartitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "part"
    )
    return repartitioned_df.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], dir_uri: str, encoder: TextEncoder
) -> dict:
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:05d}-{uuid.uuid4().hex[:12]}"
    id_type = "<u2" if encoder.n_ids <= 2**16 else "<u4"
    fs, path = FileSystem.from_uri(dir_uri)
    fs.create_dir(path)
    n_docs = n_tokens = 0
    with (
        fs.open_output_stream(f"{path}/{name}.ids") as ids_file,
        fs.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
        fs.open_output_stream(f"{path}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, _OFFSET))
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"], ENCODE_BYTES)
        ):
            data, byte_offsets = bytes_and_offsets(encoder.encode(chunk["text"]))
            end_offsets = n_tokens + byte_offsets[1:] // TOKEN_ID_DTYPE.itemsize
            ids_file.write(data.view(TOKEN_ID_DTYPE).astype(id_type))
            offsets_file.write(end_offsets.astype(_OFFSET))
            docs_file.write(chunk["doc_id"].drop_null().to_numpy().astype(_DOC_ID))
            n_docs, n_tokens = n_docs + len(chunk), int(end_offsets[-1])
    return {
        "part": partition_id,
        "name": name,
        "id_type": id_type,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }


def _read_part(
    stem: str, id_type: np.dtype, base_offset: int
) -> Iterator[pa.RecordBatch]:
    with (
        _open(f"{stem}.ids") as ids_file,
        _open(f"{stem}.offsets") as offsets_file,
        _open(f"{stem}.docs") as docs_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), _OFFSET).astype(np.int64)
        non_null_doc_ids = pa.array(np.frombuffer(docs_file.read(), _DOC_ID))
        doc_ids = pa.concat_arrays(
            [
                non_null_doc_ids,
                pa.nulls(
                    len(offsets) - 1 - len(non_null_doc_ids), non_null_doc_ids.type
                ),
            ]
        )
        start_row = 0
        while start_row < len(doc_ids):
            batch_offsets = offsets[
                start_row : np.searchsorted(
                    offsets, offsets[start_row] + _IDS_PER_BATCH
                )
                + 1
            ]
            ids = np.frombuffer(
                ids_file.read_buffer(
                    (batch_offsets[-1] - batch_offsets[0]) * id_type.itemsize
                ),
                id_type,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.slice(start_row, len(batch_offsets) - 1),
                    "start": base_offset + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": split_at_offsets(
                        ids.astype(TOKEN_ID_DTYPE), batch_offsets - batch_offsets[0]
                    ),
                }
            )
            start_row += len(batch_offsets) - 1


def _open(uri: str) -> pa.NativeFile:
    """Memory-map the file if it is on a locally mounted file system; otherwise open it for range reads."""
    fs, path = FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )
