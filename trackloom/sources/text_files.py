"""Read lines from an explicit list of files, splitting large files across tasks.

Spark's text source handles most files. However, it ignores names that start with a dot or an underscore, even when the
file is requested explicitly, and cannot open names that contain a colon. Those files are read on the executors with
PyArrow, using the same output schema.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trackloom.sources.folders import Folder, count_input_files
from trackloom.sources.listing import FileListing

_SPARK_UNREADABLE_PATH_PATTERN = re.compile(
    r"(?:\A|/)(?:[._][^/]*|[^/]*:[^/]*|[^/]*\._COPYING_)\Z"
)
_SPARK_GLOB_PATTERN = re.compile(r"[\\*?\[\]{}]")

# Compressed file extensions: those that both Spark and PyArrow support, and those with Hadoop-specific formats.
_PACKED = (".gz", ".bz2", ".zst")
_PACKED_FOR_HADOOP = (".deflate", ".lz4", ".snappy")

_BLOCK_BYTES, _BATCH_BYTES = 2**27, 2**22
_BYTE_ORDER_MARK = "\ufeff".encode()


class UnreadableFiles(OSError):
    """Raised when some of the listed files cannot be read."""


def scan_lines(listing: FileListing, skip_unreadable: bool = False) -> DataFrame:
    """Read each ``line`` of a non-empty listing, with its file's ``uri`` and the start offset of its ``block``.

    Within a block, ``row`` increases from an arbitrary start. Byte order marks are stripped; carriage returns are kept.

    Raises:
        UnreadableFiles: If neither Spark nor PyArrow can access a file, even with ``skip_unreadable``. That
            option only skips files that are corrupt or are deleted during the read.
    """
    arrow_sizes = {
        path: size
        for path, size in listing.sizes.items()
        if _SPARK_UNREADABLE_PATH_PATTERN.search(path)
    }
    spark_paths = [path for path in listing.sizes if path not in arrow_sizes]
    readers = [(_scan_with_spark, spark_paths), (_scan_with_arrow, arrow_sizes)]
    return reduce(
        DataFrame.union,
        (
            read(listing.folder, files, skip_unreadable)
            for read, files in readers
            if files
        ),
    )


def _scan_with_spark(
    folder: Folder, paths: list[str], skip_unreadable: bool
) -> DataFrame:
    root = folder.full_path().rstrip("/")
    reader = folder.spark.read.options(
        ignoreCorruptFiles=skip_unreadable, ignoreMissingFiles=skip_unreadable
    )
    escaped_paths = [
        _SPARK_GLOB_PATTERN.sub(r"\\\g<0>", f"{root}/{path}") for path in paths
    ]
    lines_df = reader.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    if (n_opened := count_input_files(lines_df)) != len(paths):
        raise UnreadableFiles(
            f"only {n_opened} of the {len(paths)} files listed in {folder.path} could be opened"
        )
    return lines_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS row",
        "value AS line",
    )


def _scan_with_arrow(
    folder: Folder, sizes: dict[str, int], skip_unreadable: bool
) -> DataFrame:
    _raise_if_unreadable(folder, list(sizes))
    folder_uri = folder.uri().rstrip("/")
    arrow_uri = folder.arrow_uri()

    def read_line_chunks(
        fs: FileSystem, path: str, start: int
    ) -> Iterator[list[bytes]]:
        """Yield the lines that start within a block, in chunks of bounded byte size."""
        is_compressed = path.endswith(_PACKED)
        with io.BufferedReader(
            fs.open_input_stream(path) if is_compressed else fs.open_input_file(path)
        ) as stream:
            position, end = 0, math.inf if is_compressed else start + _BLOCK_BYTES
            if start:
                position = stream.seek(start - 1) + len(stream.readline())
            while position < end and (
                data := stream.read(min(end - position, _BATCH_BYTES))
            ):
                data += b"" if data.endswith(b"\n") else stream.readline()
                yield (
                    data if position else data.removeprefix(_BYTE_ORDER_MARK)
                ).removesuffix(b"\n").split(b"\n")
                position += len(data)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(arrow_uri)
        for path, start in (
            block.values() for batch in batches for block in batch.to_pylist()
        ):
            n_read = 0
            with suppress(OSError) if skip_unreadable else suppress():
                for lines in read_line_chunks(fs, f"{root}/{path}", start):
                    source_cols = (
                        pa.repeat(value, len(lines))
                        for value in (f"{folder_uri}/{quote(path)}", start)
                    )
                    row_ids = pa.array(range(n_read, n_read := n_read + len(lines)))
                    yield pa.record_batch(
                        [*source_cols, row_ids, pa.array(lines)],
                        ["uri", "block", "row", "line"],
                    )

    blocks = [
        {"path": path, "start": start}
        for path, size in sizes.items()
        for start in range(
            0, 1 if path.endswith(_PACKED) else max(size, 1), _BLOCK_BYTES
        )
    ]
    n_tasks = max(
        math.ceil(sum(sizes.values()) / _BLOCK_BYTES),
        folder.spark.sparkContext.defaultParallelism,
    )
    blocks_df = folder.spark.createDataFrame(pa.Table.from_pylist(blocks)).repartition(
        min(n_tasks, len(blocks))
    )
    lines_df = blocks_df.mapInArrow(
        read_blocks, "uri string, block long, row long, line binary"
    )
    return lines_df.withColumn("line", col("line").cast("string"))


def _raise_if_unreadable(folder: Folder, paths: list[str]) -> None:
    try:
        FileSystem.from_uri(folder.arrow_uri())
        unreadable_paths, cause = [
            path for path in paths if path.endswith(_PACKED_FOR_HADOOP)
        ], "their compression"
    except (pa.ArrowException, OSError):
        unreadable_paths, cause = paths, "their file system"
    if unreadable_paths:
        raise UnreadableFiles(
            f"Spark does not read files with these names, and PyArrow does not know {cause}; "
            f"rename them in {folder.path}: {', '.join(unreadable_paths)}"
        )
