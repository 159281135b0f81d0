"""Restore crawl directories from an archive table with one (file_path, content) row per file."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, replace, when

from trackloom.sources.csv_lines import FileSet
from trackloom.sources.folders import Folder

_PATH_TRAVERSAL_PATTERN = r"\A/|(?:\A|/)\.\.(?:/|\z)"

# Percent-encode characters that are invalid in Hadoop paths; the escape character itself must come first. The "%2F"
# suffix prevents a directory name from being empty, being "..", or colliding with a file name.
_PATH_ESCAPES = {"%": "%25", ":": "%3A", "\0": "%00", "/": "%2F/"}


def restore_for_reading(
    archive_df: DataFrame, output_dir: str, name_pattern: str
) -> FileSet:
    """Restore files to an unused directory and return a FileSet that reports their original archived paths.

    Every file name must match ``name_pattern``.
    """
    path = col("file_path")
    for character, escaped in _PATH_ESCAPES.items():
        path = replace(path, lit(character), lit(escaped))
    n_restored = restore_files(archive_df.withColumn("file_path", path), output_dir)
    return FileSet(
        f"{output_dir}/**/{name_pattern}",
        n_restored,
        _decode_archived_path,
        dot_names=True,
    )


def _decode_archived_path(path: Column) -> Column:
    for character, escaped in reversed(_PATH_ESCAPES.items()):
        path = replace(path, lit(escaped), lit(character))
    return path


def restore_files(archive_df: DataFrame, output_dir: str) -> int:
    """Write each archived file to its relative path under ``output_dir`` on the executors; return the file count.

    Null content produces an empty file. An absolute path or one with a ``..`` segment fails the job.
    """
    root_uri = Folder(archive_df.sparkSession, output_dir).arrow_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                parent, name = posixpath.split(f"{root}/{path}")
                # Write to a temp file, then rename, so a failed task leaves no partial file that matches a glob.
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                fs.create_dir(parent)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{parent}/{name}")
            yield pa.record_batch({"n_files": [batch.num_rows]})

    path = col("file_path")
    traversal_error = raise_error(
        concat(lit("archived path leaves its folder: "), path)
    )
    validated_df = archive_df.select(
        when(path.rlike(_PATH_TRAVERSAL_PATTERN), traversal_error)
        .otherwise(path)
        .alias("file_path"),
        coalesce("content", lit("")).alias("content"),
    )
    return (
        validated_df.mapInArrow(write_files, "n_files long")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )
