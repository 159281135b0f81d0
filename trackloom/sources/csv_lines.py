"""Read many CSV files with differing headers and possibly truncated lines.

Spark's CSV source maps columns by position across all files, provides no line numbers, and loses multiple
lines to an unclosed quote. These files have one record per line, so they are read as numbered lines, and each
line's fields are resolved by name against its own file's header.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType

from trackloom.functions.text import null_if_empty
from trackloom.operators.keyed import broadcast_if_small, skew_join
from trackloom.schemas import LONG, TEXT, record
from trackloom.session import materialize_and_count, materialize_as_parquet
from trackloom.sources.folders import Folder
from trackloom.sources.listing import FileListing, NoFilesFound, list_files
from trackloom.sources.text_files import scan_lines

# A non-empty line with its file's column names. Line numbers are 1-based and count the header and empty lines.
LINE_SCHEMA = record(file_path=TEXT, line_no=LONG, header=ArrayType(TEXT), line=TEXT)

# For broadcast sizing: a file path plus its header uses about as much memory as this many numeric rows.
_HEADER_WEIGHT = 10
# Matches a quoted field (possibly unclosed on a truncated line) or an unquoted field.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+[^,]*+|[^,]*+)'


@dataclass(frozen=True)
class FileSet:
    """The files that match a glob pattern, using the syntax of :mod:`trackloom.sources.listing`.

    Attributes:
        n_expected: The expected file count, if known.
        known_as: Maps a file's path, relative to the pattern's base directory, to the reported ``file_path``.
        dot_names: Whether wildcards also match names that start with a dot.
        listing: A snapshot of the matching files, once resolved. Files added later are excluded.
    """

    pattern: str
    n_expected: int | None = None
    known_as: Callable[[Column], Column] = lambda path: path
    dot_names: bool = False
    listing: FileListing | None = None


def resolve_files(spark: SparkSession, files: FileSet | str) -> FileSet:
    """Return the file set with its ``listing`` resolved, so all job steps share one snapshot while crawlers add files.

    Raises:
        NoFilesFound: If no files match.
    """
    files = FileSet(files) if isinstance(files, str) else files
    listing = files.listing or list_files(spark, files.pattern, files.dot_names)
    n_files = len(listing.sizes)
    if files.n_expected not in (None, n_files):
        raise OSError(
            f"{files.pattern} matches {n_files} files instead of {files.n_expected}"
        )
    if not n_files:
        raise NoFilesFound(f"no file matches {files.pattern}")
    return replace(files, listing=listing)


def list_file_paths(spark: SparkSession, files: FileSet | str) -> DataFrame:
    """Return each file's ``file_path`` as reported by :func:`read_file_lines`, including files with no lines."""
    files = resolve_files(spark, files)
    paths_df = spark.createDataFrame(pa.table({"path": list(files.listing.sizes)}))
    return paths_df.select(files.known_as(col("path")).alias("file_path"))


def read_file_lines(
    spark: SparkSession,
    files: FileSet | str,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
    skip_unreadable: bool = False,
) -> tuple[DataFrame, int]:
    """Return the numbered data lines of ``files`` and the file count, which includes empty files.

    ``parse`` is applied as the lines are read, and the result is materialized once. It must preserve every row, and
    may set ``line`` to null unless it is empty. Large files are split across tasks, each numbering its own block.
    """
    files = resolve_files(spark, files)
    listing = files.listing
    n_files = len(files.listing.sizes)
    raw_df = scan_lines(listing, skip_unreadable).withColumn(
        "line", regexp_replace("line", r"\r\z", "")
    )
    path = files.known_as(_relative_path(col("uri"), listing.folder))
    first_lines_df = (
        raw_df.filter("block = 0")
        .groupBy("uri")
        .agg(min_by("line", "row").alias("top"))
    )
    headers_df = first_lines_df.select(
        "uri", path.alias("file_path"), _parse_header("top").alias("header")
    )
    with_header_df = skew_join(
        raw_df,
        broadcast_if_small(headers_df, n_files * _HEADER_WEIGHT),
        ["uri"],
        "left",
    )
    parsed_df, _ = materialize_as_parquet(parse(with_header_df.drop("uri")))
    return _filter_data_lines(_with_line_numbers(parsed_df)), n_files


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Replace ``block`` and ``row`` with ``line_no``. Within a block, ``row`` is consecutive from an arbitrary start."""
    block_key = ["file_path", "block"]
    running_total = F.sum("n").over(Window.partitionBy("file_path").orderBy("block"))
    sizes_df = lines_df.groupBy(*block_key).agg(
        count("*").alias("n"), F.max("row").alias("last_row")
    )
    offsets_df, n_blocks = materialize_and_count(
        sizes_df.select(*block_key, (running_total - col("last_row")).alias("shift"))
    )
    with_offset_df = skew_join(
        lines_df, broadcast_if_small(offsets_df, n_blocks), block_key, "left"
    )
    return with_offset_df.withColumn("line_no", col("row") + col("shift")).drop(
        "block", "row", "shift"
    )


def explode_archive_lines(archive_df: DataFrame) -> DataFrame:
    """Explode a (file_path, content) table into data lines without writing the files to storage first."""
    files_df = archive_df.select(
        "file_path",
        regexp_replace("content", r"\A\ufeff|\r(?=\n|\z)", "").alias("text"),
    )
    with_header_df = files_df.select(
        "file_path",
        "text",
        _parse_header(substring_index("text", "\n", 1)).alias("header"),
    )
    lines_df = with_header_df.select(
        "file_path", "header", posexplode(split("text", "\n")).alias("index", "line")
    )
    return _filter_data_lines(
        lines_df.withColumn("line_no", col("index").cast("long") + 1)
    ).select(*LINE_SCHEMA.names)


def extract_columns(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add the named fields as string columns, plus ``has_extra_fields`` for lines with more fields than their header.

    A field is null if it is empty, if the line ends before it, or if it is missing from the header.
    """

    def get_field(name: Column) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1)

    parsed_struct = struct(
        transform(transform(lit(list(column_names)), get_field), _unquote).alias(
            "values"
        ),
        (size("fields") > size("header")).alias("has_extra_fields"),
    )
    # Inlining a single struct is an optimization barrier: otherwise Spark repeats the parsing in every later field filter.
    parsed_df = lines_df.withColumn("fields", _split_fields("line")).select(
        *lines_df.columns, inline(array(parsed_struct))
    )
    extracted_df = parsed_df.selectExpr(
        "*",
        *(f"get(values, {index}) AS {name}" for index, name in enumerate(column_names)),
    )
    return extracted_df.drop("header", "values")


def _split_fields(line: Column | str) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)


def _parse_header(header: Column | str) -> Column:
    return transform(_split_fields(header), _unquote)


def _unquote(field: Column) -> Column:
    """Strip a field's outer quotes and unescape doubled quotes; return null if the result is empty."""
    unquoted = regexp_replace(field, r'\A"|"(")|"', "$1")
    return when(field.startswith('"'), null_if_empty(unquoted)).when(field != "", field)


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line_no > 1 AND NOT line <=> ''")


def _relative_path(uri: Column, folder: Folder) -> Column:
    base_path = unquote(urlsplit(folder.uri()).path).rstrip("/")
    # Escape "+", which is literal in a path but which url_decode would turn into a space.
    escaped = F.replace(
        regexp_replace(uri, r"\A[^/]*(?://[^/]*)?", ""), lit("+"), lit("%2B")
    )
    return substr(url_decode(escaped), lit(len(base_path) + 2))
