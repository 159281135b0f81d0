"""Readers for the three types of CSV file that crawlers write: station lists, resume logs and service shards."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when, xxhash64
from pyspark.sql.types import StructType

from trackloom.functions.text import to_integer, to_number
from trackloom.functions.times import to_local_time
from trackloom.schemas import (
    DOUBLE,
    LOCAL_TIME,
    LONG,
    SERVICE_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    record,
)
from trackloom.session import empty_dataframe
from trackloom.sources.csv_lines import (
    LINE_SCHEMA,
    FileSet,
    explode_archive_lines,
    extract_columns,
    read_file_lines,
)
from trackloom.sources.datasets import Dataset
from trackloom.sources.listing import NoFilesFound
from trackloom.sources.tables import read_table, repartition_if_small

REJECTED_LINE_SCHEMA = record(file_path=TEXT, line_no=LONG, reason=TEXT, line=TEXT)

_PARSERS_BY_TYPE = {LONG: to_integer, DOUBLE: to_number, LOCAL_TIME: to_local_time}


@dataclass(frozen=True)
class ParsedLines:
    """Parsed CSV lines with typed fields and a ``reason`` column that is set for rejected lines."""

    lines: DataFrame
    schema: StructType

    def accepted(self) -> DataFrame:
        return self.lines.filter(col("reason").isNull()).select(
            "file_path", "line_no", *self.schema.names
        )

    def rejected(self) -> DataFrame:
        return self.lines.filter(col("reason").isNotNull()).select(
            *REJECTED_LINE_SCHEMA.names
        )

    def quarantine(self, path: str) -> int:
        """Write the rejected lines with their file path, line number and reason; return the row count."""
        return (
            Dataset(self.lines.sparkSession, path, REJECTED_LINE_SCHEMA)
            .replace(self.rejected())
            .n_rows
        )


@dataclass(frozen=True)
class FileSpec:
    """File name patterns, schema and validation rules for one type of file.

    Attributes:
        name_globs: File name globs, where ``*`` matches any sequence of characters.
        schema: The columns to read. Values that cannot be parsed as their column's type become null.
        requirements: Maps each rejection reason to a SQL predicate that the typed columns must satisfy.
        skip_unreadable: Whether to skip unreadable files instead of failing the job.
    """

    name_globs: Sequence[str]
    schema: StructType
    requirements: Mapping[str, str]
    skip_unreadable: bool = False

    @property
    def name_pattern(self) -> str:
        """A single glob that matches any of ``name_globs``."""
        return (
            self.name_globs[0]
            if len(self.name_globs) == 1
            else f"{{{','.join(self.name_globs)}}}"
        )

    def matches(self, path_col: str = "file_path") -> Column:
        """Return a predicate that is true where the file name in ``path_col`` matches this spec."""
        name_regex = "|".join(
            re.escape(glob).replace(r"\*", "[^/]*") for glob in self.name_globs
        )
        return col(path_col).rlike(rf"(?:\A|/)(?:{name_regex})\z")

    def parse(self, lines_df: DataFrame) -> ParsedLines:
        typed_df = extract_columns(lines_df, self.schema.names).withColumns(
            {
                f.name: _PARSERS_BY_TYPE[f.dataType](f.name)
                for f in self.schema
                if f.dataType in _PARSERS_BY_TYPE
            }
        )
        reason = when(col("has_extra_fields"), "extra_fields")
        for rule_name, predicate in self.requirements.items():
            reason = reason.when(expr(f"({predicate}) IS NOT TRUE"), rule_name)
        return ParsedLines(typed_df.withColumn("reason", reason), self.schema)

    def read(
        self, spark: SparkSession, files: FileSet | str
    ) -> tuple[ParsedLines, int]:
        """Parse files once, keeping raw text only for rejected lines; return the parsed lines and the file count."""

        def parse_lines(lines_df: DataFrame) -> DataFrame:
            return self.parse(lines_df).lines.withColumn(
                "line", when(isnotnull("reason"), col("line"))
            )

        parsed_df, n_files = read_file_lines(
            spark, files, parse_lines, self.skip_unreadable
        )
        return ParsedLines(parsed_df, self.schema), n_files


STATION_FILE_SPEC = FileSpec(
    ["stations.csv"],
    record(station_id=LONG, station_name=TEXT),
    {"bad_station_id": "station_id IS NOT NULL"},
)
# A station file with the optional network ID and position columns that a published catalog includes.
_CATALOG_FILE_SPEC = replace(
    STATION_FILE_SPEC,
    schema=record(STATION_FILE_SPEC.schema, network_id=LONG, pos=LONG),
)
LOG_FILE_SPEC = FileSpec(
    ["completed_pairs.csv", "completed_pairs.*.csv"],
    record(
        timestamp=LOCAL_TIME, start_id=LONG, end_id=LONG, rows_written=LONG, source=TEXT
    ),
    {"bad_station_id": "start_id IS NOT NULL AND end_id IS NOT NULL"},
    skip_unreadable=True,
)
SHARD_FILE_SPEC = FileSpec(
    ["*.partial.csv"],
    SERVICE_SCHEMA,
    {
        "bad_station_id": "start_station_id IS NOT NULL AND end_station_id IS NOT NULL",
        "bad_train_no": "train_no NOT RLIKE '[^0-9]'",
    },
)


def read_files(
    spark: SparkSession,
    spec: FileSpec,
    files: FileSet | str,
    quarantine_path: str,
    missing_ok: bool = False,
) -> DataFrame:
    """Return valid lines with their file path and line number, and write rejected lines to ``quarantine_path``.

    Raises:
        NoFilesFound: If no files match and ``missing_ok`` is false.
    """
    try:
        parsed, _ = spec.read(spark, files)
    except NoFilesFound:
        if not missing_ok:
            raise
        parsed = spec.parse(empty_dataframe(spark, LINE_SCHEMA))
    parsed.quarantine(quarantine_path)
    return parsed.accepted()


def read_log_files(
    spark: SparkSession, files: FileSet | str, quarantine_path: str
) -> DataFrame:
    """Read resume logs with :func:`read_files`, renaming ``timestamp`` to ``logged_at``.

    A missing or unreadable log is treated as empty: at worst, its pairs are recrawled.
    """
    return read_files(
        spark, LOG_FILE_SPEC, files, quarantine_path, missing_ok=True
    ).withColumnRenamed("timestamp", "logged_at")


def read_archived_lines(
    spark: SparkSession, data_dir: str, spec: FileSpec
) -> DataFrame:
    """Return the unparsed lines of the files in the ``crawl_files`` input table that match ``spec``."""
    files_df = read_table(spark, data_dir, "crawl_files").filter(spec.matches())
    return repartition_if_small(
        explode_archive_lines(files_df), data_dir, "crawl_files"
    )


def read_station_table(
    spark: SparkSession, pattern: str, quarantine_path: str
) -> DataFrame:
    """Read station files into the ``stations`` schema. A file without ``network_id`` is treated as its own network."""
    id_cols = {
        "row_id": coalesce("pos", "line_no"),
        "network_id": coalesce("network_id", xxhash64("file_path")),
    }
    return (
        read_files(spark, _CATALOG_FILE_SPEC, pattern, quarantine_path)
        .withColumns(id_cols)
        .to(TABLE_SCHEMAS["stations"])
    )
