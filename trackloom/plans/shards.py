"""Finalize each shard's appended rows, and merge shard files into one service table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnull

from trackloom.operators.services import deduplicate_services
from trackloom.schemas import LOCAL_TIME, LONG, SERVICE_SCHEMA, TEXT, record
from trackloom.session import materialize, run_concurrently
from trackloom.sources.crawl_files import SHARD_FILE_SPEC, ParsedLines
from trackloom.sources.csv_lines import FileSet, list_file_paths, resolve_files
from trackloom.sources.datasets import Dataset
from trackloom.sources.listing import NoFilesFound

logger = logging.getLogger(__name__)

# Paths sort lexicographically, so shard_10_of_16 comes before shard_1_of_16.
_MERGE_ORDER = ["file_path", "line_no"]

_SHARD_KEYS_FORMAT = replace(
    SHARD_FILE_SPEC,
    schema=record(train_no=TEXT, start_station_id=LONG, end_station_id=LONG),
)

APPEND_ORDER = ["written_at", "fetch_id", "anchor_seq"]


def partial_dataset(spark: SparkSession, crawl_folder: str) -> Dataset:
    """Return the dataset of all service rows that a crawl has appended so far, partitioned by shard."""
    schema = record(
        SERVICE_SCHEMA,
        shard_tag=TEXT,
        written_at=LOCAL_TIME,
        fetch_id=LONG,
        anchor_seq=LONG,
    )
    return Dataset(spark, f"{crawl_folder}/partial", schema, partition_by="shard_tag")


class ShardFinalizer:
    """Deduplicates appended service rows into each shard's final table.

    Attributes:
        final: The 21 service columns as CSV with a header, partitioned by shard.
        unique_rows: The row count of each shard's final table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.final = Dataset(
            spark,
            f"{folder}/final",
            record(SERVICE_SCHEMA, shard_tag=TEXT),
            "csv",
            "shard_tag",
        )
        count_schema = record(shard_tag=TEXT, n_rows=LONG)
        self.unique_rows = Dataset(
            spark,
            f"{folder}/unique_rows",
            count_schema,
            "csv",
            "shard_tag",
            gather=False,
        )

    def run(self, df: DataFrame, order_by: Sequence[str] = ("row_id",)) -> DataFrame:
        """Overwrite the final tables of the shards in ``df`` and return each shard's first row per key."""
        deduplicated = materialize(
            deduplicate_services(df, order_by, within=["shard_tag"])
        )
        row_counts = deduplicated.groupBy("shard_tag").agg(count("*").alias("n_rows"))
        write_result, _ = run_concurrently(
            df.sparkSession,
            lambda: self.final.replace_partitions(deduplicated),
            lambda: self.unique_rows.replace_partitions(row_counts),
        )
        logger.info(
            "Finalized %d unique rows in %s", write_result.n_rows, write_result.folder
        )
        return deduplicated


@dataclass(frozen=True)
class MergeResult:
    """The merged ``services``, each with its source ``file_path``, and the merge's row and file counts."""

    services: DataFrame
    n_kept: int
    n_rejected: int
    n_files: int | None = None


def merged_dataset(spark: SparkSession, folder: str) -> Dataset:
    return Dataset(spark, f"{folder}/merged", SERVICE_SCHEMA, "csv")


def audit_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Return the dataset of per-file line counts from the last merge that ran with auditing enabled."""
    schema = record(
        file_path=TEXT, n_lines=LONG, n_rejected=LONG, n_repeated=LONG, n_kept=LONG
    )
    return Dataset(
        spark, f"{folder}/file_account", schema, "csv", sort_by=["file_path"]
    )


def merge_shard_lines(
    parsed: ParsedLines, folder: str, keep_last: bool = False
) -> MergeResult:
    """Overwrite the merged CSV (with header) with one row per train and pair, and quarantine rejected lines.

    Keeps the first line per key, ordered by file path and line number, or the last if ``keep_last`` is set.
    """
    spark = parsed.lines.sparkSession
    services = deduplicate_services(
        parsed.accepted(), _MERGE_ORDER, keep_last=keep_last
    )
    write_result, n_rejected = run_concurrently(
        spark,
        lambda: merged_dataset(spark, folder).replace(services),
        lambda: parsed.quarantine(f"{folder}/rejected_lines"),
    )
    return MergeResult(
        services.select(*SERVICE_SCHEMA.names, "file_path"),
        write_result.n_rows,
        n_rejected,
    )


def merge_shard_files(
    spark: SparkSession,
    files: FileSet | str,
    folder: str,
    keep_last: bool = False,
    with_audit: bool = False,
) -> MergeResult:
    """Merge shard CSV files, regardless of their names and column layouts.

    Args:
        with_audit: Also publish the :func:`audit_dataset`. It is built from the same read of the files, so it
            reconciles with the merged table even if crawlers are still appending to them.

    Raises:
        NoFilesFound: If no file matches; any previous merge output is left in place.
        UnreadableFiles: If a matching file is inaccessible; the message names it, and nothing is written.
    """
    files = resolve_files(spark, files)
    parsed, n_files = SHARD_FILE_SPEC.read(spark, files)
    result = replace(merge_shard_lines(parsed, folder, keep_last), n_files=n_files)
    if with_audit:
        audit_dataset(spark, folder).replace(
            _build_audit(list_file_paths(spark, files), parsed.lines, keep_last)
        )
    logger.info(
        "Merged %d files: %d rows kept, %d lines rejected",
        n_files,
        result.n_kept,
        result.n_rejected,
    )
    return result


def merge_crawl(
    spark: SparkSession, crawl_folder: str, folder: str, keep_last: bool = False
) -> int:
    """Merge a crawl's appended rows, finalized or not, and return the number of rows kept.

    Duplicates are resolved by shard tag, then by append order. If the folder contains only the final tables
    of a :class:`ShardFinalizer`, those are merged instead.

    Raises:
        NoFilesFound: If the folder contains neither appended rows nor final tables.
    """
    sources = [
        (partial_dataset(spark, crawl_folder), APPEND_ORDER),
        (ShardFinalizer(spark, crawl_folder).final, []),
    ]
    for dataset, order_by in sources:
        if dataset.folders():
            services = deduplicate_services(
                dataset.read(), ["shard_tag", *order_by], keep_last=keep_last
            )
            write_result = merged_dataset(spark, folder).replace(services)
            logger.info(
                "Merged %s into %d rows in %s",
                dataset.path,
                write_result.n_rows,
                write_result.folder,
            )
            return write_result.n_rows
    raise NoFilesFound(f"no shard has any rows in {crawl_folder}")


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the lines per ``file_path`` that a merge would reject, drop as duplicates and keep."""
    return _build_audit(
        files, materialize(_SHARD_KEYS_FORMAT.parse(lines).lines.drop("line"))
    )


def audit_files_by_pattern(
    spark: SparkSession, pattern: str, keep_last: bool = False
) -> DataFrame:
    """Like :func:`audit_files`, for every file that a merge of ``pattern`` would read, including empty files.

    Raises:
        NoFilesFound: If no file matches.
    """
    files = resolve_files(spark, pattern)
    parsed, _ = _SHARD_KEYS_FORMAT.read(spark, files)
    return _build_audit(list_file_paths(spark, files), parsed.lines, keep_last)


def _build_audit(
    files: DataFrame, parsed_lines: DataFrame, keep_last: bool = False
) -> DataFrame:
    accepted = parsed_lines.filter(isnull("reason"))
    line_counts = parsed_lines.groupBy("file_path").agg(
        count("*").alias("n_lines"), count("reason").alias("n_rejected")
    )
    deduplicated = deduplicate_services(accepted, _MERGE_ORDER, keep_last=keep_last)
    kept_counts = deduplicated.groupBy("file_path").agg(count("*").alias("n_kept"))
    counts = (
        files.select("file_path")
        .join(line_counts, "file_path", "left")
        .join(kept_counts, "file_path", "left")
        .fillna(0)
    )
    n_duplicates = expr("n_lines - n_rejected - n_kept AS n_repeated")
    return counts.select("file_path", "n_lines", "n_rejected", n_duplicates, "n_kept")
