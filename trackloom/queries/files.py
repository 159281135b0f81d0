"""Queries on the crawler CSV files archived in the ``crawl_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.plans.shards import audit_files, merge_shard_files
from trackloom.session import new_scratch_path
from trackloom.sources.archive import restore_for_reading
from trackloom.sources.crawl_files import (
    LOG_FILE_SPEC,
    SHARD_FILE_SPEC,
    STATION_FILE_SPEC,
    FileSpec,
    read_archived_lines,
    read_files,
    read_log_files,
)
from trackloom.sources.csv_lines import FileSet
from trackloom.sources.tables import read_pages, read_table


def station_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station file in each network's folder with line positions, which determine the pair order."""
    files, folder = _restore_archived_files(
        spark, data_dir, STATION_FILE_SPEC, "contains(file_path, '/')"
    )
    return read_files(
        spark, STATION_FILE_SPEC, files, f"{folder}/rejected_lines", missing_ok=True
    )


def log_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of all resume logs. Truncated lines are quarantined without affecting other lines."""
    files, folder = _restore_archived_files(spark, data_dir, LOG_FILE_SPEC)
    return read_log_files(spark, files, f"{folder}/rejected_lines")


def shard_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read service rows from all partial shard files into one schema, with file and position, keeping duplicates."""
    files, folder = _restore_archived_files(spark, data_dir, SHARD_FILE_SPEC)
    return read_files(
        spark, SHARD_FILE_SPEC, files, f"{folder}/rejected_lines", missing_ok=True
    )


def merge_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all partial shard files into one CSV, and return each row with its source file."""
    return merge_shard_files(
        spark, *_restore_archived_files(spark, data_dir, SHARD_FILE_SPEC)
    ).services


def merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how a merge handles the lines of each shard file, to catch silent data loss."""
    files = read_table(spark, data_dir, "crawl_files").filter(SHARD_FILE_SPEC.matches())
    return audit_files(files, read_archived_lines(spark, data_dir, SHARD_FILE_SPEC))


def _restore_archived_files(
    spark: SparkSession, data_dir: str, kind: FileSpec, condition: str = "true"
) -> tuple[FileSet, str]:
    """Restore the archived files matching ``kind`` to a scratch path, and return them with an output folder."""
    folder = new_scratch_path(spark, "crawl-files")
    archive = (
        read_pages(spark, data_dir, "crawl_files")
        .filter(kind.matches())
        .filter(condition)
    )
    return restore_for_reading(archive, f"{folder}/restored", kind.name_pattern), folder
