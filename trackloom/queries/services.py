"""Queries that build finalized, current, history and validated tables from append-only service rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators import services
from trackloom.operators.repair import REPAIRED_FIELDS
from trackloom.operators.validation import profile_columns
from trackloom.plans.service_tables import (
    Recrawl,
    ValidationJob,
    current_services,
    publish_history,
    publish_repaired_services,
)
from trackloom.plans.shards import ShardFinalizer
from trackloom.queries.defaults import N_LOADS
from trackloom.schemas import SERVICE_COLUMNS, SERVICE_KEY
from trackloom.session import new_scratch_path
from trackloom.sources.tables import read_pages, read_table, split_into_batches


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate services across shards, keeping the first row per train and pair, as the base table for reports."""
    return services.deduplicate_services(_read_service_rows(spark, data_dir)).select(
        "row_id", *SERVICE_COLUMNS
    )


def shard_finalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each shard's first row per train and pair as its final CSV, and return those rows."""
    finalized_df = ShardFinalizer(spark, new_scratch_path(spark, "finalize")).run(
        _read_service_rows(spark, data_dir)
    )
    return finalized_df.select("shard_tag", "row_id", *SERVICE_COLUMNS)


def route_recrawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append services from newly fetched pages without updating the rows from earlier runs."""
    job = Recrawl(
        _read_service_rows(spark, data_dir), new_scratch_path(spark, "recrawl")
    )
    job.append(
        read_pages(spark, data_dir, "route_pages"),
        read_table(spark, data_dir, "stations"),
    )
    return job.finalize()


def service_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert service rows in batches, so that later crawls update the rows from earlier ones."""
    table = current_services(spark, new_scratch_path(spark, "upsert"))
    for batch_df in split_into_batches(
        _read_service_rows(spark, data_dir), "row_id", N_LOADS
    ):
        table.upsert(batch_df)
    return table.read()


def service_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the version history of each service's times, days and fare, with each version's validity period."""
    return publish_history(
        _read_service_rows(spark, data_dir), new_scratch_path(spark, "history")
    ).read()


def timetable_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trains added, withdrawn or retimed between the first and the latest crawl of each pair."""
    return services.detect_timetable_changes(_read_service_rows(spark, data_dir))


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services with conflicting duplicate rows, where keep-first deduplication would lose values."""
    return services.find_merge_conflicts(_read_service_rows(spark, data_dir))


def service_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid rows, quarantine rows with known extraction errors, and return the rule violations."""
    job = ValidationJob(spark, new_scratch_path(spark, "validation"))
    return job.run(
        _read_service_rows(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def service_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish services with missing, invalid or misattributed times and labels imputed from the train's other rows."""
    repaired = publish_repaired_services(
        _read_service_rows(spark, data_dir), new_scratch_path(spark, "repair")
    )
    return repaired.read().select(*SERVICE_KEY, "row_id", *REPAIRED_FIELDS, "n_changed")


def service_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and value lengths of each service column."""
    return profile_columns(_read_service_rows(spark, data_dir))


def _read_service_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_rows")
