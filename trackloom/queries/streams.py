"""Queries that backfill a streaming job from a stored table and return the job's output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackloom.queries.defaults import N_LOADS
from trackloom.session import new_scratch_path
from trackloom.sources.tables import read_pages, read_table
from trackloom.streaming import log_streams, page_streams
from trackloom.streaming.jobs import StreamJob, backfill

_JobBuilder = Callable[[DataFrame, str], StreamJob]


def stream_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract services from incoming pages and append them, deduplicated by train and pair."""
    build = partial(
        page_streams.unseen_services, stations=read_table(spark, data_dir, "stations")
    )
    return _backfill_from_pages(spark, data_dir, "route_pages", build)


def stream_fare_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each incoming page whose fare differs from the pair's last known fare."""
    return _backfill_from_pages(
        spark, data_dir, "route_pages", page_streams.fare_changes
    )


def stream_stop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each train's stops, replacing them whenever a newer detail page with stops arrives."""
    return _backfill_from_pages(spark, data_dir, "stop_pages", page_streams.stop_tables)


def stream_crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each shard's eight counters incrementally as log rows arrive."""
    return _backfill_from_log(spark, data_dir, log_streams.live_counters)


def stream_pair_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each pair's latest outcome and latest success, so crawl planning does not have to rescan the log."""
    return _backfill_from_log(spark, data_dir, log_streams.pair_state)


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's failure rate over sliding ten-minute windows, alerting once 20% of requests fail."""
    return _backfill_from_log(spark, data_dir, log_streams.failure_windows)


def stream_shard_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each shard's activity, starting a new session after a gap of more than five minutes."""
    return _backfill_from_log(spark, data_dir, log_streams.shard_sessions)


def _backfill_from_pages(
    spark: SparkSession, data_dir: str, table: str, build: _JobBuilder
) -> DataFrame:
    return backfill(
        read_pages(spark, data_dir, table),
        "page_id",
        new_scratch_path(spark, "stream"),
        build,
        N_LOADS,
    )


def _backfill_from_log(
    spark: SparkSession, data_dir: str, build: _JobBuilder
) -> DataFrame:
    return backfill(
        read_table(spark, data_dir, "crawl_log"),
        "log_id",
        new_scratch_path(spark, "stream"),
        build,
        N_LOADS,
    )
