"""Streaming aggregations over the resume log.

Shard logs can arrive hours late and no row may be dropped, so these aggregations have no watermark. They keep one
small state row per result row. Each micro-batch writes only the rows it updated, and a monotonically increasing
count identifies the latest version of a row, so writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    max_by,
    struct,
    window,
)

from trackloom.functions.times import elapsed_seconds
from trackloom.operators.crawl_log import (
    SHARD_RUN_KEYS,
    aggregate_crawl_counters,
    is_failure,
    is_request,
    is_complete_entry,
    last_success_time,
)
from trackloom.operators.keyed import first_per_key
from trackloom.schemas import PAIR_KEY
from trackloom.sources.datasets import Dataset, KeyedTable
from trackloom.streaming.jobs import StreamJob, for_each_batch


def _build_upsert_job(
    agg_df: DataFrame, keys: Sequence[str], version_col: str, path: str
) -> StreamJob:
    dataset = Dataset(agg_df.sparkSession, path, agg_df.schema)
    table = KeyedTable(dataset, lambda df: first_per_key(df, keys, desc(version_col)))
    return StreamJob(
        [for_each_batch(agg_df, table.upsert, f"{path}/_checkpoint", "update")],
        table.read,
    )


def live_counters(log: DataFrame, folder: str) -> StreamJob:
    """Maintain the eight crawl counters per run and shard."""
    return _build_upsert_job(
        aggregate_crawl_counters(log), SHARD_RUN_KEYS, "done", f"{folder}/counters"
    )


def pair_state(log: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest outcome for each pair, so that planning does not have to rescan the log.

    Rows missing either ID or the timestamp are quarantined in ``<folder>/torn_entries``.
    """
    valid_df = log.filter(is_complete_entry())
    invalid_df = log.filter(~is_complete_entry())
    states = valid_df.groupBy(*PAIR_KEY).agg(
        F.max("logged_at").alias("last_seen_at"),
        max_by("source", struct("logged_at", "log_id")).alias("last_source"),
        last_success_time(),
        count("*").alias("n_entries"),
    )
    job = _build_upsert_job(states, PAIR_KEY, "n_entries", f"{folder}/pair_state")
    path = f"{folder}/torn_entries"
    quarantine = invalid_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}/_checkpoint"
    )
    return StreamJob([*job.writers, quarantine], job.result)


def failure_windows(
    log: DataFrame, folder: str, min_requests: int = 10, alert_rate: float = 0.2
) -> StreamJob:
    """Track each run's failure rate in 10-minute windows sliding every 5 minutes, flagging high rates as ``alert``."""
    requests = log.filter(is_request() & isnotnull("logged_at"))
    counts = requests.groupBy(
        "run_id", window("logged_at", "10 minutes", "5 minutes")
    ).agg(count("*").alias("n_requests"), count_if(is_failure()).alias("n_failures"))
    failure_rate = col("n_failures") / col("n_requests")
    windows = counts.select(
        "run_id",
        col("window.start").alias("window_start"),
        "n_requests",
        "n_failures",
        failure_rate.alias("failure_rate"),
        ((col("n_requests") >= min_requests) & (failure_rate >= alert_rate)).alias(
            "alert"
        ),
    )
    return _build_upsert_job(
        windows, ["run_id", "window_start"], "n_requests", f"{folder}/failure_windows"
    )


def shard_sessions(log: DataFrame, folder: str, max_gap_s: int = 300) -> StreamJob:
    """Sessionize each shard's activity, starting a new session after any gap longer than ``max_gap_s``.

    The stream aggregates into tumbling windows (slots) of that length, since all rows in a slot share a session.
    Slots are merged into sessions on read, so a late row can bridge two sessions without a retraction.
    """
    slots = (
        log.filter(isnotnull("logged_at"))
        .groupBy(
            *SHARD_RUN_KEYS,
            window("logged_at", f"{max_gap_s} seconds")["start"].alias("slot"),
        )
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            count("*").alias("n_pairs"),
            F.sum(coalesce("rows_written", lit(0))).alias("rows_written"),
        )
    )
    job = _build_upsert_job(
        slots, [*SHARD_RUN_KEYS, "slot"], "n_pairs", f"{folder}/activity_slots"
    )
    return StreamJob(
        job.writers, lambda: _merge_slots_into_sessions(job.result(), max_gap_s)
    )


def _merge_slots_into_sessions(slots: DataFrame, max_gap_s: int) -> DataFrame:
    # Window partitions stay small: a shard has one slot per few minutes of runtime, however many rows it logs.
    shard_window = Window.partitionBy(*SHARD_RUN_KEYS).orderBy("slot")
    gap_s = elapsed_seconds(lag("ended_at").over(shard_window), col("started_at"))
    return (
        slots.withColumn("is_break", gap_s > max_gap_s)
        .withColumn("session", count_if("is_break").over(shard_window))
        .groupBy(*SHARD_RUN_KEYS, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_pairs").alias("n_pairs"),
            F.sum("rows_written").alias("rows_written"),
        )
        .drop("session")
    )
