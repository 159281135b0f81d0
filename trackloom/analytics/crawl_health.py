"""Crawl health reports built from the resume log: coverage gaps, outages and straggler shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    median,
    struct,
    try_divide,
    when,
)

from trackloom.functions.times import elapsed_seconds, timestamp_ntz_literal
from trackloom.operators.crawl_log import (
    SHARD_RUN_KEYS,
    Source,
    has_pair,
    has_source,
    is_failure,
    is_recent,
    is_request,
    is_success,
    is_complete_entry,
    last_success_time,
    write_order,
)
from trackloom.operators.keyed import skew_join
from trackloom.operators.stations import join_shared_networks, get_network_members
from trackloom.schemas import PAIR_KEY
from trackloom.settings import CrawlSettings


def build_retry_queue(log: DataFrame) -> DataFrame:
    """Return pairs whose latest non-skipped attempt failed, with the failure count since their last success."""
    attempts = log.filter(is_complete_entry()).withColumn(
        "attempt", struct("logged_at", "log_id")
    )
    last_successes = (
        attempts.filter(is_success())
        .groupBy(*PAIR_KEY)
        .agg(F.max("attempt").alias("success"))
    )
    return (
        skew_join(attempts.filter(is_failure()), last_successes, PAIR_KEY, "left")
        .filter("success IS NULL OR attempt > success")
        .groupBy(*PAIR_KEY)
        .agg(
            max_by("source", "attempt").alias("last_source"),
            F.max("logged_at").alias("last_failed_at"),
            count("*").alias("n_failures"),
            F.max("success.logged_at").alias("last_success_at"),
        )
    )


def find_starved_pairs(log: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Return pairs with only skips and failures in the resume window, and when each is next due to be crawled.

    Skips are logged too, so runs less than one resume window apart defer these pairs indefinitely.
    """
    is_recent_entry = is_recent(settings)
    resume_window = make_dt_interval(secs=lit(settings.resume_window.total_seconds()))
    has_recent_success = coalesce(is_recent(settings, "last_success_at"), lit(False))
    return (
        log.filter(is_complete_entry())
        .groupBy(*PAIR_KEY)
        .agg(
            count_if(is_recent_entry).alias("n_recent"),
            count_if(is_recent_entry & has_source(Source.SKIPPED)).alias("n_skips"),
            last_success_time(),
            (F.max("logged_at") + resume_window).alias("due_at"),
        )
        .filter((col("n_recent") > 0) & ~has_recent_success)
    )


def compute_crawl_coverage(
    stations: DataFrame, log: DataFrame, settings: CrawlSettings
) -> DataFrame:
    """Count fresh, stale, unfinished and unvisited planned pairs per origin, per network and overall.

    The unvisited count is derived by subtraction from the planned count, so the crawl plan is never materialized.
    """
    timestamped_log = log.filter(isnotnull("logged_at"))
    logged_pairs = join_shared_networks(
        timestamped_log.groupBy(*PAIR_KEY).agg(last_success_time()), stations
    )
    is_fresh = is_recent(settings, "last_success_at")
    state_conditions = {
        "n_fresh": is_fresh,
        "n_stale": ~is_fresh,
        "n_unfinished": isnull("last_success_at"),
    }
    origin_keys = ["network_id", "start_id"]
    state_counts = logged_pairs.groupBy(*origin_keys).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in state_conditions.items()
        )
    )

    members = get_network_members(stations).toDF(*origin_keys)
    planned_counts = (
        members.groupBy("network_id")
        .agg((count("*") - 1).alias("n_planned"))
        .filter("n_planned > 0")
    )
    origin_counts = (
        skew_join(members, planned_counts, ["network_id"])
        .join(state_counts, origin_keys, "left")
        .fillna(0, list(state_conditions))
    )
    totals = origin_counts.rollup(*origin_keys).agg(
        *(F.sum(name).alias(name) for name in ["n_planned", *state_conditions])
    )
    return totals.selectExpr(
        "*",
        "n_planned - n_fresh - n_stale - n_unfinished AS n_unvisited",
        "(n_fresh + n_stale) / n_planned AS coverage",
    )


def find_failure_streaks(log: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find outages: streaks of at least ``min_failures`` consecutive failed requests within a shard run."""
    requests = log.filter(is_request()).select(
        *SHARD_RUN_KEYS, "log_id", "logged_at", "source"
    )
    # Gaps and islands: failures in the same streak share the same running count of successful requests.
    with_success_counts = write_order(requests).with_running_totals(
        requests, n_answered=has_source(Source.NET).cast("int")
    )
    return (
        with_success_counts.filter(is_failure())
        .groupBy(*SHARD_RUN_KEYS, "n_answered")
        .agg(
            F.min("log_id").alias("first_log_id"),
            F.max("log_id").alias("last_log_id"),
            count("*").alias("n_failures"),
            count_if(has_source(Source.TIMEOUT)).alias("n_timeouts"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
        )
        .filter(col("n_failures") >= min_failures)
        .drop("n_answered")
    )


def shard_stragglers(
    log: DataFrame, settings: CrawlSettings, slowdown_factor: float = 2.0
) -> DataFrame:
    """Compute each shard's duration and throughput, flagging durations over ``slowdown_factor`` times the run median."""
    past_entries = log.filter(col("logged_at") <= timestamp_ntz_literal(settings.now))
    shard_stats = past_entries.groupBy(*SHARD_RUN_KEYS).agg(
        count("*").alias("n_pairs"),
        elapsed_seconds(F.min("logged_at"), F.max("logged_at")).alias("duration_s"),
    )
    # The median's aggregation buffer holds one count per distinct duration, so it is bounded by the run's length in seconds.
    run_medians = shard_stats.groupBy("run_id").agg(
        median("duration_s").alias("run_median_s")
    )
    return skew_join(shard_stats, run_medians, ["run_id"]).select(
        *SHARD_RUN_KEYS,
        "n_pairs",
        "duration_s",
        try_divide(col("n_pairs") * 60, "duration_s").alias("pairs_per_minute"),
        "run_median_s",
        (col("duration_s") > col("run_median_s") * slowdown_factor).alias(
            "is_straggler"
        ),
    )


def reconcile_log(log: DataFrame, service_rows: DataFrame) -> DataFrame:
    """Return each shard and pair whose logged and stored row counts differ, indicating data loss or replayed writes."""
    logged = log.filter(has_pair()).selectExpr(
        "shard_tag", *PAIR_KEY, "coalesce(rows_written, 0) AS promised"
    )
    stored = service_rows.selectExpr(
        "shard_tag", "start_station_id AS start_id", "end_station_id AS end_id"
    )
    counts = (
        logged.unionByName(stored, allowMissingColumns=True)
        .groupBy("shard_tag", *PAIR_KEY)
        .agg(
            F.sum("promised").alias("promised"),
            count_if(isnull("promised")).alias("n_stored"),
        )
    )
    mismatch_type = (
        when(isnull("promised"), "unlogged")
        .when(col("n_stored") > col("promised"), "surplus")
        .otherwise("missing")
    )
    n_logged = coalesce("promised", lit(0)).alias("n_logged")
    classified = counts.select(
        "shard_tag", *PAIR_KEY, n_logged, "n_stored", mismatch_type.alias("verdict")
    )
    return classified.filter("n_logged != n_stored")
