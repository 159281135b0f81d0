"""Queries over the crawl's resume log: completed pairs and per-run counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from trackloom.functions.times import timestamp_ntz_literal
from trackloom.operators.keyed import skew_join
from trackloom.operators.ordering import GroupOrder
from trackloom.schemas import PAIR_KEY
from trackloom.settings import CrawlSettings

SHARD_RUN_KEYS = ["run_id", "shard_tag"]


class Source:
    """Values of the log's ``source`` column, which records the crawl outcome for a pair."""

    NET = "net"
    CACHE_NEW = "cache-new"
    CACHE_OLD = "cache-old"
    SKIPPED = "skip-recent"
    TIMEOUT = "timeout"
    HTTP = "http"
    ERROR = "error"


SUCCESS_SOURCES = (Source.NET, Source.CACHE_NEW, Source.CACHE_OLD)
FAILURE_SOURCES = (Source.TIMEOUT, Source.HTTP, Source.ERROR)

# Counters that break down ``done`` by source.
_SOURCE_COUNTERS = {
    "skipped_recent": [Source.SKIPPED],
    "cache_hits": [Source.CACHE_OLD, Source.CACHE_NEW],
    "net_hits": [Source.NET],
    "timeouts": [Source.TIMEOUT],
    "errors": [Source.ERROR],
    "http": [Source.HTTP],
}
COUNTERS = ["done", *_SOURCE_COUNTERS, "rows_written"]


def has_source(*sources: str) -> Column:
    return col("source").isin(*sources)


def is_success() -> Column:
    """Return whether a page was fetched, from either a cache or the site."""
    return has_source(*SUCCESS_SOURCES)


def is_failure() -> Column:
    return has_source(*FAILURE_SOURCES)


def is_request() -> Column:
    """Return whether a request was sent to the site. Cache hits and skips do not reflect site health."""
    return has_source(Source.NET) | is_failure()


def has_pair() -> Column:
    return col("start_id").isNotNull() & col("end_id").isNotNull()


def is_complete_entry() -> Column:
    """Return whether a log row has both pair ids and a timestamp; a partially written line may lack either."""
    return has_pair() & col("logged_at").isNotNull()


def is_recent(settings: CrawlSettings, timestamp_col: str = "logged_at") -> Column:
    """Return whether a timestamp is within the resume window or in the future."""
    return col(timestamp_col) > timestamp_ntz_literal(settings.recent_after)


def last_success_time() -> Column:
    """Return the aggregate ``last_success_at``: the timestamp of the latest successful fetch."""
    return F.max(when(is_success(), col("logged_at"))).alias("last_success_at")


def get_last_seen(log: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Return each logged pair with ``last_seen_at`` and ``is_fresh``, which is true if a new run would skip it."""
    last_seen_df = (
        _filter_done_entries(log, settings)
        .groupBy(*PAIR_KEY)
        .agg(F.max("logged_at").alias("last_seen_at"))
    )
    return last_seen_df.withColumn(
        "is_fresh", coalesce(is_recent(settings, "last_seen_at"), lit(False))
    )


def get_recent_pairs(log: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Return the distinct pairs that a new run skips. The time filter is pushed down, so old history is not read."""
    return (
        _filter_done_entries(log, settings)
        .filter(is_recent(settings))
        .select(*PAIR_KEY)
        .distinct()
    )


def get_pending_pairs(
    pairs_df: DataFrame, log: DataFrame, settings: CrawlSettings
) -> DataFrame:
    """Return the rows of ``pairs_df`` that are due to be crawled."""
    return skew_join(pairs_df, get_recent_pairs(log, settings), PAIR_KEY, "left_anti")


def _filter_done_entries(log: DataFrame, settings: CrawlSettings) -> DataFrame:
    entries_df = log.filter(has_pair())
    return (
        entries_df
        if settings.done_sources is None
        else entries_df.filter(has_source(*settings.done_sources))
    )


def _counter_increments() -> dict[str, Column]:
    """Return the per-row increment for each of the eight counters."""
    source_increments = {
        name: when(has_source(*sources), 1).otherwise(0)
        for name, sources in _SOURCE_COUNTERS.items()
    }
    return {
        "done": lit(1),
        **source_increments,
        "rows_written": coalesce("rows_written", lit(0)),
    }


def aggregate_crawl_counters(
    log: DataFrame, by: Sequence[str] = SHARD_RUN_KEYS
) -> DataFrame:
    """Aggregate the eight counters per group of log rows. The log may be a streaming DataFrame."""
    return log.groupBy(*by).agg(
        *(
            F.sum(increment).alias(name)
            for name, increment in _counter_increments().items()
        )
    )


def write_order(log: DataFrame) -> GroupOrder:
    """Return the order in which log rows were written within each run and shard."""
    return GroupOrder.measured(log, SHARD_RUN_KEYS, ["log_id"])


def compute_running_progress(log: DataFrame, every: int = 25) -> DataFrame:
    """Return each shard's cumulative counters at intervals of ``every`` pairs."""
    entries_df = log.select(*SHARD_RUN_KEYS, "log_id", "source", "rows_written")
    progress_df = write_order(log).with_running_totals(
        entries_df, **_counter_increments()
    )
    return progress_df.filter(col("done") % every == 0).select(
        *SHARD_RUN_KEYS, "log_id", *COUNTERS
    )
