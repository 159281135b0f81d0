"""Classify stored responses and select one per pair. Selection does not read response bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from trackloom.functions.text import decode_body
from trackloom.functions.times import timestamp_ntz_literal
from trackloom.operators.crawl_log import Source
from trackloom.operators.extraction import with_text
from trackloom.operators.keyed import broadcast_if_small, prune_with_bloom_filter
from trackloom.schemas import PAIR_KEY
from trackloom.settings import CrawlSettings

# Page store tiers: a previous run's cache, the current run's cache, and a new network fetch.
OLD_TIER = "old"
CURRENT_TIER = "current"
NET_TIER = "net"

_MIN_ERROR_STATUS = 400


def has_success_status() -> Column:
    """Check whether ``code`` is an HTTP status below 400. False if no response was received."""
    return col("code").isNotNull() & (col("code") < _MIN_ERROR_STATUS)


def is_successful_response() -> Column:
    return has_success_status() & col("error_kind").isNull()


def _classify_failure(trust_code: Column) -> Column:
    """Return the failure type of a fetch attempt, or null if it succeeded."""
    return (
        when(col("error_kind") == "read_timeout", Source.TIMEOUT)
        .when(col("error_kind").isNotNull(), Source.ERROR)
        .when(~trust_code, Source.HTTP)
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``from_cache``, ``status`` and ``source``. A cached HTTP error page counts as a normal cache hit."""
    tier = col("tier")
    from_cache = tier.isin(OLD_TIER, CURRENT_TIER)
    failure = _classify_failure(trust_code=from_cache | has_success_status())
    cache_source = when(tier == OLD_TIER, Source.CACHE_OLD).when(
        tier == CURRENT_TIER, Source.CACHE_NEW
    )
    return responses.withColumns(
        {
            "from_cache": from_cache,
            "status": coalesce(failure, lit("ok")),
            "source": coalesce(failure, cache_source, lit(Source.NET)),
        }
    )


def choose_responses(
    store: DataFrame, settings: CrawlSettings, offline: bool = False
) -> DataFrame:
    """Select one response per pair, as (start_id, end_id, fetch_id, source, is_stale).

    In priority order: a successful response from the previous run's lowest-numbered store; an unexpired page from
    the current cache; a successful new fetch; the expired cached page if that fetch failed; the failed fetch itself.
    ``offline`` ignores new fetches and falls back to the expired page.
    """
    tier = col("tier")
    is_success_status = has_success_status()
    is_reusable = (
        (tier == OLD_TIER)
        & col("store_index").between(0, settings.earlier_shards - 1)
        & is_successful_response()
    )
    recency_cols = ["fetched_at", "fetch_id"]
    candidates = store.groupBy(*PAIR_KEY).agg(
        F.max(when(is_reusable, struct(-col("store_index"), *recency_cols))).alias(
            "old"
        ),
        F.max(when(tier == CURRENT_TIER, struct(*recency_cols))).alias("cached"),
        F.max(
            when(
                tier == NET_TIER,
                struct(
                    *recency_cols, _classify_failure(is_success_status).alias("failure")
                ),
            )
        ).alias("net"),
    )

    def build_choice(
        candidate: str, source: Column | str, is_stale: bool = False
    ) -> Column:
        fetch_id = col(f"{candidate}.fetch_id")
        choice = struct(
            fetch_id, lit(source).alias("source"), lit(is_stale).alias("is_stale")
        )
        return when(fetch_id.isNotNull(), choice)

    failure = col("net.failure")
    is_unexpired = col("cached.fetched_at") > timestamp_ntz_literal(
        settings.unexpired_after
    )
    stale = build_choice("cached", Source.CACHE_NEW, is_stale=True)
    fetched = when(failure.isNull(), build_choice("net", Source.NET)).otherwise(
        coalesce(stale, build_choice("net", failure))
    )
    choice = coalesce(
        build_choice("old", Source.CACHE_OLD),
        when(is_unexpired, build_choice("cached", Source.CACHE_NEW)),
        stale if offline else fetched,
    )
    return (
        candidates.select(*PAIR_KEY, choice.alias("choice"))
        .filter("choice IS NOT NULL")
        .select(*PAIR_KEY, "choice.*")
    )


def get_latest_usable_responses(store: DataFrame) -> DataFrame:
    """Return ``fetch_id``, ``fetched_at`` and ``n_bytes`` of each pair's latest successful, non-empty response."""
    n_bytes = length("body").cast("long")
    usable = store.filter(is_successful_response() & (n_bytes > 0))
    latest = F.max(struct("fetched_at", "fetch_id", n_bytes.alias("n_bytes")))
    return (
        usable.groupBy(*PAIR_KEY)
        .agg(latest.alias("latest"))
        .select(*PAIR_KEY, "latest.*")
    )


def join_page_texts(store: DataFrame, choices: DataFrame, n_choices: int) -> DataFrame:
    """Join each page's station ids and visible ``text`` to ``choices`` (at most ``n_choices`` distinct ``fetch_id``).

    Other responses are pruned as the store is scanned, and bodies are converted to text before any shuffle.
    """
    pages = prune_with_bloom_filter(store, choices, n_choices, ["fetch_id"]).select(
        "fetch_id",
        col("start_id").alias("start_station_id"),
        col("end_id").alias("end_station_id"),
        decode_body(col("body")).alias("html"),
    )
    # The merge hint stops Spark from broadcasting the texts, which are far larger than their on-disk size suggests.
    return (
        with_text(pages)
        .hint("merge")
        .join(broadcast_if_small(choices, n_choices), "fetch_id")
    )
