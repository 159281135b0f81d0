"""Queries that plan a crawl, run it over stored responses, and report on its log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackloom.analytics import crawl_health
from trackloom.operators import crawl_log, pair_counts, pairs, responses
from trackloom.plans.crawl_cycle import CrawlCycle
from trackloom.plans.crawl_setup import publish_requests, reshard_cache
from trackloom.plans.refresh import TimetableRefresh
from trackloom.plans.route_crawl import RouteCrawl, rebuild_offline
from trackloom.queries.defaults import SETTINGS
from trackloom.schemas import LOG_ENTRY_SCHEMA, PAIR_KEY
from trackloom.session import new_scratch_path
from trackloom.sources.page_stores import (
    read_previous_stores,
    open_shard_stores,
    with_decoded_body,
)
from trackloom.sources.tables import read_optional_table, read_pages, read_table


def od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each network's origin-destination pairs, indexed and assigned to shards round-robin."""
    return pairs.assign_shards(
        pairs.generate_indexed_pairs(_stations(spark, data_dir)), SETTINGS
    )


def crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the request list for a fetcher: each pair that is due, with its shard and URL."""
    folder = new_scratch_path(spark, "plan")
    return publish_requests(
        _stations(spark, data_dir), _history(spark, data_dir), SETTINGS, folder
    ).read()


def shard_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct pairs assigned to each shard, those a new run would skip, and those that are due."""
    return pair_counts.compute_shard_workload(
        _stations(spark, data_dir), _history(spark, data_dir), SETTINGS
    )


def route_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable crawl from planning to each shard's final CSV, and return the extracted services."""
    return RouteCrawl(spark, new_scratch_path(spark, "crawl"), SETTINGS).run(
        *_read_crawl_inputs(spark, data_dir)
    )


def route_crawl_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the planned pairs and return the entries appended to the resume log."""
    crawl = RouteCrawl(spark, new_scratch_path(spark, "crawl"), SETTINGS)
    return crawl.visit(*_read_crawl_inputs(spark, data_dir)).select(
        *LOG_ENTRY_SCHEMA.names
    )


def route_crawl_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the service table from cached pages only, for example after the extraction rules change."""
    store = read_pages(spark, data_dir, "page_store")
    return rebuild_offline(
        _stations(spark, data_dir), store, SETTINGS, new_scratch_path(spark, "offline")
    ).services


def crawl_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog, plan, crawl, merge and replan in one folder, tracking each pair across the stages."""
    cycle = CrawlCycle(
        spark, new_scratch_path(spark, "cycle"), SETTINGS, _history(spark, data_dir)
    )
    return cycle.run(
        read_table(spark, data_dir, "form_pages"),
        read_pages(spark, data_dir, "page_store"),
    )


def timetable_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog, route crawl, shard merge and stop export jobs, and return the published row counts."""
    return TimetableRefresh(
        spark, data_dir, new_scratch_path(spark, "refresh"), SETTINGS
    ).run()


def page_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the previous run's caches as one store per shard, and read them back with decoded bodies."""
    root = new_scratch_path(spark, "earlier-stores")
    store = read_table(spark, data_dir, "page_store")
    is_previous_run = (col("tier") == responses.OLD_TIER) & (
        col("store_index") < SETTINGS.earlier_shards
    )
    open_shard_stores(spark, root).replace(store.filter(is_previous_run))
    pages = with_decoded_body(
        read_previous_stores(spark, root, SETTINGS.earlier_shards)
    )
    return pages.select(
        "fetch_id", *PAIR_KEY, "store_index", "n_bytes", "charset", "html"
    )


def fetch_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every stored response and attempt, and the source it would be logged with."""
    outcomes = responses.with_outcome(read_table(spark, data_dir, "page_store"))
    return outcomes.select("fetch_id", "from_cache", "status", "source")


def page_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the response a crawl would use for each pair, flagging expired cache entries."""
    return responses.choose_responses(
        read_table(spark, data_dir, "page_store"), SETTINGS
    )


def cache_reshard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all caches into one store per shard of the next run, and return the retained responses."""
    store = read_table(spark, data_dir, "page_store")
    return reshard_cache(
        _stations(spark, data_dir), store, SETTINGS, new_scratch_path(spark, "reshard")
    )


def pair_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each pair was last logged and whether a new run would skip it."""
    return crawl_log.get_last_seen(_read_crawl_log(spark, data_dir), SETTINGS)


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the eight counters per run and shard: pairs processed, counts by outcome, and rows written."""
    return crawl_log.aggregate_crawl_counters(_read_crawl_log(spark, data_dir))


def running_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's cumulative counters after every 25th pair."""
    return crawl_log.compute_running_progress(_read_crawl_log(spark, data_dir))


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs whose last attempt failed. The log counts them as done, so they need an explicit retry."""
    return crawl_health.build_retry_queue(_read_crawl_log(spark, data_dir))


def starved_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that are repeatedly skipped despite having no successful fetch within the resume window."""
    return crawl_health.find_starved_pairs(_read_crawl_log(spark, data_dir), SETTINGS)


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of the plan has been crawled per origin, per network and overall."""
    return crawl_health.compute_crawl_coverage(
        _stations(spark, data_dir), _history(spark, data_dir), SETTINGS
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect site outages, defined as three or more consecutive failed requests within a shard."""
    return crawl_health.find_failure_streaks(_read_crawl_log(spark, data_dir))


def shard_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's duration and throughput, flagging those that took over twice their run's median."""
    return crawl_health.shard_stragglers(_read_crawl_log(spark, data_dir), SETTINGS)


def log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between logged row counts and stored rows, such as those left by a crash."""
    return crawl_health.reconcile_log(
        _read_crawl_log(spark, data_dir), read_table(spark, data_dir, "service_rows")
    )


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def _read_crawl_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_log")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_optional_table(spark, data_dir, "crawl_log")


def _read_crawl_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _stations(spark, data_dir),
        read_pages(spark, data_dir, "page_store"),
        _history(spark, data_dir),
    )
