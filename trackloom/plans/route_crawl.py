"""Resumable route crawl over stored responses, and an offline rebuild from the cache."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from trackloom.functions.times import timestamp_ntz_literal
from trackloom.operators.crawl_log import (
    COUNTERS,
    Source,
    aggregate_crawl_counters,
    is_success,
    get_recent_pairs,
)
from trackloom.operators.extraction import DEFAULT_RULES, PageRules, extract_services
from trackloom.operators.keyed import first_per_key
from trackloom.operators.pair_counts import count_planned_pairs, count_planned_per_shard
from trackloom.operators.pairs import assign_shards, lookup_pair_indices
from trackloom.operators.responses import choose_responses, join_page_texts
from trackloom.operators.services import deduplicate_services
from trackloom.operators.stations import join_shared_networks, with_station_names
from trackloom.plans.shards import APPEND_ORDER, ShardFinalizer, partial_dataset
from trackloom.schemas import (
    LOG_ENTRY_SCHEMA,
    LONG,
    PAIR_KEY,
    SERVICE_SCHEMA,
    SERVICE_KEY,
    TEXT,
    record,
)
from trackloom.session import materialize, materialize_and_count, run_concurrently
from trackloom.settings import CrawlSettings
from trackloom.sources.datasets import Dataset

logger = logging.getLogger(__name__)

_SHARD_REPORT_SCHEMA = record(
    shard_tag=TEXT, planned=LONG, **dict.fromkeys(COUNTERS, LONG)
)


class RouteCrawl:
    """Visits the planned pairs, extracts their services and finalizes each shard.

    Writes are at-least-once: a pair is logged only after its rows are stored. If a run fails between the two
    writes, the next run reprocesses the pair and finalization drops the duplicates; if it fails later, the next
    run skips the pair. Runs for different shards may share a folder.

    Attributes:
        partial: All service rows appended so far, partitioned by shard.
        log: The outcome for each pair in each run.
        final: Each shard's deduplicated rows as CSV with a header.
        report: Each shard's planned pair count and the eight counters from its latest run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: CrawlSettings,
        rules: PageRules = DEFAULT_RULES,
    ) -> None:
        self.settings = settings
        self.rules = rules
        self._finalizer = ShardFinalizer(spark, folder)
        self.partial = partial_dataset(spark, folder)
        self.log = Dataset(
            spark, f"{folder}/log", record(LOG_ENTRY_SCHEMA, shard_tag=TEXT)
        )
        self.final = self._finalizer.final
        self.report = Dataset(
            spark,
            f"{folder}/report",
            _SHARD_REPORT_SCHEMA,
            "csv",
            "shard_tag",
            gather=False,
        )

    def run(
        self,
        stations: DataFrame,
        page_store: DataFrame,
        external_log: DataFrame | None = None,
    ) -> DataFrame:
        """Crawl, finalize and write the report; return the services of all shards with their source ``fetch_id``."""
        spark = stations.sparkSession
        log_entries, planned_counts = run_concurrently(
            spark,
            lambda: self.visit(stations, page_store, external_log),
            lambda: materialize(count_planned_per_shard(stations, self.settings)),
        )
        report = planned_counts.join(
            aggregate_crawl_counters(log_entries, by=["shard_tag"]), "shard_tag", "left"
        ).fillna(0)
        run_concurrently(
            spark, self.finalize, lambda: self.report.replace_partitions(report)
        )
        return self.services()

    def visit(
        self,
        stations: DataFrame,
        page_store: DataFrame,
        external_log: DataFrame | None = None,
    ) -> DataFrame:
        """Append the services of every pending pair, then log the pairs and return the new log rows.

        ``external_log`` is crawl history from outside this folder. A pair without a response stays pending.
        """
        visits, n_pages = materialize_and_count(
            self._plan_visits(stations, page_store, external_log), "has_page"
        )
        successful_visits = visits.filter("has_page")
        page_texts = join_page_texts(
            page_store, successful_visits.select("fetch_id", "shard_tag"), n_pages
        )
        services, n_services = materialize_and_count(
            self._extract(page_texts, stations)
        )
        if n_services:
            self.partial.append(services)

        row_counts = services.groupBy("fetch_id").agg(count("*").alias("rows_written"))
        visits_with_counts = successful_visits.join(row_counts, "fetch_id", "left")
        log_entries = visits_with_counts.unionByName(
            visits.filter("NOT has_page"), allowMissingColumns=True
        ).fillna(0, "rows_written")
        write_result = self.log.append(
            log_entries.withColumn(
                "logged_at", timestamp_ntz_literal(self.settings.now)
            )
        )
        logger.info(
            "Appended %d service rows and logged %d pairs",
            n_services,
            write_result.n_rows,
        )
        return self.log.read_written(write_result)

    def history(self, external_log: DataFrame | None = None) -> DataFrame:
        """Return this folder's crawl log, unioned with ``external_log`` if given."""
        stored_log = self.log.read().select(*LOG_ENTRY_SCHEMA.names)
        return (
            stored_log
            if external_log is None
            else stored_log.unionByName(external_log.select(*LOG_ENTRY_SCHEMA.names))
        )

    def finalize(self) -> None:
        """Overwrite the final CSV of this run's shards, keeping the first row per train and pair."""
        shard_rows = self.partial.read().filter(
            col("shard_tag").isin(self.settings.own_shard_tags)
        )
        self._finalizer.run(shard_rows, APPEND_ORDER)

    def services(self) -> DataFrame:
        """Return the first row per train and pair across all shards and runs."""
        return deduplicate_services(self.partial.read(), APPEND_ORDER).select(
            *SERVICE_SCHEMA.names, "fetch_id"
        )

    def _plan_visits(
        self, stations: DataFrame, page_store: DataFrame, external_log: DataFrame | None
    ) -> DataFrame:
        """Return this run's pairs that are skipped or have a response.

        Each row includes its shard, ``source``, ``fetch_id`` and ``has_page``.
        """
        skipped = get_recent_pairs(
            self.history(external_log), self.settings
        ).withColumn("skip", lit(Source.SKIPPED))
        outcomes = (
            choose_responses(page_store, self.settings)
            .join(skipped, PAIR_KEY, "full")
            .selectExpr(*PAIR_KEY, "coalesce(skip, source) AS source", "fetch_id")
        )
        return assign_shards(
            lookup_pair_indices(outcomes, stations), self.settings
        ).withColumn("has_page", is_success())

    def _extract(self, page_texts: DataFrame, stations: DataFrame) -> DataFrame:
        deduplicated = first_per_key(
            extract_services(page_texts, self.rules), SERVICE_KEY, "anchor_seq"
        )
        return with_station_names(deduplicated, stations).withColumn(
            "written_at", timestamp_ntz_literal(self.settings.now)
        )


@dataclass(frozen=True)
class OfflineResult:
    """The rebuilt ``services``, with ``fetch_id`` and ``source``, and the number of uncached planned pairs."""

    services: DataFrame
    n_uncached_pairs: int


def rebuild_offline(
    stations: DataFrame,
    page_store: DataFrame,
    settings: CrawlSettings,
    folder: str,
    rules: PageRules = DEFAULT_RULES,
) -> OfflineResult:
    """Rebuild and overwrite the service table from cached pages, ignoring new fetches and the resume log."""
    if settings.shard_index is not None:
        raise ValueError(
            "an offline rebuild replaces the whole service table, so it cannot run for one shard"
        )
    planned_responses = join_shared_networks(
        choose_responses(page_store, settings, offline=True), stations
    )
    cached_fetches, n_cached = materialize_and_count(
        planned_responses.select("fetch_id", "source").distinct()
    )
    deduplicated = deduplicate_services(
        extract_services(join_page_texts(page_store, cached_fetches, n_cached), rules),
        ["anchor_seq"],
    )
    services = materialize(with_station_names(deduplicated, stations))

    target = Dataset(stations.sparkSession, f"{folder}/services", SERVICE_SCHEMA, "csv")
    write_result, n_planned = run_concurrently(
        target.spark,
        lambda: target.replace(services),
        lambda: count_planned_pairs(stations),
    )
    n_uncached = n_planned - n_cached
    logger.info(
        "Rebuilt %d services; %d planned pairs had no cached page",
        write_result.n_rows,
        n_uncached,
    )
    return OfflineResult(
        services.select(*SERVICE_SCHEMA.names, "fetch_id", "source"), n_uncached
    )
