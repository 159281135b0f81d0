"""Orchestrate a crawl cycle in one folder: build the catalog, plan, crawl, merge and replan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trackloom.operators.pairs import generate_member_pairs
from trackloom.operators.stations import get_network_members
from trackloom.plans.catalog import CatalogJob
from trackloom.plans.crawl_setup import publish_requests
from trackloom.plans.route_crawl import RouteCrawl
from trackloom.plans.shards import merge_crawl, merged_dataset
from trackloom.schemas import PAIR_KEY, SERVICE_PAIR_KEY
from trackloom.session import run_concurrently
from trackloom.settings import CrawlSettings


class CrawlCycle:
    """Runs the steps of a crawl cycle. Steps share state through the folder, so each can run independently.

    Args:
        external_log: Crawl history from outside the folder, combined with the log that this crawl writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: CrawlSettings,
        external_log: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.earlier_log = external_log
        self.catalog = CatalogJob(spark, folder)
        self.crawl = RouteCrawl(spark, folder, settings)

    def plan(self) -> DataFrame:
        """Publish the requests for the catalog's pending pairs and read them back."""
        history = self.crawl.history(self.earlier_log)
        return publish_requests(
            self.catalog.station_table(), history, self.crawl.settings, self.folder
        ).read()

    def visit(self, page_store: DataFrame) -> DataFrame:
        """Crawl the catalog's pairs without finalizing any shard, and read back the new log rows."""
        return self.crawl.visit(
            self.catalog.station_table(), page_store, self.earlier_log
        )

    def merge(self) -> DataFrame:
        """Publish the services crawled so far, if any, and read back the merged table."""
        if self.crawl.partial.folders():
            merge_crawl(self.spark, self.folder, self.folder)
        return merged_dataset(self.spark, self.folder).read()

    def run(self, form_pages: DataFrame, page_store: DataFrame) -> DataFrame:
        """Run one full cycle and summarize the output of every step for each network's pairs.

        The summary has ``in_first_plan``, the logged ``source`` (null if pending), ``n_services`` and ``in_next_plan``.
        """
        self.catalog.run(form_pages)
        first_plan = self.plan()
        log_entries = self.visit(page_store)
        services, next_plan = run_concurrently(self.spark, self.merge, self.plan)

        pairs = generate_member_pairs(get_network_members(self.catalog.station_table()))
        for step_summary in (
            first_plan.groupBy(*PAIR_KEY).agg(lit(True).alias("in_first_plan")),
            log_entries.select(*PAIR_KEY, "source"),
            services.groupBy(*SERVICE_PAIR_KEY).count().toDF(*PAIR_KEY, "n_services"),
            next_plan.groupBy(*PAIR_KEY).agg(lit(True).alias("in_next_plan")),
        ):
            pairs = pairs.join(step_summary, PAIR_KEY, "left")
        summary = pairs.fillna(
            {"in_first_plan": False, "n_services": 0, "in_next_plan": False}
        )
        return summary.select(
            "network_id",
            *PAIR_KEY,
            "in_first_plan",
            "source",
            "n_services",
            "in_next_plan",
        )
