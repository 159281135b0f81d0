"""End-to-end timetable refresh: catalog, route crawl, shard merge and stop export."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trackloom.plans.catalog import CatalogJob
from trackloom.plans.route_crawl import RouteCrawl
from trackloom.plans.shards import merge_shard_lines, merged_dataset
from trackloom.plans.stop_export import StopExport, get_route_stop_lists
from trackloom.schemas import SERVICE_SCHEMA, SERVICE_KEY
from trackloom.session import materialize, run_concurrently
from trackloom.settings import CrawlSettings
from trackloom.sources.crawl_files import SHARD_FILE_SPEC, read_archived_lines
from trackloom.sources.datasets import Dataset, count_table_rows
from trackloom.sources.folders import Folder
from trackloom.sources.tables import read_optional_table, read_pages, read_table

logger = logging.getLogger(__name__)


class TimetableRefresh:
    """Publishes stations, services and stops from the input tables.

    Each stage reads the stored output of its upstream stages and writes a completion marker keyed by the run
    timestamp (``settings.now``). A rerun with the same timestamp skips completed stages; a later one reruns them all.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str, settings: CrawlSettings
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.catalog = CatalogJob(spark, f"{folder}/catalog")
        self.crawl = RouteCrawl(spark, f"{folder}/crawl", settings)
        self.services = Dataset(spark, f"{folder}/services", SERVICE_SCHEMA, "csv")
        self.stops = StopExport(spark, f"{folder}/stops")
        self._merge_folder = f"{folder}/merge"
        self._finished = Folder(spark, f"{folder}/_stages/{settings.now:%Y%m%dT%H%M%S}")

    def run(self) -> DataFrame:
        """Run the incomplete stages and return each published ``dataset`` with its stored row count, ``n_rows``."""

        def run_catalog_and_crawl() -> None:
            self._once("catalog", self.build_catalog)
            self._once("crawl", self.crawl_routes)

        run_concurrently(
            self.spark,
            run_catalog_and_crawl,
            lambda: self._once("merge", self.merge_shards),
            lambda: self._once("stops", self.export_stops),
        )
        self._once("services", self.publish_services)
        published = {
            "stations": self.catalog.stations,
            "services": self.services,
            "stops": self.stops,
        }
        return count_table_rows(
            {name: dataset.read() for name, dataset in published.items()}, "dataset"
        )

    def build_catalog(self) -> None:
        self.catalog.run(self._table("form_pages"))

    def crawl_routes(self) -> None:
        crawl_log = read_optional_table(self.spark, self.data_dir, "crawl_log")
        self.crawl.run(
            self.catalog.station_table(), self._pages("page_store"), crawl_log
        )

    def merge_shards(self) -> None:
        parsed = SHARD_FILE_SPEC.parse(
            read_archived_lines(self.spark, self.data_dir, SHARD_FILE_SPEC)
        )
        merge_shard_lines(
            replace(parsed, lines=materialize(parsed.lines)), self._merge_folder
        )

    def publish_services(self) -> None:
        """Union the merged and crawled services; the merged row takes precedence on a key conflict."""
        merged = merged_dataset(self.spark, self._merge_folder).read()
        crawled_only = self.crawl.services().join(merged, SERVICE_KEY, "left_anti")
        self.services.replace(merged.union(crawled_only.select(*SERVICE_SCHEMA.names)))

    def export_stops(self) -> None:
        stop_lists = get_route_stop_lists(
            self._table("stop_routes"),
            self._pages("card_pages"),
            self._pages("stop_pages"),
        )
        self.stops.publish_per_train(stop_lists)

    def _once(self, stage_name: str, run_stage: Callable[[], None]) -> None:
        if (self._finished / stage_name).exists():
            logger.info("Stage %s is already finished", stage_name)
            return
        run_stage()
        self._finished.mark(stage_name)

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _pages(self, name: str) -> DataFrame:
        return read_pages(self.spark, self.data_dir, name)
