"""Queries on train cards, detail pages and stop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.analytics import stop_reports
from trackloom.operators import stop_pages
from trackloom.operators.services import deduplicate_services
from trackloom.operators.stops import match_station_names
from trackloom.plans.stop_export import (
    StopExport,
    latest_stop_tables,
    get_route_stop_lists,
)
from trackloom.plans.stop_routes import publish_route_cover
from trackloom.queries.defaults import N_LOADS
from trackloom.schemas import STOP_SCHEMA
from trackloom.session import new_scratch_path
from trackloom.sources.tables import read_pages, read_table, split_into_batches


def train_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract train cards from rendered result pages, each with its train number and detail link."""
    return stop_pages.train_cards(read_pages(spark, data_dir, "card_pages"))


def stop_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail links on the selected routes that still need to be fetched or refetched."""
    routes_df = read_table(spark, data_dir, "stop_routes")
    pages_df = read_pages(spark, data_dir, "card_pages")
    return stop_pages.find_links_to_fetch(
        stop_pages.extract_route_cards(pages_df, routes_df),
        _read_stop_pages(spark, data_dir),
    )


def stop_route_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a small set of routes covering every train without a stop table, and list each route's trains."""
    services_df = read_table(spark, data_dir, "service_rows")
    output_dir = new_scratch_path(spark, "stop-routes")
    return publish_route_cover(
        services_df, _read_stop_rows(spark, data_dir), output_dir
    )


def table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell text of every stop table row, to inspect which rows are not parsed as stops."""
    return stop_pages.table_cells(_read_stop_pages(spark, data_dir))


def stop_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stops from every detail page, numbered in table order."""
    stops_df = stop_pages.explode_stops(
        stop_pages.parse_stop_lists(_read_stop_pages(spark, data_dir))
    )
    return stops_df.select("page_id", "stop_seq", "train_no", *STOP_SCHEMA.names)


def train_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train card with an ordered array of the stops on its detail page, empty if there are none."""
    return stop_pages.with_linked_stops(
        train_cards(spark, data_dir), _read_stop_pages(spark, data_dir)
    ).drop("href")


def train_stops_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last stop table found for each train on the selected routes, and return the exported rows."""
    export = StopExport(spark, new_scratch_path(spark, "stops"))
    export.publish_per_train(_route_stop_lists(spark, data_dir))
    return export.read()


def combined_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stops parsed for the selected routes as one table, without deduplicating trains."""
    export = StopExport(spark, new_scratch_path(spark, "stops"))
    export.publish_combined(_route_stop_lists(spark, data_dir))
    return export.combined.read()


def latest_stop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stop rows in batches, so that a newer visit replaces all of a train's stops."""
    table = latest_stop_tables(spark, new_scratch_path(spark, "latest-stops"))
    for batch_df in split_into_batches(
        _read_stop_rows(spark, data_dir), "visit_id", N_LOADS
    ):
        table.upsert(batch_df)
    return table.read()


def stop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train's station-to-station segments with their running and dwell times."""
    return stop_reports.stop_segments(_read_stop_rows(spark, data_dir))


def stopping_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each network's rail lines by grouping trains with the same stop sequence."""
    return stop_reports.stopping_patterns(_read_stop_rows(spark, data_dir))


def stop_station_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the names in stop tables to station IDs, allowing an edit distance of up to two."""
    return match_station_names(
        _read_stop_rows(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def service_stop_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each service's departure time against its train's stop table."""
    services_df = deduplicate_services(read_table(spark, data_dir, "service_rows"))
    return stop_reports.check_departures(services_df, _read_stop_rows(spark, data_dir))


def missing_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services implied by stop tables but missing from the route crawl, as recrawl candidates."""
    stations_df, services_df = (
        read_table(spark, data_dir, name) for name in ("stations", "service_rows")
    )
    return stop_reports.find_missing_services(
        _read_stop_rows(spark, data_dir), stations_df, services_df
    )


def _read_stop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, data_dir, "stop_pages")


def _read_stop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_rows")


def _route_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    routes_df = read_table(spark, data_dir, "stop_routes")
    card_pages_df = read_pages(spark, data_dir, "card_pages")
    return get_route_stop_lists(
        routes_df, card_pages_df, _read_stop_pages(spark, data_dir)
    )
