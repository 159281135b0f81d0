"""Timetable reporting queries for station pairs, stations, trains and fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.analytics import fares, timetable
from trackloom.operators.services import deduplicate_services
from trackloom.plans.transit_feed import (
    FeedInputs,
    FeedSettings,
    build_feed,
    build_feed_manifest,
    publish_feed,
)
from trackloom.queries.defaults import SETTINGS
from trackloom.session import new_scratch_path
from trackloom.sources.tables import read_table


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pair: train count, first and last departure, fastest train and lowest fare."""
    return timetable.route_summary(_unique_services(spark, data_dir))


def service_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct trains per pair and day of the week."""
    return timetable.service_calendar(_unique_services(spark, data_dir))


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's headways (time between trains) and peak-hour departure count."""
    return timetable.route_headways(_unique_services(spark, data_dir))


def departure_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily departures in time order, deduplicated by train."""
    return timetable.departure_board(_unique_services(spark, data_dir))


def train_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each train's stop sequence from its pairs, for use when its stop table was never crawled."""
    return timetable.train_itineraries(_unique_services(spark, data_dir))


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 stations by train count."""
    return timetable.busiest_stations(_read_service_rows(spark, data_dir))


def fare_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares and fare per kilometre by class and 25 km band, with a subtotal for each class."""
    return fares.summarize_fare_bands(_read_service_rows(spark, data_dir))


def direction_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-way pairs and pairs whose distance or fare differs by direction; both suggest extraction errors."""
    return fares.find_direction_mismatches(_read_service_rows(spark, data_dir))


def transit_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the timetable as a GTFS-style feed, and return each table's row and broken reference counts."""
    feed = build_feed(
        FeedInputs.read(spark, data_dir), FeedSettings(valid_from=SETTINGS.now.date())
    )
    return build_feed_manifest(publish_feed(feed, new_scratch_path(spark, "feed")))


def _read_service_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_rows")


def _unique_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_services(_read_service_rows(spark, data_dir))
