"""Queries that parse result pages, from visible text through to complete service records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.analytics import page_health
from trackloom.operators import extraction
from trackloom.operators.extraction import ROW_FIELDS, PageRules
from trackloom.operators.stations import with_station_names
from trackloom.plans.service_tables import PAGE_ORDER, publish_page_services
from trackloom.schemas import PRICE_COLUMNS, SERVICE_COLUMNS
from trackloom.session import new_scratch_path
from trackloom.sources.tables import read_pages, read_table, repartition_if_small


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result page's visible text as a single line, the input to all extraction steps."""
    return extraction.extract_distinct_page_texts(_pages(spark, data_dir)).select(
        "page_id", "text"
    )


def anchor_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every train number on every page, with the 1,200 characters before it and the 600 after it."""
    return _anchor_contexts(spark, data_dir).select(
        *PAGE_ORDER, "train_no", "left_ctx", "right_ctx"
    )


def schedule_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the station names and times from the leftmost timetable row before each train number."""
    return extraction.with_schedule(_anchor_contexts(spark, data_dir)).select(
        *PAGE_ORDER, *ROW_FIELDS
    )


def train_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the train type, running days and train name from the end of each timetable row."""
    labelled = extraction.with_labels(
        extraction.with_schedule(_anchor_contexts(spark, data_dir))
    )
    return labelled.select(*PAGE_ORDER, "train_type", "frequency", "train_name")


def train_classes_and_terminus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the available classes and the terminus that follow each train number."""
    trailers = extraction.with_trailer(_anchor_contexts(spark, data_dir))
    return trailers.select(
        *PAGE_ORDER, "available_classes", "train_ends_at", "train_ends_time"
    )


def page_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's three fares and distance using the legacy crawler parsing rules."""
    fares = extraction.with_fares(extraction.with_text(_pages(spark, data_dir)))
    return fares.select(
        "page_id", *PRICE_COLUMNS.values(), "total_distance_km"
    ).distinct()


def page_fares_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fares below their heading, allowing thousands separators, and flag differences from legacy parsing."""
    return page_health.validate_fares(_pages(spark, data_dir))


def service_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 21-column service record for every train on every page, before deduplication."""
    trains = extraction.extract_services(_page_texts(spark, data_dir))
    return with_station_names(trains, read_table(spark, data_dir, "stations")).select(
        *PAGE_ORDER, *SERVICE_COLUMNS
    )


def route_services_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trains, times and fares for each pair, matching each train to its nearest row and trailer."""
    stations = read_table(spark, data_dir, "stations")
    folder = new_scratch_path(spark, "services")
    return publish_page_services(
        _pages(spark, data_dir), stations, folder, PageRules(nearest_row=True)
    ).read()


def route_services_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the service table with all parsing fixes: nearest row, strict fares, and accents and digits in names."""
    rules = PageRules(nearest_row=True, strict_fares=True, wide_names=True)
    stations = read_table(spark, data_dir, "stations")
    folder = new_scratch_path(spark, "services")
    return publish_page_services(
        _pages(spark, data_dir), stations, folder, rules
    ).read()


def extraction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and trains that failed to parse per fetch day, to detect site layout changes."""
    return page_health.extraction_quality(_page_texts(spark, data_dir))


def rows_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trains on each page, and those not seen on any earlier page for the same pair."""
    return page_health.rows_per_page(_pages(spark, data_dir))


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fetch has new content for its pair, so extraction can skip unchanged pages."""
    return page_health.detect_page_changes(_pages(spark, data_dir))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, data_dir, "route_pages")


def _page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        extraction.extract_distinct_page_texts(_pages(spark, data_dir)),
        data_dir,
        "route_pages",
    )


def _anchor_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.anchor_contexts(_page_texts(spark, data_dir))
