"""Queries on search forms and station lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators import stations
from trackloom.plans.catalog import CatalogJob
from trackloom.schemas import SERVICE_PAIR_KEY
from trackloom.session import materialize, new_scratch_path
from trackloom.sources.tables import read_pages, read_table


def select_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all station options from the saved forms, including placeholders, to inspect what a site offers."""
    return stations.extract_form_options(read_pages(spark, data_dir, "form_pages"))


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each network's stations from its latest valid search form, and return the catalog."""
    job = CatalogJob(spark, new_scratch_path(spark, "catalog"))
    job.run(read_table(spark, data_dir, "form_pages"))
    return job.stations.read()


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations added, removed or renamed on the site since each network's station file was written."""
    catalog_df = stations.build_station_catalog(
        stations.get_latest_form_options(read_table(spark, data_dir, "form_pages"))
    )
    return stations.catalog_drift(
        materialize(catalog_df), read_table(spark, data_dir, "stations")
    )


def station_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current start and end station names for each service row, and flag rows where either changed."""
    services_df = read_table(spark, data_dir, "service_rows")
    refreshed_df = stations.refresh_station_names(
        services_df, read_table(spark, data_dir, "stations")
    )
    return refreshed_df.select(
        "row_id", *SERVICE_PAIR_KEY, "start_station_name", "end_station_name", "changed"
    )
