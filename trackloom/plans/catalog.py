"""Publish the station catalog for all networks."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators.stations import (
    build_station_catalog,
    get_latest_form_options,
    networks_without_form,
    find_invalid_options,
)
from trackloom.schemas import LONG, TEXT, record
from trackloom.session import materialize, run_concurrently
from trackloom.sources.datasets import Dataset

logger = logging.getLogger(__name__)

CATALOG_SCHEMA = record(network_id=LONG, station_id=LONG, station_name=TEXT, pos=LONG)
_REJECTED_OPTION_SCHEMA = record(network_id=LONG, page_id=LONG, value=TEXT, label=TEXT)
_NETWORK_WITHOUT_FORM_SCHEMA = record(network_id=LONG, n_pages=LONG)


@dataclass(frozen=True)
class CatalogReport:
    n_stations: int
    n_rejected_options: int
    n_networks_without_form: int


class CatalogJob:
    """Builds the station catalog from saved search forms.

    Attributes:
        stations: The catalog as CSV with a header, sorted by ``pos`` within each network.
        rejected_options: Options whose value is not an integer.
        networks_without_form: Networks for which every fetch of the form failed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.stations = Dataset(
            spark,
            f"{folder}/stations",
            CATALOG_SCHEMA,
            "csv",
            sort_by=["network_id", "pos"],
        )
        self.rejected_options = Dataset(
            spark, f"{folder}/rejected_options", _REJECTED_OPTION_SCHEMA
        )
        self.networks_without_form = Dataset(
            spark,
            f"{folder}/networks_without_form",
            _NETWORK_WITHOUT_FORM_SCHEMA,
            "csv",
        )

    def run(self, form_pages: DataFrame) -> CatalogReport:
        form_options = materialize(get_latest_form_options(form_pages))
        write_results = run_concurrently(
            form_options.sparkSession,
            lambda: self.stations.replace(build_station_catalog(form_options)),
            lambda: self.rejected_options.replace(find_invalid_options(form_options)),
            lambda: self.networks_without_form.replace(
                networks_without_form(form_pages)
            ),
        )
        report = CatalogReport(*(result.n_rows for result in write_results))
        logger.info("Published the station catalog: %s", report)
        return report

    def station_table(self) -> DataFrame:
        """Read the stored catalog with the stations table schema, for use as crawl input."""
        return self.stations.read().withColumnRenamed("pos", "row_id")
