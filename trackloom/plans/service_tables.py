"""Jobs that maintain service tables: full and incremental loads from pages, and tables derived from appended rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode
from pyspark.sql.types import ArrayType

from trackloom.operators.extraction import (
    DEFAULT_RULES,
    PageRules,
    extract_services,
    with_text,
)
from trackloom.operators.repair import repair_services
from trackloom.operators.services import (
    latest_services,
    build_service_versions,
    deduplicate_services,
    with_normalized_train_no,
)
from trackloom.operators.stations import with_station_names
from trackloom.operators.validation import with_rule_violations
from trackloom.schemas import (
    FLAG,
    LOCAL_TIME,
    LONG,
    SERVICE_SCHEMA,
    SERVICE_KEY,
    TABLE_SCHEMAS,
    TEXT,
    record,
)
from trackloom.session import materialize, run_concurrently
from trackloom.sources.datasets import Dataset, KeyedTable

logger = logging.getLogger(__name__)

PAGE_SERVICE_SCHEMA = record(SERVICE_SCHEMA, page_id=LONG)
PAGE_ORDER = ["page_id", "anchor_seq"]


def publish_page_services(
    pages: DataFrame, stations: DataFrame, folder: str, rules: PageRules = DEFAULT_RULES
) -> Dataset:
    """Overwrite the service table with the first occurrence of each train on its pair's pages."""
    deduplicated = deduplicate_services(
        extract_services(with_text(pages), rules), PAGE_ORDER
    )
    services = Dataset(
        pages.sparkSession, f"{folder}/page_services", PAGE_SERVICE_SCHEMA
    )
    services.replace(with_station_names(deduplicated, stations))
    return services


class Recrawl:
    """Incrementally loads newly fetched pages. The load is insert-only: the first row per key is never updated.

    The partial dataset consists of ``earlier_rows``, which are not copied, followed by ``appended``.
    """

    def __init__(
        self, earlier_rows: DataFrame, folder: str, rules: PageRules = DEFAULT_RULES
    ) -> None:
        self.earlier_rows = earlier_rows
        self.rules = rules
        self.appended = Dataset(
            earlier_rows.sparkSession, f"{folder}/appended", PAGE_SERVICE_SCHEMA
        )
        self.final = Dataset(
            earlier_rows.sparkSession,
            f"{folder}/recrawled",
            record(SERVICE_SCHEMA, is_new=FLAG),
        )

    def append(self, pages: DataFrame, stations: DataFrame) -> int:
        """Append the services that are not yet in the partial dataset, and return the number appended."""
        incoming = deduplicate_services(
            extract_services(with_text(pages), self.rules), PAGE_ORDER
        )
        earlier_keys = with_normalized_train_no(self.earlier_rows.select(*SERVICE_KEY))
        existing_keys = earlier_keys.union(
            self.appended.read().select(*SERVICE_KEY)
        ).distinct()
        write_result = self.appended.append(
            with_station_names(
                incoming.join(existing_keys, SERVICE_KEY, "left_anti"), stations
            )
        )
        logger.info("Appended %d new services", write_result.n_rows)
        return write_result.n_rows

    def finalize(self) -> DataFrame:
        """Rebuild the final dataset from the partial dataset alone, and return it."""
        earlier = self.earlier_rows.selectExpr(
            *SERVICE_SCHEMA.names, "false AS is_new", "row_id AS arrival"
        )
        appended = self.appended.read().selectExpr(
            *SERVICE_SCHEMA.names, "true AS is_new", "page_id AS arrival"
        )
        self.final.replace(
            deduplicate_services(earlier.union(appended), ["is_new", "arrival"])
        )
        return self.final.read()


def current_services(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table that holds the most recently written row per train and pair."""
    schema = record(record(row_id=LONG, written_at=LOCAL_TIME), SERVICE_SCHEMA)
    return KeyedTable(
        Dataset(spark, f"{folder}/current_services", schema), latest_services
    )


def publish_history(service_rows: DataFrame, folder: str) -> Dataset:
    """Overwrite the history table with all versions of each service."""
    versions = build_service_versions(service_rows)
    history = Dataset(
        service_rows.sparkSession, f"{folder}/service_history", versions.schema
    )
    history.replace(versions)
    return history


def publish_repaired_services(service_rows: DataFrame, folder: str) -> Dataset:
    """Overwrite the repaired table with the first row per train and pair, correcting invalid times and labels."""
    repaired = Dataset(
        service_rows.sparkSession,
        f"{folder}/mended",
        record(SERVICE_SCHEMA, row_id=LONG, n_changed=LONG),
    )
    repaired.replace(
        repair_services(
            materialize(
                deduplicate_services(service_rows).select(
                    *SERVICE_SCHEMA.names, "row_id"
                )
            )
        )
    )
    return repaired


class ValidationJob:
    """Splits service rows into a ``clean`` table and a ``quarantine`` table that lists each row's violated rules."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = TABLE_SCHEMAS["service_rows"]
        self.clean = Dataset(spark, f"{folder}/clean", schema)
        self.quarantine = Dataset(
            spark, f"{folder}/quarantine", record(schema, rules=ArrayType(TEXT))
        )

    def run(self, service_rows: DataFrame, stations: DataFrame) -> DataFrame:
        """Write both tables and return one (row_id, rule) row per violation."""
        validated = with_rule_violations(service_rows, stations)
        clean_result, quarantine_result = run_concurrently(
            validated.sparkSession,
            lambda: self.clean.replace(validated.filter("size(rules) = 0")),
            lambda: self.quarantine.replace(validated.filter("size(rules) > 0")),
        )
        logger.info(
            "Passed %d service rows and quarantined %d",
            clean_result.n_rows,
            quarantine_result.n_rows,
        )
        return self.quarantine.read().select("row_id", explode("rules").alias("rule"))
