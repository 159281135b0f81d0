"""Publish stop tables: per train, combined, and as a keyed table upserted by newer visits."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, left, length, lit

from trackloom.operators.keyed import broadcast_if_small, skew_join
from trackloom.operators.stop_pages import (
    get_latest_stop_lists,
    explode_stops,
    extract_route_cards,
    with_linked_stops,
)
from trackloom.operators.stops import latest_visits
from trackloom.schemas import LONG, STOP_SCHEMA, TEXT, record
from trackloom.session import materialize, materialize_and_count
from trackloom.sources.datasets import Dataset, KeyedTable
from trackloom.sources.folders import Folder

logger = logging.getLogger(__name__)

SHARED_DIGITS = 3

TRAIN_STOP_SCHEMA = record(
    record(train_no=TEXT, stop_seq=LONG), STOP_SCHEMA, page_id=LONG
)
CARD_STOP_SCHEMA = record(
    record(page_id=LONG, card_seq=LONG, stop_seq=LONG, train_no=TEXT), STOP_SCHEMA
)


class OtherFiling(ValueError):
    """Raised when ``shared_digits`` differs from the value an existing stop export was written with."""


def get_route_stop_lists(
    routes: DataFrame, card_pages: DataFrame, stop_pages: DataFrame
) -> DataFrame:
    """Return every train card of the selected routes with the ``stops`` from its linked page."""
    return with_linked_stops(extract_route_cards(card_pages, routes), stop_pages)


class StopExport:
    """Stores the stop lists of train cards as CSV with a header row.

    Trains are partitioned by ``series``, the train number with its last ``shared_digits`` digits masked. Reading a
    train then opens one small file regardless of table size, while avoiding the millions of files that one partition
    per train would create. Pass 0 for one partition per train.

    The first run fixes the partitioning; otherwise a train could keep its old stops in one partition and get new ones
    in another. Omit ``shared_digits`` to use the stored value; any other raises :class:`OtherFiling`.

    Attributes:
        per_train: The latest stop table for each train, in stop order.
        combined: The stops of every card from the latest run, including duplicate trains.
    """

    def __init__(
        self, spark: SparkSession, folder: str, shared_digits: int | None = None
    ) -> None:
        if shared_digits is not None and shared_digits < 0:
            raise ValueError("shared_digits must not be negative")
        self.shared_digits = shared_digits
        self.per_train = Dataset(
            spark,
            f"{folder}/train_stops",
            record(TRAIN_STOP_SCHEMA, series=TEXT),
            "csv",
            "series",
            ["train_no", "stop_seq"],
        )
        self.combined = Dataset(
            spark, f"{folder}/combined_stops", CARD_STOP_SCHEMA, "csv"
        )

    def run(
        self, routes: DataFrame, card_pages: DataFrame, stop_pages: DataFrame
    ) -> None:
        """Parse the pages once and publish both datasets."""
        stop_lists = materialize(get_route_stop_lists(routes, card_pages, stop_pages))
        self.publish_per_train(stop_lists)
        self.publish_combined(stop_lists)

    def publish_per_train(self, stop_lists: DataFrame) -> None:
        """Upsert the stop list of each train that has stops on these cards, leaving other trains unchanged.

        Only the affected ``series`` partitions are read and rewritten.

        Raises:
            ConcurrentWrite: If another run published in the meantime. No data is lost, and it is safe to retry.
        """
        latest_lists = get_latest_stop_lists(stop_lists, "page_id", "card_seq")
        version = self.per_train.version()
        updates, n_trains = materialize_and_count(
            latest_lists.withColumn("series", self._series(col("train_no")))
        )
        if n_trains:
            stops = self.per_train.conform(explode_stops(updates))
            if version:
                stops = stops.union(self._neighbours(updates, n_trains))
            self.per_train.replace_partitions(stops, based_on=version)
        logger.info("Stored the stops of %d trains", n_trains)

    def publish_combined(self, stop_lists: DataFrame) -> None:
        """Overwrite the combined table, unless the input contains no stops."""
        materialized_lists, n_with_stops = materialize_and_count(
            stop_lists, "size(stops) > 0"
        )
        if n_with_stops:
            self.combined.replace(explode_stops(materialized_lists))

    def read(self, train_no: str | None = None) -> DataFrame:
        """Return the stored stops of all trains, or of one train in stop order."""
        stops = self.per_train.read()
        if train_no is not None:
            partition_stops = stops.filter(col("series") == self._series(lit(train_no)))
            stops = partition_stops.filter(col("train_no") == train_no).orderBy(
                "stop_seq"
            )
        return stops.drop("series")

    def _neighbours(self, updates: DataFrame, n_trains: int) -> DataFrame:
        """Return the stored stops of unchanged trains in the partitions affected by ``updates``.

        The filter on the broadcast side is required for Spark to apply dynamic partition pruning to the scan.
        """
        series, n_series = materialize_and_count(updates.groupBy("series").count())
        affected_series = broadcast_if_small(series.filter("count > 0"), n_series)
        existing_stops = self.per_train.conform(
            self.per_train.read().join(affected_series, "series", "left_semi")
        )
        return skew_join(
            existing_stops,
            broadcast_if_small(updates.select("train_no"), n_trains),
            ["train_no"],
            "left_anti",
        )

    def _series(self, train_no: Column) -> Column:
        stored = self._stored_digits()
        digits = next(
            value
            for value in (self.shared_digits, stored, SHARED_DIGITS)
            if value is not None
        )
        if stored not in (None, digits):
            raise OtherFiling(
                f"{self.per_train.path} is filed with {stored} shared digits, not {digits}"
            )
        return concat(left(train_no, length(train_no) - digits), lit("x" * digits))

    def _stored_digits(self) -> int | None:
        """Infer ``shared_digits`` from the existing partition names, or return None if there are no partitions."""
        for path in self.per_train.folders():
            for name in (
                path.rpartition("/")[2],
                *Folder(self.per_train.spark, path).names(),
            ):
                if name.startswith("series="):
                    return len(name) - len(name.rstrip("x"))
        return None


def latest_stop_tables(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table in which a newer visit replaces a train's entire stop list, removing stale stops."""
    schema = record(
        record(train_no=TEXT, stop_seq=LONG, visit_id=LONG, network_id=LONG),
        STOP_SCHEMA,
    )
    return KeyedTable(Dataset(spark, f"{folder}/latest_stops", schema), latest_visits)
