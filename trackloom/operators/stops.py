"""Select each train's current stops from previously parsed rows, and match free-text station names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    isnotnull,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
)

from trackloom.functions.text import normalize_station_name
from trackloom.operators.keyed import (
    fan_out_join,
    first_per_key,
    latest_per_key,
    skew_join,
)
from trackloom.operators.ordering import GroupOrder
from trackloom.operators.services import with_normalized_train_no
from trackloom.session import materialize


def latest_visits(
    stop_rows: DataFrame, keys: Sequence[str] = ("train_no",)
) -> DataFrame:
    """Return the distinct stops of each train's latest visit. Stops from different visits are never combined."""
    return latest_per_key(stop_rows, keys, "visit_id").distinct()


def get_current_stops(
    stop_rows: DataFrame, keys: Sequence[str] = ("train_no",)
) -> DataFrame:
    """Apply :func:`latest_visits` after normalizing train numbers as in the service table (0042 equals 42)."""
    return latest_visits(with_normalized_train_no(stop_rows), keys)


def calling_order(stops: DataFrame) -> GroupOrder:
    """Return the ordering of each train's stops by ``stop_seq``."""
    return GroupOrder.measured(stops, ["train_no"], ["stop_seq"])


def match_station_names(
    stop_rows: DataFrame, stations: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each distinct (network_id, station) to the closest catalog name in its network.

    Adds ``station_id`` (the lowest on a tie), the edit ``distance``, and ``n_best``, the number of ids at
    that distance. If no name is within ``max_edits``, the first two are null and ``n_best`` is 0.
    """
    name_key = ["network_id", "name"]
    stop_names = materialize(
        stop_rows.select("network_id", "station")
        .distinct()
        .withColumn("name", normalize_station_name("station"))
        .filter("name != ''")
    )
    named_stations = stations.filter(isnotnull("station_name"))
    id_lookup = named_stations.select(
        "network_id",
        normalize_station_name("station_name").alias("listed"),
        "station_id",
    ).distinct()
    catalog_names = id_lookup.drop("station_id").distinct()
    unmatched = skew_join(
        stop_names.select(*name_key),
        catalog_names.toDF(*name_key),
        name_key,
        "left_anti",
    ).distinct()
    exact_matches = catalog_names.selectExpr(
        "network_id", "listed AS name", "listed", "0 AS distance"
    )
    matches = exact_matches.union(
        _find_fuzzy_matches(materialize(unmatched), catalog_names, max_edits)
    )
    per_distance = (
        skew_join(matches, id_lookup, ["network_id", "listed"])
        .groupBy(*name_key, col("distance").cast("long").alias("distance"))
        .agg(
            F.min("station_id").alias("station_id"),
            count_distinct("station_id").alias("n_best"),
        )
    )
    best_matches = first_per_key(per_distance, name_key, "distance").select(
        *name_key, "station_id", "distance", "n_best"
    )
    return (
        skew_join(stop_names, best_matches, name_key, "left")
        .drop("name")
        .fillna({"n_best": 0})
    )


def _find_fuzzy_matches(
    names: DataFrame, catalog_names: DataFrame, max_edits: int
) -> DataFrame:
    """Return every (network_id, name, listed, distance) within ``max_edits``, without a cross join.

    If a catalog name is split into ``max_edits + 1`` segments, any name within ``max_edits`` contains one of
    them unchanged at a nearby offset (Li et al., "Pass-Join", VLDB 2011). An equi-join on segments therefore
    misses no match.
    """

    def explode_range(low: Column | int, high: Column | int) -> Column:
        return explode(sequence(lit(low), lit(high)))

    def extract_segment(text_col: str, shift: Column | int) -> Column:
        start, end = (
            expr(f"({part}) * length DIV {max_edits + 1}")
            for part in ("part", "part + 1")
        )
        return substr(
            text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    segments = (
        catalog_names.withColumn("length", length("listed"))
        .withColumn("part", explode_range(0, max_edits))
        .withColumn("segment", extract_segment("listed", 0))
    )
    # At least one unchanged segment has at most `part` edits before it and `max_edits - part` after it.
    shift, part = col("shift"), col("part")
    probes = (
        names.withColumn(
            "length",
            explode_range(length("name") - max_edits, length("name") + max_edits),
        )
        .withColumn("part", explode_range(0, max_edits))
        .withColumn("shift", explode_range(-part, part))
        .filter(F.abs(length("name") - col("length") - shift) <= max_edits - part)
        .withColumn("segment", extract_segment("name", shift))
    )
    candidates = fan_out_join(
        probes, segments, ["network_id", "length", "part", "segment"], "name"
    )
    distance = levenshtein("name", "listed", max_edits).alias("distance")
    return (
        candidates.select("network_id", "name", "listed", distance)
        .filter("distance >= 0")
        .distinct()
    )
