"""Fare and distance reports. Both are attributes of a station pair, not of individual trains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    nullif,
    when,
)

from trackloom.functions.numbers import is_positive
from trackloom.operators.ordering import compute_exact_medians
from trackloom.schemas import PRICE_COLUMNS, SERVICE_PAIR_KEY
from trackloom.session import materialize

_IMPLAUSIBLE_KM = 100_000
_ALL_BANDS = -1


def get_first_row_per_pair(service_rows: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the row with the lowest ``row_id`` for each pair."""
    return service_rows.groupBy(*SERVICE_PAIR_KEY).agg(
        *(min_by(name, "row_id").alias(name) for name in columns)
    )


def unpivot_fares(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the three price columns into ``fare_class`` and ``fare`` rows, keeping ``id_columns``."""
    stack_args = ", ".join(
        f"'{fare_class}', {name}" for fare_class, name in PRICE_COLUMNS.items()
    )
    return df.selectExpr(
        *id_columns, f"stack({len(PRICE_COLUMNS)}, {stack_args}) AS (fare_class, fare)"
    )


def get_third_class_fares(service_rows: DataFrame) -> DataFrame:
    """Return the first valid (positive) third-class price recorded for each pair, as ``ticket``."""
    priced_rows = service_rows.filter(is_positive("price_3rd_rs")).withColumnRenamed(
        "price_3rd_rs", "ticket"
    )
    return get_first_row_per_pair(priced_rows, "ticket")


def summarize_fare_bands(service_rows: DataFrame, band_km: int = 25) -> DataFrame:
    """Aggregate fares by class and distance band, with a rollup row per class in which ``band_km`` is null."""
    km = col("total_distance_km")
    pairs = get_first_row_per_pair(
        service_rows, "total_distance_km", *PRICE_COLUMNS.values()
    )
    fares = unpivot_fares(
        pairs.filter((km > 0) & (km < _IMPLAUSIBLE_KM)), "total_distance_km"
    )

    group_keys = ["fare_class", "band_km"]
    fare_counts = materialize(
        fares.filter(is_positive("fare"))
        .withColumn(
            "band_km", explode(array(floor(km / band_km) * band_km, lit(_ALL_BANDS)))
        )
        .groupBy(*group_keys, "fare")
        .agg(count("*").alias("n"), F.sum(km).alias("km"))
    )
    band_stats = fare_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("n_fares"),
        F.min("fare").alias("min_fare"),
        F.max("fare").alias("max_fare"),
        (F.sum(col("fare") * col("n")) / F.sum("km")).alias("fare_per_km"),
    )
    return band_stats.join(
        compute_exact_medians(fare_counts, group_keys, "fare", "n"), group_keys
    ).select(
        "fare_class",
        nullif("band_km", lit(_ALL_BANDS)).alias("band_km"),
        "n_fares",
        "min_fare",
        col("median").alias("median_fare"),
        "max_fare",
        "fare_per_km",
    )


def find_direction_mismatches(service_rows: DataFrame) -> DataFrame:
    """Return pairs served in only one direction, or whose distance or third-class fare differs by direction."""
    rides = service_rows.filter("start_station_id != end_station_id")
    directed_pairs = get_first_row_per_pair(rides, "total_distance_km", "price_3rd_rs")
    is_outbound = col("start_station_id") < col("end_station_id")

    def max_when(condition: Column, column: str) -> Column:
        return F.max(when(condition, col(column)))

    undirected_pairs = directed_pairs.groupBy(
        least(*SERVICE_PAIR_KEY).alias("low_id"),
        greatest(*SERVICE_PAIR_KEY).alias("high_id"),
    ).agg(
        count("*").alias("n_directions"),
        max_when(is_outbound, "total_distance_km").alias("out_km"),
        max_when(~is_outbound, "total_distance_km").alias("back_km"),
        max_when(is_outbound, "price_3rd_rs").alias("out_fare"),
        max_when(~is_outbound, "price_3rd_rs").alias("back_fare"),
    )
    mismatch_type = (
        when(col("n_directions") == 1, "one_way")
        .when(col("out_km") != col("back_km"), "distance")
        .when(col("out_fare") != col("back_fare"), "fare")
    )
    classified = undirected_pairs.select(
        "low_id",
        "high_id",
        mismatch_type.alias("finding"),
        "out_km",
        "back_km",
        "out_fare",
        "back_fare",
    )
    return classified.filter(isnotnull("finding"))
