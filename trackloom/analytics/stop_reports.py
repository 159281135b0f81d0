"""Reports on stop tables, and cross-checks between them and the service table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from trackloom.functions.text import normalize_station_name
from trackloom.functions.times import seconds_until, parse_stop_time
from trackloom.operators.keyed import fan_out_join, skew_join
from trackloom.operators.services import with_normalized_train_no
from trackloom.operators.stops import calling_order, get_current_stops
from trackloom.schemas import SERVICE_KEY, SERVICE_PAIR_KEY
from trackloom.session import materialize


def stop_segments(stop_rows: DataFrame) -> DataFrame:
    """Pair each stop with the next, adding the run time (``run_s``) and dwell time before departure (``dwell_s``)."""
    stops_with_next = calling_order(with_normalized_train_no(stop_rows)).with_next(
        get_current_stops(stop_rows), "arrival", "station"
    )
    departure = parse_stop_time("departure")
    return stops_with_next.filter(isnotnull("next")).select(
        "train_no",
        "stop_seq",
        col("station").alias("from_station"),
        col("next.station").alias("to_station"),
        seconds_until(departure, parse_stop_time("next.arrival")).alias("run_s"),
        seconds_until(parse_stop_time("arrival"), departure).alias("dwell_s"),
    )


def stopping_patterns(stop_rows: DataFrame) -> DataFrame:
    """Group each network's trains by their exact sequence of stops."""
    train_key = ["network_id", "train_no"]
    named_stops = (
        get_current_stops(stop_rows, train_key)
        .withColumn("name", normalize_station_name("station"))
        .filter("name != ''")
    )
    sorted_stops = sort_array(collect_list(struct("stop_seq", "name")))
    return (
        named_stops.groupBy(*train_key)
        .agg(sorted_stops["name"].alias("pattern"))
        .groupBy("network_id", "pattern")
        .agg(F.min("train_no").alias("first_train"), count("*").alias("n_trains"))
        .selectExpr(
            "network_id",
            "first_train",
            "pattern",
            "CAST(size(pattern) AS BIGINT) AS n_stops",
            "n_trains",
        )
    )


def check_departures(services: DataFrame, stop_rows: DataFrame) -> DataFrame:
    """Return a ``verdict`` on whether each service's departure matches its train's stop table to the minute."""
    stop_departures = (
        get_current_stops(stop_rows)
        .filter(isnotnull("station"))
        .groupBy("train_no", normalize_station_name("station").alias("name"))
        .agg(
            F.min("stop_seq").alias("stop_seq"),
            min_by(parse_stop_time("departure"), "stop_seq").alias("tabled"),
        )
    )
    trains_with_stops = (
        with_normalized_train_no(stop_rows)
        .select("train_no", lit(True).alias("has_table"))
        .distinct()
    )
    service_departures = services.select(
        *SERVICE_KEY,
        normalize_station_name("start_station_name").alias("name"),
        parse_stop_time("start_departure_time").alias("claimed"),
    )
    joined = skew_join(
        skew_join(service_departures, trains_with_stops, ["train_no"], "left"),
        stop_departures,
        ["train_no", "name"],
        "left",
    )
    verdict = (
        when(isnull("has_table"), "no_table")
        .when(isnull("stop_seq"), "no_stop")
        .when(isnull("claimed") | isnull("tabled"), "no_time")
        .when(expr("claimed DIV 60 = tabled DIV 60"), "agree")
        .otherwise("differ")
    )
    return joined.select(*SERVICE_KEY, "stop_seq", verdict.alias("verdict"))


def find_missing_services(
    stop_rows: DataFrame, stations: DataFrame, service_rows: DataFrame
) -> DataFrame:
    """Return rides implied by a stop table but missing from ``service_rows``, and whether their pair has any rows."""
    station_ids = (
        stations.groupBy(
            "network_id", normalize_station_name("station_name").alias("name")
        )
        .agg(F.min("station_id").alias("station_id"))
        .filter("name != ''")
    )
    stops = get_current_stops(stop_rows).withColumn(
        "name", normalize_station_name("station")
    )
    # A ride exists if the first stop at its start station precedes the last stop at its end station, so the
    # self-join needs only one row per train and station, however often the train stops there.
    stop_ranges = materialize(
        skew_join(stops, station_ids, ["network_id", "name"])
        .groupBy("train_no", "station_id")
        .agg(
            F.min("stop_seq").alias("first_call"), F.max("stop_seq").alias("last_call")
        )
    )
    starts = stop_ranges.selectExpr(
        "train_no", "station_id AS start_station_id", "first_call"
    )
    ends = stop_ranges.selectExpr(
        "train_no", "station_id AS end_station_id", "last_call"
    )
    expected_services = (
        fan_out_join(starts, ends, ["train_no"], "start_station_id")
        .filter("first_call < last_call AND start_station_id != end_station_id")
        .select(*SERVICE_KEY)
    )
    recorded_services = (
        with_normalized_train_no(service_rows).select(*SERVICE_KEY).distinct()
    )
    served_pairs = service_rows.select(
        *SERVICE_PAIR_KEY, lit(True).alias("pair_has_rows")
    ).distinct()
    missing_services = expected_services.join(
        recorded_services, SERVICE_KEY, "left_anti"
    )
    return skew_join(missing_services, served_pairs, SERVICE_PAIR_KEY, "left").fillna(
        {"pair_has_rows": False}
    )
