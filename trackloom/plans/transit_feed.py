"""Publish the timetable as a GTFS-style feed for journey-planning software.

Stations, trains and calls that a planner could not use are published in separate tables with their exclusion reason.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    expr,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    mode,
    substring,
    when,
)

from trackloom.analytics.fares import unpivot_fares
from trackloom.analytics.timetable import train_itineraries
from trackloom.functions.numbers import is_finite, is_positive
from trackloom.functions.text import normalize_train_no
from trackloom.functions.times import (
    DAY_S,
    format_time,
    running_days,
    seconds_until,
    parse_service_time,
    parse_stop_time,
)
from trackloom.operators.keyed import first_per_key, skew_join
from trackloom.operators.services import deduplicate_services
from trackloom.operators.stations import (
    join_shared_networks,
    count_networks_per_station,
    get_network_members,
    get_station_names,
)
from trackloom.operators.stops import (
    calling_order,
    get_current_stops,
    match_station_names,
)
from trackloom.schemas import SERVICE_PAIR_KEY
from trackloom.session import materialize, run_concurrently
from trackloom.sources.datasets import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    Commits,
    WriteMode,
    count_table_rows,
)
from trackloom.sources.tables import read_optional_table, read_table

# Maps each key to the tables that define it and the (table, column) pairs that reference it.
FOREIGN_KEYS = {
    "agency_id": (
        ["agency"],
        [("routes", "agency_id"), ("fare_attributes", "agency_id")],
    ),
    "route_id": (["routes"], [("trips", "route_id")]),
    "service_id": (["calendar", "calendar_dates"], [("trips", "service_id")]),
    "trip_id": (["trips"], [("stop_times", "trip_id")]),
    "stop_id": (["stops"], [("stop_times", "stop_id")]),
    "fare_id": (["fare_attributes"], [("fare_rules", "fare_id")]),
    "zone_id": (
        ["stops"],
        [("fare_rules", "origin_id"), ("fare_rules", "destination_id")],
    ),
}

_DAY_NAMES = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]
_HOLIDAY_PHRASE = "public holidays"
_HOLIDAYS = "holidays"
_EXCLUDED_PREFIX = "left_out_"
_ROUTE_TYPE_RAIL = 2
_PAID_BEFORE_BOARDING = _SERVICE_ADDED = 1


@dataclass(frozen=True)
class FeedSettings:
    """The validity period of a feed, and the agency defaults for networks with an unknown operator.

    No fares are published for a network without a currency.
    """

    valid_from: date
    valid_for: timedelta = timedelta(days=90)
    agency_name: str = "Railway"
    agency_url: str = "https://timetable.example/"
    time_zone: str = "Etc/UTC"
    currency: str | None = None

    @property
    def valid_until(self) -> date:
        return self.valid_from + self.valid_for


@dataclass(frozen=True)
class FeedInputs:
    """The input tables of a feed."""

    stations: DataFrame
    service_rows: DataFrame
    stop_rows: DataFrame
    networks: DataFrame
    station_locations: DataFrame
    public_holidays: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> FeedInputs:
        """Read the input tables from a folder. Networks, station locations and public holidays are optional."""
        required_tables = (
            read_table(spark, folder, name)
            for name in ("stations", "service_rows", "stop_rows")
        )
        optional_names = ("networks", "station_locations", "public_holidays")
        return cls(
            *required_tables,
            *(read_optional_table(spark, folder, name) for name in optional_names),
        )


def build_feed(inputs: FeedInputs, settings: FeedSettings) -> dict[str, DataFrame]:
    """Build the nine feed tables plus ``left_out_stations``, ``left_out_trips`` and ``left_out_calls``, keyed by name.

    Each network becomes an agency, and each listed station with coordinates becomes a stop. A train becomes a trip on
    its own route if its running days are known, it has at least two timed calls at stops, and a single network lists
    all of those stops. A ``service_id`` combines the network id with either a Monday-first day mask (7-1111100 means
    weekdays) or a public holiday marker. Days and prices come from the earliest stored rows, as in the service table.
    """
    members = materialize(get_network_members(inputs.stations))
    agencies = _build_agencies(inputs, settings)
    candidate_stops = materialize(
        _build_candidate_stops(inputs.stations, inputs.station_locations)
    )
    stops = candidate_stops.filter("reason IS NULL")
    calls, fares = run_concurrently(
        members.sparkSession,
        lambda: materialize(_build_calls(inputs, stops)),
        lambda: materialize(
            _build_fares(
                inputs.service_rows,
                skew_join(members, stops, ["station_id"], "semi"),
                agencies,
            )
        ),
    )
    candidate_trips = materialize(
        _build_candidate_trips(inputs, calls.filter("reason IS NULL"), members, stops)
    )
    trips = candidate_trips.filter("reason IS NULL").withColumns(
        dict.fromkeys(["trip_id", "route_id"], col("train_no"))
    )
    services = trips.select("service_id", "agency_id", "days").distinct()
    calls = skew_join(
        calls,
        candidate_trips.selectExpr("train_no", "reason AS trip_reason"),
        ["train_no"],
    )
    calls = materialize(calls.withColumn("reason", coalesce("reason", "trip_reason")))
    return {
        "agency": agencies.drop("currency_type"),
        "stops": stops.drop("station_id", "reason"),
        "routes": trips.selectExpr(
            "route_id",
            "agency_id",
            "route_long_name",
            f"{_ROUTE_TYPE_RAIL} AS route_type",
        ),
        "trips": trips.select("route_id", "service_id", "trip_id", "trip_headsign"),
        "stop_times": _build_stop_times(calls.filter("reason IS NULL")),
        "calendar": _build_calendar(services, settings),
        "calendar_dates": _build_calendar_dates(services, inputs.public_holidays),
        "fare_attributes": fares.drop("origin_id", "destination_id"),
        "fare_rules": fares.select("fare_id", "origin_id", "destination_id"),
        f"{_EXCLUDED_PREFIX}stations": candidate_stops.filter(
            "reason IS NOT NULL"
        ).select("station_id", "stop_name", "reason"),
        f"{_EXCLUDED_PREFIX}trips": candidate_trips.filter("reason IS NOT NULL").select(
            "train_no", "reason"
        ),
        f"{_EXCLUDED_PREFIX}calls": calls.filter("reason IS NOT NULL").drop(
            "station_id", "arrives", "leaves", "trip_reason"
        ),
    }


def _build_agencies(inputs: FeedInputs, settings: FeedSettings) -> DataFrame:
    return (
        inputs.stations.select("network_id")
        .distinct()
        .join(inputs.networks, "network_id", "left")
        .select(
            col("network_id").alias("agency_id"),
            coalesce("operator_name", lit(settings.agency_name)).alias("agency_name"),
            coalesce("operator_url", lit(settings.agency_url)).alias("agency_url"),
            coalesce("time_zone", lit(settings.time_zone)).alias("agency_timezone"),
            coalesce("currency", lit(settings.currency)).alias("currency_type"),
        )
    )


def _build_candidate_stops(stations: DataFrame, locations: DataFrame) -> DataFrame:
    """Return a stop row for every listed station, with an exclusion ``reason`` if it has no valid coordinates."""
    with_locations = get_station_names(stations).join(locations, "station_id", "left")
    return with_locations.withColumn(
        "is_known", is_finite("lat") & is_finite("lon")
    ).selectExpr(
        "station_id",
        "station_id AS stop_id",
        "coalesce(station_name, concat('Station ', station_id)) AS stop_name",
        "lat AS stop_lat",
        "lon AS stop_lon",
        "station_id AS zone_id",
        "if(is_known, NULL, 'no_coordinates') AS reason",
    )


def _build_calls(inputs: FeedInputs, stops: DataFrame) -> DataFrame:
    """Build each train's calls from its stop table, falling back to service rows. Invalid calls get a ``reason``."""
    station_matches = match_station_names(inputs.stop_rows, inputs.stations)
    stop_table_calls = (
        skew_join(
            get_current_stops(inputs.stop_rows),
            station_matches,
            ["network_id", "station"],
            "left",
        )
        .withColumns(
            {
                "arrives": parse_stop_time("arrival"),
                "leaves": parse_stop_time("departure"),
            }
        )
        .selectExpr(
            "train_no",
            "true AS is_tabled",
            "stop_seq",
            "station",
            "station_id",
            "coalesce(arrives, leaves) AS arrives",
            "coalesce(leaves, arrives) AS leaves",
        )
    )
    trains_with_stops = inputs.stop_rows.select(
        normalize_train_no().alias("train_no")
    ).distinct()
    services = materialize(
        skew_join(
            deduplicate_services(inputs.service_rows),
            trains_with_stops,
            ["train_no"],
            "left_anti",
        )
    )
    terminus_times = services.groupBy("train_no").agg(
        mode(parse_service_time("end_arrival_time"), True).alias("ends")
    )
    call_time = seconds_until(col("lead_s"), col("ends"))
    inferred_calls = skew_join(
        train_itineraries(services), terminus_times, ["train_no"]
    ).withColumns(
        {
            "is_tabled": lit(False),
            "station": col("station_id").cast("string"),
            "arrives": call_time,
            "leaves": call_time,
        }
    )
    calls = stop_table_calls.unionByName(
        inferred_calls.select(*stop_table_calls.columns)
    )
    return skew_join(
        calls, stops.select("station_id", "stop_id"), ["station_id"], "left"
    ).selectExpr(
        *stop_table_calls.columns,
        """CASE WHEN station_id IS NULL THEN 'unknown_station' WHEN arrives IS NULL THEN 'no_time'
                WHEN stop_id IS NULL THEN 'no_stop' END AS reason""",
    )


def _build_stop_times(calls: DataFrame) -> DataFrame:
    """Build ``stop_times`` with non-decreasing times per trip: times after midnight continue from 24:00:00."""
    order = calling_order(calls)
    rollover_flags = {
        "on_the_way": coalesce(
            col("arrives") < col("previous.leaves"), lit(False)
        ).cast("int"),
        "while_waiting": (col("leaves") < col("arrives")).cast("int"),
    }
    flagged = order.with_previous(calls, "leaves").withColumns(rollover_flags)
    with_totals = order.with_running_totals(
        flagged,
        stop_sequence=lit(1),
        midnights=col("on_the_way") + col("while_waiting"),
    )
    return with_totals.select(
        col("train_no").alias("trip_id"),
        format_time(expr(f"arrives + (midnights - while_waiting) * {DAY_S}")).alias(
            "arrival_time"
        ),
        format_time(expr(f"leaves + midnights * {DAY_S}")).alias("departure_time"),
        col("station_id").alias("stop_id"),
        "stop_sequence",
    )


def _build_candidate_trips(
    inputs: FeedInputs, calls: DataFrame, members: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return every train with its agency, running days, first and last stop names, and any exclusion ``reason``."""
    endpoints = (
        calls.groupBy("train_no")
        .agg(
            min_by("station_id", "stop_seq"),
            max_by("station_id", "stop_seq"),
            count("*"),
        )
        .toDF("train_no", "first_id", "last_id", "n_calls")
    )
    for end in ("first", "last"):
        endpoints = skew_join(
            endpoints,
            stops.select("stop_id", "stop_name").toDF(f"{end}_id", f"{end}_name"),
            [f"{end}_id"],
        )

    day_flags = (
        array_contains("days", day).cast("int").cast("string")
        for day, _ in enumerate(_DAY_NAMES, 1)
    )
    day_pattern = when(lower("frequency") == _HOLIDAY_PHRASE, _HOLIDAYS).otherwise(
        concat(*day_flags)
    )
    frequencies = inputs.service_rows.groupBy(
        normalize_train_no().alias("train_no"), "frequency"
    ).agg(F.min("row_id"))
    with_days = frequencies.toDF("train_no", "frequency", "row_id").withColumn(
        "days", running_days("frequency")
    )
    first_day_pattern = min_by(
        day_pattern, when(day_pattern.isNotNull(), col("row_id"))
    ).alias("days")
    trains_with_stops = inputs.stop_rows.select(
        normalize_train_no().alias("train_no")
    ).distinct()
    return (
        trains_with_stops.join(
            with_days.groupBy("train_no").agg(first_day_pattern), "train_no", "full"
        )
        .join(endpoints.filter("n_calls >= 2"), "train_no", "left")
        .join(_assign_agencies(calls, members), "train_no", "left")
        .selectExpr(
            "train_no",
            "agency_id",
            "days",
            "concat_ws('-', agency_id, days) AS service_id",
            "concat_ws(' - ', first_name, last_name) AS route_long_name",
            "last_name AS trip_headsign",
            """CASE WHEN n_calls IS NULL THEN 'too_few_calls' WHEN days IS NULL THEN 'unknown_days'
                    WHEN agency_id IS NULL THEN 'no_single_network' END AS reason""",
        )
    )


def _assign_agencies(calls: DataFrame, members: DataFrame) -> DataFrame:
    """Set each train's ``agency_id`` to the lowest id among the networks that list all of its stations.

    To limit join fan-out, candidates come only from the train's station with the fewest networks, since a hub can
    belong to all of them.
    """
    train_stations = materialize(calls.select("train_no", "station_id").distinct())
    rarest_stations = (
        skew_join(train_stations, count_networks_per_station(members), ["station_id"])
        .groupBy("train_no")
        .agg(
            min_by("station_id", "n_networks").alias("station_id"),
            count("*").alias("n_stations"),
        )
    )
    candidates = skew_join(
        train_stations,
        skew_join(rarest_stations, members, ["station_id"]).drop("station_id"),
        ["train_no"],
    )
    matched = skew_join(candidates, members, ["network_id", "station_id"], "left_semi")
    covering_networks = (
        matched.groupBy("train_no", "network_id", "n_stations")
        .count()
        .filter("count = n_stations")
    )
    return covering_networks.groupBy("train_no").agg(
        F.min("network_id").alias("agency_id")
    )


def _build_calendar(services: DataFrame, settings: FeedSettings) -> DataFrame:
    """Build each service's day-of-week flags and validity dates. Public holiday services have all flags set to 0."""
    day_columns = {
        name: (substring("days", day, 1) == "1").cast("int")
        for day, name in enumerate(_DAY_NAMES, 1)
    }
    period = {"start_date": settings.valid_from, "end_date": settings.valid_until}
    date_columns = {name: lit(f"{day:%Y%m%d}") for name, day in period.items()}
    return services.withColumns(day_columns | date_columns).drop("agency_id", "days")


def _build_calendar_dates(services: DataFrame, public_holidays: DataFrame) -> DataFrame:
    """Return all known holiday dates for each network that has a public holiday service."""
    holiday_services = services.filter(col("days") == _HOLIDAYS).withColumnRenamed(
        "agency_id", "network_id"
    )
    service_dates = skew_join(
        public_holidays.filter(isnotnull("holiday_date")),
        holiday_services,
        ["network_id"],
    )
    date_column = date_format("holiday_date", "yyyyMMdd").alias("date")
    return service_dates.select(
        "service_id", date_column, lit(_SERVICE_ADDED).alias("exception_type")
    ).distinct()


def _build_fares(
    service_rows: DataFrame, members: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Build single-ride fares from each pair's first row, for every network that has both stops and a currency."""
    pair_fares = unpivot_fares(
        first_per_key(service_rows, SERVICE_PAIR_KEY, "row_id"), *SERVICE_PAIR_KEY
    )
    network_fares = join_shared_networks(
        pair_fares.filter(is_positive("fare")), members, SERVICE_PAIR_KEY
    )
    agency_fares = skew_join(
        network_fares.withColumnRenamed("network_id", "agency_id"),
        agencies.dropna(),
        ["agency_id"],
    )
    return agency_fares.select(
        concat_ws("-", "agency_id", *SERVICE_PAIR_KEY, "fare_class").alias("fare_id"),
        col("start_station_id").alias("origin_id"),
        col("end_station_id").alias("destination_id"),
        col("fare").alias("price"),
        "currency_type",
        lit(_PAID_BEFORE_BOARDING).alias("payment_method"),
        lit(0).alias("transfers"),
        "agency_id",
    )


def publish_feed(feed: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write all tables as CSV with headers and read them back. A single commit keeps readers from mixing feeds."""
    spark = feed["stops"].sparkSession
    commits = Commits(spark, f"{folder}/feed")
    target = commits.new_folder()
    writers = {
        name: table.write.options(**WRITE_OPTIONS["csv"])
        for name, table in feed.items()
    }
    run_concurrently(
        spark,
        *(partial(writer.csv, f"{target}/{name}") for name, writer in writers.items()),
    )
    commits.commit(target, WriteMode.REPLACE)
    reader = spark.read.options(**READ_OPTIONS["csv"])
    return {
        name: reader.csv(f"{target}/{name}", table.schema)
        for name, table in feed.items()
    }


def build_feed_manifest(feed: dict[str, DataFrame]) -> DataFrame:
    """Return each ``feed_table`` with its ``n_rows`` and ``n_broken_links``, the count of foreign key violations."""

    def select_ids(key: str, table: str, column: str) -> DataFrame:
        return feed[table].selectExpr(
            f"'{table}' AS feed_table", f"'{key}' AS kind", f"string({column}) AS id"
        )

    referenced = reduce(
        DataFrame.union,
        (
            select_ids(key, *ref)
            for key, (_, refs) in FOREIGN_KEYS.items()
            for ref in refs
        ),
    )
    defined = reduce(
        DataFrame.union,
        (
            select_ids(key, name, key)
            for key, (names, _) in FOREIGN_KEYS.items()
            for name in names
        ),
    )
    violations = skew_join(referenced, defined, ["kind", "id"], "left_anti")
    violation_counts = violations.groupBy("feed_table").agg(
        count("*").alias("n_broken_links")
    )
    gtfs_tables = {
        name: table
        for name, table in feed.items()
        if not name.startswith(_EXCLUDED_PREFIX)
    }
    return (
        count_table_rows(gtfs_tables, "feed_table")
        .join(violation_counts, "feed_table", "left")
        .fillna(0)
    )
