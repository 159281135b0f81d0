"""Pareto-optimal journeys for every planned pair and day of the week.

A journey is dominated if another one for the same pair and day departs no earlier, arrives no later,
needs no more transfers and costs no more. The search adds one train per round, as in multi-criteria RAPTOR
(Delling, Pajor and Werneck, 2012), for all origins at once. The timetable repeats weekly and waiting time is
unbounded, so the search ends only when a round yields no improvement.

Candidates far outnumber the Pareto-optimal journeys. So when a network's timetable fits in a single task, its
origins are partitioned across tasks that search independently, and candidates are never shuffled. Larger networks
use iterative joins.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    nullif,
    rint,
    size,
    xxhash64,
)

from trackloom.analytics.connections import MIN_CHANGE_S
from trackloom.analytics.fares import get_third_class_fares
from trackloom.analytics.journey_arrays import (
    WEEK_S,
    Timetable,
    change_mask,
    find_pareto_optimal_rows,
)
from trackloom.analytics.timetable import legs_of
from trackloom.functions.times import DAY_S, running_days
from trackloom.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    prune_with_bloom_filter,
    skew_join,
)
from trackloom.operators.services import deduplicate_services
from trackloom.operators.stations import join_shared_networks
from trackloom.operators.validation import violates_fare_order
from trackloom.schemas import SERVICE_PAIR_KEY
from trackloom.session import materialize, materialize_and_count, get_shuffle_partitions

logger = logging.getLogger(__name__)

_RIDES_PER_SLOT = 4

# Each ride can start a journey to every station. Origins are split into buckets (``lane``) to keep a task near this many.
_RIDES_BY_STATIONS_PER_TASK = 2_000_000

# Keys for a link (two stations with a direct train) and for a search (the journeys compared for dominance).
_LINK_KEYS = ["station_id", "next_id"]
_SEARCH_KEYS = ["network_id", "day_of_week", "start_id", "station_id"]
_JOURNEY_SCHEMA = """network_id long, day_of_week long, start_id long, station_id long, departure_s long, arrival_s long,
    cents double, trains array<string>, via_ids array<long>"""


def find_journey_options(
    service_rows: DataFrame,
    stations: DataFrame,
    min_change_s: int = MIN_CHANGE_S,
    max_task_rides: int = 1_000_000,
) -> DataFrame:
    """Return one row per network, pair, ``day_of_week`` and Pareto-optimal journey, with its ``trains`` and ``via_ids``.

    A journey departs on ``day_of_week``, stays within its network, and may use any number of trains. Rides with
    unknown running days are excluded, and their count is logged. ``departure_s`` and ``arrival_s`` are seconds since
    midnight at the start of the departure day. ``fare`` is the sum of the third-class fares, taken from rows that pass
    the fare order check; if any is unknown, it is null and ranks as the most expensive. Journeys that tie on all four
    criteria are deduplicated.

    Args:
        min_change_s: Minimum transfer time between trains, in seconds.
        max_task_rides: Networks with more weekly rides than this use iterative joins. The result is the same.
    """
    links, n_links = materialize_and_count(_build_priced_links(service_rows, stations))
    rides = materialize(_build_weekly_rides(service_rows))
    priced_rides = skew_join(rides, broadcast_if_small(links, n_links), _LINK_KEYS)
    counts = priced_rides.groupBy("network_id").agg(
        count("*"), count_distinct("station_id")
    )
    is_large = f"n_rides > {max_task_rides}"
    network_sizes, n_large = materialize_and_count(
        counts.toDF("network_id", "n_rides", "n_stations"), is_large
    )
    network_sizes = broadcast_if_small(network_sizes, n_links)

    journeys = _search_in_memory(
        skew_join(
            priced_rides, network_sizes.filter(f"NOT {is_large}"), ["network_id"]
        ),
        min_change_s,
    )
    if n_large:
        large_network_links = broadcast_if_small(
            skew_join(
                links, network_sizes.filter(is_large), ["network_id"], "left_semi"
            ),
            n_links,
        )
        large_network_rides = skew_join(
            rides, large_network_links, _LINK_KEYS, "left_semi"
        )
        journeys = journeys.unionByName(
            _search_with_joins(large_network_rides, large_network_links, min_change_s)
        )
    return journeys.select(
        "network_id",
        "start_id",
        col("station_id").alias("end_id"),
        "day_of_week",
        "departure_s",
        "arrival_s",
        size("via_ids").cast("long").alias("n_changes"),
        nullif(col("cents") / 100, lit(math.inf)).alias("fare"),
        "trains",
        "via_ids",
    )


def _search_in_memory(rides: DataFrame, min_change_s: int) -> DataFrame:
    def search_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        network_id, lane, n_lanes = key
        journeys = Timetable(group, min_change_s).journeys(
            lane.as_py(), n_lanes.as_py()
        )
        return journeys.add_column(
            0, "network_id", pa.repeat(network_id, len(journeys))
        )

    partition_keys = ["network_id", "lane", "n_lanes"]
    n_lanes = ceil(col("n_rides") * col("n_stations") / _RIDES_BY_STATIONS_PER_TASK)
    return (
        rides.withColumn("n_lanes", least(n_lanes, "n_stations"))
        .withColumn("lane", expr("explode(sequence(0L, n_lanes - 1))"))
        .drop("n_rides", "n_stations")
        .repartition(get_shuffle_partitions(rides.sparkSession), *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(search_group, _JOURNEY_SCHEMA)
    )


def _search_with_joins(
    rides: DataFrame, links: DataFrame, min_change_s: int
) -> DataFrame:
    intervals = broadcast_if_small(
        *materialize_and_count(_build_waiting_intervals(rides))
    )
    links_with_slot_size = skew_join(
        links, intervals.select(*_LINK_KEYS, "slot_s").distinct(), _LINK_KEYS
    )
    outgoing_links = broadcast_if_small(*materialize_and_count(links_with_slot_size))

    frontier, n_new = materialize_and_count(
        _unbeaten(_build_direct_journeys(rides, links).withColumn("is_new", lit(True)))
    )
    accepted = frontier
    while n_new:
        candidates = _one_train_further(
            frontier, outgoing_links, intervals, min_change_s
        ).withColumn("is_new", lit(True))
        existing = prune_with_bloom_filter(
            accepted, frontier, n_new, _SEARCH_KEYS[:-1]
        ).drop("trains", "via_ids")
        combined = candidates.unionByName(
            existing.withColumn("is_new", lit(False)), allowMissingColumns=True
        )
        frontier, n_new = materialize_and_count(_unbeaten(combined))
        accepted = accepted.unionByName(frontier)
    return accepted


def _build_priced_links(service_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per link and network containing both its stations, with the ``ticket`` price in cents."""
    fares = get_third_class_fares(service_rows.filter(~violates_fare_order()))
    links = join_shared_networks(
        service_rows.select(*SERVICE_PAIR_KEY).distinct(), stations, SERVICE_PAIR_KEY
    )
    # Round to whole cents so that floating-point sums are exact and equal fares compare as equal.
    cents = coalesce(rint(col("ticket") * 100), lit(math.inf))
    priced_links = skew_join(links, fares, SERVICE_PAIR_KEY, "left")
    return priced_links.select("network_id", *SERVICE_PAIR_KEY, cents).toDF(
        "network_id", *_LINK_KEYS, "ticket"
    )


def _build_weekly_rides(service_rows: DataFrame) -> DataFrame:
    """Return the fastest ride per link and departure time, with ``leaves`` in seconds since Monday 00:00."""
    legs = legs_of(deduplicate_services(service_rows)).withColumnsRenamed(
        dict(zip(SERVICE_PAIR_KEY, _LINK_KEYS))
    )
    legs_with_days, n_unknown_days = materialize_and_count(
        legs.select(
            *_LINK_KEYS,
            "train_no",
            "departure_s",
            "ride_s",
            running_days("frequency").alias("days"),
        ),
        "days IS NULL",
    )
    logger.info(
        "%d rides have no known running days and are part of no journey", n_unknown_days
    )
    rides = legs_with_days.withColumn("day", explode("days")).selectExpr(
        *_LINK_KEYS,
        "train_no",
        f"(day - 1) * {DAY_S} + departure_s AS leaves",
        "ride_s",
    )
    return first_per_key(rides, [*_LINK_KEYS, "leaves"], "ride_s", "train_no")


def _build_waiting_intervals(rides: DataFrame) -> DataFrame:
    """Map each link's ready-time intervals, (``ready_after``, ``leaves``], to the earliest-arriving ride.

    The intervals cover the week without overlap, and each is exploded into every ``slot`` (time bucket) it intersects.
    Busier links get shorter slots, so the range join matches only a few rides per lookup. Window partition sizes
    are bounded by the number of seconds in a week.
    """
    two_week_rides = rides.withColumn(
        "leaves", explode(array("leaves", col("leaves") + WEEK_S))
    )
    departure_desc_window = Window.partitionBy(*_LINK_KEYS).orderBy(desc("leaves"))
    min_later_arrival = expr("min(leaves + ride_s)").over(
        departure_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    non_dominated_rides = two_week_rides.withColumn("later", min_later_arrival).filter(
        "later IS NULL OR later > leaves + ride_s"
    )
    intervals = non_dominated_rides.drop("later").withColumns(
        {
            "ready_after": lead("leaves", default=-1).over(departure_desc_window),
            "slot_s": ceil(
                2
                * WEEK_S
                * _RIDES_PER_SLOT
                / count("*").over(Window.partitionBy(*_LINK_KEYS))
            ),
        }
    )
    slots = expr(
        f"sequence((ready_after + 1) DIV slot_s, least(leaves, {WEEK_S}) DIV slot_s)"
    )
    return intervals.filter(col("ready_after") < WEEK_S).withColumn(
        "slot", explode(slots)
    )


def _build_direct_journeys(rides: DataFrame, links: DataFrame) -> DataFrame:
    return skew_join(rides, links, _LINK_KEYS).selectExpr(
        "network_id",
        f"leaves DIV {DAY_S} + 1 AS day_of_week",
        "station_id AS start_id",
        "next_id AS station_id",
        f"leaves % {DAY_S} AS departure_s",
        f"leaves % {DAY_S} + ride_s AS arrival_s",
        "ticket AS cents",
        "array(train_no) AS trains",
        "CAST(array() AS ARRAY<BIGINT>) AS via_ids",
    )


def _one_train_further(
    journeys: DataFrame, links: DataFrame, intervals: DataFrame, min_change_s: int
) -> DataFrame:
    """Extend each journey to every neighbour by the earliest-arriving ride, as all rides on a link cost the same."""
    return (
        journeys.withColumn(
            "ready",
            expr(
                f"((day_of_week - 1) * {DAY_S} + arrival_s + {min_change_s}) % {WEEK_S}"
            ),
        )
        .transform(skew_join, links, ["network_id", "station_id"])
        .filter("next_id != start_id")
        .withColumn("slot", expr("ready DIV slot_s"))
        .transform(skew_join, intervals.drop("slot_s"), [*_LINK_KEYS, "slot"])
        .filter("ready > ready_after AND ready <= leaves")
        .selectExpr(
            *_SEARCH_KEYS[:-1],
            "next_id AS station_id",
            "departure_s",
            f"arrival_s + {min_change_s} + leaves - ready + ride_s AS arrival_s",
            "cents + ticket AS cents",
            "concat(trains, array(train_no)) AS trains",
            "concat(via_ids, array(station_id)) AS via_ids",
        )
    )


def _unbeaten(journeys: DataFrame) -> DataFrame:
    """Return the non-dominated ``is_new`` journeys, deduplicating ties. Existing journeys have fewer transfers.

    Each search is sorted by descending departure time, so any journey that dominates another precedes it.
    The only state carried between batches is the Pareto set of the search in progress.
    """

    def filter_dominated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            combined = pa.concat_batches(
                [*carryover, batch.select([*_SEARCH_KEYS, "arrival_s", "cents"])]
            )
            *keys, arrivals, cents = (column.to_numpy() for column in combined.columns)
            search_ids = np.cumsum(change_mask(*keys))
            n_carryover = len(combined) - len(batch)
            optimal_rows = find_pareto_optimal_rows(
                search_ids, arrivals, np.unique(cents, return_inverse=True)[1]
            )
            carryover = [
                combined.take(optimal_rows[search_ids[optimal_rows] == search_ids[-1]])
            ]
            yield batch.take(optimal_rows[optimal_rows >= n_carryover] - n_carryover)

    # Sort by the hash first because Spark sorts fastest when the leading column has high cardinality.
    sort_keys = [
        xxhash64(*_SEARCH_KEYS),
        *_SEARCH_KEYS,
        desc("departure_s"),
        "arrival_s",
        "cents",
        "is_new",
        "trains",
        "via_ids",
    ]
    sorted_journeys = journeys.repartition(
        get_shuffle_partitions(journeys.sparkSession), *_SEARCH_KEYS
    ).sortWithinPartitions(*sort_keys)
    return (
        sorted_journeys.mapInArrow(filter_dominated, journeys.schema.toNullable())
        .filter("is_new")
        .drop("is_new")
    )
