"""Shortest paths over the graph of direct trains, by ride count, arrival time and fare.

``origin`` is always a single-row DataFrame whose only column is ``station_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, greatest, lit

from trackloom.analytics.connections import MIN_CHANGE_S
from trackloom.analytics.fares import get_third_class_fares
from trackloom.analytics.timetable import legs_of
from trackloom.functions.times import HOUR_S, seconds_until
from trackloom.operators.keyed import (
    broadcast_if_small,
    prune_with_bloom_filter,
    skew_join,
)
from trackloom.operators.services import deduplicate_services
from trackloom.schemas import SERVICE_PAIR_KEY
from trackloom.session import materialize, materialize_and_count, materialize_as_parquet

_EDGE_COLUMN_MAPPING = {"start_station_id": "station_id", "end_station_id": "next_id"}

# Up to this many unchanged costs are carried between iterations before they may be spilled to Parquet.
_MAX_CARRIED = 200_000


def compute_min_costs(
    seeds: DataFrame, edges: DataFrame, next_cost: Column
) -> DataFrame:
    """Return the minimum ``cost`` of every station reachable from ``seeds`` along ``edges``.

    Each iteration expands only the frontier of stations whose cost just improved, until that frontier is empty. Once
    many unchanged costs accumulate, they are spilled to Parquet and looked up only for stations with a candidate cost.

    Args:
        seeds: ``station_id`` and its initial ``cost``. Additional columns identify independent searches.
        edges: Edges from ``station_id`` to ``next_id``. Columns shared with ``seeds`` restrict an edge to a search.
        next_cost: The cost at ``next_id``, computed from ``cost`` and the edge. Must be non-decreasing in ``cost``.
    """
    key_columns = [name for name in seeds.columns if name != "cost"]
    join_keys = [name for name in key_columns if name in edges.columns]
    candidate_columns = {"offer": next_cost, "station_id": col("next_id")}
    edges = materialize(edges)
    costs, n_improved = materialize_and_count(seeds.withColumn("improved", lit(True)))
    spilled_costs = None

    def merge_costs() -> DataFrame:
        if spilled_costs is None:
            return costs.drop("improved")
        return (
            costs.drop("improved")
            .unionByName(spilled_costs)
            .groupBy(*key_columns)
            .agg(F.min("cost").alias("cost"))
        )

    while n_improved:
        expanded = skew_join(
            edges, broadcast_if_small(costs.filter("improved"), n_improved), join_keys
        ).withColumns(candidate_columns)
        candidates = expanded.select(*key_columns, "offer")
        known_costs = costs.drop("improved")
        if spilled_costs is not None:
            candidates, n_candidates = materialize_and_count(
                candidates.groupBy(*key_columns).agg(F.min("offer").alias("offer"))
            )
            known_costs = known_costs.unionByName(
                prune_with_bloom_filter(
                    spilled_costs, candidates, n_candidates, key_columns
                )
            )
        unchanged_metrics = Observation()
        min_costs = (
            known_costs.unionByName(candidates, allowMissingColumns=True)
            .groupBy(*key_columns)
            .agg(
                F.min("cost").alias("known"),
                F.min(coalesce("cost", "offer")).alias("cost"),
            )
            .selectExpr(*key_columns, "cost", "NOT cost <=> known AS improved")
            .observe(unchanged_metrics, count_if(~col("improved")).alias("n"))
        )
        costs, n_improved = materialize_and_count(min_costs, "improved")
        if unchanged_metrics.get["n"] > max(_MAX_CARRIED, 4 * n_improved):
            spilled_costs, _ = materialize_as_parquet(merge_costs())
            costs = costs.filter("improved")
    return merge_costs()


def find_busiest_origin(service_rows: DataFrame) -> DataFrame:
    """Return the most frequent start station, breaking ties by lowest id. Empty input yields no row."""
    origin_counts = service_rows.groupBy(
        col("start_station_id").alias("station_id")
    ).count()
    return materialize(
        origin_counts.orderBy(desc("count"), "station_id").limit(1).drop("count")
    )


def find_fewest_rides(service_rows: DataFrame, origin: DataFrame) -> DataFrame:
    """Return the minimum ``n_rides`` to each reachable station and the lowest ``previous_id`` on a shortest path."""
    edges = (
        service_rows.select(*SERVICE_PAIR_KEY)
        .distinct()
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    initial_cost = expr("struct(0L AS n_rides, CAST(NULL AS BIGINT) AS previous_id)")
    next_cost = expr("struct(cost.n_rides + 1 AS n_rides, station_id AS previous_id)")
    return compute_min_costs(
        origin.withColumn("cost", initial_cost), edges, next_cost
    ).select("station_id", "cost.*")


def find_earliest_arrivals(
    service_rows: DataFrame,
    origin: DataFrame,
    start_s: int = 6 * HOUR_S,
    min_change_s: int = MIN_CHANGE_S,
) -> DataFrame:
    """Return each station's earliest ``arrival_s``, in seconds since midnight of day one, assuming daily trains."""
    edges = (
        legs_of(deduplicate_services(service_rows))
        .groupBy(*SERVICE_PAIR_KEY, "departure_s")
        .agg(F.min("ride_s").alias("ride_s"))
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    # The cost is the earliest boarding time, which includes the transfer time everywhere except at the origin.
    ready_s = col("cost")
    next_ready_s = (
        ready_s
        + seconds_until(ready_s, col("departure_s"))
        + col("ride_s")
        + min_change_s
    )
    min_costs = compute_min_costs(
        origin.withColumn("cost", lit(start_s).cast("long")), edges, next_ready_s
    )
    return min_costs.select(
        "station_id", greatest(ready_s - min_change_s, lit(start_s)).alias("arrival_s")
    )


def find_cheapest_fares(service_rows: DataFrame, origin: DataFrame) -> DataFrame:
    """Return the third-class ``best_fare`` (allowing split tickets) and ``direct_fare`` to each other station."""
    fares = get_third_class_fares(service_rows).withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    min_costs = compute_min_costs(
        origin.withColumn("cost", lit(0.0)), fares, col("cost") + col("ticket")
    )
    origin_fares = fares.join(broadcast_if_small(origin, 1), "station_id", "left_semi")
    direct_fares = origin_fares.selectExpr(
        "next_id AS station_id", "ticket AS direct_fare"
    )
    return (
        min_costs.filter("cost > 0")
        .withColumnRenamed("cost", "best_fare")
        .join(direct_fares, "station_id", "left")
    )
