"""Infer each network's line map from station pair distances and count the trains on each track section.

A train that skips stations reports the sum of the distances between them, so the shortest edges that connect a
network are its track: the map is their minimum spanning forest. A ride uses every section between its endpoints.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from trackloom.functions.numbers import positive_or_null
from trackloom.functions.text import normalize_train_no
from trackloom.operators.keyed import broadcast_if_small, skew_join
from trackloom.operators.stations import join_shared_networks
from trackloom.schemas import SERVICE_PAIR_KEY
from trackloom.session import (
    materialize,
    materialize_and_count,
    materialize_as_parquet,
    get_shuffle_partitions,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENDPOINT_COLUMNS = ["low_id", "high_id"]
_SECTION_COLUMNS = ["network_id", *_ENDPOINT_COLUMNS, "length_km"]


def infer_track_sections(
    service_rows: DataFrame, stations: DataFrame, max_task_rides: int = 500_000
) -> DataFrame:
    """Return each section's ``network_id``, ``low_id``, ``high_id``, ``length_km`` and distinct ``n_trains``.

    The edge between two stations of a network is weighted by the minimum valid distance reported between them, with
    ties broken by station id. A row without a distance adds no edge but still contributes to the train counts.

    A network with up to ``max_task_rides`` distinct rides is solved in a single task, and a larger one with
    distributed joins. Both methods are exact.
    """
    endpoints = (
        func(*SERVICE_PAIR_KEY).alias(name)
        for func, name in zip((least, greatest), _ENDPOINT_COLUMNS)
    )
    min_length = F.min(positive_or_null("total_distance_km")).alias("length_km")
    distinct_rides = service_rows.groupBy(
        *endpoints, normalize_train_no().alias("train_no")
    ).agg(min_length)
    rides = materialize(
        join_shared_networks(distinct_rides, stations, _ENDPOINT_COLUMNS)
    )
    large_networks, n_large = materialize_and_count(
        rides.groupBy("network_id").count().filter(col("count") > max_task_rides)
    )

    def join_large_networks(how: str) -> DataFrame:
        return skew_join(
            rides, broadcast_if_small(large_networks, n_large), ["network_id"], how
        )

    sections = (
        join_large_networks("left_anti")
        .repartition(get_shuffle_partitions(rides.sparkSession), "network_id")
        .groupBy("network_id")
        .applyInArrow(
            _solve_in_memory,
            "network_id long, low_id long, high_id long, length_km double, n_trains long",
        )
    )
    return (
        sections.unionByName(_solve_with_joins(join_large_networks("left_semi")))
        if n_large
        else sections
    )


def _solve_in_memory(rides: pa.Table) -> pa.Table:
    edges = rides.drop_null().sort_by(
        [(name, "ascending") for name in ["length_km", *_ENDPOINT_COLUMNS]]
    )
    components = {}
    adjacency = defaultdict(list)
    is_section = []
    for low, high in _iter_rows(edges, *_ENDPOINT_COLUMNS):
        is_section.append(_find_root(components, low) != _find_root(components, high))
        if is_section[-1]:
            components[_find_root(components, low)] = _find_root(components, high)
            adjacency[low].append(high)
            adjacency[high].append(low)
    parents, depths = _build_rooted_forest(adjacency)

    # Sections are keyed by their deeper endpoint. A per-train union-find skips sections that are already counted.
    n_trains = Counter()
    for _, train_rides in groupby(
        _iter_rows(rides.sort_by("train_no"), "train_no", *_ENDPOINT_COLUMNS),
        key=lambda ride: ride[0],
    ):
        visited = {}
        for _, a, b in train_rides:
            while _find_root(components, a) == _find_root(components, b) and (
                a := _find_root(visited, a)
            ) != (b := _find_root(visited, b)):
                deeper = max(a, b, key=depths.get)
                visited[deeper] = parents[deeper]
                n_trains[deeper] += 1
    sections = edges.filter(pa.array(is_section, pa.bool_())).select(_SECTION_COLUMNS)
    counts = [
        n_trains[max(section, key=depths.get)]
        for section in _iter_rows(sections, *_ENDPOINT_COLUMNS)
    ]
    return sections.append_column("n_trains", pa.array(counts, pa.int64()))


def _iter_rows(table: pa.Table, *columns: str) -> zip:
    return zip(*(table[name].to_pylist() for name in columns))


def _find_root(parents: dict[int, int], station: int) -> int:
    """Return the station's union-find root, applying path halving to ``parents`` in place."""
    while station in parents:
        parents[station] = parents.get(parents[station], parents[station])
        station = parents[station]
    return station


def _build_rooted_forest(
    adjacency: dict[int, list[int]],
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each station's parent and depth, using breadth-first search from an arbitrary root in each tree."""
    parents, depths = {}, {}
    for root in adjacency:
        queue = [] if root in depths else [root]
        depths.setdefault(root, 0)
        for station in queue:
            for child in (
                neighbour for neighbour in adjacency[station] if neighbour not in depths
            ):
                parents[child], depths[child] = station, depths[station] + 1
                queue.append(child)
    return parents, depths


def _solve_with_joins(rides: DataFrame) -> DataFrame:
    """Count the trains per section by unwinding the steps of :func:`_compute_contractions` in reverse order.

    A ride between two components of the same star uses the edges that attach them to its centre. It is then split
    into at most three shorter rides, each within a single component.
    """
    steps = _compute_contractions(
        rides.dropna()
        .groupBy("network_id", *_ENDPOINT_COLUMNS)
        .agg(F.min("length_km").alias("length_km"))
    )
    section_usage = []
    for index, step in enumerate(reversed(steps)):
        for side in ("low", "high"):
            endpoint_components = step.selectExpr(
                "network_id",
                f"station_id AS {side}_id",
                f"struct(part, hook.*) AS {side}",
            )
            rides = skew_join(rides, endpoint_components, ["network_id", f"{side}_id"])
        internal_rides = rides.filter("low.part = high.part")
        crossing_rides = rides.filter("low.part != high.part")
        # After the final contraction, a ride's endpoints are in different components only if no track connects them.
        crossing_rides = (
            materialize(crossing_rides) if index else crossing_rides.limit(0)
        )
        merge_edges = crossing_rides.selectExpr(
            "network_id", "train_no", "inline(array(low, high))"
        ).dropna()
        section_usage.append(
            _select_ordered_endpoints(merge_edges, "inner_id", "outer_id", "length_km")
        )
        middle_leg_expr = (
            "coalesce(low.outer_id, low_id), coalesce(high.outer_id, high_id)"
        )
        legs_expr = f"stack(3, low_id, low.inner_id, {middle_leg_expr}, high.inner_id, high_id) AS (a, b)"
        split_rides = _select_ordered_endpoints(
            crossing_rides.selectExpr("network_id", "train_no", legs_expr).filter(
                "a != b"
            ),
            "a",
            "b",
        )
        rides, _ = materialize_as_parquet(
            internal_rides.select(*split_rides.columns).union(split_rides).distinct()
        )
    return (
        reduce(DataFrame.union, section_usage)
        .groupBy(*_SECTION_COLUMNS)
        .agg(count_distinct("train_no").alias("n_trains"))
    )


def _select_ordered_endpoints(
    df: DataFrame, a: str, b: str, *extra_columns: str
) -> DataFrame:
    endpoints = f"least({a}, {b}) AS low_id", f"greatest({a}, {b}) AS high_id"
    return df.selectExpr("network_id", "train_no", *endpoints, *extra_columns)


def _compute_contractions(edges: DataFrame) -> list[DataFrame]:
    """Run Boruvka's algorithm and return each station's component (``part``) and merge edge (``hook``) per step.

    A component's shortest outgoing edge belongs to the minimum spanning forest. A hash marks about half of the
    components as star centres, and the edge is contracted only if it leads from a non-centre to a centre, so each
    step removes about a quarter of the components. ``hook`` is null for the others, and throughout the last step.
    """
    both_directions = (
        "stack(2, low_id, high_id, high_id, low_id) AS (inner_id, outer_id)"
    )
    cut_edges = edges.selectExpr("*", both_directions).selectExpr(
        "*", "inner_id AS part", "outer_id AS centre"
    )
    components = cut_edges.selectExpr(
        "network_id", "inner_id AS station_id", "part"
    ).distinct()
    steps = []
    while True:
        cut_edges, n_cut_edges = materialize_as_parquet(cut_edges)
        min_edge = F.min(
            struct("length_km", *_ENDPOINT_COLUMNS, "inner_id", "outer_id", "centre")
        ).alias("hook")
        is_centre = [
            xxhash64(lit(len(steps)), name) > 0 for name in ("part", "hook.centre")
        ]
        selected_edges = (
            cut_edges.groupBy("network_id", "part")
            .agg(min_edge)
            .filter(~is_centre[0] & is_centre[1])
        )
        merge_edges = broadcast_if_small(*materialize_and_count(selected_edges))
        step, n_stations = materialize_as_parquet(
            skew_join(components, merge_edges, ["network_id", "part"], "left")
        )
        steps.append(broadcast_if_small(step, n_stations, row_bytes=96))
        if not n_cut_edges:
            return steps
        components = step.withColumn("part", coalesce("hook.centre", "part")).drop(
            "hook"
        )
        for side in ("part", "centre"):
            joined = skew_join(
                cut_edges,
                merge_edges.withColumnRenamed("part", side),
                ["network_id", side],
                "left",
            )
            cut_edges = joined.withColumn(side, coalesce("hook.centre", side)).drop(
                "hook"
            )
        cut_edges = cut_edges.filter("part != centre")
