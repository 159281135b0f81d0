"""All-pairs shortest distances per network, computed from the distances of directly served station pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from trackloom.analytics.paths import compute_min_costs
from trackloom.functions.numbers import is_positive
from trackloom.operators.keyed import skew_join
from trackloom.operators.stations import join_shared_networks
from trackloom.schemas import SERVICE_PAIR_KEY
from trackloom.session import materialize, materialize_and_count, get_shuffle_partitions

_LINK_KEYS = ["network_id", "low_id", "high_id"]
_BOTH_DIRECTIONS_EXPR = "stack(2, low_id, high_id, high_id, low_id)"

# Target array size per task (links x assigned origins). Origins are split into buckets (``lane``) to stay near it.
_CELLS_PER_TASK = 2_000_000


def compute_distance_matrix(
    service_rows: DataFrame, stations: DataFrame, max_task_links: int = 200_000
) -> DataFrame:
    """Compute the shortest ``distance_km`` between all connected stations of each network, in both directions.

    Networks with up to ``max_task_links`` links are solved in memory, with origins partitioned across tasks.
    Larger networks use iterative joins. Both strategies are exact.
    """
    pair_distances = (
        service_rows.filter(is_positive("total_distance_km"))
        .groupBy(
            least(*SERVICE_PAIR_KEY).alias("low_id"),
            greatest(*SERVICE_PAIR_KEY).alias("high_id"),
        )
        .agg(F.min("total_distance_km").alias("km"))
    )
    links = materialize(
        join_shared_networks(pair_distances, stations, ["low_id", "high_id"])
    )
    network_sizes = (
        links.select(
            "network_id", explode(array("low_id", "high_id")).alias("station_id")
        )
        .groupBy("network_id")
        .agg(
            (count("*") / 2).alias("n_links"),
            count_distinct("station_id").alias("n_stations"),
        )
    )
    is_large = f"n_links > {max_task_links}"
    links, n_large = materialize_and_count(
        skew_join(links, network_sizes, ["network_id"]), is_large
    )

    undirected_distances = _solve_in_memory(links.filter(f"NOT {is_large}"))
    if n_large:
        undirected_distances = undirected_distances.unionByName(
            _solve_with_joins(links.filter(is_large))
        )
    return undirected_distances.selectExpr(
        "network_id",
        f"{_BOTH_DIRECTIONS_EXPR} AS (start_id, end_id)",
        "distance_km",
        "is_linked",
    )


def _solve_in_memory(links: DataFrame) -> DataFrame:
    def compute_shortest_distances(
        key: tuple[pa.Scalar, ...], group: pa.Table
    ) -> pa.Table:
        network_id, lane, n_lanes = (scalar.as_py() for scalar in key)
        low_ids, high_ids, km = (
            group[name].to_numpy() for name in ("low_id", "high_id", "km")
        )
        station_ids, heads = np.unique(
            np.concatenate([low_ids, high_ids]), return_inverse=True
        )
        head_order = np.argsort(heads)
        tails = np.roll(heads, len(low_ids))[head_order]
        weights = np.tile(km, 2)[head_order]
        head_offsets = np.searchsorted(heads[head_order], np.arange(len(station_ids)))

        def relax_edges(distances: np.ndarray) -> np.ndarray:
            return np.minimum(
                distances,
                np.minimum.reduceat(
                    distances[:, tails] + weights, head_offsets, axis=1
                ),
            )

        origins = station_ids[lane::n_lanes]
        distances = relax_edges(np.where(origins[:, None] == station_ids, 0.0, np.inf))
        is_linked = np.isfinite(distances)
        while ((relaxed := relax_edges(distances)) < distances).any():
            distances = relaxed
        origin_idx, dest_idx = np.nonzero(
            np.isfinite(distances) & (origins[:, None] < station_ids)
        )
        return pa.table(
            {
                "network_id": np.full(len(origin_idx), network_id, np.int64),
                "low_id": origins[origin_idx],
                "high_id": station_ids[dest_idx],
                "distance_km": distances[origin_idx, dest_idx],
                "is_linked": is_linked[origin_idx, dest_idx],
            }
        )

    n_lanes = least(
        ceil(col("n_links") * col("n_stations") / _CELLS_PER_TASK), "n_stations"
    )
    partition_keys = ["network_id", "lane", "n_lanes"]
    return (
        links.select(*_LINK_KEYS, "km", n_lanes.alias("n_lanes"))
        .withColumn("lane", explode(sequence(lit(0), col("n_lanes") - 1)))
        .repartition(get_shuffle_partitions(links.sparkSession), *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(
            compute_shortest_distances,
            "network_id long, low_id long, high_id long, distance_km double, is_linked boolean",
        )
    )


def _solve_with_joins(links: DataFrame) -> DataFrame:
    edges = links.selectExpr(
        "network_id", f"{_BOTH_DIRECTIONS_EXPR} AS (station_id, next_id)", "km"
    )
    seeds = edges.selectExpr(
        "network_id", "station_id AS origin_id", "station_id", "0D AS cost"
    ).distinct()
    min_costs = compute_min_costs(seeds, edges, col("cost") + col("km")).filter(
        "origin_id < station_id"
    )
    direct_links = links.select(*_LINK_KEYS, lit(True).alias("is_linked"))
    return (
        min_costs.toDF(*_LINK_KEYS, "distance_km")
        .join(direct_links, _LINK_KEYS, "left")
        .fillna({"is_linked": False})
    )
