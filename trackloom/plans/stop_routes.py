"""Select a small set of routes for the stop job that covers every train without a stop table."""

from __future__ import annotations

import heapq
import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from trackloom.functions.text import normalize_train_no
from trackloom.operators.components import find_connected_components
from trackloom.operators.keyed import broadcast_if_small, skew_join
from trackloom.schemas import PAIR_KEY, SERVICE_PAIR_KEY, TABLE_SCHEMAS
from trackloom.session import (
    materialize,
    materialize_as_parquet,
    empty_dataframe,
    get_shuffle_partitions,
)
from trackloom.sources.datasets import Dataset

logger = logging.getLogger(__name__)


def selected_routes_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Return the dataset of published routes, using the stop job's input schema."""
    return Dataset(spark, f"{folder}/stop_routes", TABLE_SCHEMAS["stop_routes"])


def publish_route_cover(
    service_rows: DataFrame, stop_rows: DataFrame, folder: str
) -> DataFrame:
    """Publish the :func:`greedy_set_cover` routes for trains without stop rows, and return each route's trains."""
    train_routes = (
        service_rows.select(normalize_train_no(), *SERVICE_PAIR_KEY)
        .toDF("train_no", *PAIR_KEY)
        .distinct()
    )
    trains_with_stops = stop_rows.select(
        normalize_train_no().alias("train_no")
    ).distinct()
    assigned = greedy_set_cover(
        skew_join(train_routes, trains_with_stops, ["train_no"], "left_anti")
    )
    written = selected_routes_dataset(service_rows.sparkSession, folder).replace(
        assigned.select(*PAIR_KEY).distinct()
    )
    logger.info("Chose %d routes in %s", written.n_rows, written.folder)
    trains = sort_array(collect_list("train_no"))
    return assigned.groupBy(*PAIR_KEY).agg(
        count("*").alias("n_trains"), trains.alias("trains")
    )


def greedy_set_cover(
    train_routes: DataFrame, max_task_rows: int = 200_000
) -> DataFrame:
    """Assign each train to the first selected route covering it, given distinct (train_no, start_id, end_id) rows.

    The algorithm repeatedly selects the route with the most uncovered trains, breaking ties by lowest ids. Connected
    components of the train-route graph are independent, so a component of up to ``max_task_rows`` rows is solved in
    a single task. Larger ones are reduced in distributed rounds until they split into small enough components. Both
    paths give the same result.
    """
    assigned = empty_dataframe(train_routes.sparkSession, train_routes.schema)
    (remaining, n_remaining), n_rounds = materialize_as_parquet(train_routes), 0
    while n_remaining > max_task_rows:
        selected = _find_dominant_routes(remaining, n_remaining)
        assigned = assigned.unionByName(selected)
        n_rounds = n_rounds + 1
        remaining = skew_join(
            remaining,
            broadcast_if_small(selected.select("train_no"), n_remaining),
            ["train_no"],
            "anti",
        )
        # Finding connected components costs as much as several rounds, so only do it after rounds 1, 2, 4, ...
        if n_rounds.bit_count() == 1:
            bucketed = _assign_component_buckets(materialize(remaining), max_task_rows)
            assigned = materialize(
                assigned.unionByName(_solve_cover_per_bucket(bucketed.dropna()))
            )
            remaining = bucketed.filter("lot IS NULL").drop("lot")
        remaining, n_remaining = materialize_as_parquet(remaining)
    return materialize(
        assigned.unionByName(
            _solve_cover_per_bucket(remaining.selectExpr("*", "0L AS lot"))
        )
    )


def _find_dominant_routes(train_routes: DataFrame, n_rows: int) -> DataFrame:
    """Return the rows of routes that rank first for all their trains, so no other route can cover those first."""
    route_sizes = broadcast_if_small(
        train_routes.groupBy(*PAIR_KEY).agg(count("*").alias("size")), n_rows
    )
    best_route = min_by(struct(*PAIR_KEY, "size"), struct(-col("size"), *PAIR_KEY))
    best_per_train = (
        skew_join(train_routes, route_sizes, PAIR_KEY)
        .groupBy("train_no")
        .agg(best_route.alias("best"))
    )
    dominant = broadcast_if_small(
        best_per_train.groupBy("best").count().filter("count = best.size"), n_rows
    )
    return materialize(
        skew_join(best_per_train, dominant, ["best"], "left_semi")
        .select("train_no", "best.*")
        .drop("size")
    )


def _assign_component_buckets(train_routes: DataFrame, max_task_rows: int) -> DataFrame:
    """Add a ``lot`` bucket id per connected component, or null if the component exceeds ``max_task_rows``."""
    nodes = train_routes.withColumn("node", xxhash64("train_no"))
    components = find_connected_components(
        nodes.select("node", xxhash64(*PAIR_KEY).alias("route"))
    )
    labelled = materialize(skew_join(nodes, components, ["node"]))
    buckets = (
        labelled.groupBy("root")
        .count()
        .filter(col("count") <= max_task_rows)
        .selectExpr("root", "root AS lot")
    )
    return materialize(
        skew_join(labelled, buckets, ["root"], "left").select(
            *train_routes.columns, "lot"
        )
    )


def _solve_cover_per_bucket(train_routes: DataFrame) -> DataFrame:
    """Run greedy set cover within each ``lot``. Route counts only decrease, so heap entries are updated lazily."""

    def solve_bucket(table: pa.Table) -> pa.Table:
        rows_by_route = {}
        trains = table["train_no"].to_pylist()
        for row_index, route in enumerate(
            zip(*(table[name].to_pylist() for name in PAIR_KEY))
        ):
            rows_by_route.setdefault(route, []).append(row_index)
        heap = sorted(
            (-len(rows), route, rows) for route, rows in rows_by_route.items()
        )
        covered = set()
        selected = []
        while heap:
            _, route, rows = heapq.heappop(heap)
            uncovered = [
                row_index for row_index in rows if trains[row_index] not in covered
            ]
            if uncovered == rows:
                covered.update(trains[row_index] for row_index in rows)
                selected += rows
            elif uncovered:
                heapq.heappush(heap, (-len(uncovered), route, uncovered))
        return table.take(selected).drop_columns("lot")

    buckets = train_routes.repartition(
        get_shuffle_partitions(train_routes.sparkSession), "lot"
    ).groupBy("lot")
    return buckets.applyInArrow(
        solve_bucket, train_routes.drop("lot").schema.toNullable()
    )
