"""Connected components and PageRank for the station graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from trackloom.functions.text import normalize_train_no
from trackloom.operators.components import find_connected_components
from trackloom.operators.keyed import broadcast_if_small, skew_join
from trackloom.schemas import SERVICE_PAIR_KEY
from trackloom.session import materialize

_STEPS_PER_CHECKPOINT = 5


def find_station_components(service_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's ``component_id`` (the lowest id in its connected component) and ``component_size``."""
    connected_nodes = find_connected_components(service_rows.select(*SERVICE_PAIR_KEY))
    catalog_nodes = stations.select(col("station_id").alias("node")).distinct()
    roots = materialize(
        catalog_nodes.join(connected_nodes, "node", "full").withColumn(
            "root", coalesce("root", "node")
        )
    )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return (
        skew_join(roots, components, ["root"])
        .drop("root")
        .withColumnRenamed("node", "station_id")
    )


def compute_station_pagerank(
    service_rows: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each connected station's PageRank ``score`` after ``steps`` iterations, weighting edges by train count."""
    edges = materialize(
        service_rows.filter("start_station_id != end_station_id")
        .groupBy(
            col("start_station_id").alias("giver"), col("end_station_id").alias("taker")
        )
        .agg(count_distinct(normalize_train_no()).alias("weight"))
    )
    endpoints = edges.selectExpr(
        "stack(2, giver, weight, taker, 0L) AS (giver, weight)"
    )
    nodes = materialize(
        endpoints.groupBy("giver").agg(F.sum("weight").alias("outgoing"))
    )
    n_nodes, n_dangling = nodes.selectExpr("count(*)", "count_if(outgoing = 0)").first()
    uniform_weight = 1 / max(n_nodes, 1)
    transitions = materialize(_build_transition_weights(edges, nodes, uniform_weight))

    def get_initial_score(node_column: str) -> Column:
        return when(isnull(node_column), n_dangling * uniform_weight).otherwise(
            uniform_weight
        )

    scores = (
        transitions.select("giver")
        .distinct()
        .withColumn("score", get_initial_score("giver"))
    )
    new_score = (1 - damping) * get_initial_score("taker") + damping * F.sum(
        col("score") * col("share")
    )
    for step in range(1, steps + 1):
        contributions = skew_join(
            transitions, broadcast_if_small(scores, n_nodes), ["giver"]
        )
        scores = contributions.groupBy("taker").agg(new_score).toDF("giver", "score")
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.filter(isnotnull("giver")).toDF("station_id", "score")


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, uniform_weight: float
) -> DataFrame:
    """Return the transition probability (``share``) from each source (``giver``) to each target (``taker``).

    A virtual node with a null id holds the total score of the dangling nodes (those without outgoing edges) and
    redistributes it uniformly. It receives the same contributions as they do, so no iteration needs a separate
    aggregation to sum their scores.
    """
    edge_transitions = skew_join(edges, nodes, ["giver"]).selectExpr(
        "giver", "taker", "weight / outgoing AS share"
    )
    from_virtual_node = nodes.select(
        col("giver").alias("taker"), lit(uniform_weight).alias("share")
    )
    to_stations = edge_transitions.unionByName(
        from_virtual_node, allowMissingColumns=True
    )
    to_virtual_node = (
        skew_join(to_stations, nodes.toDF("taker", "outgoing"), ["taker"])
        .groupBy("giver")
        .agg(expr("sum(if(outgoing = 0, share, 0)) AS share"))
        # Keep the virtual node even if its score is zero, since its transitions keep every station in the result.
        .filter("share > 0 OR giver IS NULL")
    )
    return to_stations.unionByName(to_virtual_node, allowMissingColumns=True)
