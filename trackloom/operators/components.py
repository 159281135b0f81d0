"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from trackloom.operators.keyed import broadcast_if_small, skew_join
from trackloom.session import materialize, materialize_as_parquet, empty_dataframe


def find_connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, a representative node of its component.

    The graph is contracted until no edges remain: each node merges into the node with the lowest hash within two
    hops, using a new seed per iteration. A hub absorbs all its neighbours at once, and even a long path takes a
    logarithmic number of iterations (Lacki et al., "Connected Components at Scale via Local Contractions").
    """
    edges_df, n_edges = materialize_as_parquet(_to_undirected_edges(edge_list_df))
    contractions = []
    while n_edges:
        mapping_df = materialize(
            _find_two_hop_minimum(edges_df, n_edges, seed=len(contractions))
        )
        contractions.append((mapping_df, 2 * n_edges))
        for endpoint in ("low", "high"):
            edges_df = skew_join(
                edges_df,
                broadcast_if_small(
                    mapping_df.toDF(endpoint, f"merged_{endpoint}"), 2 * n_edges
                ),
                [endpoint],
            )
        contracted_df = edges_df.select("merged_low", "merged_high").filter(
            "merged_low != merged_high"
        )
        edges_df, n_edges = materialize_as_parquet(_to_undirected_edges(contracted_df))
    return (
        _resolve_roots(contractions)
        if contractions
        else empty_dataframe(edge_list_df.sparkSession, "node long, root long")
    )


def _to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        least(*edges_df.columns).alias("low"), greatest(*edges_df.columns).alias("high")
    ).distinct()


def _find_two_hop_minimum(edges_df: DataFrame, n_edges: int, seed: int) -> DataFrame:
    """Map each ``node`` to ``merged``, the node with the lowest hash within two hops."""
    neighbours_df = edges_df.selectExpr(
        "stack(4, low, low, low, high, high, low, high, high) AS (node, other)"
    )

    def min_by_hash(candidates_df: DataFrame, candidate_col: str) -> DataFrame:
        return candidates_df.groupBy("node").agg(
            min_by(candidate_col, xxhash64(lit(seed), candidate_col)).alias("merged")
        )

    one_hop_min_df = min_by_hash(neighbours_df, "other").withColumnRenamed(
        "node", "other"
    )
    return min_by_hash(
        skew_join(
            neighbours_df, broadcast_if_small(one_hop_min_df, 2 * n_edges), ["other"]
        ),
        "merged",
    )


def _resolve_roots(contractions: list[tuple[DataFrame, int]]) -> DataFrame:
    """Resolve each ``node`` to its final ``root``. Reverse order keeps each join as small as its contraction step."""
    last_mapping_df, max_roots = contractions[-1]
    roots_df = last_mapping_df.toDF("node", "root")
    for mapping_df, max_nodes in reversed(contractions[:-1]):
        joined_df = skew_join(
            mapping_df,
            broadcast_if_small(roots_df.toDF("merged", "root"), max_roots),
            ["merged"],
            "left",
        )
        roots_df = joined_df.select("node", coalesce("root", "merged").alias("root"))
        max_roots = max_nodes
    return roots_df
