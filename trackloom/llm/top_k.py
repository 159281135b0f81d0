"""Exact top-k inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and all vectors into shards, both of bounded size. Each task multiplies one
block by one shard, tile by tile, and keeps only the top k per query. The per-shard results are then merged by tree
aggregation, so no step holds more than a few lists per query and the all-pairs scores are never materialized as rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    forall,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from trackloom.llm.batches import lengths_to_offsets
from trackloom.session import materialize_as_parquet, get_shuffle_partitions

_TILE_QUERIES, _TILE_VECTORS = 256, 4096
_MERGE_FAN_IN = 8


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has only finite components."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x); null if the vector fails :func:`is_finite`."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(scale * x.cast("double")))
    )


def top_inner_products(
    df: DataFrame,
    vector: Column,
    is_query: Column,
    k: int,
    components_per_side: int = 2**22,
) -> DataFrame:
    """Return each query's top ``k`` other rows by inner product, as query_id, rank, vec_id and score.

    Ranks start at 1 and ties go to the smaller ``vec_id``. If there are fewer than k other rows, all are returned.
    Integer vectors get exact long scores and raise an error if their norms are large enough to risk overflow; other
    scores are doubles. Rows with a null vec_id, a null vector, or a null or non-finite component are excluded.
    Shorter vectors are zero-padded. Duplicate rows count as separate queries and candidates. Other columns are
    ignored regardless of their names, and empty input produces empty output.

    Args:
        is_query: Boolean column that marks the query rows.
        components_per_side: Approximate number of vector components per query block or shard; bounds task memory.
    """
    spark = df.sparkSession
    input_df = df.select(
        col("vec_id").cast("long"), vector.alias("vector"), is_query.alias("is_query")
    )
    score_type = (
        "long"
        if isinstance(input_df.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    valid_df, n_rows = materialize_as_parquet(
        input_df.filter(isnotnull("vec_id") & is_finite(col("vector"))).withColumns(
            {
                "vector": col("vector").cast(f"array<{score_type}>"),
                "row": monotonically_increasing_id(),
            }
        )
    )
    bucketed_df = valid_df.withColumn("bits", length(F.bin(size("vector"))))
    # Collects at most 31 rows. Vectors of very different lengths never share a block or shard, which limits padding.
    bucket_stats = (
        bucketed_df.groupBy("bits")
        .agg(F.max(size("vector")), count_if("is_query"), count("*"))
        .collect()
    )

    def count_partitions(n_vectors: int, width: int) -> int:
        return math.ceil(n_vectors / max(components_per_side // max(width, 1), 1))

    block_counts = {
        bits: count_partitions(n_queries, width)
        for bits, width, n_queries, _ in bucket_stats
    }
    n_blocks = max(sum(block_counts.values()), 1)
    min_shards = spark.sparkContext.defaultParallelism / n_blocks
    shard_counts = {
        bits: max(count_partitions(n, width), math.ceil(min_shards * n / n_rows))
        for bits, width, _, n in bucket_stats
    }
    n_shards = max(sum(shard_counts.values()), 1)

    def partition_and_replicate(
        side_df: DataFrame,
        partition_col: str,
        partition_counts: dict[int, int],
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        offsets = lit(
            lengths_to_offsets(
                [partition_counts.get(bits, 0) for bits in range(32)]
            ).tolist()
        )
        bits = col("bits")
        assigned_df = side_df.withColumn(
            partition_col,
            offsets[bits] + pmod(xxhash64("row"), offsets[bits + 1] - offsets[bits]),
        )
        replicated_df = assigned_df.withColumn(
            replica_col, explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
        )
        # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
        return replicated_df.repartition(
            get_shuffle_partitions(spark), "block", "shard"
        ).groupBy("block", "shard")

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(queries, shard, k)

    queries = partition_and_replicate(
        bucketed_df.filter("is_query").toDF(*bucketed_df.columns),
        "block",
        block_counts,
        "shard",
        n_shards,
    )
    shard_results_df = queries.cogroup(
        partition_and_replicate(bucketed_df, "shard", shard_counts, "block", n_blocks)
    ).applyInArrow(
        search,
        f"row long, query_id long, shard long, best array<struct<minus_score:{score_type},vec_id:long>>",
    )
    return (
        _merged(shard_results_df, n_shards, k)
        .select("query_id", posexplode("best"))
        .selectExpr(
            "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.minus_score AS score"
        )
    )


def _merged(results_df: DataFrame, n_lists: int, k: int) -> DataFrame:
    """Merge each query's ``n_lists`` top-k lists into one by tree aggregation."""
    top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    while n_lists > 1:
        results_df = results_df.groupBy(
            "row", "query_id", expr(f"shard div {_MERGE_FAN_IN} AS shard")
        ).agg(top_k)
        n_lists = math.ceil(n_lists / _MERGE_FAN_IN)
    return results_df


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    width = min(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (queries, shard)
    )
    # Select k + 1 candidates, since the query may match its own row.
    scores, indices = _top_k_by_tiles(
        _matrix(queries["vector"], width), _matrix(shard["vector"], width), k + 1
    )
    rank_order = np.argsort(-scores, axis=1, kind="stable")
    scores = np.take_along_axis(scores, rank_order, 1)
    indices = np.take_along_axis(indices, rank_order, 1)
    is_not_self = shard["row"].to_numpy()[indices] != queries["row"].to_numpy()[:, None]
    is_selected = is_not_self & (is_not_self.cumsum(axis=1) <= k)
    hits = [-scores[is_selected], shard["vec_id"].to_numpy()[indices[is_selected]]]
    top_k = pa.ListArray.from_arrays(
        lengths_to_offsets(is_selected.sum(axis=1)),
        pa.StructArray.from_arrays(hits, ["minus_score", "vec_id"]),
    )
    return pa.table(
        {
            "row": queries["row"],
            "query_id": queries["vec_id"],
            "shard": queries["shard"],
            "best": top_k,
        }
    )


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    components = pc.list_flatten(
        pc.list_slice(vectors, 0, width) if width else vectors[:0]
    ).to_numpy()
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix


def _top_k_by_tiles(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top k scores and their vector indices, ordered by index."""
    shape = len(queries), min(k, len(vectors))
    best_scores = np.empty(shape, queries.dtype)
    best_indices = np.empty(shape, np.intp)
    exact_dtype = _choose_exact_dtype(queries, vectors)
    queries = queries.astype(exact_dtype, copy=False)
    vectors = vectors.astype(exact_dtype, copy=False)
    for row_start in range(0, len(queries), _TILE_QUERIES):
        row_slice = slice(row_start, row_start + _TILE_QUERIES)
        scores = best_scores[row_slice, :0].astype(exact_dtype)
        indices = best_indices[row_slice, :0]
        for col_start in range(0, len(vectors), _TILE_VECTORS):
            tile = queries[row_slice] @ vectors[col_start : col_start + _TILE_VECTORS].T
            tile, tile_indices = _select_top_k(
                tile,
                np.broadcast_to(col_start + np.arange(tile.shape[1]), tile.shape),
                k,
            )
            scores, indices = _select_top_k(
                np.hstack([scores, tile]), np.hstack([indices, tile_indices]), k
            )
        best_scores[row_slice], best_indices[row_slice] = scores, indices
    return best_scores, best_indices


def _select_top_k(
    scores: np.ndarray, indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top k scores of each row without sorting. Ties go to the leftmost column."""
    if scores.shape[1] <= k:
        return scores, indices
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    n_ties_needed = k - is_above.sum(axis=1, keepdims=True)
    is_selected = is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_ties_needed)
    )
    return scores[is_selected].reshape(-1, k), indices[is_selected].reshape(-1, k)


def _choose_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Prefer float64, which multiplies much faster than int64 and is exact for integer sums below 2**53."""
    if queries.dtype.kind == "f":
        return np.float64
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=1) for matrix in (queries, vectors)
    )
    if score_bound >= 2**62:
        raise OverflowError(
            "the inner products of these vectors may not fit in 64 bits"
        )
    return np.float64 if score_bound < 2**52 else np.int64
