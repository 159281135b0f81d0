"""Tests for the tiled top-k inner product search, using brute-force scoring as the reference."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_matches_reference_sql
from trackloom.llm import queries, top_k
from trackloom.llm.top_k import top_inner_products


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_idx, (query_id, query) in enumerate(rows):
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), id)
            for id, vector in rows[:query_idx] + rows[query_idx + 1 :]
        ]
        results += [
            (query_id, rank, id, -neg_score)
            for rank, (neg_score, id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


def test_breaks_ties_consistently_across_blocks_shards_tiles_and_merges(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "_TILE_QUERIES", 7)
    monkeypatch.setattr(top_k, "_TILE_VECTORS", 9)
    rng = random.Random(1)
    rows = [
        (id, rng.choices([-1, 0, 1], k=3)) for id in rng.sample(range(-500, 500), 400)
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id long, v array<int>").selectExpr(
        "*", "0 AS row", "0 AS shard"
    )
    result_df = top_inner_products(
        vectors_df, col("v"), col("vec_id") % 4 == 0, k=5, components_per_side=90
    )
    assert_same_rows(
        result_df, [hit for hit in brute_force_top_k(rows, 5) if hit[0] % 4 == 0]
    )


@pytest.mark.parametrize(
    ("kind", "vectors"),
    [
        ("long", [[2**30 + 1, 1], [2**30 + 1, 2], [2**30 + 1, 3], [-(2**30), 0]]),
        ("double", np.random.default_rng(2).normal(size=(30, 5)).tolist()),
        ("long", [[], []]),
        ("long", [[1]]),
        ("long", []),
    ],
)
def test_scores_are_exact_and_all_candidates_are_returned_when_fewer_than_k(
    spark, kind, vectors
):
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), f"vec_id long, v array<{kind}>"
    )
    assert_same_rows(
        top_inner_products(vectors_df, col("v"), lit(True), 20),
        brute_force_top_k(list(enumerate(vectors)), 20),
    )


def test_oversized_vector_does_not_inflate_padding_of_other_vectors(spark, monkeypatch):
    original_matrix = top_k._matrix

    def build_size_checked_matrix(vectors, width):
        assert len(vectors) * width <= 100_000
        return original_matrix(vectors, width)

    monkeypatch.setattr(top_k, "_matrix", build_size_checked_matrix)
    rng = random.Random(2)
    rows = [
        (id, rng.choices(range(-9, 9), k=id % 5 if id else 100_000))
        for id in range(200)
    ]
    result_df = top_inner_products(
        spark.createDataFrame(rows, "vec_id long, v array<int>"), col("v"), lit(True), 3
    )
    assert_same_rows(result_df, brute_force_top_k(rows, 3))


def test_raises_when_score_could_overflow(spark):
    vectors_df = spark.createDataFrame(
        [(1, [2**32]), (2, [2**32])], "vec_id long, v array<long>"
    )
    with pytest.raises(Exception, match="may not fit"):
        top_inner_products(vectors_df, col("v"), lit(True), 1).collect()


def test_nearest_embeddings_matches_reference_sql_on_edge_cases(spark, tmp_path):
    invalid_rows = [
        (40, None),
        (60, [1.0, None]),
        (80, [math.nan, 1.0]),
        (3, [-math.inf, 0.0]),
        (None, [1.0, 1.0]),
    ]
    valid_rows = [
        (0, [0.5, -0.01]),
        (-20, [0.3]),
        (20, [0.1, 0.2]),
        (20, [0.1, 0.2]),
        (1, []),
        (2, [0.9, 0.9, 0.9]),
    ]
    ids, vectors = zip(*invalid_rows, *valid_rows)
    table = pa.table(
        {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "vector": ids,
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = queries.nearest_embeddings(spark, str(tmp_path))
    assert result_df.count() == 4 * 5
    assert_matches_reference_sql(result_df, "nearest_embeddings", str(tmp_path))


def test_nearest_embeddings_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_reference_sql(
        queries.nearest_embeddings(spark, sample_dir), "nearest_embeddings", sample_dir
    )
