"""Tests for consistent-hash sharding against a row-by-row reference, and for its balance and stability guarantees."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter, deque
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, max_by, xxhash64

from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows
from trackloom.llm import queries
from trackloom.llm.sharding import HashRing, assign_shards, write_shards
from trackloom.operators.ordering import MAX_GROUP_ROWS_KEY


def reference_ring_assignment(
    hashes: list[int], ring: HashRing, capacities: list[int]
) -> list[tuple[int, int, int]]:
    positions = ring.positions.tolist()
    loads = Counter()
    assignments = []
    queue = deque(
        sorted((bisect_left(positions, hash) % len(positions), hash) for hash in hashes)
    )
    while queue:
        node, hash = queue.popleft()
        shard = int(ring.owners[node])
        if loads[shard] == capacities[shard]:
            queue.append(((node + 1) % len(positions), hash))
        else:
            assignments.append((hash, shard, loads[shard]))
            loads[shard] += 1
    return sorted(assignments)


def validate_and_get_shard_loads(sharded_df) -> list[int]:
    assignments = collect_sorted_rows(sharded_df, "shard", "slot")
    loads = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(len(loads)) for slot in range(loads[shard])
    ]
    return list(loads.values())


def make_doc_ids(spark, n: int):
    return spark.range(n).toDF("doc_id")


def test_query_distributes_all_documents_evenly(spark, sample_dir):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in read_sample_rows(sample_dir)
    ]
    expected = sorted(
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    )
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == expected
    assert validate_and_get_shard_loads(sharded_df) == [len(texts) // 40] * 40


@pytest.mark.parametrize(
    ("slack", "capacities"), [(0, [143] * 6 + [142]), (0.1, [158] * 7)]
)
@pytest.mark.parametrize("max_group_rows", [10, 10_000])
def test_overflow_moves_clockwise_including_hot_keys(
    spark, configure, slack, capacities, max_group_rows
):
    configure({MAX_GROUP_ROWS_KEY: max_group_rows})
    df = make_doc_ids(spark, 1000).selectExpr("if(doc_id % 3 = 0, 5, doc_id) AS doc_id")
    ring = HashRing(7, 4)
    actual = collect_sorted_rows(
        assign_shards(df, ring, slack=slack).select(xxhash64("doc_id"), "shard", "slot")
    )
    assert (
        actual
        == reference_ring_assignment([hash for hash, _, _ in actual], ring, capacities)
        and len(actual) == 1000
    )


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.07), (0.25, 0.03)])
def test_adding_a_shard_or_rows_reassigns_few_rows(spark, slack, most_moved):
    before, with_extra_shard, with_extra_rows = (
        dict(
            collect_sorted_rows(
                assign_shards(
                    make_doc_ids(spark, n_rows), HashRing(n_shards), slack=slack
                ),
                "doc_id",
                "shard",
            )
        )
        for n_rows, n_shards in [(40_000, 40), (40_000, 41), (41_000, 40)]
    )
    for after in (with_extra_shard, with_extra_rows):
        assert sum(
            after[id] != shard for id, shard in before.items()
        ) < most_moved * len(before)
    if slack:
        assert {
            with_extra_shard[id]
            for id, shard in before.items()
            if with_extra_shard[id] != shard
        } == {40}


@pytest.mark.parametrize(("slack", "max_group_rows"), [(0, 10), (0.1, 10_000)])
def test_weighted_row_is_assigned_to_shard_of_its_first_weight_unit(
    spark, configure, slack, max_group_rows
):
    configure({MAX_GROUP_ROWS_KEY: max_group_rows})
    df = make_doc_ids(spark, 600).selectExpr(
        "*", "if(doc_id % 97 = 0, 400, doc_id % 9 + 1) AS load"
    )
    ring = HashRing(7, 4)
    sharded_df = assign_shards(df, ring, slack=slack, weight="load").withColumn(
        "hash", xxhash64("doc_id")
    )
    actual = collect_sorted_rows(sharded_df, "hash", "load", "shard")
    capacities = ring.capacities(sum(load for _, load, _ in actual), slack)

    positions = ring.positions.tolist()
    shard_loads = Counter()
    expected_shards = {}
    units = (
        (bisect_left(positions, hash) % 28, hash, unit)
        for hash, load, _ in actual
        for unit in range(load)
    )
    queue = deque(sorted(units))
    while queue:
        node, hash, unit = queue.popleft()
        if shard_loads[shard := ring.owners[node]] == capacities[shard]:
            queue.append(((node + 1) % 28, hash, unit))
        else:
            shard_loads[shard] += 1
            expected_shards.setdefault(hash, shard)
    assert {hash: shard for hash, _, shard in actual} == expected_shards
    assert sum(validate_and_get_shard_loads(sharded_df)) == 600
    loads_without_last_row = sharded_df.groupBy("shard").agg(
        (F.sum("load") - max_by("load", "slot")).alias("load")
    )
    assert all(
        load < capacities[shard]
        for shard, load in collect_sorted_rows(loads_without_last_row)
    )


@pytest.mark.parametrize("n_rows", [0, 90])
def test_null_and_non_positive_weights_default_to_one(spark, n_rows):
    df = make_doc_ids(spark, n_rows).selectExpr("doc_id % 60 AS doc_id")
    weight = expr("nullif(-(doc_id % 3), -1)")
    assert collect_sorted_rows(
        assign_shards(df, HashRing(4), weight=weight)
    ) == collect_sorted_rows(assign_shards(df, HashRing(4)))


def test_edge_case_rows_keep_columns_and_assignments_after_repartitioning(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn(
        "tags", create_map("hash", "arc")
    )
    conflicting_df = docs.withColumns({"shard": lit("extra"), "slot": lit("extra")})
    sharded_df, repartitioned_df = (
        assign_shards(df, HashRing(5))
        for df in (conflicting_df, conflicting_df.repartition(7))
    )
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert validate_and_get_shard_loads(sharded_df) == [3, 3, 3, 2, 2]
    assert collect_sorted_rows(
        sharded_df.drop("tags", "shard", "slot")
    ) == collect_sorted_rows(docs.drop("tags"))
    assert collect_sorted_rows(sharded_df.drop("tags")) == collect_sorted_rows(
        repartitioned_df.drop("tags")
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    assert (
        validate_and_get_shard_loads(
            assign_shards(make_doc_ids(spark, n_rows), HashRing(40))
        )
        == [1] * n_rows
    )


def test_write_shards_sorts_rows_by_slot(spark, configure, folder):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sharded_df = assign_shards(make_doc_ids(spark, 900), HashRing(3))
    write_shards(sharded_df, folder)
    for shard in range(3):
        files = sorted(Path(folder, f"shard={shard}").glob("*.parquet"))
        written_ids = [
            id for file in files for id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert written_ids == [
            id
            for _, id in collect_sorted_rows(
                sharded_df.filter(col("shard") == shard), "slot", "doc_id"
            )
        ]
