"""Test the digest index across incremental loads, and the similarity join against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    make_document_table,
    documents,
    generate_words,
    read_sample_rows,
)
from tests.test_scaling import NO_BROADCASTS, get_query_plan
from trackloom.llm import batches, frequent_hashes, jaccard_join, queries
from trackloom.llm.exact_dedup import DigestIndex
from trackloom.llm.jaccard_join import JaccardJoin
from trackloom.llm.shingles import choose_prefix_length, compute_shingle_sets
from trackloom.operators import keyed


def test_index_keeps_first_loaded_text_after_reopen_and_replay(spark, folder):
    first_df = documents(
        spark,
        [
            (9, "a b"),
            (8, "a\t\n b"),
            (8, "a\t\n b"),
            (None, "a b"),
            (7, None),
            (None, "c"),
        ],
    )
    second_df = documents(
        spark, [(1, "a b"), (2, ""), (3, "a b "), (4, "A b"), (5, "a b"), (6, "a  b\n")]
    )
    deduped_df = DigestIndex(spark, folder, n_buckets=3).add(first_df, "first")
    assert deduped_df.columns == first_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "c"),
        (7, None),
        (8, "a\t\n b"),
    ]

    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened_index = DigestIndex(spark, folder, n_buckets=50)
    for _ in range(2):
        assert collect_sorted_rows(
            reopened_index.add(second_df, "second"), "doc_id"
        ) == [3, 4, 5]
    assert collect_sorted_rows(reopened_index.entries(), "keep_id") == [
        None,
        3,
        4,
        5,
        7,
        8,
    ]
    report = collect_sorted_rows(
        reopened_index.report(second_df), "doc_id", "keep_id", "group_size", "kept"
    )
    assert report[:3] == [(1, 8, 1, False), (2, 7, 1, False), (3, 3, 2, True)]


def test_index_is_bucketed_and_sorted_and_not_shuffled_in_join(spark, folder):
    index = DigestIndex(spark, folder)
    docs = documents(spark, [(id, str(id)) for id in range(500)])
    index.add(docs, "first")
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in Path(folder).rglob("*.parquet")
    ]
    assert len(digests_per_file) == index.n_buckets and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    plan = get_query_plan(
        index.unseen(spark.range(900).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_exact_dedup_avoids_rehashing_and_unnecessary_shuffles(
    spark, folder, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "BROADCAST_ROW_LIMIT", broadcast_limit)
    with DigestIndex(spark, folder) as index:
        deduped_df = index.add(
            spark.range(3000).selectExpr("id AS doc_id", "string(id % 2900) AS text"),
            "first",
        )
    plan = get_query_plan(deduped_df)
    assert "sha2" not in plan and "BroadcastHashJoin" in plan
    assert not broadcast_limit or "Exchange hashpartitioning" not in plan
    assert collect_sorted_rows(deduped_df, "doc_id") == list(range(2900))


def test_duplicate_report_matches_grouping_by_normalized_text(spark, sample_dir):
    texts = {
        id: re.sub(r"[ \t-\r]+", " ", text or "")
        for id, text in sorted(read_sample_rows(sample_dir), reverse=True)
    }
    min_ids = {text: id for id, text in texts.items()}
    group_sizes = Counter(texts.values())
    digests = {text: hashlib.sha256(text.encode()).hexdigest() for text in group_sizes}
    expected = [
        (id, min_ids[text], group_sizes[text], id == min_ids[text], digests[text])
        for id, text in texts.items()
    ]
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("name", ["exact_duplicates", "jaccard_components"])
class TestQueries:
    def test_matches_reference_sql_on_sample_data(self, spark, sample_dir, name):
        assert_matches_reference_sql(
            getattr(queries, name)(spark, sample_dir), name, sample_dir
        )

    @pytest.mark.parametrize(
        "rows",
        [
            [],
            [
                *EDGE_CASE_ROWS,
                (30, "No  ID"),
                (31, "ÉA b"),
                (32, "éa b"),
                (33, "éA\vB"),
            ],
        ],
    )
    def test_matches_reference_sql_on_edge_cases_and_empty_input(
        self, spark, tmp_path, name, rows
    ):
        pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
        assert_matches_reference_sql(
            getattr(queries, name)(spark, str(tmp_path)), name, str(tmp_path)
        )


def test_prefix_is_extended_only_when_it_reduces_candidates():
    assert choose_prefix_length(np.zeros(100), 11) == 11
    assert choose_prefix_length(np.full(100, 50.0), 11) > 20
    assert choose_prefix_length(np.array([5.0] * 14 + [1e6] * 86), 11) == 14
    assert choose_prefix_length(np.array([9.0]), 1) == 1


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingles_are_independent_of_chunk_size(monkeypatch, width):
    rng = random.Random(width)
    texts = pa.array(
        "".join(rng.choices(["a", "B", "é ", " ", " " * 9], k=rng.randrange(30)))
        for _ in range(500)
    )
    expected = compute_shingle_sets(texts, width)
    monkeypatch.setattr(batches, "CHUNK_BYTES", 3)
    assert list(map(list, compute_shingle_sets(texts, width))) == list(
        map(list, expected)
    )


@pytest.mark.parametrize(("max_listed", "lowest_listed"), [(1000, 3), (5, 36), (0, 99)])
def test_most_frequent_hashes_have_exact_counts(
    spark, monkeypatch, max_listed, lowest_listed
):
    monkeypatch.setattr(frequent_hashes, "_HASHES_AT_ONCE", 16)
    docs = documents(
        spark, [(id, " ".join(map(str, range(id, 41)))) for id in range(1, 41)]
    )
    table = frequent_hashes.count_frequent_hashes(
        docs.select("text"), lambda batch: compute_shingle_sets(batch, 1), max_listed
    )
    counts = table.counts_of(
        np.concatenate(compute_shingle_sets(pa.array(map(str, range(1, 41))), 1))
    )
    assert counts.tolist() == [n if n >= lowest_listed else 1 for n in range(1, 41)]


def test_prefixes_exclude_frequent_shingles_when_frequency_table_is_undersized(spark):
    rows = [
        (
            id,
            " ".join([*(f"{id}-{n}" for n in range(40)), *map(str, range(id % 9, 60))]),
        )
        for id in range(2000)
    ]
    assert (
        JaccardJoin(documents(spark, rows), width=1, order_bits=6)._postings.count()
        == 0
    )


def generate_near_duplicates(rng: random.Random) -> list[tuple[int, str]]:
    """Generate chains and clusters of lightly edited texts from a small vocabulary, with many near any threshold."""
    texts = []
    cluster_specs = [
        (4, 9, True),
        (20, 40, True),
        (60, 120, False),
        (90, 60, True),
        (900, 12, True),
    ]
    for n_words, n_copies, is_chain in cluster_specs:
        words = generate_words(rng, n_words, vocabulary=40)
        for _ in range(n_copies):
            variant = list(words)
            for _ in range(rng.randrange(3 + n_words // 80)):
                position = rng.randrange(len(variant) + 1)
                variant[position : position + rng.randrange(2)] = generate_words(
                    rng, rng.randrange(2), vocabulary=40
                )
            texts.append(" ".join(variant or words))
            words = variant if is_chain and variant else words
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "order_bits"),
    [(5, "0.8", 22), (3, "0.9", 8), (1, "0.5", 12)],
)
def test_pairs_and_components_match_brute_force(
    spark, configure, monkeypatch, width, threshold, order_bits
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_LANE", 16)
    rows = sorted(generate_near_duplicates(random.Random(width)))
    sets = {
        id: set(zip(*(text.split()[i:] for i in range(width)))) or {text}
        for id, text in rows
    }
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    }
    edges = {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }
    representatives = {
        id: min(other for other in sets if sets[other] == sets[id]) for id in sets
    }
    component = {id: id for id in sets}
    for a, b in edges:
        min_label, max_label = sorted([component[a], component[b]])
        component = {
            id: min_label if label == max_label else label
            for id, label in component.items()
        }

    join = JaccardJoin(documents(spark, rows), width, float(threshold), order_bits)
    assert_same_rows(
        join.members(), [(id, len(sets[id]), representatives[id]) for id in sets]
    )
    expected_pairs = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if set(pair) <= set(representatives.values())
    ]
    assert len(expected_pairs) > 50
    assert_same_rows(join.pairs(), expected_pairs)
    assert_same_rows(
        join.components(), [(id, len(sets[id]), component[id]) for id in sets]
    )


@pytest.fixture
def n_verified(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each ``JaccardJoin._verified`` call."""
    counts = []
    original_verified = JaccardJoin._verified

    def spy_verified(join: JaccardJoin, candidates):
        counts.append(candidates.count())
        return original_verified(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    return counts


def test_near_duplicate_cluster_keeps_one_full_row_with_linear_verification(
    spark, n_verified
):
    text = " ".join(generate_words(random.Random(4), 80))
    cluster = [(id, f"{text} copy{id}") for id in range(10, 3000)]
    docs = documents(
        spark,
        [
            *cluster,
            cluster[0],
            (None, text),
            (11, "apart"),
            (5, None),
            (6, None),
            (None, ""),
        ],
    )
    deduped_df = JaccardJoin(docs).one_per_component()
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, ""),
        (5, None),
        (6, None),
        cluster[0],
        (11, "apart"),
    ]
    assert sum(n_verified) <= 3 * len(cluster)


def test_overlapping_clusters_and_shared_passages_avoid_quadratic_join(
    spark, monkeypatch
):
    join_row_counts = []
    original_join = jaccard_join._in_lanes

    def spy_join(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(jaccard_join, "_in_lanes", spy_join)
    passages = [" ".join(f"{letter}{n}" for n in range(90)) for letter in "ab"]
    cluster_rows = [
        (id, passages[0] + "".join(f" {id % 2}-{n}" for n in range(13)) + f" copy{id}")
        for id in range(2000)
    ]
    shared_passage_rows = [
        (id, passages[1] + "".join(f" {id}-{n}" for n in range(14)))
        for id in range(2000, 4000)
    ]
    components = collect_sorted_rows(
        JaccardJoin(documents(spark, cluster_rows + shared_passage_rows)).components(),
        "doc_id",
        "component_id",
    )
    assert components == [(id, id % 2 if id < 2000 else id) for id in range(4000)]
    assert sum(join_row_counts) < 4000


def test_verification_is_linear_for_cluster_without_original_document(
    spark, n_verified
):
    rng, rows = random.Random(5), []
    for id in range(1500):
        edited_positions = rng.sample(range(3, 147), 1 + (id % 3 > 0))
        rows.append(
            (
                id,
                " ".join(
                    f"own{id}-{n}" if n in edited_positions else f"w{n}"
                    for n in range(150)
                ),
            )
        )
    components_df = JaccardJoin(documents(spark, rows), 3, 0.9).components()
    assert set(collect_sorted_rows(components_df, "component_id")) == {0} and sum(
        n_verified
    ) <= 6 * len(rows)
