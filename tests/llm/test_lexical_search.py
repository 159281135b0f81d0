"""Test BM25 ranking against a brute-force reference that scores every item against every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    documents,
    generate_words,
)
from trackloom.llm import lexical_search, queries
from trackloom.llm.lexical_search import rank_documents


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_ranking(
    docs: list[tuple], items: list[tuple], k: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    n_docs = len(doc_terms)
    n_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freq = Counter(term for _, terms in doc_terms for term in terms)

    def compute_score(query_terms: Counter, tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * n_docs // n_terms
        weights = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms & tf
        }
        return sum(
            weight * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term, weight in weights.items()
        )

    ranking = []
    for item_id, query_terms in (
        (item_id, count_terms(text)) for item_id, text in items
    ):
        top_k = sorted(
            (-compute_score(query_terms, terms), doc_id is None, doc_id)
            for doc_id, terms in doc_terms
        )[:k]
        ranking += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return ranking


def run_ranking(spark, docs: list[tuple], items: list[tuple], **options):
    items_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    return rank_documents(documents(spark, docs), items_df, **options)


def test_benchmark_query_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        queries.benchmark_matches(spark, sample_dir), "benchmark_matches", sample_dir
    )


@pytest.mark.parametrize(("k", "k1", "b"), [(3, 8, 90), (40, 0, 100)])
def test_tie_breaking_is_consistent_across_small_tiles_blocks_and_shards(
    spark, monkeypatch, k, k1, b
):
    sizes = {
        "_TILE_ITEMS": 4,
        "_TILE_DOCS": 16,
        "_TILE_TERMS": 3,
        "_TILE_BYTES": 300,
        "_FILTER_BITS": 8,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(lexical_search, name, size)
    rng = random.Random(k)
    texts = [
        " ".join(generate_words(rng, rng.choice([1, 2, 8, 200]), 400))
        for _ in range(60)
    ]
    docs = [
        (id, rng.choice([texts[0], rng.choice(texts)]))
        for id in rng.sample(range(-500, 500), 300)
    ]
    items = [
        (id, ", ".join(generate_words(rng, rng.randrange(12), 600)).upper())
        for id in range(30)
    ]
    result_df = run_ranking(
        spark, docs, items, k=k, k1_tenths=k1, b_percent=b, entries_per_side=60
    )
    assert_same_rows(result_df, reference_ranking(docs, items, k, k1, b))


def test_handles_edge_case_documents_and_items(spark):
    rows = [*EDGE_CASE_ROWS, (None, "twice"), (11, "STRAßE strasse É_é")]
    assert_same_rows(run_ranking(spark, rows, rows), reference_ranking(rows, rows))


def test_term_present_in_all_documents_returns_no_matches(spark):
    docs = [(id, "the" if id else "the rare") for id in range(600)]
    assert [
        tuple(row[:3])
        for row in run_ranking(spark, docs, [(1, "the"), (2, "the rare")]).collect()
    ] == [(2, 1, 0)]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], EDGE_CASE_ROWS), (EDGE_CASE_ROWS, []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_returns_empty_result_when_nothing_matches(spark, docs, items):
    result_df = run_ranking(spark, docs, items)
    assert (result_df.columns, result_df.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )


def test_tile_product_is_exact_beyond_double_precision():
    rng = random.Random(1)
    terms = pa.chunked_array([list(map(str, range(1000)))])
    left, right = ([rng.randrange(2**25, 2**26) for _ in range(1000)] for _ in range(2))
    tiles = [
        lexical_search._Tile.of(1, np.zeros(1000, int), terms, pa.array(values))
        for values in (left, right)
    ]
    assert tiles[0].times(tiles[1]).item() == math.sumprod(left, right) > 2**60
