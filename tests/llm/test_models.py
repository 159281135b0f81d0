"""Tests for language identification and importance resampling, using held-out data and reference implementations."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, log, max_by
from xxhash import xxh64_intdigest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_document_table,
    documents,
    generate_words,
    read_sample_rows,
)
from trackloom.llm import batches, language_id, queries
from trackloom.llm.hashing import HASH_MULTIPLIER, hash_words
from trackloom.llm.language_id import train_language_model, with_language
from trackloom.llm.quality import gumbel_noise, kth_largest, resample_by_quality

LABELS_SCHEMA = "doc_id long, quality int"


def test_word_hashes_are_deterministic_and_collision_free():
    rng = random.Random(1)
    texts = [
        bytes(rng.choices(b"ab\0 ", [9, 2, 1, 1], k=rng.randrange(80)))
        for _ in range(3000)
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    hashes, word_offsets = hash_words(
        b"".join(texts), offsets, bytes(byte != 32 for byte in range(256))
    )
    words = [word for text in texts for word in text.split()]
    assert np.diff(word_offsets).tolist() == [len(text.split()) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    true_langs = dict(read_sample_rows(sample_dir, "doc_id", "lang"))
    predicted = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predicted) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predicted
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predicted
                if row.held_out
            ]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    langs = [
        "leak" if zlib.crc32(str(id).encode()) % 4 == 2 else "en" for id in range(40)
    ]
    documents(spark, list(enumerate(langs)), lang=langs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert set(
        collect_sorted_rows(
            queries.document_languages(spark, str(tmp_path)), "lang_pred"
        )
    ) == {"en"}


@pytest.mark.parametrize("stretch", [2, 1000])
def test_score_matches_naive_bayes_posterior(spark, monkeypatch, stretch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", stretch)

    def ngrams(text: str) -> list[str]:
        normalized = re.sub("[^a-zé]+", " ", f" {text.lower()} ")
        return [
            normalized[i : i + n]
            for n in range(1, 5)
            for i in range(len(normalized) - n + 1)
        ]

    train_rows = [("xx", "Abab, ba!"), ("xx", "ab"), ("yy", "baé 12 éb")]
    model = train_language_model(
        documents(
            spark,
            [(1, t) for _, t in train_rows],
            lang=[lang for lang, _ in train_rows],
        )
    )
    scores = {}
    for lang in ("xx", "yy"):
        counts = Counter(
            gram for label, text in train_rows if label == lang for gram in ngrams(text)
        )
        likelihood = math.prod(
            (counts[gram] + 0.1) / (counts.total() + 0.1 * 2**18)
            for gram in ngrams("A É")
        )
        scores[lang] = likelihood * sum(label == lang for label, _ in train_rows)
    (row,) = with_language(documents(spark, [(1, "A É")]), model).collect()
    assert row.lang_pred == max(scores, key=scores.get)
    assert row.score == pytest.approx(
        max(scores.values()) / sum(scores.values()), rel=1e-4
    )


def test_bucket_count_and_likelihoods_are_independent_of_language_count(
    spark, monkeypatch
):
    monkeypatch.setattr(language_id, "_CELLS_PER_BLOCK", 2**20)
    texts = [
        "".join(chr(0x4E00 + 3 * lang_index + offset) for offset in range(6))
        for lang_index in range(176)
    ]
    docs = documents(
        spark,
        list(enumerate(texts)),
        lang=[f"{lang_index:03d}" for lang_index in range(176)],
    )
    full_model = train_language_model(docs)
    subset_model = train_language_model(docs.filter("doc_id IN (0, 175)"))
    assert (full_model.n_bits, len(full_model.languages)) == (18, 176)
    assert full_model.log_likelihoods(pa.array(texts))[:, [0, 175]] == pytest.approx(
        subset_model.log_likelihoods(pa.array(texts))
    )
    assert with_language(docs, full_model).filter("lang_pred != lang").isEmpty()
    with pytest.raises(ValueError, match="max_entries"):
        train_language_model(docs, max_entries=1000)


def test_language_id_handles_edge_case_rows(spark):
    train_df = documents(
        spark,
        [(1, "abc"), (1, "abc"), (2, None), (3, "x")],
        lang=["zz", "aa", "never", None],
    )
    actual = collect_sorted_rows(
        with_language(
            documents(spark, [*EDGE_CASE_ROWS, (6, "12 ½ !")]),
            train_language_model(train_df),
        )
    )
    score_index = 2 + CONFLICTING_COLUMNS.index("score")
    for row in actual:
        assert row[score_index : score_index + 2] == (
            (0.5, "aa") if any(map(str.isalpha, row[1] or "")) else (0.0, "und")
        )
    assert len(actual) == len(EDGE_CASE_ROWS) + 1

    empty_model = train_language_model(documents(spark, [], lang=[]))
    assert (
        collect_sorted_rows(with_language(train_df, empty_model), "lang_pred")
        == ["und"] * 4
    )
    assert with_language(documents(spark, []), empty_model).collect() == []


def test_resampling_filters_held_out_documents_by_quality(spark, sample_dir):
    docs, labels = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    scores_df = resample_by_quality(docs, labels.filter("doc_id % 3 != 0")).scores
    keep_rates_df = (
        scores_df.join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    (_, low_quality_rate), (_, high_quality_rate) = collect_sorted_rows(keep_rates_df)
    assert (
        scores_df.count() == docs.count()
        and high_quality_rate >= 0.99
        and low_quality_rate <= 0.1
    )


def plain_buckets(text: str) -> Counter:
    words = re.findall(r"[0-9A-Za-zé]+|[^0-9A-Za-zé ]+", text)
    encoded = " ".join(words).encode()
    hashes = hash_words(
        encoded, np.array([0, len(encoded)]), bytes(byte != 32 for byte in range(256))
    )[0].tolist()
    hashes = [
        1 if current == previous else current
        for previous, current in pairwise([None, *hashes])
    ]
    return Counter(
        ngram_hash >> 48
        for ngram_hash in hashes
        + [(a * int(HASH_MULTIPLIER) + b) % 2**64 for a, b in pairwise(hashes)]
    )


def reference_gumbel(doc_id: int, text: str) -> float:
    state = 42
    for part in (
        bytes(4),
        doc_id.to_bytes(8, "little"),
        xxh64_intdigest(text.encode(), 42).to_bytes(8, "little"),
    ):
        state = xxh64_intdigest(part, state)
    return -math.log(-math.log(((state >> 12) + 0.5) / 2**52))


@pytest.mark.parametrize("stretch", [5, 2**18])
def test_weights_match_log_likelihood_ratio_for_any_document_length(
    spark, tmp_path, monkeypatch, stretch
):
    monkeypatch.setattr(batches, "CHUNK_BYTES", stretch)
    rng = random.Random(3)
    lengths = [10_000, 10_000, 1, *[10] * 60]
    texts = [
        (" " if id % 3 else "é!! ").join(generate_words(rng, n_words, 50))
        for id, n_words in enumerate(lengths)
    ]
    pq.write_table(
        make_document_table(list(enumerate(texts))), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": range(50), "quality": np.sign(np.arange(50) % 3)}),
        tmp_path / "labels.parquet",
    )
    target_ids = collect_sorted_rows(
        spark.range(50).filter("id % 3 > 0 AND xxhash64('target', 0, id) % 4 != 0"),
        "id",
    )

    bags = list(map(plain_buckets, texts))
    raw = sum(bags, Counter())
    target = sum((bags[id] for id in target_ids), Counter())
    expected_counts = {
        bucket: n * target.total() / raw.total() for bucket, n in raw.items()
    }
    bounds = {
        bucket: [target[bucket] + z * math.sqrt(target[bucket] + 1) for z in (-3, 3)]
        for bucket in raw
    }
    clipped_counts = {
        bucket: sorted([n, *bounds[bucket]])[1] for bucket, n in expected_counts.items()
    }

    def log_probability(bag: Counter, counts: dict) -> float:
        total = sum(counts.values()) + 2 * 2**16
        return sum(
            n * math.log((counts[bucket] + 2) / total) for bucket, n in bag.items()
        )

    weights = [
        log_probability(bag, clipped_counts) - log_probability(bag, expected_counts)
        for bag in bags
    ]
    _, actual_weights, _, is_kept = zip(
        *collect_sorted_rows(queries.quality_sample(spark, str(tmp_path)))
    )
    assert list(actual_weights) == pytest.approx(weights) and 0 < sum(is_kept) < len(
        texts
    )
    ranked_ids = sorted(
        range(len(texts)), key=lambda id: -weights[id] - reference_gumbel(id, texts[id])
    )
    assert np.flatnonzero(is_kept).tolist() == sorted(ranked_ids[: sum(is_kept)])


def test_resampling_selects_top_k_keys_regardless_of_partitioning(spark):
    rng = random.Random(2)
    docs = documents(
        spark, [(id, " ".join(generate_words(rng, 30))) for id in range(200)]
    )
    labels = spark.createDataFrame([(id, 1) for id in range(60)], LABELS_SCHEMA)
    samples = [
        resample_by_quality(df, labels, k=50, max_target_docs=20)
        for df in (docs, docs.coalesce(1))
    ]
    first, second = (
        collect_sorted_rows(sample.scores, "sampling_key", "kept", "doc_id")
        for sample in samples
    )
    assert (
        first == second
        and [is_kept for _, is_kept, _ in first] == [False] * 150 + [True] * 50
    )
    assert collect_sorted_rows(samples[0].documents, "doc_id") == sorted(
        id for *_, id in first[150:]
    )


def test_gumbel_max_sampling_is_proportional_to_weights(spark):
    candidates_df = spark.range(20_000).selectExpr(
        "id", "explode(array(1, 2, 7)) AS weight"
    )
    sampled_df = candidates_df.groupBy("id").agg(
        max_by("weight", log("weight") + gumbel_noise(0, "id", "weight"))
    )
    counts = Counter(weight for _, weight in sampled_df.collect())
    assert [counts[weight] / 20_000 for weight in (1, 2, 7)] == pytest.approx(
        [0.1, 0.2, 0.7], abs=0.012
    )


def test_kth_largest_counts_ties_and_skips_nulls(spark):
    small_df = spark.sql("SELECT explode(array(1D, 5D, NULL, 5D, 3D, 9D)) AS x")
    assert [kth_largest(small_df, "x", k) for k in (0, 2, 3, 4, 99)] == [
        math.inf,
        5.0,
        5.0,
        3.0,
        1.0,
    ]
    large_df = spark.range(300_000).selectExpr("double(id * 7919 % 300000) AS x")
    assert [kth_largest(large_df, "x", k) for k in (1, 7, 123_456, 299_999)] == [
        299_999,
        299_993,
        176_544,
        1,
    ]


@pytest.mark.parametrize(
    "labels", [[], [(id, 1) for id, _ in EDGE_CASE_ROWS] + [(0, None), (99, 0), (1, 0)]]
)
def test_resampling_keeps_all_non_blank_texts_without_negative_examples(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    sample = resample_by_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    actual = collect_sorted_rows(sample.scores, "doc_id", "kept")
    assert Counter(actual) == Counter(
        (id, bool(text and text.strip())) for id, text in EDGE_CASE_ROWS
    )
    assert Counter(sample.documents.collect()) == Counter(
        row for row in docs.collect() if row.text and row.text.strip()
    )


def test_resampling_handles_empty_input(spark):
    sample = resample_by_quality(
        documents(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert sample.scores.collect() == sample.documents.collect() == []
