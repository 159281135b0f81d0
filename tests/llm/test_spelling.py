"""Tests for spelling variant grouping against a brute-force all-pairs reference. The misspellings are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.builders import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, assert_matches_reference_sql, documents
from trackloom.llm import queries, spelling
from trackloom.llm.spelling import group_spellings, find_one_edit_pairs, extract_words


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted([a, b], key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def reference_spelling_groups(
    counts: dict[str, int], dominance: int = 10
) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def make_word_occurrences(spark, counts: dict[str | None, int]):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.selectExpr(
        "word", "explode(sequence(1, n)) AS n", "'extra' AS form", "'extra' AS near"
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        queries.spelling_variants(spark, sample_dir), "spelling_variants", sample_dir
    )


@pytest.mark.parametrize("words_per_block", [12, 1024])
def test_finds_each_neighbor_once_regardless_of_block_size(spark, words_per_block):
    # The first two letters map to the same column of the character count vectors.
    rng = random.Random(words_per_block)
    letters = "aàb￮\U0001f686"
    words = {
        "".join(rng.choices(letters, [8, 3, 8, 1, 1], k=rng.randint(1, 8)))
        for _ in range(900)
    }
    counts = {word: rng.choice([1, 1, 2, 6, 18, 54]) for word in sorted(words)}
    result = group_spellings(
        make_word_occurrences(spark, counts),
        1,
        1,
        dominance=3,
        words_per_block=words_per_block,
    )
    assert_same_rows(result, reference_spelling_groups(counts, dominance=3))


def test_resolves_corrections_transitively_and_breaks_ties_lexicographically(spark):
    chain = {
        "timetable": 20_000,
        "timetabel": 2,
        "timetabl": 2000,
        "timtabl": 200,
        "timtebl": 20,
        "timteble": 2,
    }
    others = {
        "platform": 30,
        "Platform": 30,
        "latform": 3,
        "platfor": 4,
        "platforms": 1,
        "tables": 9,
        "": 5,
        None: 5,
    }
    assert collect_sorted_rows(
        group_spellings(make_word_occurrences(spark, chain | others))
    ) == [
        ("Platform", None, "Platform", 30, 2, None),
        ("latform", "Platform", "Platform", 3, 2, 30),
        ("platfor", None, "platfor", 4, 1, None),
        ("platform", None, "platform", 30, 3, None),
        ("timetabel", "timetabl", "timetable", 2, 1, 2000),
        ("timetabl", "timetable", "timetable", 2000, 3, 20_000),
        ("timetable", None, "timetable", 20_000, 1, None),
        ("timtabl", "timetabl", "timetable", 200, 2, 2000),
        ("timtebl", "timtabl", "timetable", 20, 2, 200),
        ("timteble", "timtebl", "timetable", 2, 1, 20),
    ]


def test_block_size_is_bounded_for_words_with_a_common_prefix(spark, monkeypatch):
    original_pairs_of_block = spelling._pairs_of_block

    def pairs_with_size_check(key, block):
        assert len(block) < 300
        return original_pairs_of_block(key, block)

    monkeypatch.setattr(spelling, "_pairs_of_block", pairs_with_size_check)
    words = spark.range(1000).selectExpr(
        "format_string('inter%03d', id) AS word", "1L AS n"
    )
    assert find_one_edit_pairs(words, words_per_block=100).count() == 1000 * 27 // 2


def test_handles_edge_case_rows_and_very_long_words(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (12, f"TWICE twicÉ {'x' * 9000}y{'x' * 11_000} {'x' * 19_998}yy"),
    ]
    words = (
        word for _, text in rows for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(word.encode().lower().decode() for word in words)
    assert_same_rows(
        group_spellings(extract_words(documents(spark, rows)), 1, 1),
        reference_spelling_groups(counts),
    )


def test_empty_input_produces_no_words(spark):
    assert group_spellings(extract_words(documents(spark, []))).collect() == []
