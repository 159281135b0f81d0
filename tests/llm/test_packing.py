"""Tests for bin packing against optimal and item-by-item reference solutions, and for sequence packing on Spark."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.builders import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows
from trackloom.llm import queries
from trackloom.llm.bin_packing import (
    BinGroup,
    best_fit_decreasing,
    fix_dominant_sets,
    plan_bins,
)
from trackloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from trackloom.llm.tokenizing import get_tokenizer_path


def length_histogram(lengths: list[int], capacity: int) -> np.ndarray:
    return np.bincount(lengths, minlength=capacity + 1)


def expand_bin_plan(plan: list[BinGroup]) -> list[list[int]]:
    contents = [
        (sorted(Counter(dict(group.contents)).elements()), group.count)
        for group in plan
    ]
    return sorted(lengths for lengths, count in contents for _ in range(count))


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def solve(items: tuple[int, ...]) -> tuple[int, int]:
        """Return the minimum bin count for the items and, for that count, the minimum load of the last bin."""
        subproblems = [
            (solve(items[:i] + items[i + 1 :]), last) for i, last in enumerate(items)
        ]
        options = [
            (n, load + last) if load + last <= capacity else (n + 1, last)
            for (n, load), last in subproblems
        ]
        return min(options, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


@pytest.mark.parametrize(
    ("lengths", "fixed"),
    [
        ([100, 70, 30, 5, 5, 5, 5], [[30, 70], [100]]),
        ([60, 39, 20, 18, 18, 18], [[39, 60]]),
        ([40, 33, 26, 25, 24, 24, 24], [[26, 33, 40]]),
        ([20, 20, 20, 20, 20], []),
    ],
)
def test_fix_dominant_sets_returns_expected_bins(lengths, fixed):
    assert (
        expand_bin_plan(fix_dominant_sets(length_histogram(lengths, 100))[0]) == fixed
    )


def test_reduction_preserves_optimal_bin_count():
    rng, set_sizes = random.Random(1), Counter()
    for _ in range(400):
        lengths = [
            rng.randint(rng.choice([3, 7]), rng.choice([14, 24]))
            for _ in range(rng.randint(1, 10))
        ]
        fixed, remaining_counts = fix_dominant_sets(length_histogram(lengths, 30))
        remaining_lengths = np.repeat(np.arange(31), remaining_counts).tolist()
        assert sorted(sum(expand_bin_plan(fixed), remaining_lengths)) == sorted(lengths)
        assert all(sum(contents) <= 30 for contents in expand_bin_plan(fixed))
        assert len(expand_bin_plan(fixed)) + optimal_bin_count(
            remaining_lengths, 30
        ) == optimal_bin_count(lengths, 30)
        set_sizes.update(map(len, expand_bin_plan(fixed)))
    assert set(set_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_item_by_item_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        lengths, loads = (
            rng.choices(rng.sample(range(1, 51), 6), k=rng.randint(1, 150)),
            [],
        )
        for length in sorted(lengths, reverse=True):
            best_fit_load = max(
                (load for load in loads if load + length <= 50), default=0
            )
            loads = [
                *(Counter(loads) - Counter([best_fit_load])).elements(),
                best_fit_load + length,
            ]
        packed = expand_bin_plan(best_fit_decreasing(length_histogram(lengths, 50)))
        assert sorted(map(sum, packed)) == sorted(loads) and sorted(
            sum(packed, [])
        ) == sorted(lengths)


def test_plan_stays_compact_for_a_trillion_pieces():
    counts = np.append(
        0,
        np.random.default_rng(3).integers(10**10, size=2048)
        // np.arange(1, 2049) ** 0.3,
    ).astype(int)
    plan = plan_bins(counts)
    assert counts.sum() > 10**12 and len(plan) < 4 * 2048
    assert sum(group.count for group in plan) < 1.01 * (counts @ np.arange(2049)) / 2048


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
    return pieces


def validate_and_count_sequences(packed_df: DataFrame, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_edge_case_rows_are_split_packed_and_assembled(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, " a" * 63),
        (21, " a" * 64),
        (22, " a" * 127),
        *[(23, "the same again")] * 500,
    ]
    pieces = split_into_pieces(
        documents(spark, rows), queries.load_sequence_encoder(), 64
    )
    packed_df = pack_pieces(
        pieces.selectExpr(
            "*", "'extra' AS number", "'extra' AS row", "'extra' AS offset"
        ),
        64,
    )
    assert packed_df.columns == [
        *pieces.columns,
        "number",
        "row",
        "sequence_id",
        "offset",
    ]
    assert_same_rows(packed_df.select(*pieces.columns), expected_pieces(rows, 64))

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    assert collect_sorted_rows(
        pack_pieces(pieces.coalesce(1), 50)
    ) == collect_sorted_rows(pack_pieces(pieces.repartition(7), 50))


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                documents(spark, []), queries.load_sequence_encoder(), 64
            ),
            64,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 64"):
        pack_pieces(
            spark.sql(
                "SELECT 1 AS doc_id, 0 AS piece, explode(array(0, 64, 65, NULL)) AS length"
            ),
            64,
        )


def test_packing_query_is_within_one_sequence_of_lower_bound(spark, sample_dir):
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(read_sample_rows(sample_dir), 2048)
    ]
    packed_df = queries.packed_sequences(spark, sample_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= math.ceil(sum(piece[3] for piece in expected) / 2048) + 1
    )
