"""Spelling normalization: map each rare word to a much more frequent word at edit distance 1.

A single edit changes at most two of a word's letter counts, each by one. The count vectors of such neighbors therefore
have a squared distance of at most 2, and a Gram matrix yields these distances for a whole block of words in one matrix
multiplication. The few candidate pairs that pass this filter are then verified character by character.

Each block contains words of two consecutive lengths. An edit leaves either the first or the second half of a word
unchanged, so each pair of lengths is blocked twice: by a hash of the prefix and by a hash of the suffix. This blocking
has no false negatives, and the work scales linearly rather than quadratically with the number of words.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from trackloom.llm.batches import sanitize_text
from trackloom.operators.keyed import broadcast_if_small, skew_join
from trackloom.session import (
    materialize_and_count,
    materialize_as_parquet,
    get_shuffle_partitions,
)

LATIN_LETTERS = "A-Za-zÀ-ÿ"

_BLOCKING_KEYS = ["shorter", "by_head", "bucket"]
_CODE_POINTS_PER_BLOCK = 2**20

# Code points are bucketed into a fixed number of columns, and counts are clipped. Neither can increase a distance,
# and together they keep every sum below 2**24, where float32 is exact.
_N_COLUMNS, _MAX_COUNT = 127, 255


def extract_words(
    docs_df: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of letters in the full ``text``, with ASCII lowercased.

    Null or empty texts produce no rows, duplicate rows are not deduplicated, and other columns are ignored.

    Args:
        min_length: Minimum word length; shorter words are dropped.
        letters: Contents of a regex character class, without the brackets.
    """
    matches = regexp_extract_all(
        sanitize_text(), lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    words_df = docs_df.select("doc_id", explode(matches).alias("word"))
    return words_df.withColumn(
        "word", translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def group_spellings(
    occurrences_df: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    words_per_block: int = 1024,
) -> DataFrame:
    """Return each distinct ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its
    most frequent neighbor, with ties broken by code-point order, provided it is at least ``dominance`` times as frequent;
    otherwise ``form`` and ``form_n`` are null. ``root`` is found by following forms transitively, and is the word itself
    if it has no form. Null and empty words and all other columns are ignored, and empty input gives empty output.
    Words are never truncated; comparing two very long words of consecutive lengths costs a task 20 bytes per character.

    Args:
        min_length: Minimum length in code points. Shorter words are excluded because they have too many neighbors.
        min_count: Minimum number of occurrences. Rarer words are excluded.
        words_per_block: Approximate maximum number of words per Gram matrix dimension. Does not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    eligible_df = occurrences_df.select("word").filter(
        length("word") >= max(min_length, 1)
    )
    counts_df = eligible_df.groupBy("word").agg(count("*").alias("n"))
    words_df, _ = materialize_as_parquet(counts_df.filter(col("n") >= min_count))

    pairs_df = find_one_edit_pairs(words_df, words_per_block)
    neighbors_df = pairs_df.selectExpr(
        "stack(2, word, n, near, near_n, near, near_n, word, n) AS (word, n, near, near_n)"
    )
    top_neighbor = F.min(
        when(isnotnull("near"), struct((-col("near_n")).alias("minus_n"), "near"))
    )
    form = when(-top_neighbor["minus_n"] >= dominance * col("n"), top_neighbor)
    forms_df, _ = materialize_as_parquet(
        neighbors_df.unionByName(words_df, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            form["near"].alias("form"),
            count("near").alias("n_near"),
            (-form["minus_n"]).alias("form_n"),
        )
    )
    resolved_df = forms_df.join(
        _roots(forms_df.select("word", "form").dropna()), "word", "left"
    )
    return resolved_df.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words_df: DataFrame, words_per_block: int = 1024) -> DataFrame:
    """Return each pair of distinct (word, n) rows at edit distance 1 once, as ``word``, ``n``, ``near`` and ``near_n``.

    A very common prefix or suffix would produce one skewed block. Such blocks are salted into sub-blocks (the ``lane``
    column), and each pair of sub-blocks is compared as a separate group.
    """
    max_block_size = expr(
        f"least({words_per_block}, {_CODE_POINTS_PER_BLOCK} DIV (shorter + 1) + 1)"
    )
    entries_df = words_df.select(
        "word", "n", expr("explode(array(length(word), length(word) - 1)) AS shorter")
    )
    bucket_counts_df = entries_df.groupBy("shorter").agg(
        ceil(2 * count("*") / max_block_size).alias("n_buckets")
    )
    affix = expr(
        "if(by_head, left(word, shorter DIV 2), right(word, shorter - shorter DIV 2))"
    )
    blocked_df = (
        skew_join(
            entries_df,
            broadcast_if_small(*materialize_and_count(bucket_counts_df)),
            ["shorter"],
        )
        .withColumn("by_head", explode(lit([True, False])))
        .withColumn("bucket", pmod(xxhash64(affix), "n_buckets"))
    )
    skewed_blocks_df = (
        blocked_df.groupBy(*_BLOCKING_KEYS)
        .agg(ceil(count("*") / max_block_size).alias("n_lanes"))
        .filter("n_lanes > 1")
    )
    salted_df = (
        skew_join(
            blocked_df,
            broadcast_if_small(*materialize_and_count(skewed_blocks_df)),
            _BLOCKING_KEYS,
            "left",
        )
        .fillna({"n_lanes": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(word), n_lanes) AS lane",
            "explode(sequence(0L, n_lanes - 1)) AS met",
        )
        .selectExpr(
            "word",
            "n",
            "lane",
            *_BLOCKING_KEYS,
            "least(lane, met) AS low_lane",
            "greatest(lane, met) AS high_lane",
        )
    )
    group_keys = [*_BLOCKING_KEYS, "low_lane", "high_lane"]
    return (
        salted_df.repartition(
            get_shuffle_partitions(words_df.sparkSession), *group_keys
        )
        .groupBy(*group_keys)
        .applyInArrow(_pairs_of_block, "word string, n long, near string, near_n long")
    )


def _pairs_of_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    shorter_len, by_prefix, _, low_salt, high_salt = (scalar.as_py() for scalar in key)
    if len(block) == 1:
        return _build_pair_table(block[:0], block[:0])
    salts = block["lane"].to_numpy()
    is_longer = pc.utf8_length(block["word"]).to_numpy() > shorter_len
    padded = "".join(word.ljust(shorter_len + 1) for word in block["word"].to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(
        len(block), -1
    )

    letter_counts = _count_letters(code_points, is_longer)
    short_idx = np.flatnonzero(~is_longer)
    rows, right_idx = np.nonzero(
        _squared_distances(letter_counts[short_idx], letter_counts) <= 2
    )
    left_idx = short_idx[rows]
    should_verify = (is_longer[right_idx] | (left_idx < right_idx)) & (
        salts[left_idx] + salts[right_idx] == low_salt + high_salt
    )
    left_idx, right_idx = left_idx[should_verify], right_idx[should_verify]

    keep_mask = np.zeros(len(left_idx), bool)
    batch_size = _CODE_POINTS_PER_BLOCK // (shorter_len + 1) + 1
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(left_idx), batch_size)
    ):
        prefix_len, suffix_len = _common_affix_lengths(
            code_points[left_idx[batch], :-1],
            code_points[right_idx[batch]],
            is_longer[right_idx[batch]],
        )
        is_neighbor = (
            prefix_len + suffix_len >= shorter_len + is_longer[right_idx[batch]] - 1
        )
        # To avoid duplicates, a pair that shares both halves is emitted only by its prefix block.
        keep_mask[batch] = is_neighbor & ((prefix_len >= shorter_len // 2) == by_prefix)
    return _build_pair_table(
        block.take(left_idx[keep_mask]), block.take(right_idx[keep_mask])
    )


def _build_pair_table(left: pa.Table, right: pa.Table) -> pa.Table:
    return pa.table(
        {
            "word": left["word"],
            "n": left["n"],
            "near": right["word"],
            "near_n": right["n"],
        }
    )


def _count_letters(code_points: np.ndarray, is_longer: np.ndarray) -> np.ndarray:
    """Return per-word counts of the letters present in the block. The last position of a shorter word is padding."""
    flat_idx = code_points % _N_COLUMNS
    flat_idx += _N_COLUMNS * np.arange(len(code_points), dtype=np.uint32)[:, None]
    counts = np.zeros(len(code_points) * _N_COLUMNS, np.int64)
    np.add.at(counts, flat_idx.ravel(), 1)
    counts[flat_idx[~is_longer, -1]] -= 1
    counts = counts.reshape(len(code_points), -1)
    return counts[:, counts.any(axis=0)].clip(max=_MAX_COUNT).astype(np.float32)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    gram = left @ right.T
    return (left * left).sum(axis=1)[:, None] + (right * right).sum(axis=1) - 2 * gram


def _common_affix_lengths(
    left: np.ndarray, right: np.ndarray, is_longer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common prefix and suffix lengths of each word pair, in code points."""
    end_aligned = np.where(is_longer[:, None], right[:, 1:], right[:, :-1])
    prefix_matches = left == right[:, :-1]
    suffix_matches = (left == end_aligned)[:, ::-1]
    return tuple(
        np.logical_and.accumulate(matches, axis=1).sum(axis=1)
        for matches in (prefix_matches, suffix_matches)
    )


def _roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form by pointer jumping, doubling the hops on each iteration."""
    roots_df = forms_df.toDF("word", "root")
    n_updated = None
    while n_updated != 0:
        joined_df = skew_join(
            roots_df, roots_df.toDF("root", "further"), ["root"], "left"
        )
        updated_df = joined_df.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        materialized_df, _ = materialize_as_parquet(updated_df)
        roots_df = materialized_df.drop("moved")
        n_updated = materialized_df.filter("moved").count()
    return roots_df
