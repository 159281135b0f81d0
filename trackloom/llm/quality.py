"""Quality-based document selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams: one on the target set (documents labelled as
good) and one on the full raw corpus. A document's importance weight is the ratio of its probabilities under the two
models. Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement, in
proportion to their weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from trackloom.llm.batches import (
    chunked_udf,
    offsets_to_segment_ids,
    run_start_mask,
    share,
    sanitize_text,
)
from trackloom.llm.hashing import (
    HASH_MULTIPLIER,
    WHITE_SPACE,
    WordHasher,
    count_features,
    top_bits,
)
from trackloom.llm.survivors import drop_by_fingerprint, row_fingerprint
from trackloom.operators.keyed import broadcast_if_small, skew_join
from trackloom.session import materialize, materialize_and_count, materialize_as_parquet

# A word is either a run of alphanumeric characters or a run of punctuation.
_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 + (byte >= 128 or chr(byte).isalnum())
    for byte in range(256)
)
_WORD_READER = WordHasher(_BYTE_CLASSES)
_REPEATED_WORD_HASH = np.uint64(1)

_PSEUDO_COUNT, _STANDARD_ERRORS = 2.0, 3.0
_HOLDOUT_MODULUS = 4
_STEPS_PER_UNIT = 32
_QUANTILE_ERROR = 1e-4


@dataclass(frozen=True)
class ResampleResult:
    """Resampling output: the input ``docs`` and ``verdicts``, a narrow table with one result row per document."""

    docs: DataFrame
    verdicts: DataFrame

    @property
    def scores(self) -> DataFrame:
        """The ``doc_id``, ``log_weight``, Gumbel ``sampling_key`` and ``kept`` flag of every document."""
        return self.verdicts.drop("identity")

    @property
    def documents(self) -> DataFrame:
        """The selected documents, with all input columns."""
        return drop_by_fingerprint(self.docs, self.verdicts.filter("NOT kept"))


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_target_docs: int = 200_000,
    n_bits: int = 16,
    seed: int = 0,
) -> ResampleResult:
    """Compute an importance weight from each document's full ``text`` and sample ``k`` documents.

    The log weight is the sum of the log ratios of all n-grams in a text; long texts are processed in chunks, not
    truncated. Null or whitespace-only texts get a null weight and are never kept. Rows with the same doc_id and text
    get the same sampling key, and all rows tied with the k-th are kept. A doc_id is labelled good by majority vote;
    labels with a null or unknown doc_id are ignored. If the target set is empty, all weights are equal. Other columns
    are ignored regardless of their names, and empty input gives empty output.

    Args:
        labels: ``doc_id`` and ``quality`` (1 for good, 0 for bad) for a subset of the documents.
        k: Sample size. Defaults to the number of documents at or above the threshold that best separates good from
            bad among the labelled documents outside the target set, so nothing is dropped from a clean corpus.
        max_target_docs: Maximum number of good doc_ids sampled to fit the target model; these are broadcast. The raw
            model, the threshold and the final sampling use all rows.
        n_bits: N-grams are hashed into ``2**n_bits`` buckets.
    """
    votes = labels.select("doc_id", "quality").dropna()
    doc_labels, n_labels = materialize_and_count(
        votes.groupBy("doc_id").agg((avg("quality") > 0.5).alias("is_good"))
    )
    id_hash = xxhash64(lit("target"), lit(seed), "doc_id")
    sample = (
        doc_labels.filter(col("is_good") & (id_hash % _HOLDOUT_MODULUS != 0))
        .orderBy(id_hash)
        .limit(max_target_docs)
    )
    target = broadcast(
        materialize(sample.select("doc_id", lit(True).alias("is_target")))
    )

    log_ratios = share(docs.sparkSession, _fit_log_ratios(docs, target, n_bits))
    weight = chunked_udf(
        lambda texts: _compute_log_weights(texts, log_ratios.value, n_bits), "double"
    )(sanitize_text())
    weighted, _ = materialize_as_parquet(
        docs.select("doc_id", row_fingerprint(), weight.alias("log_weight"))
    )
    if k is None:
        labelled = skew_join(
            weighted, broadcast_if_small(doc_labels, n_labels), ["doc_id"]
        )
        threshold = _find_best_threshold(labelled.join(target, "doc_id", "left"))
        k = weighted.filter(col("log_weight") >= threshold).count()

    keyed = weighted.withColumn(
        "sampling_key", col("log_weight") + gumbel_noise(seed, "identity")
    )
    key_cutoff = kth_largest(keyed, "sampling_key", k)
    return ResampleResult(
        docs,
        keyed.withColumn(
            "kept", coalesce(col("sampling_key") >= key_cutoff, lit(False))
        ),
    )


def gumbel_noise(seed: int, *columns: Column | str) -> Column:
    """Return standard Gumbel noise derived from a hash of the columns, so it is deterministic across task retries."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2**52
    return -log(-log(uniform))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact minimum of a column's top ``k`` values, or infinity if there are none.

    Approximate quantiles provide nearby pivots, and exact counts identify the interval that contains the result. Each
    pass narrows the search to about a thousandth of the values, without shuffling or collecting them.
    """
    value = col(column)
    values = df.select(column).dropna()
    n_values = values.count()
    k = min(k, n_values)
    while k > 0:
        quantiles = (
            min(max(1 - k / n_values + 3 * sign * _QUANTILE_ERROR, 0.0), 1.0)
            for sign in (1, 0, -1)
        )
        pivots = values.approxQuantile(column, list(quantiles), _QUANTILE_ERROR)
        counts = values.agg(
            *(
                struct(count_if(value > pivot), count_if(value >= pivot))
                for pivot in pivots
            )
        )
        n_skipped = 0
        for pivot, (n_above, n_at_or_above) in zip(pivots, counts.first()):
            if k <= n_above:
                values, n_values = values.filter(value > pivot), n_above
                break
            if k <= n_at_or_above:
                return pivot
            values = values.filter(value < pivot)
            n_skipped = n_at_or_above
        k, n_values = k - n_skipped, n_values - n_skipped
    return math.inf


def _fit_log_ratios(docs: DataFrame, target: DataFrame, n_bits: int) -> np.ndarray:
    """Compute each bucket's log ratio of target probability to corpus probability in a single pass.

    Target counts are shrunk towards the corpus distribution by up to their sampling error. Otherwise, noise from a
    small target set would penalize every document outside it, and longer documents most of all.
    """

    def extract_features(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        is_target = batch["is_target"].is_valid().to_numpy(zero_copy_only=False)
        return (
            2 * buckets + is_target[rows]
            for rows, buckets in _hash_ngrams(batch["text"], n_bits)
        )

    texts = (
        docs.select("doc_id", sanitize_text())
        .join(target, "doc_id", "left")
        .drop("doc_id")
    )
    non_target_counts, target_counts = (
        count_features(texts, extract_features, 2 << n_bits).reshape(-1, 2).T
    )
    raw_counts = non_target_counts + target_counts
    # Scale raw counts to the target size so both models are smoothed equally and rare buckets have little effect.
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    margin = _STANDARD_ERRORS * np.sqrt(target_counts + 1)
    smoothed = (
        np.array(
            [expected.clip(target_counts - margin, target_counts + margin), expected]
        )
        + _PSEUDO_COUNT
    )
    target_model, raw_model = smoothed / smoothed.sum(axis=1, keepdims=True)
    return np.log(target_model / raw_model)


def _compute_log_weights(
    texts: pa.Array, log_ratios: np.ndarray, n_bits: int
) -> pa.Array:
    totals = np.zeros(len(texts))
    is_blank = np.ones(len(texts), bool)
    for rows, buckets in _hash_ngrams(texts, n_bits):
        totals += np.bincount(rows, log_ratios[buckets], len(texts))
        is_blank[rows] = False
    return pa.array(totals, mask=is_blank)


def _hash_ngrams(
    texts: pa.Array, n_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and bucket of every unigram and bigram.

    Any word that repeats the previous word is mapped to a single sentinel hash.
    """
    for first_row, words, word_offsets, n_overlap in _WORD_READER.read(
        texts, overlap=2
    ):
        rows = first_row + offsets_to_segment_ids(word_offsets)
        is_first = run_start_mask(rows)
        words = np.where(is_first | run_start_mask(words), words, _REPEATED_WORD_HASH)
        bigram_ends = n_overlap + np.flatnonzero(~is_first[n_overlap:])
        bigrams = words[bigram_ends - 1] * HASH_MULTIPLIER + words[bigram_ends]
        yield np.concatenate([rows[n_overlap:], rows[bigram_ends]]), top_bits(
            np.concatenate([words[n_overlap:], bigrams]), n_bits
        )


def _find_best_threshold(labelled: DataFrame) -> float:
    """Return the log weight threshold that misclassifies the fewest labelled documents, midway between two weights.

    Target documents have inflated weights because the model was fitted on them, so the held-out good documents are
    reweighted to replace them. Weights are binned on a logarithmic scale into a few hundred bins.
    """
    weight_bin = F.round(asinh("log_weight") * _STEPS_PER_UNIT)
    good, bad, n_good = Counter(), Counter(), 0
    for bin_index, is_good, is_target, count in (
        labelled.groupBy(weight_bin, "is_good", "is_target").count().collect()
    ):
        n_good += count * is_good
        if bin_index is not None and not is_target:
            (good if is_good else bad)[math.sinh(bin_index / _STEPS_PER_UNIT)] += count
    if not good:
        return -math.inf
    weights = sorted(good | bad)
    added_errors = np.cumsum(
        [
            0,
            *(
                good[weight] * n_good / good.total() - bad[weight]
                for weight in weights[:-1]
            ),
        ]
    )
    n_below = int(added_errors.argmin())
    return (weights[n_below - 1] + weights[n_below]) / 2 if n_below else -math.inf
