"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.llm.batches import (
    chunked_udf,
    iter_chunk_slices,
    lengths_to_offsets,
    run_start_mask,
    share,
    stretches,
    sanitize_text,
    with_struct_fields,
)
from trackloom.llm.hashing import top_bits
from trackloom.session import materialize_as_parquet

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTER_START = re.compile(rb"[^\x80-\xbf]")

# Sparse matrix cells densified at a time during scoring, and text bytes grouped by language at a time during training.
_CELLS_PER_BLOCK, _TRAINING_BYTES = 2**23, 2**24

# Sentinel bucket that holds each language's document count.
_DOC_COUNT_BUCKET = -1


class LanguageModel:
    """Log priors and log probabilities over ``2**n_bits`` buckets for each of the sorted ``languages``.

    The matrix is stored sparsely, with one default value per language for all buckets unseen in training.

    Args:
        counts: The nonzero ``count`` values by ``lang`` and ``bucket``.
    """

    def __init__(self, counts: pa.Table, n_bits: int, smoothing: float) -> None:
        counts = counts.sort_by([("lang", "ascending"), ("bucket", "ascending")])
        is_doc_count = counts["bucket"].to_numpy() == _DOC_COUNT_BUCKET
        n_docs = counts["count"].to_numpy()[is_doc_count]
        ngram_counts = counts["count"].to_numpy()[~is_doc_count]
        self.languages = counts["lang"].filter(is_doc_count).to_pylist()
        self.n_bits = n_bits
        self._log_priors = np.log(n_docs / n_docs.sum())
        self._offsets = lengths_to_offsets(
            np.diff(np.flatnonzero(is_doc_count), append=len(counts)) - 1
        )
        self._log_unseen = np.log(
            smoothing
            / (
                np.diff(lengths_to_offsets(ngram_counts)[self._offsets])
                + smoothing * 2**n_bits
            )
        )
        self._buckets = counts["bucket"].to_numpy()[~is_doc_count]
        self._log_lifts = np.log1p(ngram_counts / smoothing).astype(np.float32)
        self._spread_out: tuple[int, np.ndarray] | None = None

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most probable language of each text and its posterior probability."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            log_joint = self.log_likelihoods(texts)[has_letter] + self._log_priors
            lang_indices[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Compute log likelihoods per text and language by multiplying sparse bucket counts by the model matrix."""
        totals = np.zeros((len(self.languages), len(texts)))
        for rows, buckets in _iter_ngram_buckets(texts, self.n_bits):
            keys = np.sort(
                ((rows << self.n_bits) | buckets).astype(
                    np.min_scalar_type(len(texts) << self.n_bits)
                )
            )
            run_starts = np.flatnonzero(run_start_mask(keys))
            counts = np.diff(run_starts, append=len(keys)).astype(float)
            keys = keys[run_starts].astype(np.intp)
            rows = keys >> self.n_bits
            buckets = keys & (2**self.n_bits - 1)
            row_starts = np.flatnonzero(run_start_mask(rows))
            totals[:, rows[row_starts]] += np.outer(
                self._log_unseen, np.add.reduceat(counts, row_starts)
            )
            for lang_idx, lang_totals in enumerate(totals):
                lang_totals[rows[row_starts]] += np.add.reduceat(
                    counts * self._lifts_of(lang_idx)[buckets], row_starts
                )
        return totals.T

    def _lifts_of(self, lang_idx: int) -> np.ndarray:
        """Return each bucket's log probability minus that of an unseen bucket. Caches one dense block of languages."""
        langs_per_block = max(_CELLS_PER_BLOCK >> self.n_bits, 1)
        block_start = lang_idx - lang_idx % langs_per_block
        if self._spread_out is None or self._spread_out[0] != block_start:
            offsets = self._offsets[block_start : block_start + langs_per_block + 1]
            self._spread_out = block_start, np.zeros(
                (len(offsets) - 1, 2**self.n_bits), np.float32
            )
            for lifts, (start, end) in zip(self._spread_out[1], pairwise(offsets)):
                lifts[self._buckets[start:end]] = self._log_lifts[start:end]
        return self._spread_out[1][lang_idx - block_start]


def train_language_model(
    docs: DataFrame, n_bits: int = 18, smoothing: float = 0.1, max_entries: int = 2**26
) -> LanguageModel:
    """Train a model by counting the n-grams of each full ``text``, grouped by ``lang``.

    Rows with a null lang or a null or empty text are ignored, and duplicate rows are counted each time. If no rows
    remain, the model has no languages.

    Args:
        n_bits: N-grams are hashed into ``2**n_bits`` buckets, regardless of the number of languages.
        smoothing: Additive smoothing applied to every bucket count.
        max_entries: Maximum number of observed (language, bucket) pairs, each of which takes eight bytes in the
            broadcast model. Exceeding the limit raises an error; the model is never pruned to fit.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], _TRAINING_BYTES)
        ):
            for lang in chunk["lang"].unique():
                yield _count_buckets(
                    lang, chunk["text"].filter(pc.equal(chunk["lang"], lang)), n_bits
                )

    labelled_df = docs.select(docs["lang"].cast("string"), sanitize_text()).filter(
        "lang IS NOT NULL AND text != ''"
    )
    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "lang string, bucket int, count long"
    )
    counts_df, n_entries = materialize_as_parquet(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    if n_entries > max_entries:
        raise ValueError(
            f"the model would have {n_entries} entries; lower n_bits or raise max_entries"
        )
    return LanguageModel(counts_df.toArrow(), n_bits, smoothing)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. Ties are broken by language name. Rows are scored independently, long texts are processed in chunks,
    and empty input returns no rows. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    broadcast_model = share(docs.sparkSession, model)
    predict_udf = chunked_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, predict_udf(sanitize_text()), "lang_pred", "score")


def _count_buckets(lang: pa.Scalar, texts: pa.Array, n_bits: int) -> pa.RecordBatch:
    counts = np.zeros(2**n_bits, np.int64)
    for _, buckets in _iter_ngram_buckets(texts, n_bits):
        np.add.at(counts, buckets, 1)
    nonzero = np.flatnonzero(counts)
    buckets = np.append(nonzero, _DOC_COUNT_BUCKET).astype(np.int32)
    counts = np.append(counts[nonzero], len(texts))
    return pa.record_batch(
        {"lang": pa.repeat(lang, len(buckets)), "bucket": buckets, "count": counts}
    )


def _iter_ngram_buckets(
    texts: pa.Array, n_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash bucket of every n-gram, one bounded chunk of text at a time."""
    carryover = ""
    for first_row, chunk, has_more in stretches(texts, _CHARACTER_START):
        padded = [
            f"{carryover or ' '}{text}{'' if has_more else ' '}"
            for text in chunk.to_pylist()
        ]
        rows, code_points = _normalize_characters(padded)
        hashes = np.zeros(len(code_points), np.uint32)
        ngram_rows = []
        ngram_hashes = []
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes[: len(code_points[offset:])] + code_points[offset:]
            ) * _MULTIPLIER
            is_valid = rows[: len(hashes)] == rows[offset:]
            is_valid[: max(len(carryover) - offset, 0)] = False
            ngram_rows.append(rows[offset:][is_valid])
            ngram_hashes.append(hashes[is_valid])
        yield first_row + np.concatenate(ngram_rows, dtype=np.intp), top_bits(
            np.concatenate(ngram_hashes), n_bits
        )
        carryover = (
            "".join(map(chr, code_points[1 - _MAX_NGRAM_LENGTH :])) if has_more else ""
        )


def _normalize_characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's row and code point after lowercasing and collapsing ASCII non-letter runs to a space."""
    # Lowercasing a capital sigma is context-dependent, so normalize final sigma to the regular form.
    lowered = [text.lower().replace("ς", "σ") for text in texts]
    rows = np.repeat(np.arange(len(lowered), dtype=np.int32), list(map(len, lowered)))
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    is_separator = (code_points < 128) & (
        (code_points < ord("a")) | (code_points > ord("z"))
    )
    keep_mask = ~is_separator | run_start_mask(is_separator) | run_start_mask(rows)
    return (
        rows[keep_mask],
        np.where(is_separator, np.uint32(ord(" ")), code_points)[keep_mask],
    )
