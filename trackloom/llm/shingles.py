"""Word shingle sets and the compact profiles of them used by the similarity join."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from trackloom.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from trackloom.llm.frequent_hashes import FrequentHashes
from trackloom.llm.hashing import HASH_MULTIPLIER, WHITE_SPACE, WordHasher, mix64

BITMAP_WORDS = 8
PROFILE_SCHEMA = (
    "size long, digest binary, suffix long, prefix array<long>, bitmap array<long>"
)

_WORD_READER = WordHasher(
    bytes(byte not in WHITE_SPACE for byte in range(256)), lower_case=True
)

# Cost model: the maximum number of extra prefix shingles, and how many shingles can be verified for the cost of one posting.
_MAX_PREFIX_EXTENSION = 15
_SHINGLES_PER_POSTING = 4


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer words yields one shingle containing all of them, and a text with no words yields none. Long texts
    are processed in chunks, so peak memory is only slightly above twice the size of the shingle set.
    """
    chunks_by_row = [[] for _ in range(len(texts))]
    for first_row, word_hashes, text_offsets, _ in _WORD_READER.read(
        texts, overlap=width - 1
    ):
        for row, shingles in enumerate(
            _hash_shingles(word_hashes, text_offsets, width), first_row
        ):
            chunks_by_row[row].append(_deduplicate_shingles(shingles))
    shingle_sets = []
    while chunks_by_row:
        shingle_sets.append(
            chunks_by_row.pop()[0]
            if len(chunks_by_row[-1]) == 1
            else _deduplicate_shingles(np.concatenate(chunks_by_row.pop()))
        )
    return shingle_sets[::-1]


def _deduplicate_shingles(shingles: np.ndarray) -> np.ndarray:
    shingles.sort()
    return shingles[run_start_mask(shingles)]


def _hash_shingles(
    word_hashes: np.ndarray, text_offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    words_remaining = text_offsets[1:][
        offsets_to_segment_ids(text_offsets)
    ] - np.arange(len(word_hashes))
    shingles = word_hashes.copy()
    for shift in range(1, width):
        shingles *= HASH_MULTIPLIER
        shingles[:-shift] += word_hashes[shift:] * (words_remaining[:-shift] > shift)
    shingles = mix64(shingles)
    n_words = np.diff(text_offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return [
        shingles[start : start + n]
        for start, n in zip(text_offsets.tolist(), n_shingles.tolist())
    ]


def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Convert arrays of 64-bit hashes to an Arrow ``list<int64>`` column."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, arrays))),
        np.concatenate(arrays).view(np.int64),
    )


def choose_prefix_length(match_counts: np.ndarray, min_length: int) -> int:
    """Return the prefix length with the lowest estimated cost, given how many other texts contain each shingle.

    ``match_counts`` is ordered rarest first. Every similar set shares at least one shingle with the ``min_length``
    prefix, plus one more for each shingle added. Each added shingle costs a posting and its matches, but tightens the
    filter: requiring m matches leaves at most (total matches / m) candidates, and never more than the minimal prefix.
    """
    if not match_counts[min_length - 1]:
        return min_length
    total_matches = np.cumsum(match_counts[: min_length + _MAX_PREFIX_EXTENSION])[
        min_length - 1 :
    ]
    required_matches = np.arange(1, len(total_matches) + 1)
    n_candidates = np.minimum(total_matches[0], total_matches / required_matches)
    return min_length + int(
        np.argmin(
            required_matches
            + total_matches
            + n_candidates * len(match_counts) / _SHINGLES_PER_POSTING
        )
    )


@dataclass(frozen=True)
class ShingleProfiler:
    """Profiles shingle sets using a global ordering: rare shingles first, then ``frequent`` ones by ascending count.

    Ties are broken by hash.
    """

    width: int
    threshold: Fraction
    frequent: FrequentHashes

    def describe(self, texts: pa.Array) -> pa.Array:
        """Return each set's ``size``, ``digest``, ``prefix`` of rarest shingles, ``suffix`` length and parity ``bitmap``."""
        shingle_sets = compute_shingle_sets(texts, self.width)
        counts_by_set = np.split(
            self.frequent.counts_of(np.concatenate(shingle_sets)),
            lengths_to_offsets(list(map(len, shingle_sets)))[1:-1],
        )
        prefixes = [
            self._prefix(shingles, counts) if len(counts) else shingles
            for shingles, counts in zip(shingle_sets, counts_by_set)
        ]
        fields = {
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
            ),
            "suffix": pa.array(
                len(shingles) - len(prefix)
                for shingles, prefix in zip(shingle_sets, prefixes)
            ),
            "prefix": to_list_array(prefixes),
            "bitmap": to_list_array(list(map(_build_parity_bitmap, shingle_sets))),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _prefix(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        frequency_order = np.argsort(counts, kind="stable")
        match_counts = counts[frequency_order] - 1
        min_length = len(shingles) - math.ceil(self.threshold * len(shingles)) + 1
        return shingles[
            frequency_order[: choose_prefix_length(match_counts, min_length)]
        ]


def _build_parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Toggle one bit per shingle, so the Hamming distance of two bitmaps is at most their sets' symmetric difference size."""
    n_bits = 64 * BITMAP_WORDS
    toggle_counts = np.bincount(
        shingles.view(np.int64) & (n_bits - 1), minlength=n_bits
    )
    return np.packbits(toggle_counts & 1).view(np.uint64)
