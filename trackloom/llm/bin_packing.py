"""Bin packing on a length histogram: Martello-Toth reduction followed by best-fit decreasing.

Items of equal length are interchangeable, so both steps process identical bins as a group. Runtime and output size
depend only on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BinGroup:
    """A group of ``count`` identical bins whose ``contents`` are (item length, items per bin) pairs."""

    contents: tuple[tuple[int, int], ...]
    count: int


def plan_bins(counts: np.ndarray) -> list[BinGroup]:
    """Pack ``counts[n]`` items of each length n > 0 into bins of capacity ``len(counts) - 1``."""
    fixed_bins, remaining = fix_dominant_sets(counts)
    return fixed_bins + best_fit_decreasing(remaining)


def fix_dominant_sets(counts: np.ndarray) -> tuple[list[BinGroup], np.ndarray]:
    """Return bins that belong to some optimal packing, and the counts of the remaining items.

    Set A dominates set B if B can be partitioned into subsets that are each no longer than a distinct item of A. If a
    set dominates every other feasible set containing one of its items, swapping items turns any optimal packing into
    one that includes it (Martello and Toth, 1990). Removing items preserves dominance, so the set is fixed as many
    times as the counts allow, which may make other sets dominant.
    """
    remaining = counts.copy()
    fixed_bins = []
    prev_n_fixed = None
    while prev_n_fixed != len(fixed_bins):
        prev_n_fixed = len(fixed_bins)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[length]
                and (partners := _find_dominant_partners(remaining, length)) is not None
            ):
                contents = tuple(Counter([length, *partners]).items())
                n_bins = min(
                    int(remaining[item_length]) // copies
                    for item_length, copies in contents
                )
                for item_length, copies in contents:
                    remaining[item_length] -= n_bins * copies
                fixed_bins.append(BinGroup(contents, n_bins))
    return fixed_bins, remaining


def _find_dominant_partners(counts: np.ndarray, length: int) -> list[int] | None:
    """Return up to two item lengths that form a dominant set with an item of ``length``, or None if none is found."""
    residual = len(counts) - 1 - length
    lengths = np.arange(residual + 1)
    candidates = np.repeat(
        lengths, np.minimum(counts[: residual + 1] - (lengths == length), 3)
    )
    if not len(candidates):
        return []
    longest = int(candidates[-1])
    if longest == residual:
        return [longest]
    if len(candidates) >= 3 and candidates[:3].sum() <= residual:
        return None
    if _max_pair_sum(candidates, residual) <= longest:
        return [longest]
    second = int(candidates[:-1][candidates[:-1] <= residual - longest].max(initial=0))
    # A pair whose shorter item is at most ``second`` is dominated elementwise. Any other pair must fit in ``longest``.
    return (
        [longest, second]
        if _max_pair_sum(candidates[candidates > second], residual) <= longest
        else None
    )


def _max_pair_sum(sorted_lengths: np.ndarray, limit: int) -> int:
    """Return the largest sum of two items that does not exceed ``limit``, or 0 if no pair fits."""
    partner_idx = (
        np.minimum(
            np.searchsorted(sorted_lengths, limit - sorted_lengths, "right"),
            np.arange(len(sorted_lengths)),
        )
        - 1
    )
    return int(
        (sorted_lengths + sorted_lengths[partner_idx])[partner_idx >= 0].max(initial=0)
    )


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin it fits in, opening a new bin if necessary."""
    capacity = len(counts) - 1
    sorted_groups = [(capacity, BinGroup((), int(counts.sum())))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_left = int(counts[length])
        while n_left:
            residual, group = sorted_groups.pop(
                bisect_left(sorted_groups, length, key=_remaining_capacity)
            )
            # The best-fit bin remains the best fit after each insert, so add as many items of this length as fit.
            per_bin = residual // length
            n_full = min(group.count, n_left // per_bin)
            extra = n_left - n_full * per_bin if n_full < group.count else 0
            n_left -= n_full * per_bin + extra
            for copies, n_bins in (
                (per_bin, n_full),
                (extra, int(extra > 0)),
                (0, group.count - n_full - (extra > 0)),
            ):
                if n_bins:
                    contents = (
                        (*group.contents, (length, copies))
                        if copies
                        else group.contents
                    )
                    insort(
                        sorted_groups,
                        (residual - copies * length, BinGroup(contents, n_bins)),
                        key=_remaining_capacity,
                    )
    return [group for _, group in sorted_groups if group.contents]


def _remaining_capacity(entry: tuple[int, BinGroup]) -> int:
    return entry[0]
