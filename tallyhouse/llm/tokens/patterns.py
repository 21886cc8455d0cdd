"""Bin packing on a histogram of lengths.

Items of equal length are interchangeable, so a packing is a list of patterns, each a multiset of lengths
with the number of bins that use it. Time and memory depend only on the bin capacity,
not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A group of ``bins`` identical bins, each with ``content[length]`` items per length and ``room`` free space."""

    room: int
    content: Counter[int]
    bins: int


def pack_lengths(counts: np.ndarray) -> list[PackingPattern]:
    """Pack ``counts[length]`` items of each positive length into bins of capacity ``len(counts) - 1``."""
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    return fixed_patterns + best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns of up to three items that belong to an optimal packing, and the remaining item counts.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of one item of A.
    An item's bin can be fixed when it dominates every other feasible bin containing that item
    (Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990).
    Removing items only removes alternatives, so a dominant bin is repeated until its items run out.
    """
    counts, fixed_patterns, prev_num_fixed = counts.copy(), [], -1
    while prev_num_fixed < len(fixed_patterns):
        prev_num_fixed = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (completion := _find_dominant_completion(counts, length))
                is not None
            ):
                content = Counter([length, *completion])
                num_bins = int(
                    min(counts[size] // per_bin for size, per_bin in content.items())
                )
                for size, per_bin in content.items():
                    counts[size] -= num_bins * per_bin
                fixed_patterns.append(
                    PackingPattern(
                        len(counts) - 1 - length - sum(completion), content, num_bins
                    )
                )
    return fixed_patterns, counts


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Place each item, longest first, in the fullest bin that has room for it.

    That bin remains the best fit while another item of the same length fits, followed by the other bins
    with the same pattern. All bins of a pattern can therefore be filled in one step.
    """
    capacity = len(counts) - 1
    patterns: list[PackingPattern] = []

    def get_room(pattern: PackingPattern) -> int:
        return pattern.room

    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(patterns, length, key=get_room)
            room, content, num_bins = (
                patterns.pop(idx)
                if idx < len(patterns)
                else (capacity, Counter(), remaining)
            )
            per_bin = min(room // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            remaining -= num_filled * per_bin
            insort(
                patterns,
                PackingPattern(
                    room - per_bin * length,
                    content + Counter({length: per_bin}),
                    num_filled,
                ),
                key=get_room,
            )
            if content and num_filled < num_bins:
                insort(
                    patterns,
                    PackingPattern(room, content, num_bins - num_filled),
                    key=get_room,
                )
    return patterns


def _find_dominant_completion(counts: np.ndarray, length: int) -> list[int] | None:
    """Return the lengths that optimally complete a bin with one item of ``length``, or None if no rule applies."""
    room = len(counts) - 1 - length
    available_counts = counts[: room + 1] - (np.arange(room + 1) == length)
    # The dominance rules below need at most three items of each length.
    items = np.repeat(np.arange(room + 1), np.minimum(available_counts, 3))
    if not len(items):
        return []
    longest = int(items[-1])
    if longest == room:
        return [longest]
    if len(items) >= 3 and items[:3].sum() <= room:
        return None

    # At most two more items fit. Pair each item with the longest preceding item that still fits.
    pair_indices = (
        np.minimum(np.searchsorted(items, room - items, "right"), np.arange(len(items)))
        - 1
    )
    if longest >= np.where(pair_indices >= 0, items + items[pair_indices], 0).max():
        return [longest]
    if pair_indices[-1] < 0:
        return None
    paired_length = int(items[pair_indices[-1]])
    longer_items = items[items > paired_length][:2]
    return (
        [longest, paired_length]
        if len(longer_items) < 2 or longer_items.sum() > room
        else None
    )
