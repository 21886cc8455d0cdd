"""Exact Jaccard similarity join within a tile: prefix, length, positional and suffix filters, then verification.

See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008. ``residents``
is the indexed build side and ``visitors`` is the probe side. A pair is only considered when the smaller
set, by (size, node), is on the build side.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import ceil

from tallyhouse.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_SUFFIX_PARTS = 4

type Sizes = np.ndarray | Column


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity as the fraction ``above / below``, with derived bounds for arrays or columns."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError(
                f"the similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def least_overlap(self, size: Sizes, other_size: Sizes) -> Sizes:
        return _ceil_div((size + other_size) * self.above, self.above + self.below)

    def least_size(self, size: Sizes) -> Sizes:
        return _ceil_div(size * self.above, self.below)

    def probing_prefix(self, size: Sizes) -> Sizes:
        """Return the prefix length that guarantees a shared token with every similar set."""
        return size - self.least_size(size) + 1

    def indexed_prefix(self, size: Sizes) -> Sizes:
        """Return the prefix length that guarantees a shared token with every similar set at least as large."""
        return size - self.least_overlap(size, size) + 1


class Tile:
    """A tile's sets, numbered build side first, each with a ``node``, a ``size`` and its sorted trailing ``tokens``."""

    def __init__(
        self, threshold: JaccardThreshold, residents: pa.Table, visitors: pa.Table
    ):
        sets = pa.concat_tables([residents, visitors])
        self.threshold = threshold
        self.visitors = range(len(residents), len(sets))
        self.nodes = sets["node"].to_numpy()
        self.sizes = sets["size"].to_numpy()
        tokens, self._offsets = flatten_lists(sets["tokens"])
        unique_tokens, self._ranks = np.unique(tokens, return_inverse=True)
        self._marks = np.zeros(len(unique_tokens), bool)
        # Sorted composite (set, rank) keys let a single binary search call cover many sets.
        self._keys = parent_indices(self._offsets) * len(unique_tokens) + self._ranks

        unshared_counts = self.sizes - np.diff(self._offsets)
        self._probing = np.maximum(
            threshold.probing_prefix(self.sizes) - unshared_counts, 0
        )
        self._indexed = np.maximum(
            threshold.indexed_prefix(self.sizes) - unshared_counts, 0
        )[: len(residents)]
        prefix_ranks = self._ranks[
            concat_ranges(self._offsets[: len(residents)], self._indexed)
        ]
        order = np.argsort(prefix_ranks)
        self._index_ranks, self._index_sets = (
            prefix_ranks[order],
            parent_indices(lengths_to_offsets(self._indexed))[order],
        )

    def candidates(self, probe_idx: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the build-side sets that pass the prefix, length and positional filters.

        Also return each candidate's prefix overlap and the first token rank not yet compared.
        """
        probe_tokens = self._tokens_of(probe_idx)
        size = self.sizes[probe_idx]
        prefix = probe_tokens[: self._probing[probe_idx]]
        starts = np.searchsorted(self._index_ranks, prefix)
        hits = concat_ranges(
            starts, np.searchsorted(self._index_ranks, prefix, "right") - starts
        )
        prefix_overlaps = np.bincount(self._index_sets[hits])
        candidates = np.flatnonzero(prefix_overlaps)

        sizes = self.sizes[candidates]
        precedes_probe = (sizes < size) | (
            (sizes == size) & (self.nodes[candidates] < self.nodes[probe_idx])
        )
        candidates = candidates[
            precedes_probe & (sizes >= self.threshold.least_size(size))
        ]

        # All shared tokens have been counted up to the end of whichever prefix ends first.
        next_ranks = (
            np.minimum(
                self._ranks[self._offsets[candidates] + self._indexed[candidates] - 1],
                prefix[-1],
            )
            + 1
        )
        suffix_lengths = self._offsets[candidates + 1] - self._places(
            candidates, next_ranks
        )
        suffix_bounds = np.minimum(
            len(probe_tokens) - np.searchsorted(probe_tokens, next_ranks),
            suffix_lengths,
        )
        can_match = prefix_overlaps[
            candidates
        ] + suffix_bounds >= self.threshold.least_overlap(size, self.sizes[candidates])
        return (
            candidates[can_match],
            prefix_overlaps[candidates][can_match],
            next_ranks[can_match],
        )

    def verified(
        self,
        probe_idx: int,
        candidates: np.ndarray,
        prefix_overlaps: np.ndarray,
        next_ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the similarity threshold with the probe set, and their overlaps.

        The suffix filter runs first: pivots split both suffixes into segments, and the overlap of two
        corresponding segments is at most the length of the shorter one.
        """
        probe_tokens = self._tokens_of(probe_idx)
        min_overlaps = self.threshold.least_overlap(
            self.sizes[probe_idx], self.sizes[candidates]
        )
        pivots = probe_tokens[
            np.arange(1, _SUFFIX_PARTS) * len(probe_tokens) // _SUFFIX_PARTS
        ]
        splits = np.maximum(next_ranks[:, None], [0, *pivots, len(self._marks)])
        bounds = np.minimum(
            np.diff(np.searchsorted(probe_tokens, splits)),
            np.diff(self._places(candidates[:, None], splits)),
        )
        can_match = prefix_overlaps + bounds.sum(axis=1) >= min_overlaps
        candidates = candidates[can_match]
        min_overlaps = min_overlaps[can_match]

        lengths = self._offsets[candidates + 1] - self._offsets[candidates]
        self._marks[probe_tokens] = True
        is_shared = self._marks[
            self._ranks[concat_ranges(self._offsets[candidates], lengths)]
        ]
        self._marks[probe_tokens] = False
        overlaps = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)])
        return candidates[overlaps >= min_overlaps], overlaps[overlaps >= min_overlaps]

    def _tokens_of(self, set_idx: int) -> np.ndarray:
        return self._ranks[self._offsets[set_idx] : self._offsets[set_idx + 1]]

    def _places(self, set_indices: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._keys, set_indices * len(self._marks) + ranks)


def all_links(
    threshold: JaccardThreshold, residents: pa.Table, visitors: pa.Table
) -> pa.Table:
    """Return every similar pair in the tile as nodes ``low`` and ``high`` with their ``similarity``."""
    tile = Tile(threshold, residents, visitors)
    edges = []
    for probe_idx in tile.visitors:
        matches, overlaps = tile.verified(probe_idx, *tile.candidates(probe_idx))
        union_sizes = tile.sizes[matches] + tile.sizes[probe_idx] - overlaps
        edges.append(
            (
                tile.nodes[matches],
                np.full(len(matches), tile.nodes[probe_idx]),
                overlaps / union_sizes,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*edges)],
        ["low", "high", "similarity"],
    )


def spanning_links(
    threshold: JaccardThreshold, residents: pa.Table, visitors: pa.Table
) -> pa.Table:
    """Return the (``low``, ``high``) edges of a spanning forest of the tile's similarity graph.

    Sets with the same ``clan`` are known to be connected. Candidates already in the probe set's connected
    component are skipped, so n near-duplicates need about n verifications rather than n squared.
    """
    tile = Tile(threshold, residents, visitors)
    edges = []
    component = np.concatenate(
        [residents["clan"].to_numpy(), visitors["clan"].to_numpy()]
    )
    for probe_idx in tile.visitors:
        pending = np.array(tile.candidates(probe_idx))
        batch_size = 4
        while (
            pending := pending[:, component[pending[0]] != component[probe_idx]]
        ).size:
            for build_idx in tile.verified(probe_idx, *pending[:, :batch_size])[0]:
                if component[build_idx] != component[probe_idx]:
                    component[component == component[probe_idx]] = component[build_idx]
                    edges.append((build_idx, probe_idx))
            pending = pending[:, batch_size:]
            batch_size = batch_size * 4
    low, high = tile.nodes[np.array(edges, int).reshape(-1, 2).T]
    return pa.table({"low": low, "high": high})


def _ceil_div(dividend: Sizes, divisor: int) -> Sizes:
    return (
        ceil(dividend / divisor)
        if isinstance(dividend, Column)
        else -(-dividend // divisor)
    )
