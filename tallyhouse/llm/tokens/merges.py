"""BPE merging and byte-level vocabularies in which a token's id is its rank.

Within a slice, the lowest-ranked adjacent pair is merged first, with ties going to the leftmost pair.
This repeats until no mergeable pair remains.
"""

from __future__ import annotations

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import flatten_bytes, merge_by_position, list_array

# Slices up to this many bytes use the vectorised merge. Longer ones use a heap.
MAX_SHORT_SLICE_BYTES = 64

_NO_RANK = (1 << 31) // MAX_SHORT_SLICE_BYTES - 1
_SLOTS_PER_PAIR = 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64-encoded token and its rank per line."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, entries)}


class PairTable:
    """Lookup table of BPE merge rules, given as (left id, right id, rank, merged id)."""

    def __init__(self, pairs: list[tuple[int, int, int, int]]):
        left, right, ranks, merged_ids = (
            np.array(sorted(pairs), np.int32).reshape(-1, 4).T
        )
        self._keys = np.append(_pair_keys(left, right), np.iinfo(np.int64).max)
        self._ranks = np.append(ranks, np.int32(_NO_RANK))
        self._id_by_rank = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._id_by_rank[ranks] = merged_ids
        # Each hash slot holds its pair's index, an arbitrary index if it is empty, or -1 on a collision.
        self._slot_bits = (len(self._keys) * _SLOTS_PER_PAIR).bit_length()
        slots = self._slots_of(self._keys)
        self._pair_by_slot = np.zeros(1 << self._slot_bits, np.int32)
        self._pair_by_slot[slots] = np.where(
            np.bincount(slots)[slots] == 1, np.arange(len(slots)), -1
        )

    def merge(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply all merges to slices of 1 to ``MAX_SHORT_SLICE_BYTES`` ids and return the resulting ids.

        Slices with the same number of parts form the columns of one matrix. Each step applies one merge
        per slice, after which they are batched with the slices that started one part shorter.
        """
        lengths = np.diff(offsets)
        indices, finished = lengths[:0], []
        parts = ranks = np.zeros((lengths.max(initial=1), 0), np.int32)
        for length in range(len(parts), 0, -1):
            rows = np.arange(length, dtype=np.int32)[:, None]
            new_indices = np.flatnonzero(lengths == length)
            new_parts = ids[offsets[new_indices] + rows]
            indices, parts = np.append(indices, new_indices), np.hstack(
                [parts, new_parts]
            )
            ranks = np.hstack(
                [ranks, self._ranks_of(new_parts, np.roll(new_parts, -1, axis=0))]
            )
            ranks[-1] = _NO_RANK

            best_pairs = (ranks * MAX_SHORT_SLICE_BYTES + rows).min(axis=0)
            can_merge = best_pairs < _NO_RANK * MAX_SHORT_SLICE_BYTES
            final_ids = parts.compress(~can_merge, axis=1).T
            finished.append(
                (
                    indices[~can_merge],
                    list_array(
                        final_ids.ravel(), np.arange(len(final_ids) + 1) * length
                    ),
                )
            )
            indices, best_pairs, parts, ranks = (
                arr.compress(can_merge, axis=-1)
                for arr in (indices, best_pairs, parts, ranks)
            )
            parts, ranks = self._merged_once(
                parts,
                ranks,
                best_pairs // MAX_SHORT_SLICE_BYTES,
                best_pairs % MAX_SHORT_SLICE_BYTES,
            )
        return merge_by_position(finished)

    def _merged_once(
        self,
        parts: np.ndarray,
        ranks: np.ndarray,
        merge_ranks: np.ndarray,
        merge_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair with the given rank and row in each column, and return both matrices one row shorter."""
        is_before = np.arange(len(parts) - 1, dtype=np.int32)[:, None] < merge_rows
        parts, ranks = (
            values[1:] + (values[:-1] - values[1:]) * is_before
            for values in (parts, ranks)
        )
        width = len(merge_rows)
        merged_ids = self._id_by_rank[merge_ranks]
        flat_indices = merge_rows * width + np.arange(width)
        # Neighbour lookups wrap around at column ends. This only affects the last row's ranks, which are never read.
        parts.put(flat_indices, merged_ids)
        ranks.put(
            flat_indices,
            self._ranks_of(merged_ids, parts.take(flat_indices + width, mode="wrap")),
        )
        ranks.put(
            flat_indices - width,
            self._ranks_of(parts.take(flat_indices - width), merged_ids),
        )
        return parts, ranks

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        pair_indices = self._pair_by_slot.take(self._slots_of(keys)).astype(np.intp)
        collisions = np.flatnonzero(pair_indices < 0)
        pair_indices.put(collisions, np.searchsorted(self._keys, keys.take(collisions)))
        return self._ranks.take(pair_indices) | (
            self._keys.take(pair_indices) != keys
        ) * np.int32(_NO_RANK)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> (64 - self._slot_bits)
        ).view(np.int64)


class Vocabulary:
    """A BPE vocabulary of ranked tokens, which must include all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        token_by_rank = dict(zip(ranks.values(), ranks))
        self.tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self.lengths = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._pairs = PairTable(
            [
                (ranks[token[:split]], ranks[token[split:]], rank, rank)
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            ]
        )

    def encode(self, slices: pa.BinaryArray) -> pa.ListArray:
        """Encode each slice as token ids. An exact vocabulary match takes precedence over merging."""
        exact_ids = pc.index_in(slices, value_set=self.tokens)
        is_token = exact_ids.is_valid().to_numpy(zero_copy_only=False)
        is_short = pc.binary_length(slices).to_numpy() <= MAX_SHORT_SLICE_BYTES
        short_idx = np.flatnonzero(~is_token & is_short)
        long_idx = np.flatnonzero(~is_token & ~is_short)

        data, offsets = flatten_bytes(slices.take(short_idx))
        return merge_by_position(
            [
                (
                    np.flatnonzero(is_token),
                    list_array(exact_ids.drop_null(), np.arange(is_token.sum() + 1)),
                ),
                (short_idx, self._pairs.merge(self._byte_ids[data], offsets)),
                (
                    long_idx,
                    pa.array(
                        map(self._merge_by_heap, slices.take(long_idx).to_pylist()),
                        pa.list_(pa.int32()),
                    ),
                ),
            ]
        )

    def _merge_by_heap(self, data: bytes) -> list[int]:
        """Merge one slice of any length in O(n log n). Parts form a doubly linked list indexed by byte offset."""
        next_start = list(range(1, len(data) + 2))
        prev_start = list(range(-1, len(data)))
        heap = []

        def push_pair(start: int) -> None:
            end = next_start[next_start[start]]
            if (
                end <= len(data)
                and (rank := self._ranks.get(data[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(len(data) - 1):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_start[start]
            if middle and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = end, 0, start
                push_pair(start)
                if start:
                    push_pair(prev_start[start])
        return [
            self._ranks[data[start:end]]
            for start, end in enumerate(next_start[:-1])
            if end
        ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
