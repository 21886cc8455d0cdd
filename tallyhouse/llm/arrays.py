"""Executor-side helpers for ragged arrays: lists or strings stored as one flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array over ``data``, split at the given byte offsets."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def merge_by_position(parts: list[tuple[np.ndarray, pa.Array]]) -> pa.Array:
    """Merge (positions, values) pairs into one array ordered by position."""
    positions, values = zip(*parts)
    return pa.concat_arrays(values).take(np.argsort(np.concatenate(positions)))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of numeric lists. Null lists are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat code points and offsets of a string array, which must not contain nulls."""
    utf32_bytes = str(flatten_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def iter_chunks(batches: Iterable[pa.Array], chunk_size: int) -> Iterator[pa.Array]:
    """Yield texts or lists in chunks of about ``chunk_size`` bytes or elements. A single value is never split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
        )
        chunk_idx = (
            lengths_to_offsets(length_fn(batch).fill_null(0).to_numpy())[:-1]
            // chunk_size
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(chunk_idx)), len(batch)]
        ):
            yield batch[start:end]


class Words(NamedTuple):
    """The words in a batch of texts. Starts and lengths are in bytes, and ``offsets`` groups the words by text."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash each word, lowercasing ASCII letters only."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]

    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    words = binary_array(word_bytes, word_offsets).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    starts = np.flatnonzero(is_word_start)
    return Words(
        hashes[words.indices.to_numpy()],
        starts,
        np.diff(word_offsets),
        np.searchsorted(starts, offsets),
    )
