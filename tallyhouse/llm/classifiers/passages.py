"""Split texts into passages and extract features from each passage."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    split_words,
)

_LEAD_BYTES = "".join(map(chr, range(0xC0, 0x100)))
_TRAIL_BYTES = "".join(map(chr, range(0x80, 0xC0)))
# Character classes: fine for byte unigrams, coarse for byte bigrams. The last class is the catch-all.
_FINE_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    _LEAD_BYTES,
    *string.punctuation,
    "",
]
_COARSE_CHAR_CLASSES = [
    string.ascii_lowercase + _LEAD_BYTES + _TRAIL_BYTES,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".?!",
    ",;:'\"()-",
    "",
]
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 128
_NUM_REPETITION_FEATURES = 3

NUM_FEATURES = (
    len(_FINE_CHAR_CLASSES)
    + len(_COARSE_CHAR_CLASSES) ** 2
    + _WORD_LENGTH_BINS
    + _WORD_BUCKETS
    + _NUM_REPETITION_FEATURES
    + 1
)


def extract_passage_features(
    texts: pa.Array, passage_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of ``NUM_FEATURES`` bytes per passage, and the offsets that group the rows by text.

    Each text is split into the fewest equal-sized passages of at most ``passage_bytes``; an empty text
    yields one empty passage. The features are the relative frequencies of byte unigrams and bigrams by
    character class, of words by length and by hash bucket, and of repeated words, plus the relative
    passage length. Each is square-root transformed and quantised to 0-255.
    """
    data, text_offsets = flatten_bytes(texts)
    passage_counts = np.maximum(-(-np.diff(text_offsets) // passage_bytes), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_idx = parent_indices(offsets)
    relative_starts = (
        concat_ranges(np.zeros_like(passage_counts), passage_counts)
        * np.diff(text_offsets)[text_idx]
        // passage_counts[text_idx]
    )
    passage_bounds = np.append(text_offsets[text_idx] + relative_starts, len(data))
    byte_to_passage = parent_indices(passage_bounds)
    passage_sizes = np.diff(passage_bounds)

    def compute_frequencies(
        passage_idx: np.ndarray, bin_idx: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_idx * num_bins + bin_idx, minlength=len(passage_sizes) * num_bins
        ).reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    coarse_classes = _build_char_class_table(_COARSE_CHAR_CLASSES).take(data)
    prev_classes = np.append(np.uint8(0), coarse_classes)
    prev_classes[text_offsets] = _COARSE_CHAR_CLASSES.index("\r\n")
    words = split_words(texts)
    word_to_passage = byte_to_passage[words.starts]
    features = np.hstack(
        [
            compute_frequencies(
                byte_to_passage,
                _build_char_class_table(_FINE_CHAR_CLASSES).take(data),
                len(_FINE_CHAR_CLASSES),
            ),
            compute_frequencies(
                byte_to_passage,
                prev_classes[:-1] * len(_COARSE_CHAR_CLASSES) + coarse_classes,
                len(_COARSE_CHAR_CLASSES) ** 2,
            ),
            compute_frequencies(
                word_to_passage,
                np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1,
                _WORD_LENGTH_BINS,
            ),
            compute_frequencies(
                word_to_passage,
                (words.hashes % _WORD_BUCKETS).astype(int),
                _WORD_BUCKETS,
            ),
            *[
                compute_frequencies(word_to_passage, is_repeat, 2)[:, 1:]
                for is_repeat in _repetition_flags(
                    words.hashes, words.offsets, word_to_passage
                )
            ],
            passage_sizes[:, None] / passage_bytes,
        ]
    )
    return np.rint(np.sqrt(features) * 255).astype(np.uint8), offsets


def _repetition_flags(
    hashes: np.ndarray, offsets: np.ndarray, passage_idx: np.ndarray
) -> list[np.ndarray]:
    """Flag words that repeat the previous word, recur within their passage, or end a trigram already seen in their text."""

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.append(np.uint64(0), values)
        shifted[offsets] = 0
        return shifted[:-1]

    def flag_duplicates(values: np.ndarray, group_idx: np.ndarray) -> np.ndarray:
        keys = values + mix64(group_idx.astype(np.uint64))
        order = np.argsort(keys)
        is_duplicate = np.ones(len(keys), bool)
        if len(keys):
            is_duplicate[
                np.minimum.reduceat(order, np.flatnonzero(run_start_mask(keys[order])))
            ] = False
        return is_duplicate

    trigram_hashes = hashes + mix64(lag(hashes + mix64(lag(hashes))))
    return [
        hashes == lag(hashes),
        flag_duplicates(hashes, passage_idx),
        flag_duplicates(trigram_hashes, parent_indices(offsets)),
    ]


def _build_char_class_table(char_classes: list[str]) -> np.ndarray:
    table = np.full(256, len(char_classes) - 1, np.uint8)
    for class_idx, chars in enumerate(char_classes):
        table[list(chars.encode("latin-1"))] = class_idx
    return table
