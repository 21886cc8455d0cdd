"""Encode text with a ``tokenizers`` file, using a fast path that yields the same ids where the tokenizer allows.

Any tokenizer can encode one text at a time. A BPE tokenizer with an end-of-word suffix drops
whitespace, so a text's ids are the concatenated ids of its words and each distinct word only needs
encoding once. Most distinct words are simple enough to be merged in bulk using the file's merge
list; the rest fall back to the ``tokenizers`` library.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache, partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    merge_by_position,
    list_array,
    lengths_to_offsets,
    run_start_mask,
)
from tallyhouse.llm.tokens.cache import SliceCache
from tallyhouse.llm.tokens.merges import MAX_SHORT_SLICE_BYTES, PairTable

# Maps texts to a flat array of token ids and the per-text offsets into it.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Normalizer and pre-tokenizer steps of an end-of-word BPE, as serialized in its tokenizer file.
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Words that the steps above only lowercase and split at letter, digit and punctuation boundaries:
# printable ASCII except the apostrophe, plus precomposed Latin, Greek and Cyrillic letters.
_PLAIN_WORD_PATTERN = "^[!-&(-~À-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]+$"
_WORDS_PER_CALL = 256


def make_encoder_factory(definition: str) -> Callable[[], Encoder]:
    """Return a factory that builds each task's encoder. Special token strings are encoded as ordinary text."""
    config = json.loads(definition)
    model, normalizer, pre_tokenizer = (
        config.get(key) or {} for key in ("model", "normalizer", "pre_tokenizer")
    )
    steps = normalizer.get("normalizers", []) + pre_tokenizer.get("pretokenizers", [])
    has_unsupported_options = any(
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if (
        steps != _WORD_END_STEPS
        or has_unsupported_options
        or not model.get("end_of_word_suffix")
    ):
        return lambda: partial(_encode_texts, _load_tokenizer(definition))
    plain = _PlainWordEncoder(model)
    return lambda: partial(
        _encode_with_word_cache,
        SliceCache(
            partial(_encode_words, plain, cache(partial(_load_tokenizer, definition)))
        ),
    )


class _PlainWordEncoder:
    """Vectorized end-of-word BPE encoder. Holds the merge table and each byte's mid-slice and end-of-slice ids."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = PairTable(
            [
                (vocab[a], vocab[b], rank, vocab[a + b])
                for rank, (a, b) in enumerate(merges)
            ]
        )
        # Tokenizer files map bytes with no visible character to consecutive code points starting at U+0100.
        placeholders = map(chr, count(0x100))
        byte_tokens = [
            char if char.isprintable() and char != " " else next(placeholders)
            for char in map(chr, range(256))
        ]
        self._inner_ids = np.array([vocab[token] for token in byte_tokens], np.int32)
        self._final_ids = np.array(
            [vocab[token + model["end_of_word_suffix"]] for token in byte_tokens],
            np.int32,
        )

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        data, offsets = flatten_bytes(pc.utf8_lower(words))
        is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
        is_digit = (data >= ord("0")) & (data <= ord("9"))
        is_slice_start = np.append(
            run_start_mask(is_letter) | run_start_mask(is_digit) | is_digit, True
        )
        is_slice_start[offsets] = True
        slice_offsets = np.flatnonzero(is_slice_start)
        byte_ids = np.where(
            is_slice_start[1:], self._final_ids[data], self._inner_ids[data]
        )
        ids, id_offsets = flatten_lists(self._pairs.merge(byte_ids, slice_offsets))
        return list_array(ids, id_offsets[np.searchsorted(slice_offsets, offsets)])


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return flatten_lists(pa.array(ids, pa.list_(pa.int32())))


def _encode_with_word_cache(
    words_met: SliceCache, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = pc.ascii_split_whitespace(texts)
    ids, offsets = words_met.ids_of(words.flatten().cast(pa.binary()))
    return ids, offsets[words.offsets.to_numpy()]


def _encode_words(
    plain: _PlainWordEncoder, tokenizer: Callable[[], Tokenizer], words: pa.BinaryArray
) -> pa.ListArray:
    words = words.cast(pa.string())
    is_short = pc.binary_length(words).to_numpy() <= MAX_SHORT_SLICE_BYTES
    is_plain = is_short & pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    parts = [(np.flatnonzero(is_plain), plain.encode(words.filter(is_plain)))]
    for indices in map(np.array, batched(np.flatnonzero(~is_plain), _WORDS_PER_CALL)):
        encoding = tokenizer().encode(
            words.take(indices).to_pylist(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        lengths = np.bincount(np.array(encoding.word_ids, int), minlength=len(indices))
        parts.append(
            (
                indices,
                list_array(
                    np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
                ),
            )
        )
    return merge_by_position(parts)
