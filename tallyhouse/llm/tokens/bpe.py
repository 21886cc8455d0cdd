"""Byte-level BPE encoding and decoding of whole texts, as column functions that need no shuffle."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from tallyhouse.llm.columns import Kernel, apply_in_chunks, text_or_empty
from tallyhouse.llm.tokens.cache import SliceCache
from tallyhouse.llm.tokens.merges import Vocabulary
from tallyhouse.llm.tokens.pretokens import Pretokenizer

_CHUNK_BYTES = 2 << 20


def bpe_encode(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Encode text as a struct of token ``ids`` and their start ``offsets`` in the text's UTF-8 bytes.

    The offsets map any token span back to the source text. Null text is treated as empty. There are no
    special tokens: their literal strings are encoded as ordinary text.
    """
    pretokenizer = Pretokenizer()

    def create_kernel() -> Kernel:
        return partial(
            _encoded, pretokenizer, SliceCache(vocabulary.encode), vocabulary.lengths
        )

    return apply_in_chunks(
        create_kernel,
        text_or_empty(text),
        "ids array<int>, offsets array<int>",
        _CHUNK_BYTES,
    )


def bpe_decode(vocabulary: Vocabulary, ids: Column | str = "ids") -> Column:
    """Decode token ids to bytes. A span of a text's tokens may begin or end inside a multi-byte character.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    tokens = vocabulary.tokens
    ids = col(ids) if isinstance(ids, str) else ids
    return apply_in_chunks(lambda: partial(_decode_batch, tokens), ids, "binary")


def _encoded(
    pretokenizer: Pretokenizer,
    cache: SliceCache,
    token_lengths: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    slices, slice_offsets = pretokenizer.slices(texts)
    ids, id_offsets = cache.ids_of(slices)
    row_offsets = id_offsets[slice_offsets]
    token_starts = lengths_to_offsets(token_lengths[ids])
    byte_offsets = (
        token_starts[:-1]
        - np.repeat(token_starts[row_offsets[:-1]], np.diff(row_offsets))
    ).astype(np.int32)
    return pa.StructArray.from_arrays(
        [list_array(ids, row_offsets), list_array(byte_offsets, row_offsets)],
        ["ids", "offsets"],
    )


def _decode_batch(tokens: pa.BinaryArray, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    row_offsets = lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    data, token_starts = flatten_bytes(token_bytes.fill_null(b""))
    unknown_positions = np.flatnonzero(
        token_bytes.is_null().to_numpy(zero_copy_only=False)
    )
    is_decodable = pc.and_(
        lists.is_valid(), np.diff(np.searchsorted(unknown_positions, row_offsets)) == 0
    )
    return pc.if_else(is_decodable, binary_array(data, token_starts[row_offsets]), None)
