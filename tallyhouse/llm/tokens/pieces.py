"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, posexplode_outer

from tallyhouse.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.columns import (
    nest_columns,
    apply_in_chunks,
    text_or_empty,
    unnest_columns,
)
from tallyhouse.llm.tokens.words import Encoder, make_encoder_factory

ID_BYTES = 4

_CHUNK_BYTES = 4 << 20


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    text: str = "text",
) -> DataFrame:
    """Return one row per piece, replacing the text column with ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields one piece of
    length 1. Only documents longer than ``capacity`` are split, into full pieces plus a remainder.
    ``ids`` holds little-endian uint32 values. Special token strings that appear in a text are encoded
    as ordinary text. Duplicate rows produce duplicate pieces.
    """
    encoder_factory = make_encoder_factory(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    pieces = apply_in_chunks(
        lambda: partial(_encode_and_split, encoder_factory(), capacity, end_id),
        text_or_empty(text),
        "array<binary>",
        _CHUNK_BYTES,
    )
    # Use an outer explode: with an inner one, Spark would tokenize every text again to filter out empty arrays.
    exploded_df = nest_columns(documents, pieces=pieces).select(
        "row", posexplode_outer("pieces").alias("piece", "ids")
    )
    return unnest_columns(
        exploded_df,
        piece=col("piece"),
        start=col("piece").cast("long") * capacity,
        length=(octet_length("ids") / ID_BYTES).cast("long"),
        ids=col("ids"),
    ).drop(text)


def _encode_and_split(
    encode: Encoder, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = encode(texts)
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
    offsets = offsets + np.arange(len(offsets))
    piece_counts = -(-np.diff(offsets) // capacity)
    starts = (
        np.repeat(offsets[:-1], piece_counts)
        + concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    )
    return list_array(
        binary_array(ids, np.append(starts, len(ids)) * ID_BYTES),
        lengths_to_offsets(piece_counts),
    )
