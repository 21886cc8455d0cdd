"""Pack document pieces into training sequences using best-fit bin packing.

The corpus is packed globally, so no capacity is wasted at partition boundaries. Spark aggregates it into
a length histogram, the histogram is packed into patterns, and a distributed sort by length then
assigns each piece to a slot in one of the patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.columns import nest_columns, unnest_columns
from tallyhouse.llm.tokens.patterns import PackingPattern, pack_lengths
from tallyhouse.primitives.ranking import assign_surrogate_keys
from tallyhouse.primitives.scratch import checkpoint


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    length: str = "length",
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, without gaps.

    Pieces of equal length are assigned in key order, and duplicate rows each get their own position.
    A piece whose length is null or outside 1 to ``capacity`` gets nulls in both columns.
    Other columns are preserved, and empty input produces no sequences.
    """
    valid_length = when(col(length).between(1, capacity), col(length).cast("int"))
    nested_df = checkpoint(
        nest_columns(pieces, length=valid_length, keys=struct(*keys))
    )
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in (
        nested_df.filter(col("length").isNotNull()).groupBy("length").count().collect()
    ):
        counts[size] = count

    ranked_df = assign_surrogate_keys(nested_df, "turn", ["length", "keys"], start=0)
    assigned_df = ranked_df.select(
        "row", _locate_piece(pack_lengths(counts), col("turn")).alias("seat")
    )
    return unnest_columns(
        assigned_df, sequence_id=col("seat.sequence_id"), offset=col("seat.offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets`` for attention masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _locate_piece(patterns: list[PackingPattern], rank: Column) -> Column:
    """Map a piece's zero-based rank in length order to its sequence id and offset."""
    slots = [
        (length, per_bin, pattern.bins, first_sequence, offset)
        for pattern, first_sequence in zip(
            patterns, accumulate((pattern.bins for pattern in patterns), initial=0)
        )
        for (length, per_bin), offset in zip(
            pattern.content.items(),
            accumulate(
                (size * per_bin for size, per_bin in pattern.content.items()), initial=0
            ),
        )
    ]
    # The final slot is a sentinel for pieces without a valid length, which sort last.
    lengths, per_bin, num_bins, first_sequence, first_offset = np.array(
        [*sorted(slots), (0, 1, 0, 0, 0)]
    ).T
    first_rank = lengths_to_offsets(per_bin * num_bins)[:-1]

    def assign_positions(ranks: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_rank, ranks.to_numpy(), "right") - 1
        bin_idx, item_idx = np.divmod(
            ranks.to_numpy() - first_rank[slot], per_bin[slot]
        )
        fields = [
            first_sequence[slot] + bin_idx,
            first_offset[slot] + item_idx * lengths[slot],
        ]
        return pa.StructArray.from_arrays(
            fields, ["sequence_id", "offset"], mask=pa.array(lengths[slot] == 0)
        )

    return arrow_udf(assign_positions, "sequence_id long, offset long")(rank)
