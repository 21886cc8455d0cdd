"""Exact integer sets, represented as bitmaps of 64-bit words.

Grouping by ``word_index(key)`` and aggregating with ``members(key)`` retains the same information as
grouping by the key. Surrogate keys are dense, so there are up to 64 times fewer groups to shuffle,
and never more.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    coalesce,
    count,
    lit,
    shiftright,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

WORD_BITS = 64


def word_index(key: ColumnOrName) -> Column:
    """Return the index of the bitmap word that contains ``key``."""
    return shiftright(key, 6)


def bit_mask(key: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the bit for ``key`` set."""
    bit_offset = as_column(key).bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)


def members(key: ColumnOrName) -> Column:
    """Aggregate non-null keys that share a word index into a bitmap."""
    return coalesce(bit_or(bit_mask(key)), lit(0))


def duplicate_candidates_bitmap(key: ColumnOrName) -> Column:
    """Aggregate a word's duplicate keys into a bitmap. False positives are possible only if a key occurs 3+ times."""
    present_bits = members(key)
    even_count_bits = and_not(present_bits, bit_xor(bit_mask(key)))
    at_most_twice = count(key) == bit_count(present_bits) + bit_count(even_count_bits)
    return when(at_most_twice, even_count_bits).otherwise(present_bits)


def total_cardinality(bitmap: ColumnOrName) -> Column:
    """Sum the cardinalities of bitmaps with distinct word indexes."""
    return F.sum(bit_count(bitmap))


def holds(bitmap: ColumnOrName, key: ColumnOrName) -> Column:
    """Check whether ``key`` is set in the bitmap for its word index. A null bitmap is treated as empty."""
    return coalesce(as_column(bitmap).bitwiseAND(bit_mask(key)), lit(0)) != 0


def and_not(bitmap: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the set difference: bits set in ``bitmap`` but not in ``other``."""
    return as_column(bitmap).bitwiseAND(bitwise_not(other))
