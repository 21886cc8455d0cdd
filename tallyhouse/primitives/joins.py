"""Skew-resistant joins for row-level data.

Reports avoid these joins by aggregating first. Loads cannot, because they keep every row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from tallyhouse.functions import bitmaps
from tallyhouse.functions.columns import sum_of
from tallyhouse.primitives.frames import ROWS_PER_TASK, shuffle_partitions
from tallyhouse.primitives.scratch import checkpoint

# Fraction of rows sampled to detect hot keys. The sample affects only partitioning, not results.
_SAMPLE_FRACTION = 0.02
# Keys below this frequency are left to adaptive execution. This threshold caps the hot key list at 1,000.
_MIN_HOT_KEY_FRACTION = 0.001

_FIXED_WIDTH_TYPES = (NumericType, DateType, BooleanType)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which should have one or very few rows per join key.

    The lookup table is broadcast if its file size or, failing that, its measured size is within
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled and hot keys are salted.
    Detecting hot keys takes a pass over ``df``. If that is expensive, pass a cheaper DataFrame with
    a similar key distribution as ``like``.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return _salted_join(df, lookup_df, key, how, df if like is None else like)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``lookup_join`` would broadcast ``df``. DataFrames not backed by files are always measured."""
    threshold = _get_broadcast_threshold(df)
    if threshold < 0:
        return False
    has_small_files = _estimate_size_in_bytes(df) <= threshold and bool(df.inputFiles())
    return has_small_files or df.agg(_size_in_bytes_agg(df)).first()[0] <= threshold


def is_hot_hash(df: DataFrame, hash_col: Column) -> Column:
    """Return a predicate matching up to 1,000 hashes that are frequent enough in a sample to overload a task."""
    min_support = max(0.5 / shuffle_partitions(df.sparkSession), _MIN_HOT_KEY_FRACTION)
    sample_df = df.select(hash_col.alias("digest")).sample(_SAMPLE_FRACTION, seed=0)
    return hash_col.isin(sample_df.freqItems(["digest"], min_support).first()[0])


def prefilter_by_keys(stored_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Filter a large stored table to a superset of the rows matching ``df``, without shuffling it."""
    return _prefilter_stored(stored_df, df, key)[0]


def prefilter_by_keys_null_safe(
    stored_df: DataFrame, df: DataFrame, key: str
) -> DataFrame:
    """Apply ``prefilter_by_keys``, also keeping stored rows with a null key."""
    return prefilter_by_keys(stored_df, df, key).unionByName(
        stored_df.filter(col(key).isNull())
    )


def anti_join_stored(df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Anti-join ``df`` to a potentially much larger stored table on an integer key, preserving duplicates.

    Even a large batch usually shares few keys with the table. The overlap is computed first, using
    bitmaps, so full rows are shuffled only if the overlap is also large.
    """
    candidates_df, is_exact = _prefilter_stored(stored_df.select(key), df, key)
    if is_exact:
        return df.join(broadcast(candidates_df.distinct()), key, "left_anti").select(
            *df.columns
        )

    def build_key_bitmaps(source_df: DataFrame, alias: str) -> DataFrame:
        return source_df.groupBy(bitmaps.word_index(key).alias("_block")).agg(
            bitmaps.members(key).alias(alias)
        )

    overlap_df = checkpoint(
        build_key_bitmaps(df, "offered")
        .join(build_key_bitmaps(candidates_df, "stored"), "_block")
        .select("_block", col("offered").bitwiseAND(col("stored")).alias("_taken"))
        .filter(col("_taken") != 0)
    )
    joined_df = lookup_join(
        df.withColumn("_block", bitmaps.word_index(key)), overlap_df, "_block"
    )
    return joined_df.filter(~bitmaps.holds("_taken", key)).select(*df.columns)


def split_by_key_uniqueness(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer key is guaranteed unique and rows with a null or possibly duplicate key.

    Duplicate candidates are detected with bitmaps built from the key column alone.
    """
    indexed_df = df.withColumn("_block", bitmaps.word_index(key))
    bitmap_df = indexed_df.groupBy("_block").agg(
        bitmaps.duplicate_candidates_bitmap(key).alias("_repeats")
    )
    bitmap_df = checkpoint(bitmap_df.filter(col("_repeats") != 0))
    if not can_broadcast(
        bitmap_df
    ) and bitmap_df.count() <= ROWS_PER_TASK * shuffle_partitions(df.sparkSession):
        # Each bitmap partition fits in task memory, so use a shuffle hash join to avoid sorting the rows.
        bitmap_df = bitmap_df.hint("shuffle_hash")
    joined_df = lookup_join(indexed_df, bitmap_df, "_block")
    maybe_duplicate = col(key).isNull() | bitmaps.holds("_repeats", key)
    return joined_df.filter(~maybe_duplicate).select(*df.columns), joined_df.filter(
        maybe_duplicate
    ).select(*df.columns)


def get_new_distinct_rows(df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``stored_df``, using null-safe equality on all columns."""
    row_struct = struct(*df.columns).alias("row")
    candidates_df = prefilter_by_keys_null_safe(stored_df, df, key)
    return (
        df.distinct()
        .select(row_struct)
        .join(candidates_df.select(row_struct), "row", "left_anti")
        .select("row.*")
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, like: DataFrame
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys (including null) to spread them across tasks.

    Lookup rows for hot keys are replicated once per salt. The salt comes from a row's input partition
    ID, which separates even identical rows and is stable across task retries.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    # Equal keys produce the same hash only if they have the same type.
    is_hot = is_hot_hash(like, xxhash64(col(key).try_cast(df.schema[key].dataType)))
    salted_df = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _prefilter_stored(
    stored_df: DataFrame, df: DataFrame, key: str
) -> tuple[DataFrame, bool]:
    """Return the stored rows that may match, and whether the keys of ``df`` were broadcast to filter them exactly.

    The key range filter is pushed down to the scan. When IDs increase over time, that alone skips
    most of the historical data.
    """
    keys_df = df.select(key)
    min_key, max_key, size_in_bytes = keys_df.agg(
        F.min(key), F.max(key), _size_in_bytes_agg(keys_df)
    ).first()
    in_range_df = stored_df.filter(col(key).between(lit(min_key), lit(max_key)))
    if size_in_bytes <= _get_broadcast_threshold(keys_df):
        return in_range_df.join(broadcast(keys_df), key, "left_semi"), True
    return in_range_df, False


def _size_in_bytes_agg(df: DataFrame) -> Column:
    """Build an aggregate expression for the approximate size in bytes of the data in ``df``."""
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    variable_bytes = sum_of(
        coalesce(octet_length(col(name).cast("string")), lit(0))
        for name in variable_width_cols
    )
    return coalesce(F.sum(variable_bytes + 8 * (len(df.columns) + 1)), lit(0))


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins. It triggers no job, but ignores filters and aggregates."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
