"""Global row numbers, surrogate keys and ntile buckets without a single-partition sort."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from tallyhouse.functions.columns import sum_of, integer_divide
from tallyhouse.primitives.frames import shuffle_partitions
from tallyhouse.primitives.scratch import checkpoint

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
# Consecutive keys compress well in both Parquet files and bitmaps.
_KEY_BLOCK_SIZE = 4096


def get_next_key(stored_df: DataFrame, key: str, at_least: int | None = None) -> int:
    """Return the next key above all stored keys, starting from ``at_least`` if given, or 1 for an empty table.

    The lower bound lets the scan use Parquet statistics to skip files that contain only smaller keys.
    """
    if at_least is not None:
        stored_df = stored_df.filter(col(key) >= at_least)
    max_key = stored_df.agg(F.max(key)).first()[0]
    if max_key is None:
        return 1 if at_least is None else at_least
    return max_key + 1


def assign_surrogate_keys(
    df: DataFrame, key: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive keys from ``start``, ordered by ``order_by`` ascending with nulls last.

    A row's number is its offset within its sorted range partition plus the sizes of all preceding
    partitions. The keys do not depend on how the input is stored or partitioned.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_sizes = dict(sorted_df.groupBy(_range_partition_id()).count().collect())
    first_keys = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    first_key = expr(f"array({', '.join(f'{value}L' for value in first_keys)})")[
        _range_partition_id()
    ]
    return sorted_df.select(
        (first_key + _offset_in_partition(col("_slot"))).alias(key), *df.columns
    )


def assign_unique_keys(df: DataFrame, key: str, start: int) -> DataFrame:
    """Prepend a column of unique keys from ``start``, with gaps. ``df`` must come directly from a shuffle.

    Key blocks are allocated to partitions round-robin, which needs no count or checkpoint and preserves
    row order. Write the result before using it, since recomputing it may assign different keys.
    """
    row_offset = _offset_in_partition(col("_slot"))
    block_id = (
        integer_divide(row_offset, _KEY_BLOCK_SIZE)
        * shuffle_partitions(df.sparkSession)
        + _range_partition_id()
    )
    key_offset = block_id * _KEY_BLOCK_SIZE + row_offset % _KEY_BLOCK_SIZE
    return df.withColumn("_slot", monotonically_increasing_id()).select(
        (key_offset + start).alias(key), *df.columns
    )


def assign_ntile_buckets(
    df: DataFrame, measures: Mapping[str, Column], key: str, num_buckets: int
) -> DataFrame:
    """Set one column per measure to ``ntile(num_buckets)``, ordered by that measure and then by ``key``.

    ``key`` must be unique. Rows with a null measure are excluded from its ranking and get a null bucket.
    All measures share one distributed sort, from which only the bucket boundary rows are collected.
    Each row is then bucketed by comparing it with those boundaries, which avoids a join.
    """
    df = checkpoint(df)
    names = list(measures)
    measure_cols = [
        when(col("_measure") == i, measures[name]).alias(name)
        for i, name in enumerate(names)
    ]
    stacked_df = (
        df.withColumn("_measure", explode(lit(list(range(len(names))))))
        .select("_measure", *measure_cols, key)
        .dropna(how="all", subset=names)
    )
    sorted_df = _range_partition_and_sort(stacked_df, stacked_df.columns)
    runs = (
        sorted_df.groupBy("_measure", _range_partition_id())
        .agg(F.min("_slot"), count("*"))
        .collect()
    )
    boundary_ids = [
        row_id
        for i in range(len(names))
        for row_id in _compute_bucket_boundaries(
            sorted(
                (first_id, size) for measure, _, first_id, size in runs if measure == i
            ),
            num_buckets,
        )
    ]
    boundary_rows = sorted_df.filter(col("_slot").isin(boundary_ids)).collect()

    def compute_bucket(name: str) -> Column:
        value = measures[name]
        exceeds_boundary = [
            (
                (value > boundary[name])
                | ((value == boundary[name]) & (col(key) > boundary[key]))
            ).cast("int")
            for boundary in boundary_rows
            if boundary[name] is not None
        ]
        return when(value.isNotNull(), sum_of(exceeds_boundary) + 1)

    return df.withColumns({name: compute_bucket(name) for name in names})


def _compute_bucket_boundaries(
    runs: Sequence[tuple[int, int]], num_buckets: int
) -> list[int]:
    """Return the final row ID of each bucket except the last, given the (first row ID, size) of each sorted run.

    The first ``count % num_buckets`` buckets each get one extra row.
    """
    run_offsets = list(accumulate((size for _, size in runs), initial=0))
    bucket_size, remainder = divmod(run_offsets[-1], num_buckets)
    boundary_ids = []
    for bucket in range(1, min(num_buckets, run_offsets[-1])):
        position = bucket * bucket_size + min(bucket, remainder) - 1
        run_index = bisect_right(run_offsets, position) - 1
        boundary_ids.append(runs[run_index][0] + position - run_offsets[run_index])
    return boundary_ids


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df``, adding a ``_slot`` row ID that encodes the partition and row offset.

    Spark resamples the range bounds on every evaluation, so the sorted rows are checkpointed before
    they are counted. Long runs of ties are split by input partition ID, which unlike a random
    number is stable across task retries.
    """
    sort_cols = [asc_nulls_last(name) for name in order_by]
    return checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .sortWithinPartitions(*sort_cols)
        .select(*df.columns, monotonically_increasing_id().alias("_slot"))
    )


def _range_partition_id() -> Column:
    return shiftright("_slot", _ROW_OFFSET_BITS).cast("int")


def _offset_in_partition(row_id: Column) -> Column:
    return row_id.bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
