"""General-purpose DataFrame helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, inline, lit, min_by, struct
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.functions.dates import DateLike, to_date

Key = TypeVar("Key")

# Sorting or grouping this many narrow rows, such as transactions, takes a few hundred megabytes.
ROWS_PER_TASK = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    one_row_df = spark.range(1, numPartitions=1)
    if not rows:
        return one_row_df.select(
            *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
        ).limit(0)
    records = array(*[struct(*[lit(value) for value in row]) for row in rows])
    return one_row_df.select(inline(records.cast(ArrayType(schema))))


def build_date_range(
    spark: SparkSession, start: DateLike, end: DateLike, name: str
) -> DataFrame:
    """Return one row per day from ``start`` to ``end``, inclusive."""
    start, end = to_date(start), to_date(end)
    offsets_df = spark.range((end - start).days + 1, numPartitions=1)
    return offsets_df.select(date_add(lit(start), col("id").cast("int")).alias(name))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key. Partial aggregation reduces hot keys before the shuffle."""
    first_row = min_by(struct(*rows.columns), struct(*order_by))
    non_key_cols = [name for name in rows.columns if name not in keys]
    deduplicated_df = rows.groupBy(*keys).agg(first_row.alias("_first"))
    return deduplicated_df.withColumns(
        {name: col("_first")[name] for name in non_key_cols}
    ).select(*rows.columns)


def sorted_summary(summary: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a final aggregate whose size does not grow with the input, such as one row per label or month.

    Coalescing to a single partition avoids the sampling job and shuffle of a distributed sort.
    """
    return summary.coalesce(1).orderBy(*order)


def row_counts(dfs: Mapping[Key, DataFrame]) -> dict[Key, int]:
    """Count the rows of each DataFrame in a single job."""
    tagged_dfs = [
        df.select(lit(index).alias("no")) for index, df in enumerate(dfs.values())
    ]
    counts = (
        dict(union_all(tagged_dfs).groupBy("no").count().collect())
        if tagged_dfs
        else {}
    )
    return {key: counts.get(index, 0) for index, key in enumerate(dfs)}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(initial_partitions or 0),
    )


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return a partition count that uses every core and limits each partition to about ``ROWS_PER_TASK`` rows.

    With the session's fixed partition count, task memory would grow with the table.
    This triggers a count, so pass a DataFrame that is cheap to compute.
    """
    return max(
        math.ceil(rows.count() / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
