"""Exact quantiles and moments of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    log2,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_BINS_PER_DOUBLING = 64


def count_values(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the frequency (``copies``) of each non-null ``value`` in each group."""
    values_df = df.select(group_col, col(value_col).alias("value")).filter(
        col("value").isNotNull()
    )
    return values_df.groupBy(group_col, "value").agg(count("*").alias("copies"))


def bin_value(value: Column, width: float = 256.0) -> Column:
    """Return an order-preserving bin ID. Values in the same bin are within ``width`` and about 1% of each other.

    The absolute bound separates large amounts; the relative bound separates small ones, such as ratios from 0 to 1.
    """
    sign = signum(value)
    magnitude = floor(log2(F.abs(value)) * _BINS_PER_DOUBLING)
    return struct(
        floor(value / width).alias("step"),
        sign.alias("sign"),
        (sign * magnitude).alias("scale"),
    )


def describe(
    counts_df: DataFrame,
    group_col: str,
    quantiles: Mapping[str, float],
    bin_width: float = 256.0,
) -> DataFrame:
    """Compute summary statistics for each group from the output of ``count_values``.

    The statistics are value_count, mean, stddev, min_value, the named quantiles and max_value.

    Quantile p lies at position p * (n - 1) of the sorted values, interpolated linearly. Spark's built-in
    ``percentile`` holds all of a group's distinct values in one task's memory. Here they are ranked
    within bins no wider than ``bin_width``, and only the bin totals are combined. At the default width,
    a bin of monetary amounts has at most 25,600 distinct values, regardless of row count.
    """
    value = col("value").cast("double")
    frequency = col("copies")
    # Struct comparison treats null fields as equal, so the join is null-safe on the group column.
    binned_df = counts_df.withColumn(
        "block", struct(group_col, bin_value(value, bin_width).alias("no"))
    )

    group_window = Window.partitionBy(col("block")[group_col])
    bin_stats_df = (
        binned_df.groupBy("block")
        .agg(F.sum(frequency).alias("size"), F.sum(frequency * value).alias("sum"))
        .select(
            "block",
            (F.sum("size").over(group_window.orderBy("block.no")) - col("size")).alias(
                "before_block"
            ),
            F.sum("size").over(group_window).alias("n"),
            (F.sum("sum").over(group_window) / F.sum("size").over(group_window)).alias(
                "group_mean"
            ),
        )
    )
    offset_in_bin = (
        F.sum(frequency).over(Window.partitionBy("block").orderBy("value")) - frequency
    )
    ranked_df = binned_df.join(bin_stats_df, "block").withColumn(
        "place", col("before_block") + offset_in_bin
    )

    def interpolate_quantile(probability: float) -> Column:
        # Scale ranks by the probability's denominator and compare them as integers to avoid rounding errors.
        numerator, denominator = Decimal(str(probability)).as_integer_ratio()
        target_rank = (col("n") - 1) * numerator
        value_rank = col("place") * denominator
        lower = F.max(when(value_rank <= target_rank, value))
        upper = F.max(when(value_rank < target_rank + denominator, value))
        return lower + (upper - lower) * F.max(target_rank % denominator) / denominator

    sum_squared_deviations = F.sum(frequency * F.pow(value - col("group_mean"), 2))
    return ranked_df.groupBy(group_col).agg(
        F.max("n").alias("value_count"),
        F.max("group_mean").alias("mean"),
        sqrt(try_divide(sum_squared_deviations, F.max("n") - 1)).alias("stddev"),
        F.min("value").alias("min_value"),
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
        F.max("value").alias("max_value"),
    )
