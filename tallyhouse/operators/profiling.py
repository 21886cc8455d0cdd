"""Data profiling: table shape, null counts, summary statistics, histograms and frequencies, aggregated for charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    get,
    inline,
    isnan,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    rint,
    sequence,
    stack,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tallyhouse.functions.columns import deviation, quoted_col, integer_divide
from tallyhouse.primitives.frames import literal_rows, union_all
from tallyhouse.primitives.quantiles import QUARTILES, describe, count_values

# Customer columns used by the standard profile for summary statistics, histograms and value counts.
CUSTOMER_MEASURES = (
    "age",
    "credit_score",
    "annual_income",
    "current_balance",
    "risk_score",
)
HISTOGRAM_MARKERS = {"age": "mean", "credit_score": "mean", "annual_income": "median"}
CUSTOMER_CATEGORICAL_COLUMNS = ("segment", "account_type", "employment_status")


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, null count and the table's size, using a single scan."""
    non_null_counts = [count(_nan_to_null(df, name)) for name in df.columns]
    counts = df.agg(
        count("*").alias("row_count"), array(*non_null_counts).alias("present")
    )
    names, types = (lit(list(values)) for values in zip(*df.dtypes))
    position = col("place")
    return counts.select(
        "row_count", posexplode("present").alias("place", "value_count")
    ).select(
        names[position].alias("column_name"),
        (position + 1).alias("column_no"),
        types[position].alias("data_type"),
        "row_count",
        lit(len(df.columns)).alias("column_count"),
        (col("row_count") - col("value_count")).alias("null_count"),
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the union of each table's ``column_profile``, labelled with the table name."""
    return union_all(
        column_profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return the null count of each column that has nulls. NaN counts as null; empty strings do not."""
    return (
        column_profile(df)
        .filter(col("null_count") > 0)
        .select("column_name", "null_count")
    )


def numeric_summary(
    df: DataFrame, cols: Sequence[str], places: int | None = 2
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column.

    Statistics are rounded half to even to ``places`` decimal places. Pass None to skip rounding.
    """

    def round_stat(name: str) -> Column:
        value = col(name).cast("double")
        return (
            value if places is None else rint(value * 10**places) / 10**places
        ).alias(name)

    requested_columns = literal_rows(
        df.sparkSession, [(name,) for name in cols], "column_name string"
    )
    return requested_columns.join(
        describe(_count_column_values(df, cols), "column_name", QUARTILES),
        "column_name",
        "left",
    ).select(
        "column_name",
        coalesce("value_count", lit(0)).alias("value_count"),
        *[
            round_stat(name)
            for name in ("mean", "stddev", "min_value", *QUARTILES, "max_value")
        ],
    )


def customer_profile(
    dim_customer: DataFrame, measures: Sequence[str] = CUSTOMER_MEASURES
) -> DataFrame:
    """Return each column's type and null count, with an unrounded ``numeric_summary`` for the measures."""
    summary = numeric_summary(dim_customer, measures, places=None)
    return (
        column_profile(dim_customer)
        .drop("column_count")
        .join(summary, "column_name", "left")
    )


def approx_numeric_summary(
    df: DataFrame,
    cols: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles of each column in a single scan, without shuffling the values.

    Each estimate is an actual column value, with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count(_nan_to_null(df, name)).alias("value_count"),
            percentile_approx(
                _nan_to_null(df, name).cast("double"), probabilities, accuracy
            ).alias("estimates"),
        )
        for name in cols
    ]
    return (
        df.agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile_no"))
        .select(
            "column_name",
            "percentile_no",
            "value_count",
            get("estimates", "place").alias("estimate"),
        )
    )


def central_tendency(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the mean and exact median of each column that has non-null values."""
    return describe(
        _count_column_values(df, cols), "column_name", {"median": 0.5}
    ).select("column_name", "mean", "median")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Compute the ``frequency`` of each column's values in equal-width bins from its minimum to its maximum.

    Bins include their lower edge; the last also includes its upper edge. Empty bins are kept. A
    constant column spans its value plus and minus 0.5. Values are binned as decimals with a scale
    of 10 to avoid floating-point errors at bin edges.
    """
    value_frequencies = _count_column_values(df, cols).withColumn(
        "value", col("value").cast("decimal(30,10)")
    )
    # Reference "copies" to keep the aggregate identical in both join branches, so they share one scan.
    value = when(col("copies") > 0, col("value"))
    is_constant = F.min(value) == F.max(value)
    column_ranges = value_frequencies.groupBy("column_name").agg(
        (
            F.min(value) - when(is_constant, lit(0.5).cast("decimal(1,1)")).otherwise(0)
        ).alias("low"),
        when(is_constant, 1).otherwise(F.max(value) - F.min(value)).alias("span"),
    )
    bin_no = least(
        integer_divide((col("value") - col("low")) * bins, col("span")) + 1, lit(bins)
    )

    def compute_bin_edge(edge_index: Column) -> Column:
        return (col("low") * bins + col("span") * edge_index).cast("double") / bins

    return (
        value_frequencies.join(broadcast(column_ranges), "column_name")
        .groupBy("column_name", "low", "span", bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("copies").alias("frequency"))
        .groupBy("column_name", "low", "span")
        .agg(
            map_from_entries(collect_list(struct("bin_no", "frequency"))).alias(
                "filled_bins"
            )
        )
        .withColumn("bin_no", explode(sequence(lit(1), lit(bins))))
        .select(
            "column_name",
            "bin_no",
            compute_bin_edge(col("bin_no") - 1).alias("lower_edge"),
            compute_bin_edge(col("bin_no")).alias("upper_edge"),
            coalesce(try_element_at("filled_bins", "bin_no"), lit(0)).alias(
                "frequency"
            ),
        )
    )


def customer_histograms(
    dim_customer: DataFrame,
    markers: Mapping[str, str] = HISTOGRAM_MARKERS,
    bins: int = 20,
) -> DataFrame:
    """Count customers per bin for each column in ``markers``, with its ``mean`` or ``median`` as a chart marker."""
    uses_median = col("column_name").isin(
        [name for name, statistic in markers.items() if statistic == "median"]
    )
    marker_values = central_tendency(dim_customer, list(markers)).select(
        "column_name",
        when(uses_median, col("median")).otherwise(col("mean")).alias("marker"),
    )
    bin_counts = histogram(dim_customer, list(markers), bins).withColumnRenamed(
        "frequency", "customers"
    )
    return bin_counts.join(marker_values, "column_name")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of each non-null value per column, most frequent first."""
    string_values = df.select(
        *[_nan_to_null(df, name).cast("string").alias(name) for name in cols]
    )
    return (
        string_values.unpivot([], None, "column_name", "column_value")
        .filter(col("column_value").isNotNull())
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("frequency"))
        .orderBy("column_name", desc("frequency"), "column_value")
    )


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over the ``observations`` where both are non-null.

    The correlation is null if either column is constant across those rows.
    """
    values = {name: _nan_to_null(df, name).cast("double") for name in cols}
    stack_args = [
        arg
        for a, b in combinations(cols, 2)
        for arg in (lit(a), lit(b), values[a], values[b])
    ]
    stacked = df.select(
        stack(lit(len(stack_args) // 4), *stack_args).alias(
            "measure_a", "measure_b", "a", "b"
        )
    )
    x = when(col("b").isNotNull(), col("a"))
    y = when(col("a").isNotNull(), col("b"))
    all_pairs = literal_rows(
        df.sparkSession,
        list(combinations(cols, 2)),
        "measure_a string, measure_b string",
    )
    return (
        stacked.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("measure_a", "measure_b")
        .agg(
            count(x).alias("observations"),
            try_divide(covar_pop(x, y), deviation(x) * deviation(y)).alias(
                "correlation"
            ),
        )
    )


def _nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the named column with NaN replaced by null."""
    column = quoted_col(name)
    is_floating = df.schema[name].dataType.typeName() in ("float", "double")
    return when(~isnan(column), column) if is_floating else column


def _count_column_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    values = df.select(*[_nan_to_null(df, name).alias(name) for name in cols])
    return count_values(
        values.unpivot([], None, "column_name", "value"), "column_name", "value"
    )
