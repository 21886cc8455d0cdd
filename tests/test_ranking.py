"""Test distributed ranks, buckets and quantiles against single-node reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ntile

from tallyhouse.primitives.quantiles import bin_value, describe, count_values
from tallyhouse.primitives.ranking import (
    assign_surrogate_keys,
    assign_unique_keys,
    assign_ntile_buckets,
)
from tests.builders import column, make_df
from tests.comparison import assert_same_rows, max_partition_size, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("count", [0, 1, 4, 5, 7, 1003])
def test_buckets_match_window_ntile(spark, count):
    rng = random.Random(count)
    keys = rng.sample(range(-5000, 5000), count)
    rows = [(key, rng.randrange(3), rng.randrange(10**19)) for key in keys]
    df = make_df(spark, "k bigint, tied int, x decimal(22,2)", rows)
    measures = {"by_tied": col("tied"), "by_x_descending": -col("x")}
    expected_df = df.withColumns(
        {
            name: ntile(5).over(Window.orderBy(expr, "k"))
            for name, expr in measures.items()
        }
    )
    assert_same_rows(
        collect_rows(assign_ntile_buckets(df, measures, "k", 5)),
        collect_rows(expected_df),
    )


def test_null_measures_are_excluded_from_ranking(spark):
    df = make_df(
        spark, "k int, a int, b int", [(1, None, 4), (2, 9, 3), (3, None, 2), (4, 8, 1)]
    )
    buckets_df = assign_ntile_buckets(df, {"a": col("a"), "b": col("b")}, "k", 2)
    assert sorted(collect_rows(buckets_df)) == [
        (1, None, 2),
        (2, 2, 2),
        (3, None, 1),
        (4, 1, 1),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_regardless_of_partitioning(spark, partitions):
    sorted_names = ["", "B", "a", "a", "é", "\uffff", "𠮷", None, None]
    df = make_df(
        spark, "name string", [(name,) for name in reversed(sorted_names)]
    ).repartition(partitions)
    assert sorted(
        collect_rows(assign_surrogate_keys(df, "key", ["name"], start=41))
    ) == list(enumerate(sorted_names, 41))


def test_surrogate_keys_for_identical_rows_avoid_partition_skew(spark):
    keyed_df = assign_surrogate_keys(
        spark.range(4000, numPartitions=16).select(lit("same").alias("x")), "key", ["x"]
    )
    assert sorted(column(keyed_df, "key")) == list(range(1, 4001))
    assert max_partition_size(keyed_df) <= 1500


def test_unique_keys_are_distinct_and_not_below_start(spark):
    keys = column(
        assign_unique_keys(
            spark.range(50_000).repartition(col("id") % 7), "key", start=500
        ),
        "key",
    )
    assert len(set(keys)) == 50_000 and min(keys) >= 500


def test_quantiles_and_moments_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "spread over blocks": np.round(rng.lognormal(6, 2, 3000) - 700, 2),
        "mostly ties": rng.choice([1.0, 1.0, 2.5, 256.0], 500),
        "far from zero": 9e9 + np.array([0.25, 0.5, 0.75, 2.0]),
        None: np.array([1.0, 2.0, 3.0, 4.0]),
    }
    df = make_df(
        spark,
        "g string, x decimal(12,2)",
        [(g, x) for g, xs in groups.items() for x in [*xs, None]],
    )
    quantiles = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    expected = [
        (
            g,
            len(xs),
            xs.mean(),
            xs.std(ddof=1),
            *np.quantile(xs, list(quantiles.values())),
        )
        for g, xs in groups.items()
    ]
    assert_same_rows(
        collect_rows(
            describe(count_values(df, "g", "x"), "g", quantiles).drop(
                "min_value", "max_value"
            )
        ),
        expected,
    )


def test_stddev_is_null_for_single_value(spark):
    summary_df = describe(
        count_values(make_df(spark, "g int, x int", [(1, 7)]), "g", "x"),
        "g",
        {"p50": 0.5},
    )
    assert collect_rows(summary_df) == [(1, 1, 7.0, None, 7, 7.0, 7)]


def test_small_fractions_are_distributed_across_bins(spark):
    values = np.append(np.random.default_rng(0).uniform(-1, 1, 5000), [0.0, -0.0])
    df = make_df(spark, "g int, x double", [(1, value) for value in values])
    assert df.groupBy(bin_value(col("x"))).count().agg(F.max("count")).first()[0] < 50
    quantiles = describe(
        count_values(df, "g", "x"), "g", {"low": 0.1, "high": 0.7}
    ).first()
    assert [quantiles.low, quantiles.high] == pytest.approx(
        np.quantile(values, [0.1, 0.7])
    )
