import pytest
from pyspark.sql.functions import col, when

from tallyhouse.primitives.joins import anti_join_stored, lookup_join, prefilter_by_keys
from tests.builders import column, make_df
from tests.comparison import assert_same_rows, max_partition_size, collect_rows

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the keys are 7 and a third are null."""
    bucket = col("id") % 3
    return spark.range(ROWS, numPartitions=8).select(
        when(bucket == 0, 7).when(bucket == 1, col("id")).alias("key")
    )


@pytest.fixture
def odd_numbers(spark):
    return spark.range(1, ROWS, 2).select(
        col("id").alias("key"), (col("id") * 10).alias("value")
    )


@pytest.mark.parametrize("threshold", ["-1", "1k", "10MB"])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_builtin_join(
    skewed, odd_numbers, settings, threshold, how
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert_same_rows(
        collect_rows(lookup_join(skewed, odd_numbers, "key", how)),
        collect_rows(skewed.join(odd_numbers, "key", how)),
    )


def test_hot_keys_match_across_integer_types(skewed, odd_numbers, as_if_large):
    int_keys_df = skewed.select(col("key").cast("int"))
    assert_same_rows(
        collect_rows(lookup_join(int_keys_df, odd_numbers, "key")),
        collect_rows(int_keys_df.join(odd_numbers, "key", "left")),
    )


def test_lookup_join_avoids_skew_from_hot_and_null_keys(
    skewed, odd_numbers, as_if_large, settings
):
    settings({"spark.sql.shuffle.partitions": "32"})
    assert max_partition_size(skewed.join(odd_numbers, "key", "left")) >= ROWS / 3
    assert max_partition_size(lookup_join(skewed, odd_numbers, "key")) < ROWS / 6


@pytest.mark.parametrize(("threshold", "broadcasts"), [("1k", False), ("10MB", True)])
def test_lookup_join_broadcasts_only_within_threshold(
    skewed, odd_numbers, settings, capsys, threshold, broadcasts
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    lookup_join(skewed, odd_numbers, "key").explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcasts


@pytest.mark.parametrize("threshold", ["-1", "20k", "10MB"])
def test_anti_join_stored_matches_builtin_anti_join(
    skewed, odd_numbers, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    incoming_df, stored_df = (
        df.select((col("key") - 1000).alias("key")) for df in (skewed, odd_numbers)
    )
    assert_same_rows(
        collect_rows(anti_join_stored(incoming_df, stored_df, "key")),
        collect_rows(incoming_df.join(stored_df, "key", "left_anti")),
    )


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_anti_join_stored_preserves_duplicates_and_null_keys(
    spark, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    incoming_df = make_df(
        spark,
        "note string, key int",
        [("a", 1), ("b", 2), ("b", 2), ("c", None), ("d", 9)],
    )
    stored_df = make_df(spark, "key int", [(0,), (1,), (1,), (None,), (9,), (10,)])
    assert sorted(collect_rows(anti_join_stored(incoming_df, stored_df, "key"))) == [
        ("b", 2),
        ("b", 2),
        ("c", None),
    ]
    assert sorted(column(prefilter_by_keys(stored_df, incoming_df, "key"), "key")) == [
        1,
        1,
        9,
    ]
