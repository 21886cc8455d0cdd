"""Category prediction for uncategorised transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    create_map,
    dayofmonth,
    floor,
    lit,
    log,
    log1p,
    map_from_entries,
    map_values,
    map_zip_with,
    max_by,
    posexplode,
    signum,
    struct,
    transform_values,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions import money
from tallyhouse.models.regression import is_holdout
from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.scratch import checkpoint

# Pseudo-count per feature value, distributed by category prior, to limit the influence of rare values.
_SMOOTHING = 15.0


def suggest_categories(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Predict a ``suggested_category`` for uncategorised and holdout rows, alongside the actual category if known.

    Uses naive Bayes with four features: channel, amount pattern, day of month and customer.
    Training is a single aggregation. Each feature value stores a sparse map of the categories it
    was observed with. The maps stay in distributed tables, so there is no limit on category or
    customer cardinality. Ties go to the lowest category key.
    """
    features = _feature_columns()
    categories = dim_category.select("category_key", "category_name")
    rows = lookup_join(fact, categories, "category_key").withColumns(
        {name: xxhash64(*cols) for name, cols in features.items()}
    )
    is_training = col("category_name").isNotNull() & ~is_holdout("transaction_id")
    counts = checkpoint(
        rows.filter(is_training)
        .select("category_key", posexplode(array(*features)).alias("clue_no", "value"))
        .groupBy("clue_no", "value", "category_key")
        .count()
    )
    totals = (
        counts.filter(col("clue_no") == 0)
        .groupBy("category_key")
        .agg(F.sum("count").alias("rows"))
    )
    weight = (zeroifnull("rows") + 1).alias("weight")
    weights = checkpoint(
        categories.join(totals, "category_key", "left").select("category_key", weight)
    )
    total_weight, max_weight, most_common_key = weights.agg(
        F.sum("weight"),
        F.max("weight"),
        max_by("category_key", struct("weight", -col("category_key"))),
    ).first()

    prior = col("weight") / lit(total_weight)
    evidence = struct(
        log(prior).alias("prior"),
        log1p(col("count") / prior / _SMOOTHING).alias("gain"),
    )
    evidence_maps = checkpoint(
        lookup_join(counts, weights, "category_key")
        .groupBy("clue_no", "value")
        .agg(
            map_from_entries(collect_list(struct("category_key", evidence))).alias(
                "evidence"
            )
        )
    )

    # Categories with no feature evidence are scored on their prior alone, so only the most common one can rank first.
    fallback = struct(
        log(lit(max_weight) / lit(total_weight)).alias("prior"), lit(0.0).alias("gain")
    )
    actual = col("category_name").alias("actual")
    rows_to_score = checkpoint(
        rows.filter(~is_training).select("transaction_key", actual, *features)
    )
    scored = rows_to_score
    combined = create_map(lit(most_common_key).cast("bigint"), fallback)
    for feature_index, name in enumerate(features):
        feature_evidence = (
            evidence_maps.filter(col("clue_no") == feature_index)
            .drop("clue_no")
            .toDF(name, f"{name}_evidence")
        )
        scored = lookup_join(scored, feature_evidence, name, like=rows_to_score)
        combined = map_zip_with(
            combined, coalesce(f"{name}_evidence", create_map()), _sum_evidence
        )
    sort_keys = transform_values(
        combined,
        lambda key, value: struct(-value["prior"] - value["gain"], key.alias("key")),
    )
    predictions = checkpoint(
        scored.select(
            "transaction_key",
            "actual",
            array_min(map_values(sort_keys))["key"].alias("category_key"),
        )
    )
    return lookup_join(predictions, categories, "category_key").select(
        "transaction_key",
        col("actual").alias("actual_category"),
        col("category_name").alias("suggested_category"),
    )


def _sum_evidence(_: Column, one: Column, other: Column) -> Column:
    """Merge two evidence structs for a category, keeping the prior and summing the gains. Either may be null."""
    gain = zeroifnull(one["gain"]) + zeroifnull(other["gain"])
    return struct(
        coalesce(one["prior"], other["prior"]).alias("prior"), gain.alias("gain")
    )


def _feature_columns() -> dict[str, list[Column]]:
    """Return the expressions that make up each feature. Round amounts help identify cash, transfers and fees."""
    cents = money.to_cents("amount")
    amount_bucket = floor(log(F.abs(cents) + 1) * 5)
    round_amount_flags = [cents % divisor == 0 for divisor in (50, 100, 2000, 2500)]
    return {
        "by_channel": [col("channel"), signum(cents)],
        "by_amount": [signum(cents), amount_bucket, *round_amount_flags],
        "by_day": [dayofmonth("txn_date")],
        "by_customer": [col("customer_key")],
    }
