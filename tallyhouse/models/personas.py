"""Spending personas: patterns of category and channel that recur across customers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    pandas_udf,
    posexplode_outer,
    struct,
)

from tallyhouse.functions import labels, money
from tallyhouse.models import topics
from tallyhouse.operators.filters import drop_null_customers
from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.ranking import assign_surrogate_keys
from tallyhouse.primitives.scratch import checkpoint

# Pickle the topics module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(topics)

# Indexed by labels.channel_index.
_CHANNELS = ("other channels", *labels.CHANNELS)

_TERMS_PER_NAME = 3


def spending_personas(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_category: DataFrame,
    personas: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return persona mixtures as one row per customer and persona, with each customer's shares summing to 1.

    Personas are the topics of a topic model whose terms are (category, channel) pairs. The first pass
    aggregates term co-occurrence into a fixed number of buckets per term. The model is fitted to that
    matrix, and a second pass infers the mixtures. Customers with no categorised debits get the average
    mixture. Personas are numbered by size and named after their most distinctive terms.
    """
    categories = assign_surrogate_keys(
        dim_category, "category_no", ["category_key"], start=0
    )
    empty_array = array().cast("array<bigint>")
    customers = checkpoint(
        dim_customer.join(
            _count_category_channel_terms(fact, categories), "customer_key", "left"
        ).select(
            "customer_id",
            "segment",
            *[coalesce(name, empty_array).alias(name) for name in ("habits", "debits")],
        )
    )
    weights = topics.fit(
        _co_occurrence(customers, max(categories.count(), 1) * len(_CHANNELS)),
        personas,
        seed,
    )
    persona_names = lit(
        _build_persona_names(
            topics.top_features_per_topic(weights, _TERMS_PER_NAME), categories
        )
    )

    @pandas_udf("array<double>")
    def infer_mixtures(term_ids: pd.Series, term_counts: pd.Series) -> pd.Series:
        matrices = topics.iter_count_matrices(term_ids, term_counts)
        return pd.Series(
            [
                row
                for ids, counts in matrices
                for row in topics.infer_topic_mixtures(ids, counts, weights)
            ]
        )

    return (
        customers.select(
            "customer_id", "segment", infer_mixtures("habits", "debits").alias("shares")
        )
        .select("*", posexplode_outer("shares").alias("place", "share"))
        .select(
            "customer_id",
            "segment",
            (col("place") + 1).alias("persona_no"),
            persona_names[col("place")].alias("persona"),
            "share",
            (array_position("shares", array_max("shares")) == col("place") + 1).alias(
                "is_main"
            ),
        )
    )


def _count_category_channel_terms(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Collect each customer's term IDs and debit counts into arrays with at most one entry per category and channel."""
    debits = drop_null_customers(fact).where(money.is_spending())
    term_id = col("category_no") * len(_CHANNELS) + labels.channel_index("channel")
    return (
        lookup_join(
            debits,
            categories.select("category_key", "category_no"),
            "category_key",
            "inner",
        )
        .groupBy("customer_key", term_id.alias("habit"))
        .count()
        .groupBy("customer_key")
        .agg(collect_list(struct("habit", "count")).alias("usage"))
        .select(
            "customer_key",
            col("usage.habit").alias("habits"),
            col("usage.count").alias("debits"),
        )
    )


def _co_occurrence(customers: DataFrame, n_terms: int) -> np.ndarray:
    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_terms, topics.GROUPS))
        for batch in batches:
            for term_ids, counts in topics.iter_count_matrices(
                batch["habits"], batch["debits"]
            ):
                total[term_ids] += topics.compute_co_occurrence(term_ids, counts)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "weight": total.ravel()[cells]})

    partial_sums = customers.select("habits", "debits").mapInPandas(
        aggregate_partition, "cell bigint, weight double"
    )
    cells, weights = partial_sums.groupBy("cell").sum("weight").toArrow().columns
    return (
        np.bincount(cells.to_numpy(), weights.to_numpy(), n_terms * topics.GROUPS)
        .reshape(n_terms, -1)
        .astype(float)
    )


def _build_persona_names(top_terms: np.ndarray, categories: DataFrame) -> list[str]:
    """Build a persona name from each row of term IDs."""
    top_categories = categories.where(
        col("category_no").isin((top_terms // len(_CHANNELS)).ravel().tolist())
    )
    category_names = dict(
        top_categories.select("category_no", "category_name").collect()
    )

    def format_term(term_id: int) -> str:
        category_index, channel_index = divmod(term_id, len(_CHANNELS))
        return f"{category_names.get(category_index, 'Nothing')} by {_CHANNELS[channel_index]}"

    return [", ".join(map(format_term, row)) for row in top_terms]
