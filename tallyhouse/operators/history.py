"""Point-in-time joins of transactions to customer history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    max_by,
    sort_array,
    struct,
)

from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.scratch import checkpoint

_TRANSACTION_COLUMNS = ("transaction_id", "txn_date", "amount")


def point_in_time_transactions(
    fact: DataFrame,
    feed: DataFrame,
    dim_customer: DataFrame,
    history: DataFrame,
    attributes: Sequence[str] = ("segment", "credit_score", "has_active_loan"),
) -> DataFrame:
    """Join every stored and incoming transaction to the ``customer_history`` version in effect on its date.

    A version takes effect on its delivery date, so later changes do not affect earlier transactions; only
    ``current_segment`` comes from the latest version. No rows are dropped: those without a customer or
    a date, or dated before their customer's first delivery, get a null version.

    Each customer's versions, at most one per delivery date, are collected into an array. This turns the range join
    into a lookup of one row per customer, which avoids fan-out and spreads a pooled account's rows across all tasks.
    """
    version = struct("version_no", "valid_from", *attributes)
    timelines = checkpoint(
        history.groupBy("customer_id").agg(
            sort_array(collect_list(version), asc=False).alias("versions"),
            max_by("segment", "version_no").alias("current_segment"),
        )
    )
    by_key = checkpoint(
        dim_customer.select("customer_key", "customer_id").join(
            timelines, "customer_id", "left"
        )
    )
    stored = lookup_join(
        fact.select("customer_key", *_TRANSACTION_COLUMNS), by_key, "customer_key"
    ).drop("customer_key")
    incoming = lookup_join(
        feed.select("customer_id", *_TRANSACTION_COLUMNS), timelines, "customer_id"
    )

    txn_date = col("txn_date")
    eligible_versions = F.filter(
        "versions", lambda v: coalesce(v["valid_from"], txn_date) <= txn_date
    )
    return (
        stored.withColumn("source", lit("stored"))
        .unionByName(incoming.withColumn("source", lit("feed")))
        .withColumn("version", get(eligible_versions, 0).dropFields("valid_from"))
        .select(
            "source",
            "transaction_id",
            "customer_id",
            "txn_date",
            "amount",
            "version.*",
            "current_segment",
        )
    )
