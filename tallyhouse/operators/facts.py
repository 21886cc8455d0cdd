"""Build fact rows from incoming transactions and deduplicate stored ones."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions import bitmaps, money
from tallyhouse.functions.columns import (
    any_of,
    first_matching_condition,
    exceeds_max_length,
)
from tallyhouse.functions.dates import date_key, trunc_to_month
from tallyhouse.functions.parsing import parse_error_conditions
from tallyhouse.primitives.frames import estimate_num_partitions
from tallyhouse.primitives.joins import (
    is_hot_hash,
    lookup_join,
    split_by_key_uniqueness,
)
from tallyhouse.primitives.ranking import assign_surrogate_keys
from tallyhouse.primitives.scratch import checkpoint
from tallyhouse.schema import CALENDAR, FACT_TRANSACTION, TRANSACTION_FILE, Calendar

# All fact columns except the surrogate key.
CONTENT_COLUMNS = [
    name for name in FACT_TRANSACTION.columns if name != "transaction_key"
]

UNKNOWN_CUSTOMER = "unknown_customer"


def in_calendar(calendar: Calendar = CALENDAR) -> Column:
    return col("txn_date").between(calendar.start, calendar.end)


def any_null(*columns: str) -> Column:
    return any_of(col(name).isNull() for name in columns)


def resolve_keys(
    raw: DataFrame, dim_customer: DataFrame, dim_category: DataFrame
) -> DataFrame:
    """Look up ``customer_key`` and ``category_key``, null where unmatched. Category names must match exactly."""
    categories = dim_category.select(
        col("category_name").alias("category"), "category_key"
    )
    with_customer = lookup_join(
        raw, dim_customer.select("customer_id", "customer_key"), "customer_id"
    )
    return lookup_join(with_customer, categories, "category").select(
        *raw.columns, "customer_key", "category_key"
    )


def validate_transactions(
    raw: DataFrame,
    dim_customer: DataFrame,
    dim_category: DataFrame,
    calendar: Calendar = CALENDAR,
    customer_last: bool = False,
) -> DataFrame:
    """Add the dimension keys and a rejection ``reason``: the first failed check, or null if the row is valid.

    With ``customer_last``, an unknown customer is reported only for rows that pass all other checks.
    """
    reject_conditions = {
        **parse_error_conditions(raw.schema),
        "missing_field": any_null(
            "transaction_id", "customer_id", "txn_date", "amount"
        ),
        UNKNOWN_CUSTOMER: any_null("customer_key"),
        "unknown_category": any_null("category_key"),
        "outside_calendar": ~in_calendar(calendar),
        "channel_too_long": exceeds_max_length(TRANSACTION_FILE.text_limits),
    }
    if customer_last:
        reject_conditions[UNKNOWN_CUSTOMER] = reject_conditions.pop(UNKNOWN_CUSTOMER)
    return resolve_keys(raw, dim_customer, dim_category).withColumn(
        "reason", first_matching_condition(reject_conditions)
    )


def to_fact_rows(resolved: DataFrame) -> DataFrame:
    """Project rows with resolved dimension keys to the fact schema, without ``transaction_key``."""
    return resolved.withColumn("date_key", date_key("txn_date")).select(
        *CONTENT_COLUMNS
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the fact content columns of the rows that passed ``validate_transactions``."""
    return to_fact_rows(validated.filter(col("reason").isNull()))


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed ``validate_transactions``, with their source columns and rejection reason."""
    return validated.filter(col("reason").isNotNull()).drop(
        "customer_key", "category_key"
    )


def build_fact_transaction(
    raw: DataFrame,
    dim_customer: DataFrame,
    dim_category: DataFrame,
    start: int = 1,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build fact rows from valid transactions, keeping duplicates. Keys run from ``start`` in content order."""
    rows = checkpoint(
        get_valid_rows(validate_transactions(raw, dim_customer, dim_category, calendar))
    )
    return assign_surrogate_keys(rows, "transaction_key", CONTENT_COLUMNS, start)


def rejected_transactions(
    raw: DataFrame,
    dim_customer: DataFrame,
    dim_category: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return the transactions that ``build_fact_transaction`` rejects, unchanged, each with its ``reason``."""
    return get_rejected_rows(
        validate_transactions(raw, dim_customer, dim_category, calendar)
    )


def with_dimensions(
    fact: DataFrame, dim_customer: DataFrame, dim_category: DataFrame
) -> DataFrame:
    """Denormalize fact rows, replacing the surrogate keys with customer id, segment and category."""
    with_customer = lookup_join(
        fact,
        dim_customer.select("customer_key", "customer_id", "segment"),
        "customer_key",
    )
    return lookup_join(with_customer, dim_category, "category_key").select(
        "transaction_id",
        "customer_id",
        "segment",
        "category_name",
        "category_group",
        "date_key",
        "txn_date",
        "amount",
        "channel",
    )


def compute_control_totals(
    fact: DataFrame, first_new_key: int, first_new_customer_key: int
) -> DataFrame:
    """Compute monthly control totals to detect rows that a load dropped or duplicated.

    ``added_customers`` counts the customers inserted by the load that have a new row in that month.
    ``first_new_key`` and ``first_new_customer_key`` are the first transaction and customer keys it could assign.
    """
    is_added = (col("transaction_key") >= first_new_key) & (
        col("customer_key") >= first_new_customer_key
    )

    def agg_blocks(
        rows: DataFrame, key: str, name: str, *extra_aggs: Column
    ) -> DataFrame:
        blocks = rows.groupBy(
            trunc_to_month("txn_date").alias("month"),
            bitmaps.word_index(key).alias("block"),
        )
        return blocks.agg(bit_count(bitmaps.members(key)).alias(name), *extra_aggs)

    totals = [
        count("*").alias("transactions"),
        money.total("amount").alias("net_amount"),
    ]
    return (
        agg_blocks(fact, "transaction_key", "distinct_keys", *totals)
        .unionByName(
            agg_blocks(fact, "transaction_id", "distinct_ids"), allowMissingColumns=True
        )
        .unionByName(
            agg_blocks(fact.filter(is_added), "customer_key", "added_customers"),
            allowMissingColumns=True,
        )
        .groupBy("month")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("transactions", "distinct_keys", "distinct_ids")
            ],
            money.grand_total("net_amount").alias("net_amount"),
            coalesce(F.sum("added_customers"), lit(0)).alias("added_customers"),
        )
    )


class DeduplicationResult(NamedTuple):
    """Retained fact rows and removed duplicates. Every input row is in exactly one of the two."""

    kept: DataFrame
    removed: DataFrame


def dedupe_fact(fact: DataFrame) -> DeduplicationResult:
    """Deduplicate fact rows on their content, keeping the lowest key. Removed rows reference it as ``kept_key``.

    Only rows whose id may be duplicated are compared, in one shuffle that co-locates duplicates. Heavily duplicated
    rows are salted to avoid skew, and get their lowest key from a small broadcast aggregate instead.
    ``kept`` rereads all other rows from ``fact``, so consume it before that table's files change.
    """
    unique_rows, candidates = split_by_key_uniqueness(
        fact.select(*FACT_TRANSACTION.columns), "transaction_id"
    )
    rows = checkpoint(
        candidates.select("transaction_key", struct(*CONTENT_COLUMNS).alias("content"))
    )
    is_hot = is_hot_hash(rows, xxhash64("content"))
    hot_keys = (
        rows.filter(is_hot)
        .groupBy("content")
        .agg(F.min("transaction_key").alias("hot_key"))
    )
    min_key = coalesce(
        "hot_key",
        F.min("transaction_key").over(Window.partitionBy("digest", "salt", "content")),
    )
    marked = checkpoint(
        rows.join(broadcast(hot_keys), "content", "left")
        .withColumns(
            {
                "digest": xxhash64("content"),
                "salt": when(is_hot, col("transaction_key")),
            }
        )
        .repartition(estimate_num_partitions(rows), "digest", "salt")
        # Expanding the struct in the same step as the window would shuffle and sort the content twice.
        .withColumn("kept_key", min_key)
        .select("transaction_key", "content.*", "kept_key")
    )
    is_kept = col("transaction_key") == col("kept_key")
    return DeduplicationResult(
        unique_rows.unionByName(marked.filter(is_kept).drop("kept_key")),
        marked.filter(~is_kept),
    )
