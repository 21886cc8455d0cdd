"""Apply redelivered transactions as corrections to stored fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, unix_date

from tallyhouse.functions.dates import date_key
from tallyhouse.operators.facts import any_null, in_calendar
from tallyhouse.primitives.frames import first_per_key
from tallyhouse.primitives.joins import lookup_join, prefilter_by_keys
from tallyhouse.primitives.scratch import checkpoint
from tallyhouse.schema import CALENDAR, FACT_TRANSACTION, Calendar

_REQUIRED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "txn_date",
    "amount",
    "delivered_on",
)


def get_latest_versions(feed: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return the most recently delivered date and amount for each transaction id and customer.

    Ties within a delivery are broken by latest date, then lowest amount. Rows with a null in a required
    column or a date outside the calendar are ignored.
    """
    valid_rows = feed.filter(
        ~any_null(*_REQUIRED_COLUMNS) & in_calendar(calendar)
    ).select(*_REQUIRED_COLUMNS)
    latest_first = [-unix_date("delivered_on"), -unix_date("txn_date"), "amount"]
    return first_per_key(valid_rows, ["transaction_id", "customer_id"], latest_first)


def find_corrections(
    fact: DataFrame,
    dim_customer: DataFrame,
    feed: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return old and new values for fact rows, including duplicates, that differ from their latest delivered version.

    Transaction ids are reused, so the join key includes the customer. Each fact row therefore
    matches at most one version, however many customers share its id.
    """
    customers = dim_customer.select("customer_id", "customer_key")
    versions = checkpoint(
        lookup_join(
            get_latest_versions(feed, calendar),
            customers,
            "customer_id",
            "inner",
            like=feed,
        )
    )
    join_key = struct("transaction_id", "customer_key").alias("identity")
    stored = prefilter_by_keys(fact, versions, "transaction_id").select(
        join_key,
        "transaction_key",
        col("txn_date").alias("old_txn_date"),
        col("amount").alias("old_amount"),
    )
    incoming = versions.withColumnsRenamed(
        {"txn_date": "new_txn_date", "amount": "new_amount"}
    ).select(join_key, "customer_id", "new_txn_date", "new_amount", "delivered_on")
    return (
        lookup_join(stored, incoming, "identity", "inner")
        .filter(
            (col("old_txn_date") != col("new_txn_date"))
            | (col("old_amount") != col("new_amount"))
        )
        .select(
            "transaction_key",
            "identity.*",
            "customer_id",
            "old_txn_date",
            "new_txn_date",
            "old_amount",
            "new_amount",
            "delivered_on",
        )
    )


def drop_superseded(corrections: DataFrame, applied: DataFrame) -> DataFrame:
    """Drop corrections whose fact row has already been corrected by a later delivery."""
    latest = applied.groupBy("transaction_key").agg(
        F.max("delivered_on").alias("applied_on")
    )
    is_current = coalesce(col("applied_on") <= col("delivered_on"), lit(True))
    return (
        corrections.join(latest, "transaction_key", "left")
        .filter(is_current)
        .drop("applied_on")
    )


def with_corrections(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return all fact rows, updating the date, date key and amount of those matched by ``find_corrections``."""
    new_values = {
        "txn_date": coalesce("new_txn_date", "txn_date"),
        "date_key": coalesce(date_key("new_txn_date"), "date_key"),
        "amount": coalesce("new_amount", "amount"),
    }
    joined = lookup_join(
        fact,
        corrections.select("transaction_key", "new_txn_date", "new_amount"),
        "transaction_key",
    )
    return joined.withColumns(new_values).select(*FACT_TRANSACTION.columns)


def get_affected_dates(corrections: DataFrame) -> DataFrame:
    """Return two (``customer_key``, ``txn_date``) rows per correction: one for the old date and one for the new."""
    return corrections.select(
        "customer_key", explode(array("old_txn_date", "new_txn_date")).alias("txn_date")
    )
