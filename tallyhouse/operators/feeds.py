"""Validate transaction deliveries, hold early-arriving rows and reconcile feeds with stored data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    lit,
    percentile,
    when,
    xxhash64,
)

from tallyhouse.functions import money
from tallyhouse.functions.columns import exceeds_max_length
from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.operators.facts import any_null, in_calendar, resolve_keys
from tallyhouse.primitives.frames import estimate_num_partitions
from tallyhouse.primitives.joins import is_hot_hash, lookup_join, prefilter_by_keys
from tallyhouse.primitives.scratch import checkpoint
from tallyhouse.schema import CALENDAR, TRANSACTION_FILE, Calendar

_VERSION_COLUMNS = ["transaction_id", "txn_date", "amount"]


def validate_feed_rows(
    feed: DataFrame,
    dim_customer: DataFrame,
    dim_category: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return the rows that have a delivery date, with their dimension keys and a validation ``verdict``.

    A row with an unknown customer or category is only ``skipped``, since the dimension record may arrive
    later. A row with invalid values is ``fatal``, since it makes the whole delivery unreliable.
    All other rows are valid and marked ``sound``.
    """
    is_invalid = (
        any_null("transaction_id", "amount")
        | ~in_calendar(calendar)
        | exceeds_max_length(TRANSACTION_FILE.text_limits)
    )
    status = (
        when(any_null("customer_id", "txn_date"), "fatal")
        .when(any_null("customer_key", "category_key"), "skipped")
        .when(is_invalid, "fatal")
        .otherwise("sound")
    )
    incoming = feed.filter(col("delivered_on").isNotNull())
    return resolve_keys(incoming, dim_customer, dim_category).withColumn(
        "verdict", status
    )


def validate_deliveries(validated: DataFrame) -> DataFrame:
    """Return row counts per delivery, marking it ``committed`` if it has no fatal rows."""
    fatal_count = count_if(col("verdict") == "fatal")
    return validated.groupBy("delivered_on").agg(
        (fatal_count == 0).alias("committed"),
        count("*").alias("rows_offered"),
        fatal_count.alias("rows_fatal"),
        count_if(col("verdict") == "skipped").alias("rows_skipped"),
    )


def get_rows_to_insert(
    validated: DataFrame, deliveries: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return the rows that loading the committed deliveries sequentially, in date order, would insert.

    A delivery inserts an id only if it has not been loaded before. This is equivalent to keeping each new id's
    rows from the first committed delivery that contains it, so any number of deliveries takes one pass.
    """
    committed = deliveries.filter("committed").select("delivered_on")
    valid_rows = lookup_join(
        validated.filter(col("verdict") == "sound"),
        committed,
        "delivered_on",
        "left_semi",
    )
    stored = prefilter_by_keys(fact, valid_rows, "transaction_id").select(
        "transaction_id", lit(True).alias("stored")
    )
    min_date = F.min("delivered_on")
    max_date = F.max("delivered_on")
    is_stored = count("stored") > 0
    # Most ids are new and appear in only one delivery. Excluding them keeps the lookup table small.
    cutoffs = checkpoint(
        valid_rows.select("transaction_id", "delivered_on")
        .unionByName(stored, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            when(is_stored, min_date)
            .when(min_date < max_date, date_add(min_date, 1))
            .alias("taken_from")
        )
        .filter(col("taken_from").isNotNull())
    )
    is_new = col("taken_from").isNull() | (col("delivered_on") < col("taken_from"))
    return (
        lookup_join(valid_rows, cutoffs, "transaction_id")
        .filter(is_new)
        .drop("taken_from")
    )


def get_first_delivery_dates(customer_feed: DataFrame) -> DataFrame:
    """Return the earliest ``delivered_on`` for each customer."""
    return (
        customer_feed.groupBy("customer_id")
        .agg(F.min("delivered_on").alias("delivered_on"))
        .dropna()
    )


def held_transactions(
    transaction_feed: DataFrame,
    customer_feed: DataFrame,
    dim_customer: DataFrame,
    prior_held: DataFrame | None = None,
) -> DataFrame:
    """Return the transactions that arrived before their customer record, together with those in ``prior_held``.

    ``released_on`` is the customer's first delivery date and ``days_held`` is the delay; both are null until
    the customer arrives. ``stored`` flags previously held rows whose customer is now in the dimension.
    A previously held row that is redelivered counts once; duplicates within a feed are all kept.
    """
    customer_records = dim_customer.select(
        "customer_id", lit(True).alias("stored")
    ).unionByName(
        customer_feed.select("customer_id", "delivered_on"), allowMissingColumns=True
    )
    is_stored = bool_or("stored").alias("stored")
    first_seen = F.min("delivered_on").alias("released_on")
    arrivals = checkpoint(
        customer_records.groupBy("customer_id").agg(is_stored, first_seen)
    )
    columns = transaction_feed.columns
    days_held = datediff("released_on", "delivered_on")
    incoming = lookup_join(
        transaction_feed.filter(~any_null("customer_id", "delivered_on")),
        arrivals,
        "customer_id",
    )
    held = incoming.filter(
        col("stored").isNull() & (days_held.isNull() | (days_held > 0))
    )
    if prior_held is not None:
        backlog = lookup_join(prior_held.select(*columns), arrivals, "customer_id")
        held = backlog.unionByName(held.exceptAll(backlog))
    return held.select(
        *columns, "released_on", days_held.alias("days_held"), "stored"
    ).fillna(False, "stored")


def reconcile_feed(feed: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare each incoming transaction id with its stored rows. A version is a (date, amount) pair.

    A load skips ids that are already stored, so it would silently ignore corrections.
    The ``outcome`` is ``new``, ``conflicting`` (new, with multiple versions), ``resent`` or ``changed``.

    Most ids have only one or two rows, so map-side aggregation would just waste memory. They are first
    repartitioned into partitions of bounded size. Hot ids are aggregated map-side instead.
    """
    incoming = feed.filter(col("transaction_id").isNotNull())
    stored = prefilter_by_keys(fact, incoming, "transaction_id")
    combined = incoming.select(
        *_VERSION_COLUMNS, lit(True).alias("in_feed")
    ).unionByName(stored.select(*_VERSION_COLUMNS, lit(False).alias("in_feed")))
    is_hot = is_hot_hash(combined, xxhash64("transaction_id"))
    non_skewed = combined.filter(~is_hot).repartition(
        estimate_num_partitions(combined), "transaction_id"
    )
    return _reconcile_rows(non_skewed).unionByName(
        _reconcile_rows(combined.filter(is_hot))
    )


def _reconcile_rows(rows: DataFrame) -> DataFrame:
    """Compute the ``reconcile_feed`` result for a subset of ids, given all their incoming and stored rows."""
    versions = rows.groupBy(*_VERSION_COLUMNS).agg(
        count_if("in_feed").alias("feed_copies"),
        count_if(~col("in_feed")).alias("stored_copies"),
    )
    outcome = (
        when((col("stored_rows") == 0) & (col("feed_versions") == 1), "new")
        .when(col("stored_rows") == 0, "conflicting")
        .when(col("unseen_versions") == 0, "resent")
        .otherwise("changed")
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("feed_copies").alias("feed_rows"),
            F.sum("stored_copies").alias("stored_rows"),
            count_if(col("feed_copies") > 0).alias("feed_versions"),
            count_if(col("stored_copies") == 0).alias("unseen_versions"),
        )
        .filter(col("feed_rows") > 0)
        .withColumn("outcome", outcome)
    )


def delivery_lateness(
    feed: DataFrame, calendar: Calendar = CALENDAR, max_delay_days: int = 7
) -> DataFrame:
    """Summarize transaction arrival delays per delivery, showing how long monthly totals remain subject to change.

    A row is late if its delay exceeds ``max_delay_days``. ``months_reopened`` counts the months before the delivery
    month that receive late rows. Rows whose date is null or outside the calendar have no delay, and are
    counted only as ``undated_transactions``. Rows with a null delivery date form their own group.
    """
    delay = datediff("delivered_on", "txn_date")
    is_dated = col("txn_date").isNotNull()
    is_late = delay > max_delay_days
    reopened_month = when(
        is_late & (col("txn_date") < trunc_to_month("delivered_on")),
        trunc_to_month("txn_date"),
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        feed.groupBy(
            "delivered_on",
            when(in_calendar(calendar), col("txn_date")).alias("txn_date"),
        )
        .count()
        .groupBy("delivered_on")
        .agg(
            count_where(is_dated).alias("transactions"),
            count_where(~is_dated).alias("undated_transactions"),
            count_where(is_late).alias("late_transactions"),
            percentile(delay, 0.5, col("count")).alias("median_delay"),
            F.max(delay).alias("longest_delay"),
            count_distinct(reopened_month).alias("months_reopened"),
        )
        .withColumn("late_pct", money.percent("late_transactions", "transactions"))
        .orderBy("delivered_on")
    )
