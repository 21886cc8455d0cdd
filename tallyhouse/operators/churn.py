"""Current and historical customer churn.

Inactivity is measured from a customer's last transaction of any amount. Customers who never
transacted have no status; ``lifecycle.account_activation`` counts those.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    stack,
    unix_date,
    when,
)

from tallyhouse.functions import bitmaps
from tallyhouse.functions.dates import (
    DateLike,
    as_of_date,
    days_since,
    trunc_to_month,
    month_start,
    month_sequence,
    to_date,
)
from tallyhouse.functions.labels import AT_RISK, CHURN_DAYS, churn_status
from tallyhouse.operators.activity import customer_activity
from tallyhouse.operators.filters import drop_null_customers, filter_by_date_range
from tallyhouse.primitives.frames import build_date_range

INITIAL_STATUS = "New"


def with_churn_status(
    activity: DataFrame, as_of: DateLike | None = None, days: Sequence[int] = CHURN_DAYS
) -> DataFrame:
    """Add ``days_since_last_txn`` and ``churn_status`` to rows that have a ``last_txn_date``."""
    inactive_days = days_since("last_txn_date", as_of)
    return activity.withColumns(
        {
            "days_since_last_txn": inactive_days,
            "churn_status": churn_status(inactive_days, days),
        }
    )


def churn_flags(
    fact: DataFrame,
    dim_customer: DataFrame,
    as_of: DateLike | None = None,
    days: Sequence[int] = CHURN_DAYS,
) -> DataFrame:
    """Classify each transacting customer as active, slipping, at risk or churned, longest inactive first."""
    return churn_flags_from_activity(customer_activity(fact), dim_customer, as_of, days)


def churn_flags_from_activity(
    activity: DataFrame,
    dim_customer: DataFrame,
    as_of: DateLike | None = None,
    days: Sequence[int] = CHURN_DAYS,
) -> DataFrame:
    """Compute ``churn_flags`` from a precomputed ``customer_activity`` DataFrame."""
    return (
        with_churn_status(activity, as_of, days)
        .join(dim_customer, "customer_key")
        .select(
            "customer_id",
            "customer_name",
            "segment",
            "credit_tier",
            "annual_income",
            "last_txn_date",
            "days_since_last_txn",
            "total_transactions",
            "total_spend",
            "churn_status",
        )
        .orderBy(desc("days_since_last_txn"), "customer_id")
    )


def winback_list(
    fact: DataFrame,
    dim_customer: DataFrame,
    as_of: DateLike | None = None,
    max_per_segment: int = 100,
) -> DataFrame:
    """Return the highest-spending at-risk customers in each income segment, with their call order."""
    at_risk = with_churn_status(customer_activity(fact), as_of).filter(
        col("churn_status") == AT_RISK
    )
    # Spark pushes rank limits of up to 1,000 down to each task, which avoids shuffling a whole segment.
    call_order = row_number().over(
        Window.partitionBy("segment").orderBy(desc("total_spend"), "customer_id")
    )
    return (
        at_risk.filter(col("total_spend").isNotNull())
        .join(dim_customer, "customer_key")
        .withColumn("call_order", call_order)
        .filter(col("call_order") <= max_per_segment)
        .select(
            "customer_id",
            "customer_name",
            "segment",
            "call_order",
            "days_since_last_txn",
            "total_spend",
        )
    )


def churn_status_history(
    fact: DataFrame, start: DateLike, end: DateLike, days: Sequence[int] = CHURN_DAYS
) -> DataFrame:
    """Count customers per status transition on the first of each month, from the month of ``start`` to that of ``end``.

    Each snapshot uses only earlier rows. A customer's last active day in a month determines their status
    in every snapshot up to their next active month. Identical intervals are aggregated before being
    exploded into snapshots, so that step is bounded by the date range rather than the customer count.
    """
    start, end = month_start(start), month_start(end)

    def status_on(snapshot: Column, last_day: Column) -> Column:
        return churn_status(datediff(snapshot, last_day), days)

    month = col("month")
    last_day = col("last_day")
    snapshot = col("snapshot_date")
    window = Window.partitionBy("customer_key").orderBy("month")
    intervals = (
        drop_null_customers(fact)
        .filter(col("txn_date") < end)
        .groupBy("customer_key", trunc_to_month("txn_date").alias("month"))
        .agg(F.max("txn_date").alias("last_day"))
        .withColumns(
            {
                "day_before": lag(last_day).over(window),
                "next_month": lead(month).over(window),
            }
        )
        .groupBy(
            last_day,
            coalesce(status_on(month, col("day_before")), lit(INITIAL_STATUS)).alias(
                "status_before"
            ),
            greatest(add_months(month, 1), lit(start)).alias("first_snapshot"),
            coalesce("next_month", lit(end)).alias("last_snapshot"),
        )
        .count()
        .filter(col("first_snapshot") <= col("last_snapshot"))
    )
    prev_snapshot = add_months(snapshot, -1)
    prev_status = when(
        prev_snapshot > last_day, status_on(prev_snapshot, last_day)
    ).otherwise(col("status_before"))
    return (
        intervals.withColumn(
            "snapshot_date", explode(month_sequence("first_snapshot", "last_snapshot"))
        )
        .groupBy(
            snapshot,
            prev_status.alias("previous_status"),
            status_on(snapshot, last_day).alias("churn_status"),
        )
        .agg(F.sum("count").alias("customers"))
    )


def dormancy_spells(
    fact: DataFrame, as_of: DateLike | None = None, min_days: int = CHURN_DAYS[-1]
) -> DataFrame:
    """Return every inactivity gap of at least ``min_days``, with the customer's reactivation date, if any."""
    return (
        _activity_bounds_per_period(drop_null_customers(fact), min_days)
        .withColumn(
            "silent_days",
            datediff(coalesce("returned_on", as_of_date(as_of)), "last_active"),
        )
        .filter(col("silent_days") >= min_days)
        .withColumn(
            "spell_no",
            row_number().over(
                Window.partitionBy("customer_key").orderBy("last_active")
            ),
        )
        .select("customer_key", "spell_no", "last_active", "returned_on", "silent_days")
    )


def rolling_active_customers(
    fact: DataFrame, start: DateLike, end: DateLike, spans: Sequence[int] = CHURN_DAYS
) -> DataFrame:
    """Return exact daily and trailing-window active customer counts for each day from ``start`` to ``end``.

    For each window length in ``spans``, an activity interval emits +1 on its first day, and -1 either
    one window length after its last day or when the next interval starts, whichever comes first.
    A running sum of these deltas replaces a distinct count per day.
    """
    if min(spans) < 2:
        raise ValueError(
            "spans must be longer than the single day, which is always reported"
        )
    start, end = to_date(start), to_date(end)
    txns_in_range = filter_by_date_range(
        drop_null_customers(fact), start - timedelta(days=max(spans) - 1), end
    )
    exploded_spans = explode(lit(list(spans)))
    exit_date = least("returned_on", date_add("last_active", "span"))
    deltas = (
        _activity_bounds_per_period(txns_in_range, min(spans))
        .withColumn("span", exploded_spans)
        .select(
            "span",
            stack(lit(2), "first_active", lit(1), exit_date, lit(-1)).alias(
                "report_date", "step"
            ),
        )
    )
    date_spine = build_date_range(fact.sparkSession, start, end, "report_date")
    rolling_counts = (
        deltas.unionByName(
            date_spine.withColumns({"span": exploded_spans, "step": lit(0)})
        )
        .groupBy("span", "report_date")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "active",
            F.sum("step").over(Window.partitionBy("span").orderBy("report_date")),
        )
        .drop("step")
    )
    daily_counts = (
        txns_in_range.groupBy(
            col("txn_date").alias("report_date"), bitmaps.word_index("customer_key")
        )
        .agg(bit_count(bitmaps.members("customer_key")).alias("active"))
        .select(lit(1).alias("span"), "report_date", "active")
    )

    def count_active_within(span: int) -> Column:
        return F.sum(when(col("span") == span, col("active")).otherwise(0)).alias(
            f"active_{span}"
        )

    return (
        rolling_counts.unionByName(daily_counts)
        .filter(col("report_date").between(start, end))
        .groupBy("report_date")
        .agg(*map(count_active_within, [1, *spans]))
    )


def _activity_bounds_per_period(fact: DataFrame, days: int) -> DataFrame:
    """Return each customer's first and last active dates per period of ``days``, and their next active date, if any.

    A gap of that many days cannot fit inside one period, so the dates in between need not be shuffled.
    """
    window = Window.partitionBy("customer_key").orderBy("last_active")
    return (
        fact.groupBy("customer_key", floor(unix_date("txn_date") / days))
        .agg(
            F.min("txn_date").alias("first_active"),
            F.max("txn_date").alias("last_active"),
        )
        .withColumn("returned_on", lead("first_active").over(window))
    )
