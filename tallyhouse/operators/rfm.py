"""Recency, frequency and monetary (RFM) scores and segments.

All three metrics use debits only, so customers with no spending are not scored. The as-of date
is the report's reference date; it does not filter out later transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    nullif,
    percentile_approx,
    when,
)

from tallyhouse.functions import labels, money
from tallyhouse.functions.columns import sum_of
from tallyhouse.functions.dates import DateLike, days_since, to_date
from tallyhouse.operators.activity import customer_summary
from tallyhouse.operators.filters import drop_null_customers
from tallyhouse.primitives.ranking import assign_ntile_buckets
from tallyhouse.primitives.scratch import checkpoint

_NUM_BUCKETS = 5
_SCORE_TO_METRIC = {
    "r_score": "days_since_last_txn",
    "f_score": "frequency",
    "m_score": "monetary",
}
METRIC_COLUMNS = ["customer_key", "last_txn_date", *_SCORE_TO_METRIC.values()]


def with_rfm_measures(summary: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Add the three metrics ranked by ``rfm_scores`` to a ``customer_summary``. All are null for non-spenders."""
    return summary.withColumns(
        {
            "days_since_last_txn": days_since("last_spend_date", as_of),
            "frequency": nullif("spending_transactions", lit(0)),
            "monetary": col("total_spend"),
        }
    )


def rfm_metrics_from_summary(
    summary: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Derive ``rfm_metrics`` from a precomputed ``customer_summary``."""
    spenders = with_rfm_measures(summary, as_of).filter(col("frequency") > 0)
    return spenders.withColumn("last_txn_date", col("last_spend_date")).select(
        *METRIC_COLUMNS
    )


def rfm_metrics(fact: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Return each spending customer's last debit date, days since that date, debit count and debit total."""
    return rfm_metrics_from_summary(
        customer_summary(fact.filter(money.is_spending())), as_of
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Add exact quintile scores (5 is best), their total and the RFM segment.

    Quintiles are equal in size, so tied values may span a boundary. Ties are broken by
    ``customer_key`` to keep the result deterministic. Rows with null metrics get null scores.
    """
    metrics_by_score = {
        score: col(metric) for score, metric in _SCORE_TO_METRIC.items()
    }
    return _buckets_to_scores(
        assign_ntile_buckets(metrics, metrics_by_score, "customer_key", _NUM_BUCKETS)
    )


def approx_rfm_scores(metrics: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate ``rfm_scores`` using estimated quintile boundaries, avoiding a sort.

    Tied values always get the same score. Each boundary has a relative rank error of at most ``1 / accuracy``.
    """
    metrics = checkpoint(metrics)
    probabilities = [bucket / _NUM_BUCKETS for bucket in range(1, _NUM_BUCKETS)]
    metrics_by_score = {
        score: col(metric).cast("double") for score, metric in _SCORE_TO_METRIC.items()
    }
    quantile_exprs = [
        percentile_approx(value, probabilities, accuracy).alias(score)
        for score, value in metrics_by_score.items()
    ]
    boundaries = metrics.agg(*quantile_exprs).first()
    buckets = {
        score: sum_of(
            (value > boundary).cast("int") for boundary in boundaries[score] or []
        )
        + 1
        for score, value in metrics_by_score.items()
    }
    return _buckets_to_scores(metrics.withColumns(buckets))


def rfm_segments(
    fact: DataFrame, dim_customer: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Return each spending customer's metrics, scores and segment, ordered by total score descending."""
    return rfm_segments_from_scores(rfm_scores(rfm_metrics(fact, as_of)), dim_customer)


def rfm_segments_from_scores(scores: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Build the segment report. Keys missing from ``dim_customer`` affect the ranking but are not returned."""
    return (
        scores.join(dim_customer, "customer_key")
        .select(
            "customer_id",
            "customer_name",
            "segment",
            "credit_tier",
            "last_txn_date",
            *_SCORE_TO_METRIC.values(),
            *_SCORE_TO_METRIC,
            "rfm_total",
            "rfm_segment",
        )
        .orderBy(desc("rfm_total"), "customer_id")
    )


def rfm_summary(fact: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Return the count and percentage of scored customers per segment, ordered by count descending."""
    return rfm_summary_from_scores(rfm_scores(rfm_metrics(fact, as_of)))


def rfm_summary_from_scores(scores: DataFrame) -> DataFrame:
    """Build ``rfm_summary`` from precomputed ``rfm_scores``."""
    all_segments_window = Window.partitionBy()
    return (
        scores.groupBy("rfm_segment")
        .agg(count("*").alias("customers"))
        .withColumn(
            "pct",
            money.percent("customers", F.sum("customers").over(all_segments_window)),
        )
        .orderBy(desc("customers"), "rfm_segment")
    )


def rfm_churn_matrix(fact: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Aggregate customers and spend by RFM segment and churn status, to show the value at risk from churn."""
    spenders = with_rfm_measures(customer_summary(fact), as_of).filter(
        col("frequency") > 0
    )
    return (
        rfm_scores(spenders.select(*METRIC_COLUMNS))
        .groupBy(
            "rfm_segment",
            labels.churn_status(days_since("last_txn_date", as_of)).alias(
                "churn_status"
            ),
        )
        .agg(
            count("*").alias("customers"),
            money.grand_total("monetary").alias("total_spend"),
        )
    )


def rfm_migration(fact: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Count customers per segment transition between two dates, scoring the transactions before each date.

    Customers with no spending before ``start`` have a ``from_segment`` of ``Unscored``. Both
    rankings share one scan and one sort.
    """
    snapshot_dates = {"from": to_date(start), "to": to_date(end)}
    if snapshot_dates["from"] > snapshot_dates["to"]:
        raise ValueError(f"{start} is not earlier than {end}")

    def build_metric_exprs(snapshot: str) -> list[Column]:
        is_before_snapshot = col("txn_date") < snapshot_dates[snapshot]
        return [
            days_since(
                F.max(when(is_before_snapshot, col("txn_date"))),
                snapshot_dates[snapshot],
            ).alias(f"{snapshot}_days"),
            F.sum(when(is_before_snapshot, 1)).alias(f"{snapshot}_frequency"),
            money.total(when(is_before_snapshot, money.debit_amount())).alias(
                f"{snapshot}_monetary"
            ),
        ]

    def assign_segment(snapshot: str) -> Column:
        recency_score = _NUM_BUCKETS + 1 - col(f"{snapshot}_days")
        return labels.rfm_label(
            recency_score,
            recency_score + col(f"{snapshot}_frequency") + col(f"{snapshot}_monetary"),
        )

    debits = drop_null_customers(fact).filter(
        money.is_spending() & (col("txn_date") < snapshot_dates["to"])
    )
    metrics = debits.groupBy("customer_key").agg(
        *build_metric_exprs("from"), *build_metric_exprs("to")
    )
    metric_cols = {name: col(name) for name in metrics.drop("customer_key").columns}
    buckets = assign_ntile_buckets(metrics, metric_cols, "customer_key", _NUM_BUCKETS)
    return buckets.groupBy(
        coalesce(assign_segment("from"), lit("Unscored")).alias("from_segment"),
        assign_segment("to").alias("to_segment"),
    ).agg(count("*").alias("customers"))


def _buckets_to_scores(buckets: DataFrame) -> DataFrame:
    """Convert ascending buckets to scores, inverting recency so that fewer days score higher."""
    return (
        buckets.withColumn("r_score", _NUM_BUCKETS + 1 - col("r_score"))
        .withColumn("rfm_total", col("r_score") + col("f_score") + col("m_score"))
        .withColumn("rfm_segment", labels.rfm_label("r_score", "rfm_total"))
    )
