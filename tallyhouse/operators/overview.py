"""Customer overviews that combine several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from tallyhouse.functions import labels
from tallyhouse.functions.dates import DateLike, trunc_to_month
from tallyhouse.operators import profiling
from tallyhouse.operators.activity import (
    customer_activity,
    customer_summary,
    merge_summaries,
)
from tallyhouse.operators.churn import with_churn_status
from tallyhouse.operators.lifecycle import is_loan_lead, with_tenure
from tallyhouse.operators.rfm import METRIC_COLUMNS, rfm_scores, with_rfm_measures
from tallyhouse.primitives.frames import literal_rows, sorted_summary
from tallyhouse.primitives.joins import lookup_join

CORRELATED_MEASURES = (
    "age",
    "annual_income",
    "credit_score",
    "current_balance",
    "risk_score",
    "total_spend",
    "total_transactions",
)


def churn_status_counts(churn: DataFrame) -> DataFrame:
    """Count customers per status in the churn report, ordered by count descending."""
    return _count_customers_by("churn_status", churn)


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    """Count customers per segment in the RFM report, ordered by count descending."""
    return _count_customers_by("rfm_segment", rfm)


def credit_by_churn(churn: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Compute the mean credit score per churn status. Always returns four rows, ordered by risk."""
    return (
        churn.join(dim_customer, "customer_id")
        .select("churn_status", "credit_score")
        .unionByName(
            _all_churn_statuses(churn.sparkSession, "churn_status"),
            allowMissingColumns=True,
        )
        .groupBy("churn_status")
        .agg(avg("credit_score").alias("avg_credit_score"))
        .transform(sorted_summary, labels.risk_rank("churn_status"))
    )


def risk_value_overview(
    fact: DataFrame, dim_customer: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Return data for two charts: customers and mean credit score per churn status, then customers per RFM segment."""
    measures = with_rfm_measures(customer_summary(fact), as_of)
    scores = rfm_scores(measures.select(*METRIC_COLUMNS))
    customers = with_churn_status(scores, as_of).join(dim_customer, "customer_key")
    chart_rows = stack(
        lit(2),
        lit("churn"),
        "churn_status",
        "credit_score",
        lit("rfm"),
        "rfm_segment",
        lit(None),
    )
    all_statuses = _all_churn_statuses(fact.sparkSession, "label").withColumn(
        "chart", lit("churn")
    )
    return (
        customers.select(
            "customer_key", chart_rows.alias("chart", "label", "credit_score")
        )
        .filter(col("label").isNotNull())
        .unionByName(all_statuses, allowMissingColumns=True)
        .groupBy("chart", "label")
        .agg(
            count("customer_key").alias("customers"),
            avg("credit_score").alias("avg_credit_score"),
        )
        .transform(
            sorted_summary,
            "chart",
            labels.risk_rank("label"),
            desc("customers"),
            "label",
        )
    )


def customer_360(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_category: DataFrame,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Return one row per customer with activity, cohort, top category, churn status, RFM segment and loan priority.

    The fact table is scanned once. A customer excluded from an individual report has null in that
    report's column.
    """
    per_category = lookup_join(
        customer_summary(fact, "category_key"), dim_category, "category_key"
    )
    is_candidate = col("category_name").isNotNull() & col("total_spend").isNotNull()
    top_category = min_by(
        "category_name", when(is_candidate, struct(-col("total_spend"), "category_key"))
    )
    scores = rfm_scores(
        with_rfm_measures(
            merge_summaries(per_category, top_category.alias("top_category")), as_of
        )
    )
    return with_tenure(dim_customer.join(scores, "customer_key", "left"), as_of).select(
        "customer_id",
        "segment",
        trunc_to_month("first_txn_date").alias("cohort_month"),
        coalesce("total_transactions", lit(0)).alias("total_transactions"),
        "total_spend",
        "total_income",
        "top_category",
        col("status").alias("churn_status"),
        "rfm_segment",
        when(
            is_loan_lead(), labels.lead_priority("credit_score", "annual_income")
        ).alias("cross_sell_priority"),
    )


def customer_correlations(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Compute pairwise correlations of customer attributes and activity. Missing activity is filled with zero."""
    customers = dim_customer.join(customer_activity(fact), "customer_key", "left")
    measures = customers.fillna(0, subset=["total_spend", "total_transactions"])
    return profiling.correlations(measures, CORRELATED_MEASURES).withColumnRenamed(
        "observations", "customers"
    )


def _count_customers_by(group_col: str, report: DataFrame) -> DataFrame:
    return sorted_summary(
        report.groupBy(group_col).agg(count("*").alias("customers")),
        desc("customers"),
        group_col,
    )


def _all_churn_statuses(spark: SparkSession, status_col: str) -> DataFrame:
    return literal_rows(
        spark, [(status,) for status in labels.CHURN_STATUSES], f"{status_col} string"
    )
