"""Customer lifecycle reports: activation, tenure, loan leads, balances and survival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lit,
    median,
    product,
    when,
)

from tallyhouse.functions import labels, money
from tallyhouse.functions.dates import (
    DateLike,
    as_of_date,
    completed_months,
    days_since,
    trunc_to_month,
    calendar_month_diff,
)
from tallyhouse.operators.activity import customer_activity
from tallyhouse.operators.filters import drop_null_customers
from tallyhouse.primitives.frames import estimate_num_partitions

# Default eligibility thresholds for loan leads: credit score, annual income and tenure.
MIN_CREDIT_SCORE = 650
MIN_INCOME = 30_000
MIN_TENURE_MONTHS = 6


def with_tenure(customers: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Add ``tenure_months``, ``avg_monthly_transactions`` and ``status`` to customers joined to their activity."""
    tenure = completed_months("account_created_date", as_of_date(as_of))
    return customers.withColumn("tenure_months", tenure).withColumns(
        {
            "avg_monthly_transactions": money.ratio(
                "total_transactions", greatest("tenure_months", lit(1)), 20, 1
            ),
            "status": labels.churn_status(days_since("last_txn_date", as_of)),
        }
    )


def customer_tenure(
    fact: DataFrame, dim_customer: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Return tenure in completed months, transactions per month and churn status for customers with transactions."""
    return with_tenure(
        customer_activity(fact).join(dim_customer, "customer_key"), as_of
    ).select(
        "customer_id",
        "tenure_months",
        "total_transactions",
        "avg_monthly_transactions",
        "status",
    )


def is_loan_lead(
    min_score: int = MIN_CREDIT_SCORE,
    min_income: int = MIN_INCOME,
    min_tenure: int = MIN_TENURE_MONTHS,
) -> Column:
    """Return a predicate matching loan leads in ``with_tenure`` output. A null in any input excludes the customer."""
    return (
        ~col("has_active_loan")
        & (col("credit_score") >= min_score)
        & (col("annual_income") >= min_income)
        & (col("tenure_months") >= min_tenure)
        & (col("status") == labels.ACTIVE)
    )


def cross_sell(
    fact: DataFrame,
    dim_customer: DataFrame,
    as_of: DateLike | None = None,
    min_score: int = MIN_CREDIT_SCORE,
    min_income: int = MIN_INCOME,
    min_tenure: int = MIN_TENURE_MONTHS,
) -> DataFrame:
    """Return active customers without a loan who meet the thresholds, ordered by credit score descending.

    Each lead is assigned one of three priority tiers. Lowering the thresholds below those of the
    lowest tier adds leads labelled ``Monitor``. Income is rounded to whole units in the output but
    compared unrounded.
    """
    is_eligible = is_loan_lead(min_score, min_income, min_tenure)
    return leads_from_activity(
        customer_activity(fact), dim_customer, as_of, is_eligible
    )


def leads_from_activity(
    activity: DataFrame,
    dim_customer: DataFrame,
    as_of: DateLike | None,
    is_eligible: Column,
) -> DataFrame:
    """Build the ``cross_sell`` report from a precomputed ``customer_activity``."""
    return (
        with_tenure(activity.join(dim_customer, "customer_key"), as_of)
        .filter(is_eligible)
        .withColumn(
            "cross_sell_priority", labels.lead_priority("credit_score", "annual_income")
        )
        .withColumn("annual_income", F.round("annual_income"))
        .select(
            "customer_id",
            "customer_name",
            "credit_score",
            "credit_tier",
            "annual_income",
            "segment",
            "tenure_months",
            "avg_monthly_transactions",
            "status",
            "cross_sell_priority",
        )
        .orderBy(desc("credit_score"), desc("annual_income"), "customer_id")
    )


def account_activation(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Count accounts per opening month that were first used within 30 days, before opening, or never."""
    days_to_first_txn = datediff("first_txn_date", "account_created_date")
    return (
        dim_customer.join(customer_activity(fact), "customer_key", "left")
        .groupBy(trunc_to_month("account_created_date").alias("opened_month"))
        .agg(
            count("*").alias("accounts"),
            count_if(col("first_txn_date").isNull()).alias("never_used"),
            count_if(days_to_first_txn < 0).alias("used_before_opening"),
            count_if(days_to_first_txn.between(0, 30)).alias("used_within_30_days"),
            # The exact median keeps one counter per distinct number of days, not one per customer.
            median(when(days_to_first_txn >= 0, days_to_first_txn)).alias(
                "median_delay"
            ),
        )
    )


def customer_survival(
    fact: DataFrame, dim_customer: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per income segment, with lifetimes in calendar months.

    Customers who have not churned are censored: they stay in the risk set for their observed lifetime.
    """
    has_churned = (
        labels.churn_status(days_since("last_txn_date", as_of)) == labels.CHURNED
    )
    event_counts = (
        customer_activity(fact)
        .join(dim_customer, "customer_key")
        .groupBy(
            "segment",
            calendar_month_diff("first_txn_date", "last_txn_date").alias(
                "lifetime_months"
            ),
        )
        .agg(
            count_if(has_churned).alias("churned"),
            count_if(~has_churned).alias("censored"),
        )
    )
    segment_window = Window.partitionBy("segment")
    at_risk_count = F.sum(col("churned") + col("censored")).over(
        segment_window.orderBy(desc("lifetime_months"))
    )
    survival = product(1 - col("churned") / col("exposed")).over(
        segment_window.orderBy("lifetime_months")
    )
    return event_counts.withColumn("exposed", at_risk_count).select(
        "segment",
        "lifetime_months",
        "exposed",
        "churned",
        "censored",
        survival.alias("survival"),
    )


def daily_balances(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Compute each customer's closing balance per active day, working backwards from the current balance."""
    num_partitions = estimate_num_partitions(fact)
    # Most customers have only one or two rows per day, so map-side aggregation would only waste memory.
    daily_totals = (
        drop_null_customers(fact)
        .repartition(num_partitions, "customer_key", "txn_date")
        .groupBy("customer_key", "txn_date")
        .agg(
            count("*").alias("transactions"), money.total("amount").alias("net_amount")
        )
        .repartition(num_partitions, "customer_key")
    )
    # Each window partition holds one row per day, regardless of the customer's transaction count.
    date_desc_window = Window.partitionBy("customer_key").orderBy(desc("txn_date"))
    subsequent_net_amount = money.coalesce_zero(
        F.sum("net_amount").over(
            date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    closing_balance = (col("current_balance") - col("moved_later")).cast(
        money.TOTAL_TYPE
    )
    return (
        daily_totals.withColumn("moved_later", subsequent_net_amount)
        .join(dim_customer, "customer_key")
        .select(
            "customer_id",
            "txn_date",
            "transactions",
            "net_amount",
            closing_balance.alias("closing_balance"),
        )
    )
