"""Per-customer summaries of the fact table, on which most reports are built.

These are plain aggregates, so map-side partial aggregation reduces even a customer with billions
of rows to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyhouse.functions import money
from tallyhouse.operators.filters import drop_null_customers

ACTIVITY_COLUMNS = [
    "customer_key",
    "first_txn_date",
    "last_txn_date",
    "total_transactions",
    "total_spend",
]

_MERGE_AGGREGATES = {
    "first_txn_date": F.min,
    "last_txn_date": F.max,
    "last_spend_date": F.max,
    "total_transactions": F.sum,
    "spending_transactions": F.sum,
    "total_spend": money.grand_total,
    "total_income": money.grand_total,
}


def customer_summary(fact: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate all measures by customer and ``group_cols``. Spark prunes any unused measures."""
    return (
        drop_null_customers(fact)
        .groupBy("customer_key", *group_cols)
        .agg(
            F.min("txn_date").alias("first_txn_date"),
            F.max("txn_date").alias("last_txn_date"),
            F.max(when(money.is_spending(), col("txn_date"))).alias("last_spend_date"),
            count("*").alias("total_transactions"),
            count_if(money.is_spending()).alias("spending_transactions"),
            money.total(money.debit_amount()).alias("total_spend"),
            money.total(money.credit_amount()).alias("total_income"),
        )
    )


def customer_activity(fact: DataFrame) -> DataFrame:
    """Return each customer's first and last transaction dates, transaction count and spend (null if no debits)."""
    return customer_summary(fact).select(*ACTIVITY_COLUMNS)


def merge_summaries(summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge summaries of disjoint sets of rows into one row per customer, adding any ``extra_aggs``."""
    measures = [
        _MERGE_AGGREGATES[name](name).alias(name)
        for name in summaries.columns
        if name in _MERGE_AGGREGATES
    ]
    return summaries.groupBy("customer_key").agg(*measures, *extra_aggs)
