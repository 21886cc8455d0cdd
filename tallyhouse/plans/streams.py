"""Streaming plans. Each replays a stored table through a job, restarting the job between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DateLike
from tallyhouse.plans.periods import FEED_REPORT_DATE
from tallyhouse.primitives.scratch import new_scratch_folder
from tallyhouse.schema import CUSTOMER_FEED, FACT_TRANSACTION, TRANSACTION_FEED
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import loads, reports
from tallyhouse.streaming.base import replay, replay_feeds
from tallyhouse.streaming.warehouse import WarehouseLoad


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction feed and return the loaded transactions, deduplicated and with warehouse keys."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    job = loads.FactLoad(warehouse, new_scratch_folder(spark, "fact-load").path)
    return replay(
        job, warehouse.read(TRANSACTION_FEED), TRANSACTION_FEED, "delivered_on"
    )


def stream_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer feed and return the first record for each new customer."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    job = loads.NewCustomers(warehouse, new_scratch_folder(spark, "new-customers").path)
    return replay(
        job, warehouse.read(CUSTOMER_FEED), CUSTOMER_FEED, "delivered_on"
    ).select(
        "customer_id",
        "line_no",
        "customer_name",
        "segment",
        "credit_score",
        "credit_tier",
        "annual_income",
        "has_active_loan",
        "mortgage_balance",
        "account_created_date",
    )


def stream_warehouse(
    spark: SparkSession, data_dir: str, as_of: DateLike = FEED_REPORT_DATE
) -> DataFrame:
    """Stream both feeds and return activity and churn status for each existing, new or pending customer."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    job = WarehouseLoad(
        warehouse, new_scratch_folder(spark, "warehouse-load").path, as_of
    )
    feeds = {
        table: warehouse.read(table) for table in (CUSTOMER_FEED, TRANSACTION_FEED)
    }
    return replay_feeds(job, feeds, "delivered_on")


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's volume, customers, spending and income by month, updating on each micro-batch."""
    job = reports.MonthlyTrends(spark, new_scratch_folder(spark, "monthly-trends").path)
    return replay(
        job,
        Warehouse(spark, data_dir).read(TRANSACTION_FEED),
        TRANSACTION_FEED,
        "delivered_on",
    )


def stream_churn_flags(
    spark: SparkSession, data_dir: str, as_of: DateLike = FEED_REPORT_DATE
) -> DataFrame:
    """Initialize each customer's churn status from stored history, then update it from the feed."""
    warehouse = Warehouse(spark, data_dir)
    job = reports.ChurnFlags(
        warehouse, new_scratch_folder(spark, "churn-flags").path, as_of
    )
    return replay(
        job, warehouse.read(TRANSACTION_FEED), TRANSACTION_FEED, "delivered_on"
    )


def stream_segment_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's weekly spending by income segment, deduplicating redelivered rows."""
    warehouse = Warehouse(spark, data_dir)
    job = reports.SegmentSpend(
        warehouse, new_scratch_folder(spark, "segment-spend").path
    )
    return replay(
        job, warehouse.read(TRANSACTION_FEED), TRANSACTION_FEED, "delivered_on"
    )


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update cohort retention incrementally as fact rows are replayed in insertion order."""
    job = reports.CohortRetention(
        spark, new_scratch_folder(spark, "cohort-retention").path
    )
    return replay(
        job, Warehouse(spark, data_dir).fact, FACT_TRANSACTION, "transaction_key"
    )
