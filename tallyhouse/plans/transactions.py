"""Plans for loading the transaction feed into the fact table and maintaining that table and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.jobs import deliveries, maintenance, refresh
from tallyhouse.jobs.load import load_rows
from tallyhouse.operators import constraints, facts, feeds, history
from tallyhouse.operators.dimensions import build_dim_date, customer_history
from tallyhouse.primitives import ranking
from tallyhouse.primitives.concurrency import run_concurrently
from tallyhouse.primitives.frames import union_all
from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.scratch import checkpoint
from tallyhouse.schema import (
    CORRECTIONS,
    CUSTOMER_FEED,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    FACT_TRANSACTION,
    REJECTED_TRANSACTIONS,
    REMOVED_DUPLICATES,
    TRANSACTION_FEED,
)
from tallyhouse.sources.warehouse import Warehouse

# Daily checks: all raw feed rules except numeric ranges (enforced by the types), plus warehouse key constraints.
DAILY_RULES = (
    *[
        rule
        for rule in CUSTOMER_FEED.rules + TRANSACTION_FEED.rules
        if rule.kind != "numeric_range"
    ],
    *[
        rule
        for rule in DIM_CUSTOMER.rules + FACT_TRANSACTION.rules
        if rule.kind in ("unique", "foreign_key")
    ],
)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique, not-null, foreign-key and length violations in the warehouse and its pending feeds."""
    warehouse = Warehouse(spark, data_dir)
    stored_tables = (
        CUSTOMER_FEED,
        TRANSACTION_FEED,
        DIM_CUSTOMER,
        DIM_CATEGORY,
        FACT_TRANSACTION,
    )
    tables = {table.name: warehouse.read(table) for table in stored_tables} | {
        DIM_DATE.name: build_dim_date(spark)
    }
    return constraints.check_constraints(tables, DAILY_RULES)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic keys to all transaction feed rows, starting after the existing keys."""
    warehouse = Warehouse(spark, data_dir)
    order_by = [
        "transaction_id",
        "customer_id",
        "txn_date",
        "amount",
        "delivered_on",
        "category",
        "channel",
    ]
    start_key = warehouse.next_transaction_key()
    return ranking.assign_surrogate_keys(
        warehouse.read(TRANSACTION_FEED), "transaction_key", order_by, start_key
    )


def build_fact_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a standalone fact table from the feed's valid transactions for existing customers."""
    warehouse = Warehouse(spark, data_dir)
    return facts.build_fact_transaction(
        warehouse.read(TRANSACTION_FEED), warehouse.customers, warehouse.categories
    )


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed transactions that cannot be loaded and return them with their rejection reasons."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    deliveries.quarantine_transactions(
        warehouse, warehouse.read(TRANSACTION_FEED), warehouse.read(CUSTOMER_FEED)
    )
    return warehouse.read(REJECTED_TRANSACTIONS).select(
        *TRANSACTION_FEED.columns, "reason"
    )


def load_warehouse_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds incrementally and return the appended fact rows with their customer IDs."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    first_new_key = warehouse.next_transaction_key()
    load_rows(
        warehouse, warehouse.read(CUSTOMER_FEED), warehouse.read(TRANSACTION_FEED)
    )
    appended = warehouse.fact.filter(col("transaction_key") >= first_new_key)
    return lookup_join(
        appended,
        warehouse.customers.select("customer_key", "customer_id"),
        "customer_key",
    ).select(
        "transaction_key",
        "transaction_id",
        "date_key",
        "customer_id",
        "category_key",
        "amount",
        "channel",
        "txn_date",
    )


def load_deliveries_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each transaction delivery atomically and return its outcome."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    return deliveries.load_deliveries(warehouse, warehouse.read(TRANSACTION_FEED))


def retry_skipped_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry transactions held for late-arriving customers and return them with their release dates, if any."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    deliveries.retry_skipped_transactions(
        warehouse, warehouse.read(TRANSACTION_FEED), warehouse.read(CUSTOMER_FEED)
    )
    deferred = warehouse.read(deliveries.RELEASED_TABLE).unionByName(
        warehouse.read(deliveries.WAITING_TABLE)
    )
    return deferred.drop("category", "channel")


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transaction ID in the feed as new, conflicting, resent or changed."""
    warehouse = Warehouse(spark, data_dir)
    return feeds.reconcile_feed(warehouse.read(TRANSACTION_FEED), warehouse.fact)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's transaction delays and the number of past months affected by late-arriving rows."""
    return feeds.delivery_lateness(Warehouse(spark, data_dir).read(TRANSACTION_FEED))


def dedupe_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table and return each removed duplicate with the key of the retained row."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    maintenance.dedupe_fact(warehouse)
    duplicates = warehouse.read(REMOVED_DUPLICATES)
    return duplicates.select(
        "transaction_key",
        "kept_key",
        "transaction_id",
        "customer_key",
        "txn_date",
        "amount",
    )


def refresh_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction feed, merge it into the persisted customer activity summary and return the summary."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    summary_path = (warehouse.root / "customer_activity").path
    refresh.refresh_customer_activity(warehouse, summary_path)
    load_rows(warehouse, transactions=warehouse.read(TRANSACTION_FEED))
    return refresh.refresh_customer_activity(warehouse, summary_path)


def refresh_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction feed and return the persisted monthly report with the affected months restated."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    report_path = (warehouse.root / "monthly_trends").path
    refresh.refresh_monthly_trends(warehouse, report_path)
    load_rows(warehouse, transactions=warehouse.read(TRANSACTION_FEED))
    return refresh.refresh_monthly_trends(warehouse, report_path)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply redelivered corrections and return old values from the audit log with new values from the fact table."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    maintenance.apply_corrections(warehouse, warehouse.read(TRANSACTION_FEED))
    audit_log = warehouse.read(CORRECTIONS).drop(
        "transaction_id", "customer_key", "new_txn_date", "new_amount"
    )
    corrected_fact = warehouse.fact.withColumnsRenamed(
        {"txn_date": "new_txn_date", "amount": "new_amount"}
    )
    return lookup_join(corrected_fact, audit_log, "transaction_key", "inner").select(
        "transaction_key",
        "transaction_id",
        "customer_id",
        "old_txn_date",
        "new_txn_date",
        "old_amount",
        "new_amount",
        "date_key",
        "delivered_on",
    )


def point_in_time_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich fact and feed rows with the customer's segment, score and loan status as of the transaction date."""
    warehouse = Warehouse(spark, data_dir)
    feed = warehouse.read(TRANSACTION_FEED)
    customers = warehouse.customers
    customer_versions = customer_history(customers, warehouse.read(CUSTOMER_FEED))
    return history.point_in_time_transactions(
        warehouse.fact, feed, customers, customer_versions
    )


def repair_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot both persisted summaries by month after each recovery stage: load, roll back, deduplicate, reload."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    feed = warehouse.read(TRANSACTION_FEED)
    stages = [
        lambda: load_rows(warehouse, transactions=feed, name="first attempt"),
        lambda: maintenance.undo_load(warehouse, "first attempt"),
        lambda: maintenance.dedupe_fact(warehouse),
        lambda: load_rows(warehouse, transactions=feed, name="second attempt"),
    ]
    _refresh_summaries(warehouse)
    snapshots = []
    for stage_no, stage in enumerate(stages, 1):
        first_new_key = warehouse.next_transaction_key()
        stage()
        snapshots.append(
            _snapshot_monthly_metrics(warehouse, first_new_key).select(
                lit(stage_no).alias("stage_no"), "*"
            )
        )
    return union_all(snapshots)


def _refresh_summaries(warehouse: Warehouse) -> list[DataFrame]:
    return run_concurrently(
        warehouse.spark,
        lambda: refresh.refresh_monthly_trends(
            warehouse, (warehouse.root / "monthly_trends").path
        ),
        lambda: refresh.refresh_customer_activity(
            warehouse, (warehouse.root / "customer_activity").path
        ),
    )


def _snapshot_monthly_metrics(warehouse: Warehouse, first_new_key: int) -> DataFrame:
    """Return the refreshed summaries and the range of new keys per month.

    The result is checkpointed because the next change to the warehouse moves the underlying files.
    """
    trends, activity = _refresh_summaries(warehouse)
    last_seen = activity.groupBy(trunc_to_month("last_txn_date").alias("month")).agg(
        count("*").alias("last_seen_customers"),
        F.sum("total_transactions").alias("last_seen_transactions"),
    )
    new_key_ranges = (
        warehouse.fact.filter(col("transaction_key") >= first_new_key)
        .groupBy(trunc_to_month("txn_date").alias("month"))
        .agg(
            F.min("transaction_key").alias("first_new_key"),
            F.max("transaction_key").alias("last_new_key"),
        )
    )
    return checkpoint(
        trends.select("month", "total_transactions", "active_customers", "total_spend")
        .join(last_seen, "month", "left")
        .fillna(0, subset=["last_seen_customers", "last_seen_transactions"])
        .join(new_key_ranges, "month", "left")
    )
