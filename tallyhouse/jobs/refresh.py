"""Incrementally refresh summary tables as loads append fact rows and repairs delete or correct them.

Keys increase monotonically across loads, and every repair is assigned its own key. A summary's
version is its high-water mark: the highest key it has processed. A refresh reads only the changes
above that key, so rerunning it is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.activity import customer_activity, merge_summaries
from tallyhouse.operators.corrections import get_affected_dates
from tallyhouse.operators.filters import collect_months, filter_by_months
from tallyhouse.operators.trends import monthly_trends
from tallyhouse.primitives.folders import HadoopPath
from tallyhouse.primitives.joins import prefilter_by_keys
from tallyhouse.primitives.scratch import checkpoint
from tallyhouse.schema import (
    CORRECTIONS,
    FACT_TRANSACTION,
    REMOVED_DUPLICATES,
    ROLLED_BACK_TRANSACTIONS,
)
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.warehouse import Warehouse


def refresh_customer_activity(warehouse: Warehouse, path: str) -> DataFrame:
    """Create or update the per-customer activity summary at ``path``, and return it.

    New rows and removed duplicates are merged as deltas. First and last dates cannot be retracted, so
    customers with a rolled-back or corrected row are recomputed from the fact table.
    """
    summary = VersionedTable(HadoopPath(warehouse.spark, path))
    last_processed_key = summary.version()
    high_water_mark = _get_high_water_mark(warehouse)
    if last_processed_key is None:
        return summary.write(customer_activity(warehouse.fact), high_water_mark)
    if high_water_mark <= last_processed_key:
        return summary.read()
    added, removed = map(
        customer_activity, _get_changes_since(warehouse, last_processed_key)
    )
    # Deduplication retains a matching row, so removing a duplicate never changes a first or last date.
    retractions = removed.withColumns(
        {name: -col(name) for name in ("total_transactions", "total_spend")}
    )
    merged = merge_summaries(added.unionByName(retractions).unionByName(summary.read()))
    modified = _get_modified_since(warehouse, last_processed_key)
    if not modified.isEmpty():
        stale_keys = checkpoint(modified.select("customer_key").distinct())
        recomputed = customer_activity(
            prefilter_by_keys(warehouse.fact, stale_keys, "customer_key")
        ).join(stale_keys, "customer_key")
        merged = merged.join(stale_keys, "customer_key", "left_anti").unionByName(
            recomputed
        )
    return summary.write(merged, high_water_mark)


def refresh_monthly_trends(warehouse: Warehouse, path: str) -> DataFrame:
    """Create or update the monthly report at ``path``, and return it.

    Distinct customer counts are not additive, so each month with a new, late-arriving, corrected or removed
    row is recomputed and marked ``restated``. The other months are neither rescanned nor recomputed.
    """
    report = VersionedTable(HadoopPath(warehouse.spark, path))
    last_processed_key = report.version()
    high_water_mark = _get_high_water_mark(warehouse)
    if last_processed_key is None:
        report.write(
            monthly_trends(warehouse.fact).withColumn("restated", lit(False)),
            high_water_mark,
        )
    elif high_water_mark > last_processed_key:
        added, removed = _get_changes_since(warehouse, last_processed_key)
        modified = _get_modified_since(warehouse, last_processed_key)
        affected_months = collect_months(
            added.unionByName(removed).select(*modified.columns).unionByName(modified)
        )
        unchanged = (
            report.read()
            .filter(~col("month").isin(affected_months))
            .withColumn("restated", lit(False))
        )
        restated = monthly_trends(
            filter_by_months(warehouse.fact, affected_months)
        ).withColumn("restated", lit(True))
        report.write(unchanged.unionByName(restated), high_water_mark)
    return report.read().orderBy("month")


def _get_high_water_mark(warehouse: Warehouse) -> int:
    """Return the last key issued. Raise during a partial publish, when it would cover rows not yet readable."""
    if warehouse.is_changing():
        raise RuntimeError(
            f"a change to {warehouse.root} is not fully published; let it finish or run it again"
        )
    return warehouse.next_transaction_key() - 1


def _get_changes_since(
    warehouse: Warehouse, since_key: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fact rows added after ``since_key`` and the earlier rows removed as duplicates after it."""
    is_new = col("transaction_key") > since_key
    removed = warehouse.read_or_empty(REMOVED_DUPLICATES).filter(
        ~is_new & (col("repair_key") > since_key)
    )
    return warehouse.fact.filter(is_new).select(
        *FACT_TRANSACTION.columns
    ), removed.select(*FACT_TRANSACTION.columns)


def _get_modified_since(warehouse: Warehouse, since_key: int) -> DataFrame:
    """Return the customer keys and dates of rows up to ``since_key`` that were rolled back or corrected after it."""
    is_modified = (col("transaction_key") <= since_key) & (
        col("repair_key") > since_key
    )
    rolled_back = (
        warehouse.read_or_empty(ROLLED_BACK_TRANSACTIONS)
        .filter(is_modified)
        .select("customer_key", "txn_date")
    )
    return rolled_back.unionByName(
        get_affected_dates(warehouse.read_or_empty(CORRECTIONS).filter(is_modified))
    )
