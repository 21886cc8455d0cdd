"""Batch job that builds and publishes the reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions import money
from tallyhouse.functions.dates import DateLike, trunc_to_month, to_date
from tallyhouse.jobs.load import load_warehouse
from tallyhouse.operators import churn, cohorts, lifecycle, rfm, spending, trends
from tallyhouse.operators.activity import customer_summary, merge_summaries
from tallyhouse.primitives.concurrency import shared, run_concurrently
from tallyhouse.primitives.folders import HadoopPath
from tallyhouse.primitives.frames import literal_rows, union_all
from tallyhouse.primitives.scratch import temporary_folder
from tallyhouse.sources.changes import (
    StagedChange,
    publish_committed_changes,
    list_published_changes,
)
from tallyhouse.sources.csv_files import Paths
from tallyhouse.sources.tables import write_table
from tallyhouse.sources.warehouse import Warehouse

MANIFEST = "manifest"

# Maps each of the nine reports to the column summed for its control total in the manifest.
CONTROL_COLUMNS = {
    "rfm_segments": "rfm_total",
    "rfm_summary": "customers",
    "cohort_retention": "active_customers",
    "cohort_retention_strict": "active_customers",
    "churn_flags": "total_spend",
    "cross_sell": "annual_income",
    "monthly_trends": "total_spend",
    "segment_spend": "total_spend",
    "category_spend": "total_spend",
}


def publish_reports(
    warehouse: Warehouse,
    as_of: DateLike,
    output_path: str,
    spend_period: tuple[DateLike, DateLike] | None = None,
) -> DataFrame:
    """Write all nine reports, each to its own directory under ``output_path``, and return their manifest.

    Existing reports stay in place until all new ones are staged. An interrupted run resumes with the
    missing reports, provided that its arguments and the warehouse are unchanged.
    ``spend_period`` applies to the segment spend report and defaults to the calendar year before ``as_of``.
    """
    spark, as_of = warehouse.spark, to_date(as_of)
    start, end = spend_period or (
        date(as_of.year - 1, 1, 1),
        date(as_of.year - 1, 12, 31),
    )
    root = HadoopPath(spark, output_path)
    publish_committed_changes(root)
    change = StagedChange(
        root,
        f"run{len(list_published_changes(root)) + 1}_{as_of}_{start}_{end}_{warehouse.size()}",
    )
    with temporary_folder(spark, "reports") as temp_dir:
        builders = _report_builders(warehouse, as_of, start, end, temp_dir)

        def stage_report(name: str) -> DataFrame:
            return (
                change.staged(name)
                if change.has(name)
                else change.replace(name, builders[name]())
            )

        reports = dict(
            zip(
                builders,
                run_concurrently(
                    spark, *[partial(stage_report, name) for name in builders]
                ),
            )
        )
    if not change.has(MANIFEST):
        change.replace(MANIFEST, _build_manifest(reports, as_of))
    change.commit()
    return spark.read.parquet((root / MANIFEST).path)


def csv_to_rfm_segments(
    spark: SparkSession,
    customers_path: Paths,
    transactions_path: Paths,
    warehouse_path: str,
    as_of: DateLike | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Load and validate the CSV files into a warehouse at ``warehouse_path``, then return its RFM segments."""
    load_warehouse(spark, customers_path, transactions_path, warehouse_path, categories)
    warehouse = Warehouse(spark, warehouse_path)
    return rfm.rfm_segments(warehouse.fact, warehouse.customers, as_of)


def _report_builders(
    warehouse: Warehouse,
    as_of: date,
    start: DateLike,
    end: DateLike,
    temp_dir: HadoopPath,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report. The six customer reports share one fact table scan, run on first use."""
    fact = warehouse.fact
    customers = warehouse.customers

    @shared
    def get_monthly_summary() -> DataFrame:
        fact_with_month = fact.withColumn("activity_month", trunc_to_month("txn_date"))
        return write_table(
            customer_summary(fact_with_month, "activity_month"), temp_dir / "months"
        )

    @shared
    def get_summary() -> DataFrame:
        return write_table(merge_summaries(get_monthly_summary()), temp_dir / "summary")

    @shared
    def get_scores() -> DataFrame:
        return rfm.rfm_scores(rfm.rfm_metrics_from_summary(get_summary(), as_of))

    def build_retention(min_txns: int) -> DataFrame:
        return cohorts.retention_from_monthly_counts(
            get_monthly_summary().withColumnRenamed("total_transactions", "txn_count"),
            min_txns,
        )

    return {
        "rfm_segments": lambda: rfm.rfm_segments_from_scores(get_scores(), customers),
        "rfm_summary": lambda: rfm.rfm_summary_from_scores(get_scores()),
        "cohort_retention": lambda: build_retention(1),
        "cohort_retention_strict": lambda: build_retention(cohorts.MIN_ENGAGED_TXNS),
        "churn_flags": lambda: churn.churn_flags_from_activity(
            get_summary(), customers, as_of
        ),
        "cross_sell": lambda: lifecycle.leads_from_activity(
            get_summary(), customers, as_of, lifecycle.is_loan_lead()
        ),
        "monthly_trends": lambda: trends.monthly_trends(fact),
        "segment_spend": lambda: spending.segment_spend(fact, customers, start, end),
        "category_spend": lambda: spending.category_spend_millions(
            spending.category_spend(fact, warehouse.categories)
        ),
    }


def _build_manifest(reports: dict[str, DataFrame], as_of: date) -> DataFrame:
    spark = next(iter(reports.values())).sparkSession
    control_values = union_all(
        df.select(
            lit(name).alias("report"),
            lit(1).alias("line"),
            col(CONTROL_COLUMNS[name]).alias("control"),
        )
        for name, df in reports.items()
    )
    report_names = literal_rows(spark, [(name,) for name in reports], "report string")
    return (
        control_values.unionByName(report_names, allowMissingColumns=True)
        .groupBy("report", lit(as_of).alias("as_of"))
        .agg(
            count("line").alias("row_count"),
            money.coalesce_zero(F.sum("control")).alias("control_total"),
        )
    )
