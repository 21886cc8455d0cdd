"""Plans for recency, frequency and monetary value (RFM) analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DateLike, month_start
from tallyhouse.operators import overview, rfm
from tallyhouse.plans.periods import REPORT_DATE
from tallyhouse.sources.warehouse import Warehouse

_A_YEAR_EARLIER = month_start(REPORT_DATE, -12)


def rfm_metrics(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Return the last debit date, recency in days, debit count and total spend for each customer with debits."""
    return rfm.rfm_metrics(Warehouse(spark, data_dir).fact, as_of)


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Compute exact RFM quintile scores, the total score and the segment for each customer with debits."""
    return rfm.rfm_scores(rfm_metrics(spark, data_dir, as_of))


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries. Tied values get the same score."""
    return rfm.approx_rfm_scores(
        rfm_metrics(spark, data_dir, as_of).drop("last_txn_date")
    ).drop("rfm_segment")


def rfm_segments(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Return the RFM scores and segment for each customer with debits, highest score first."""
    warehouse = Warehouse(spark, data_dir)
    return rfm.rfm_segments(warehouse.fact, warehouse.customers, as_of)


def rfm_summary(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Return the count and percentage of scored customers in each RFM segment."""
    return rfm.rfm_summary(Warehouse(spark, data_dir).fact, as_of)


def rfm_segment_counts(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Count customers per segment in `rfm_segments` for the segment chart."""
    return overview.rfm_segment_counts(rfm_segments(spark, data_dir, as_of))


def rfm_churn_matrix(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Aggregate customer count and spend by RFM segment and churn status to show the value being lost to churn."""
    return rfm.rfm_churn_matrix(Warehouse(spark, data_dir).fact, as_of)


def rfm_migration(
    spark: SparkSession,
    data_dir: str,
    earlier: DateLike = _A_YEAR_EARLIER,
    as_of: DateLike = REPORT_DATE,
) -> DataFrame:
    """Count customers by RFM segment transition between `earlier` and `as_of`."""
    return rfm.rfm_migration(Warehouse(spark, data_dir).fact, earlier, as_of)
