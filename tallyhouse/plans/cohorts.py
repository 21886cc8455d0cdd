"""Acquisition cohorts, retention and engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cohorts
from tallyhouse.sources.warehouse import Warehouse


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of each customer's first transaction."""
    return cohorts.customer_cohorts(Warehouse(spark, data_dir).fact)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers acquired in each month."""
    return cohorts.cohort_sizes(customer_cohorts(spark, data_dir))


def active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which each customer transacted."""
    return cohorts.active_months(Warehouse(spark, data_dir).fact)


def engaged_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which each customer made at least three transactions."""
    return cohorts.engaged_months(Warehouse(spark, data_dir).fact)


def customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer-month table used by the retention reports, with cohort and engagement flag."""
    return cohorts.customer_months(Warehouse(spark, data_dir).fact)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each cohort that transacts in each of months 0 to 12 after acquisition."""
    return cohorts.cohort_retention(Warehouse(spark, data_dir).fact)


def cohort_retention_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention, counting only customer-months with at least three transactions."""
    return cohorts.cohort_retention_strict(Warehouse(spark, data_dir).fact)


def segment_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention heat map data per income segment and cohort."""
    warehouse = Warehouse(spark, data_dir)
    return cohorts.segment_retention_matrix(warehouse.fact, warehouse.customers)


def cohort_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative spend per acquired customer over each cohort's months 0 to 12."""
    return cohorts.cohort_cumulative_spend(Warehouse(spark, data_dir).fact)


def engagement_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's streaks of consecutive months with at least three transactions."""
    return cohorts.engagement_streaks(Warehouse(spark, data_dir).fact)


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed customers per month."""
    return cohorts.growth_accounting(Warehouse(spark, data_dir).fact)
