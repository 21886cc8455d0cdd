"""Plans for profiling customer attributes and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import overview, profiling
from tallyhouse.schema import (
    CUSTOMER_FEED,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    FACT_TRANSACTION,
    TRANSACTION_FEED,
)
from tallyhouse.sources.tables import read_with_inferred_schema
from tallyhouse.sources.warehouse import Warehouse


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, stored column types and null counts for the warehouse tables and both feeds."""
    tables = (
        DIM_CUSTOMER,
        DIM_CATEGORY,
        FACT_TRANSACTION,
        CUSTOMER_FEED,
        TRANSACTION_FEED,
    )
    existing = filter(Warehouse(spark, data_dir).has, tables)
    return profiling.table_profile(
        {
            table.name: read_with_inferred_schema(spark, table, data_dir)
            for table in existing
        }
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the customer dimension's row count, column types, null counts and summary statistics."""
    return profiling.customer_profile(
        read_with_inferred_schema(spark, DIM_CUSTOMER, data_dir)
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the customer columns that contain nulls."""
    return profiling.missing_values(Warehouse(spark, data_dir).customers)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the customer measures to two decimal places."""
    return profiling.numeric_summary(
        Warehouse(spark, data_dir).customers, profiling.CUSTOMER_MEASURES
    )


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the customer measures and transaction amounts."""
    warehouse = Warehouse(spark, data_dir)
    customer_summary = profiling.approx_numeric_summary(
        warehouse.customers, profiling.CUSTOMER_MEASURES
    )
    return customer_summary.unionByName(
        profiling.approx_numeric_summary(warehouse.fact, ["amount"])
    )


def central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median of customer age, credit score and income."""
    return profiling.central_tendency(
        Warehouse(spark, data_dir).customers, list(profiling.HISTOGRAM_MARKERS)
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram with 20 equal-width bins for each customer measure."""
    return profiling.histogram(
        Warehouse(spark, data_dir).customers, profiling.CUSTOMER_MEASURES
    )


def customer_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of customer age, credit score and income, each with a mean or median marker."""
    return profiling.customer_histograms(Warehouse(spark, data_dir).customers)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values in the categorical and boolean customer columns to help detect inconsistent spellings."""
    flags = (
        "credit_tier",
        "has_active_loan",
        "overdraft_protection",
        "is_online_banking",
    )
    return profiling.value_counts(
        Warehouse(spark, data_dir).customers,
        profiling.CUSTOMER_CATEGORICAL_COLUMNS + flags,
    )


def customer_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers for each value of income segment, account type and employment status."""
    counts = profiling.value_counts(
        Warehouse(spark, data_dir).customers, profiling.CUSTOMER_CATEGORICAL_COLUMNS
    )
    return counts.withColumnRenamed("frequency", "customers")


def customer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between customer measures, transaction count and total spend."""
    warehouse = Warehouse(spark, data_dir)
    return overview.customer_correlations(warehouse.fact, warehouse.customers)
