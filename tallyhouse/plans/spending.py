"""Spending and transaction volume reports by period, segment, category and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DateLike
from tallyhouse.operators import spending, trends
from tallyhouse.plans.periods import SPEND_END, SPEND_START
from tallyhouse.primitives.scratch import new_scratch_folder
from tallyhouse.sources.tables import write_table
from tallyhouse.sources.warehouse import Warehouse


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, active customers, spending and income by month."""
    return trends.monthly_trends(Warehouse(spark, data_dir).fact)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year spending growth per category."""
    warehouse = Warehouse(spark, data_dir)
    return trends.monthly_growth(warehouse.fact, warehouse.categories)


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity, spending and income by year, quarter, month and weekday in one table."""
    return trends.calendar_rollup(Warehouse(spark, data_dir).fact)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per month, quarter and year from persisted monthly sketches."""
    sketches = trends.monthly_sketches(Warehouse(spark, data_dir).fact)
    return trends.approx_active_customers(
        write_table(sketches, new_scratch_folder(spark, "sketches"))
    )


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 0.1% of a year's transactions, which skew that year's averages."""
    return trends.heavy_customers(Warehouse(spark, data_dir).fact)


def segment_spend(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = SPEND_START,
    end: DateLike = SPEND_END,
) -> DataFrame:
    """Aggregate spending by income segment within a date range."""
    warehouse = Warehouse(spark, data_dir)
    return spending.segment_spend(warehouse.fact, warehouse.customers, start, end)


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total and mean of spending per category, with chart values and labels."""
    warehouse = Warehouse(spark, data_dir)
    return spending.category_spend_millions(
        spending.category_spend(warehouse.fact, warehouse.categories)
    )


def category_spend_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the category chart columns: spending in millions and the labels."""
    return category_spend(spark, data_dir).select(
        "category_name", "spend_millions", "total_label", "avg_label"
    )


def spend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distribution statistics of debit amounts per category."""
    warehouse = Warehouse(spark, data_dir)
    return spending.spend_distribution(warehouse.fact, warehouse.categories)


def customer_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each customer's spending by category and rank the categories."""
    warehouse = Warehouse(spark, data_dir)
    return spending.customer_category_mix(
        warehouse.fact, warehouse.customers, warehouse.categories
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of monthly spending."""
    return spending.channel_mix(Warehouse(spark, data_dir).fact)


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by income segment, category group and channel, including all subtotals."""
    warehouse = Warehouse(spark, data_dir)
    return spending.spend_cube(
        warehouse.fact, warehouse.customers, warehouse.categories
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer decile's share of total spending."""
    return spending.spend_concentration(Warehouse(spark, data_dir).fact)
