"""Plans for building dimension tables and loading the customer feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.jobs import maintenance
from tallyhouse.jobs.load import load_rows
from tallyhouse.operators import dimensions, households
from tallyhouse.schema import CUSTOMER_FEED, TRANSACTION_FEED
from tallyhouse.sources.warehouse import Warehouse


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with daily fact row counts to help detect missing days."""
    txn_counts = (
        Warehouse(spark, data_dir)
        .fact.groupBy("date_key")
        .agg(count("*").alias("transactions"))
    )
    return (
        dimensions.build_dim_date(spark)
        .join(txn_counts, "date_key", "left")
        .fillna(0, subset=["transactions"])
    )


def build_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default category dimension with the feed's transaction count per category."""
    feed = Warehouse(spark, data_dir).read(TRANSACTION_FEED)
    categories = dimensions.build_dim_category(spark)
    txn_counts = feed.groupBy(col("category").alias("category_name")).agg(
        count("*").alias("transactions")
    )
    return categories.join(txn_counts, "category_name", "left").select(
        *categories.columns, coalesce("transactions", lit(0)).alias("transactions")
    )


def income_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the income segment for each customer feed record."""
    feed = Warehouse(spark, data_dir).read(CUSTOMER_FEED)
    return dimensions.income_segment(
        feed.select("line_no", "customer_id", "annual_income")
    )


def credit_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each customer's credit tier from their credit score."""
    return dimensions.credit_tier(
        Warehouse(spark, data_dir).customers.select("customer_id", "credit_score")
    )


def credit_tier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's supplied credit tier with the tier derived from their credit score."""
    return dimensions.credit_tier_audit(Warehouse(spark, data_dir).customers)


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every customer feed record to the dimension schema."""
    return dimensions.conform_customers(
        Warehouse(spark, data_dir).read(CUSTOMER_FEED), keep=["line_no"]
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw feed record for each customer not yet in the dimension."""
    warehouse = Warehouse(spark, data_dir)
    feed = warehouse.read(CUSTOMER_FEED).filter(col("customer_id").isNotNull())
    return dimensions.insert_if_absent(
        warehouse.customers, feed, ["customer_id"], ["line_no"]
    )


def insert_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new customers to a working copy of the dimension and return it."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    load_rows(warehouse, customers=warehouse.read(CUSTOMER_FEED))
    return warehouse.customers


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed records into a working copy of the dimension and return it with each row's outcome."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    return maintenance.upsert_customers(warehouse, warehouse.read(CUSTOMER_FEED))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history, with effective date ranges, from the dimension and the feed."""
    warehouse = Warehouse(spark, data_dir)
    return dimensions.customer_history(
        warehouse.customers, warehouse.read(CUSTOMER_FEED)
    )


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group feed customers into connected components by shared email or phone."""
    return households.linked_customers(Warehouse(spark, data_dir).read(CUSTOMER_FEED))
