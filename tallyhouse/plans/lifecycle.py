"""Plans for churn, loan leads and other customer lifecycle reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DateLike
from tallyhouse.operators import activity, churn, lifecycle, overview
from tallyhouse.plans.periods import FIRST_SNAPSHOT, REPORT_DATE
from tallyhouse.schema import CALENDAR
from tallyhouse.sources.warehouse import Warehouse


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last transaction dates, transaction count and total spend."""
    return activity.customer_activity(Warehouse(spark, data_dir).fact)


def churn_flags(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Classify each customer with transactions as active, slipping, at risk or churned."""
    warehouse = Warehouse(spark, data_dir)
    return churn.churn_flags(warehouse.fact, warehouse.customers, as_of)


def churn_status_counts(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Count customers per status for the churn chart."""
    return overview.churn_status_counts(churn_flags(spark, data_dir, as_of))


def credit_by_churn(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Compute the mean credit score per churn status."""
    return overview.credit_by_churn(
        churn_flags(spark, data_dir, as_of), Warehouse(spark, data_dir).customers
    )


def risk_value_overview(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Combine the churn and RFM segment chart data into one table."""
    warehouse = Warehouse(spark, data_dir)
    return overview.risk_value_overview(warehouse.fact, warehouse.customers, as_of)


def winback_list(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Return the top 100 at-risk customers by spend in each income segment."""
    warehouse = Warehouse(spark, data_dir)
    return churn.winback_list(warehouse.fact, warehouse.customers, as_of)


def churn_status_history(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Count churn status transitions between month-start snapshots."""
    return churn.churn_status_history(
        Warehouse(spark, data_dir).fact, FIRST_SNAPSHOT, as_of
    )


def dormancy_spells(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Find inactivity periods that reach the churn threshold, with the reactivation date if any."""
    return churn.dormancy_spells(Warehouse(spark, data_dir).fact, as_of)


def rolling_active_customers(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Count active customers over trailing 1-, 30-, 60- and 90-day windows for each date."""
    return churn.rolling_active_customers(
        Warehouse(spark, data_dir).fact, CALENDAR.start, as_of
    )


def customer_tenure(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Return tenure in months, average monthly transactions and churn status for each customer with transactions."""
    warehouse = Warehouse(spark, data_dir)
    return lifecycle.customer_tenure(warehouse.fact, warehouse.customers, as_of)


def cross_sell(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Return established, active, creditworthy customers without a loan as leads in three priority tiers."""
    warehouse = Warehouse(spark, data_dir)
    return lifecycle.cross_sell(warehouse.fact, warehouse.customers, as_of)


def account_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts activated within 30 days and accounts never used, by opening month."""
    warehouse = Warehouse(spark, data_dir)
    return lifecycle.account_activation(warehouse.fact, warehouse.customers)


def customer_survival(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of customer lifetimes per income segment."""
    warehouse = Warehouse(spark, data_dir)
    return lifecycle.customer_survival(warehouse.fact, warehouse.customers, as_of)


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each customer's end-of-day balances from their current balance."""
    warehouse = Warehouse(spark, data_dir)
    return lifecycle.daily_balances(warehouse.fact, warehouse.customers)


def customer_360(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Build the customer 360 view for relationship managers, with one row per customer."""
    warehouse = Warehouse(spark, data_dir)
    return overview.customer_360(
        warehouse.fact, warehouse.customers, warehouse.categories, as_of
    )
