"""Plans for clustering, nearest-neighbour search, forecasting and prediction on warehouse data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DateLike, month_start, to_date
from tallyhouse.functions.labels import CHURN_DAYS
from tallyhouse.models import (
    categories,
    clusters,
    forecasts,
    lookalikes,
    personas,
    predictions,
)
from tallyhouse.plans.periods import FIRST_SNAPSHOT, REPORT_DATE
from tallyhouse.sources.warehouse import Warehouse


def rfm_clusters(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value."""
    return clusters.rfm_clusters(Warehouse(spark, data_dir).fact, as_of)


def spending_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each customer with debits as a mixture of five personas learned from category and channel usage."""
    warehouse = Warehouse(spark, data_dir)
    return personas.spending_personas(
        warehouse.fact, warehouse.customers, warehouse.categories
    )


def lookalike_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar borrowers for each customer without a loan."""
    return lookalikes.find_lookalike_borrowers(Warehouse(spark, data_dir).customers)


def loan_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's loan propensity based on existing borrowers."""
    return predictions.predict_loan_propensity(Warehouse(spark, data_dir).customers)


def ranked_leads(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Rank loan leads for outreach by priority, then by propensity."""
    warehouse = Warehouse(spark, data_dir)
    return predictions.rank_loan_leads(warehouse.fact, warehouse.customers, as_of)


def churn_prediction(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Return each customer's churn probability at a cutoff 90 days before `as_of`, with the actual outcome."""
    warehouse = Warehouse(spark, data_dir)
    cutoff_date = to_date(as_of) - timedelta(days=CHURN_DAYS[-1])
    return predictions.predict_churn(warehouse.fact, warehouse.customers, cutoff_date)


def churn_prediction_lift(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Compute the share of churned customers captured by the top deciles of predicted churn probability."""
    return predictions.lift_by_decile(
        churn_prediction(spark, data_dir, as_of), "churn_probability", "churned"
    )


def customer_spend_prediction(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Backtest predicted against actual spend per customer over the last three months."""
    warehouse = Warehouse(spark, data_dir)
    return predictions.predict_customer_spend(
        warehouse.fact, warehouse.customers, month_start(as_of, -3)
    )


def category_spend_forecast(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Backtest forecast against actual spend per category over the last six months."""
    warehouse = Warehouse(spark, data_dir)
    return forecasts.category_spend_forecast(
        warehouse.fact, warehouse.categories, month_start(as_of, -6)
    )


def churn_projection(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE
) -> DataFrame:
    """Project the churn status distribution over the next twelve months."""
    return forecasts.churn_projection(
        Warehouse(spark, data_dir).fact, FIRST_SNAPSHOT, as_of
    )


def category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for uncategorised transactions and for a holdout set used to evaluate the model."""
    warehouse = Warehouse(spark, data_dir)
    return categories.suggest_categories(warehouse.fact, warehouse.categories)
