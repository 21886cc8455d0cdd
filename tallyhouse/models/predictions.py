"""Customer-level predictions of churn, loan propensity and future spend.

Each model trains on 80% of customers and scores all of them. The output includes the actual outcome
and the ``held_out`` flag, so a model can be evaluated from its output alone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asinh,
    avg,
    col,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    posexplode,
    trim,
    when,
)

from tallyhouse.functions import money
from tallyhouse.functions.dates import DateLike, days_since, to_date
from tallyhouse.functions.labels import CHURN_DAYS
from tallyhouse.models.regression import fit_and_score, is_holdout
from tallyhouse.operators.filters import drop_null_customers
from tallyhouse.operators.lifecycle import cross_sell
from tallyhouse.primitives.ranking import assign_surrogate_keys, assign_ntile_buckets

# Values of these categorical columns are one-hot encoded if they occur in at least this share of training rows.
_LABEL_COLUMNS = ("employment_status", "account_type")
_MIN_CATEGORY_FREQUENCY = 0.005

# Lookback windows, in days, for the transaction count and spend features.
_COUNT_WINDOW_DAYS = (14, 30, 60, 90, 180, 365)
_SPEND_WINDOW_DAYS = (90, 365)


def predict_churn(
    fact: DataFrame, dim_customer: DataFrame, cutoff: DateLike
) -> DataFrame:
    """Predict the probability of no transactions after ``cutoff`` for each customer who had not churned by then.

    Choose a cutoff 90 days in the past so that the outcomes are known.
    """
    cutoff = to_date(cutoff)
    customers = _aggregate_customer_history(
        fact, dim_customer, cutoff, (F.max("txn_date") <= cutoff).alias("churned")
    ).filter(col("days_silent") < CHURN_DAYS[-1])
    keep_cols = ["customer_id", "days_silent", "churned", "held_out"]
    scored = fit_and_score(
        customers,
        keep_cols,
        _behavioural_features(),
        _training_label(col("churned")),
        "binomial",
    )
    return scored.withColumnRenamed("prediction", "churn_probability")


def predict_customer_spend(
    fact: DataFrame, dim_customer: DataFrame, start: DateLike, months: int = 3
) -> DataFrame:
    """Predict each existing customer's spend in the ``months`` from ``start``, alongside actual and prior-period spend.

    The target is log-transformed, so the model predicts a typical amount and the largest accounts do not dominate.
    """
    start = to_date(start)

    def spend_between(start_offset: int, end_offset: int) -> Column:
        period_start = add_months(lit(start), start_offset)
        period_end = add_months(lit(start), end_offset)
        in_period = (col("txn_date") >= period_start) & (col("txn_date") < period_end)
        return money.coalesce_zero(money.total(when(in_period, money.debit_amount())))

    outcomes = [
        spend_between(-months, 0).alias("previous_spend"),
        spend_between(0, months).alias("actual_spend"),
    ]
    customers = _aggregate_customer_history(
        fact, dim_customer, start - timedelta(days=1), *outcomes
    )
    keep_cols = ["customer_id", "previous_spend", "actual_spend", "held_out"]
    scored = fit_and_score(
        customers,
        keep_cols,
        _behavioural_features(),
        _training_label(log1p("actual_spend")),
        "gaussian",
    )
    return scored.select(
        *keep_cols, expm1(greatest("prediction", lit(0.0))).alias("predicted_spend")
    )


def predict_loan_propensity(dim_customer: DataFrame) -> DataFrame:
    """Predict the probability of holding a loan from customer attributes. High scorers without a loan are leads."""
    customers = dim_customer.withColumn("held_out", is_holdout("customer_id"))
    keep_cols = ["customer_id", "has_active_loan", "held_out"]
    label = _training_label(col("has_active_loan"))
    features = _attribute_features() + _one_hot_features(
        customers.filter(label.isNotNull())
    )
    scored = fit_and_score(customers, keep_cols, features, label, "binomial")
    return scored.withColumnRenamed("prediction", "propensity")


def rank_loan_leads(
    fact: DataFrame, dim_customer: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Rank loan leads into a single call list, by priority and then by descending propensity."""
    leads = cross_sell(fact, dim_customer, as_of).join(
        predict_loan_propensity(dim_customer), "customer_id"
    )
    selected = leads.select(
        "customer_id", "customer_name", "cross_sell_priority", "propensity"
    )
    sort_cols = ["cross_sell_priority", "reluctance", "customer_id"]
    ranked = assign_surrogate_keys(
        selected.withColumn("reluctance", -col("propensity")), "call_order", sort_cols
    )
    return ranked.drop("reluctance")


def lift_by_decile(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Evaluate predicted probabilities on the holdout set by decile, highest probability first.

    Compare ``predicted_rate`` with ``actual_rate`` to check calibration. ``captured_pct`` is the
    cumulative gain: the percentage of all positive outcomes up to and including each decile.
    """
    holdout = scored.filter(col("held_out") & col(label_col).isNotNull()).select(
        "customer_id", score_col, label_col
    )
    deciles = (
        assign_ntile_buckets(holdout, {"decile": -col(score_col)}, "customer_id", 10)
        .groupBy("decile")
        .agg(
            count("*").alias("customers"),
            count_if(label_col).alias("outcomes"),
            avg(score_col).alias("predicted_rate"),
            avg(col(label_col).cast("int")).alias("actual_rate"),
        )
    )
    # Unpartitioned windows are safe here because there are only ten rows.
    cumulative, total = (
        F.sum("outcomes").over(window)
        for window in (Window.orderBy("decile"), Window.partitionBy())
    )
    return deciles.withColumn("captured_pct", money.percent(cumulative, total)).orderBy(
        "decile"
    )


def _training_label(outcome: Column) -> Column:
    return when(~col("held_out"), outcome)


def _aggregate_customer_history(
    fact: DataFrame, dim_customer: DataFrame, cutoff: date, *outcomes: Column
) -> DataFrame:
    """Aggregate history through ``cutoff`` for customers who transacted by then. Only ``outcomes`` use later rows."""
    days_ago = col("days_ago")
    debit = col("debit")
    is_past = col("txn_date") <= cutoff
    return (
        drop_null_customers(fact)
        .withColumn("days_ago", when(is_past, days_since("txn_date", cutoff)))
        .withColumn("debit", when(is_past, money.debit_amount().cast("double")))
        .groupBy("customer_key")
        .agg(
            F.min(days_ago).alias("days_silent"),
            F.max(days_ago).alias("days_known"),
            count(days_ago).alias("transactions"),
            F.sum(debit).alias("spend"),
            avg(log(debit + 1)).alias("debit_size"),
            *[
                count_if(days_ago < days).alias(f"transactions_{days}")
                for days in _COUNT_WINDOW_DAYS
            ],
            *[
                F.sum(when(days_ago < days, debit)).alias(f"spend_{days}")
                for days in _SPEND_WINDOW_DAYS
            ],
            *outcomes,
        )
        .filter(col("transactions") > 0)
        .fillna(
            0.0,
            subset=[
                "spend",
                "debit_size",
                *[f"spend_{days}" for days in _SPEND_WINDOW_DAYS],
            ],
        )
        .join(dim_customer, "customer_key")
        .withColumn("held_out", is_holdout("customer_id"))
    )


def _behavioural_features() -> list[Column]:
    """Build features from the output of ``_aggregate_customer_history``.

    Inactivity is measured as the number of transactions missed at the customer's usual rate.
    """
    daily_rate = (col("transactions") + 1) / (
        col("days_known") - col("days_silent") + 30
    )
    missed_txns = col("days_silent") * daily_rate
    activity_score = 1 / (1 + exp(least(missed_txns, lit(50.0)) - 3))
    return [
        *map(
            log1p, ["days_silent", "days_known", "transactions", "spend", missed_txns]
        ),
        *[log1p(f"transactions_{days}") for days in _COUNT_WINDOW_DAYS],
        *[log1p(f"spend_{days}") for days in _SPEND_WINDOW_DAYS],
        col(f"spend_{_SPEND_WINDOW_DAYS[0]}") > 0,
        log(daily_rate),
        col("debit_size"),
        activity_score,
        activity_score * log1p(daily_rate * 90),
        activity_score * col("debit_size"),
        asinh("annual_income"),
        *map(
            col, ["credit_score", "risk_score", "has_active_loan", "is_online_banking"]
        ),
    ]


def _attribute_features() -> list[Column]:
    """Build features from customer attributes.

    Age is piecewise linear with knots at 35 and 60. ``asinh`` is a log-like transform that handles negative balances.
    """
    age = when(col("age").between(16, 110), col("age"))
    return [
        age,
        *[F.abs(age - knot) for knot in (35, 60)],
        *[
            asinh(col(name) / 500)
            for name in ("annual_income", "current_balance", "mortgage_balance")
        ],
        col("mortgage_balance") > 0,
        *map(
            col,
            ["credit_score", "risk_score", "overdraft_protection", "is_online_banking"],
        ),
    ]


def _one_hot_features(train_df: DataFrame) -> list[Column]:
    """One-hot encode the frequent categorical values in the training set, ignoring case and surrounding spaces."""
    normalized = [lower(trim(name)) for name in _LABEL_COLUMNS]
    grouped = train_df.select(
        posexplode(array(*normalized)).alias("column_no", "label")
    ).groupBy("column_no", "label")
    frequent = (
        grouped.count()
        .dropna()
        .filter(col("count") >= _MIN_CATEGORY_FREQUENCY * train_df.count())
    )
    return [
        normalized[col_index] == value
        for col_index, value, _ in sorted(frequent.collect())
    ]
