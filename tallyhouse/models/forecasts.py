"""Aggregate forecasts of spend per category and of the churn status distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    lit,
    map_from_arrays,
    median,
    months_between,
    posexplode,
    transform,
    try_divide,
    when,
)

from tallyhouse.functions import money
from tallyhouse.functions.columns import sum_of
from tallyhouse.functions.dates import DateLike, month_end, trunc_to_month, month_start
from tallyhouse.functions.labels import CHURN_STATUSES
from tallyhouse.operators.churn import churn_status_history
from tallyhouse.operators.spending import aggregate_spend
from tallyhouse.primitives.scratch import checkpoint


def category_spend_forecast(
    fact: DataFrame,
    dim_category: DataFrame,
    start: DateLike,
    months: int = 6,
    half_life: float = 6.0,
) -> DataFrame:
    """Forecast spend per category for ``months`` months from the month of ``start``, alongside actual spend.

    The forecast is a linear trend times a month-of-year seasonal factor, both fitted on all earlier
    months in which the bank had any spend. Each factor is the median across years, so an outlier month
    does not recur annually. The trend uses exponential weights that halve every ``half_life`` months.
    """
    start = month_start(start)
    transactions = fact.filter(col("txn_date") <= month_end(start, months - 1))
    monthly_spend = checkpoint(
        aggregate_spend(
            transactions, "category_key", trunc_to_month("txn_date").alias("month")
        )
    )
    history = [
        month
        for (month,) in monthly_spend.filter(col("month") < start)
        .select("month")
        .distinct()
        .collect()
    ]
    horizon = [month_start(start, offset) for offset in range(months)]

    step, spend = col("step"), col("known_spend")
    running_window = Window.partitionBy("category_key").orderBy("step")
    series_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def fit_linear_trend(value: Column, weight: Column) -> Column:
        def mean(term: Column) -> Column:
            observed_weight = when(value.isNotNull(), weight)
            return try_divide(
                F.sum(observed_weight * term).over(series_window),
                F.sum(observed_weight).over(series_window),
            )

        variance = mean(step * step) - mean(step) ** 2
        slope = when(
            variance > 1e-6, (mean(step * value) - mean(step) * mean(value)) / variance
        ).otherwise(0.0)
        return mean(value) + slope * (step - mean(step))

    has_spend_to_date = F.count("total_spend").over(running_window) > 0
    seasonal_window = Window.partitionBy("category_key", F.month("month"))
    return (
        dim_category.withColumn("month", explode(lit(history + horizon)))
        .withColumn("step", months_between("month", lit(start)))
        .join(monthly_spend, ["category_key", "month"], "left")
        .withColumn("actual_spend", money.coalesce_zero("total_spend"))
        .withColumn(
            "known_spend",
            when((step < 0) & has_spend_to_date, col("actual_spend").cast("double")),
        )
        .withColumn("rough_trend", fit_linear_trend(spend, lit(1.0)))
        .withColumn(
            "season",
            median(when(col("rough_trend") > 0, spend / col("rough_trend"))).over(
                seasonal_window
            ),
        )
        .withColumn(
            "trend",
            fit_linear_trend(try_divide(spend, "season"), F.pow(2.0, step / half_life)),
        )
        .withColumn(
            "forecast_spend",
            greatest(col("trend") * coalesce("season", lit(1.0)), lit(0.0)),
        )
        .filter(step >= 0)
        .select("category_name", "month", "actual_spend", "forecast_spend")
    )


def churn_projection(
    fact: DataFrame, start: DateLike, end: DateLike, months_ahead: int = 12
) -> DataFrame:
    """Project expected customer counts per churn status, from the ``end`` snapshot to ``months_ahead`` months later.

    Uses a Markov chain with probabilities pooled over all monthly transitions since ``start``. Assumes
    no new customers, and treats a status with no observed outgoing transitions as absorbing.
    """
    snapshot = col("snapshot_date")
    status_indices = range(len(CHURN_STATUSES))

    def count_by_status(condition: Column) -> Column:
        cases = [
            when(condition & (col("churn_status") == status), col("customers"))
            for status in CHURN_STATUSES
        ]
        return array(*[coalesce(F.sum(case), lit(0.0)) for case in cases])

    def count_transitions_from(status: str) -> Column:
        return count_by_status(
            (snapshot > month_start(start)) & (col("previous_status") == status)
        )

    def to_probabilities(counts: Column, src: Column) -> Column:
        total = sum_of(counts[dst] for dst in status_indices)
        return transform(
            counts,
            lambda count, dst: coalesce(
                try_divide(count, total), (dst == src).cast("int")
            ),
        )

    def append_next_month(distributions: Column, _: Column) -> Column:
        current = element_at(distributions, -1)
        rates = col("rates")
        projected = transform(
            current,
            lambda _, dst: sum_of(
                current[src] * rates[src][dst] for src in status_indices
            ),
        )
        return array_append(distributions, projected)

    markov_chain = churn_status_history(fact, start, end).agg(
        count_by_status(snapshot == month_start(end)).alias("now"),
        array(*map(count_transitions_from, CHURN_STATUSES)).alias("moves"),
    )
    distributions = aggregate(
        array_repeat(lit(0), months_ahead), array("now"), append_next_month
    )
    counts_by_status = map_from_arrays(lit(list(CHURN_STATUSES)), "mix")
    return (
        markov_chain.withColumn("rates", transform("moves", to_probabilities))
        .select(posexplode(distributions).alias("months_ahead", "mix"))
        .select(
            "months_ahead",
            explode(counts_by_status).alias("churn_status", "expected_customers"),
        )
    )
