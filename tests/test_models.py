"""Test models against brute-force references where an exact answer exists, and on holdout data otherwise."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tallyhouse.functions.dates import month_start
from tallyhouse.models import (
    categories,
    clusters,
    forecasts,
    geometry,
    lookalikes,
    personas,
    predictions,
)
from tallyhouse.operators.dimensions import build_dim_category
from tallyhouse.plans import models
from tallyhouse.plans.lifecycle_sql import CROSS_SELL
from tallyhouse.plans.rfm_sql import RFM_METRICS
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import column, customers, make_df, make_fact_df
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def nearest_by_brute_force(dim_customer, k: int) -> list[tuple]:
    pdf = (
        dim_customer.toPandas()
        .dropna(subset=["has_active_loan", *lookalikes.FEATURE_COLUMNS])
        .sort_values("customer_id")
    )
    points = np.rint(pdf[lookalikes.FEATURE_COLUMNS].to_numpy(float) * 100)
    ids = pdf.customer_id.to_numpy()
    points = points[:, points.std(axis=0) > 0]
    has_loan = pdf.has_active_loan.to_numpy(bool)
    expected = []
    for customer_id, point in zip(ids[~has_loan], points[~has_loan]):
        distances = np.linalg.norm(
            (points[has_loan] - point) / points.std(axis=0), axis=1
        )
        top_k = np.argsort(distances, kind="stable")[:k]
        expected += [
            (customer_id, rank, ids[has_loan][idx], distances[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    return expected


@pytest.mark.parametrize("sample_size", [10**6, 50])
def test_lookalikes_match_brute_force_across_cells_and_shards(
    spark, sample_bank, sample_size
):
    dim_customer = Warehouse(spark, sample_bank).customers
    options = {
        "borrowers_per_cell": 16,
        "seekers_per_search": 10,
        "sample_size": sample_size,
    }
    matches_df = lookalikes.find_lookalike_borrowers(dim_customer, **options)
    assert_same_rows(collect_rows(matches_df), nearest_by_brute_force(dim_customer, 5))


def test_oversized_cell_is_split_to_avoid_all_pairs_search(monkeypatch):
    pair_counts = []
    brute_force = geometry._nearest_of_all

    def brute_force_spy(points, candidates, *args):
        pair_counts.append(len(points) * len(candidates))
        return brute_force(points, candidates, *args)

    monkeypatch.setattr(geometry, "_nearest_of_all", brute_force_spy)
    points, candidates = np.split(
        np.random.default_rng(0).normal(size=(50_500, 4)), [500]
    )
    neighbors, _ = geometry.nearest(points, candidates, np.ones(4), 5, per_cell=128)
    assert (neighbors == brute_force(points, candidates, np.ones(4), 5)[0]).all()
    assert sum(pair_counts) < 0.02 * len(points) * len(candidates)


@pytest.mark.parametrize("borrowers", [0, 3, 400])
def test_lookalikes_handle_ties_duplicates_constant_feature_and_outlier(
    spark, borrowers
):
    grid = np.random.default_rng(1).integers(0, 5, (600, 3)).tolist()
    grid[::3] = [[2, 2, 2]] * 200
    grid[-1] = [2, 2, 10**6]
    rows = [
        {
            **dict(zip(lookalikes.FEATURE_COLUMNS, [*point, "0.1"])),
            "has_active_loan": i < borrowers,
        }
        for i, point in enumerate(grid)
    ]
    dim_customer = customers(
        spark, *rows, {"has_active_loan": True}, {**rows[0], "has_active_loan": None}
    )
    matches_df = lookalikes.find_lookalike_borrowers(
        dim_customer, borrowers_per_cell=20
    )
    assert_same_rows(collect_rows(matches_df), nearest_by_brute_force(dim_customer, 5))


@pytest.mark.parametrize("bank", ["sample_bank", "odd_bank"])
def test_clusters_match_reference_kmeans(spark, request, bank):
    data_dir = request.getfixturevalue(bank)
    _, metrics = run_sql(f"{RFM_METRICS} ORDER BY monetary, customer_key", data_dir)
    points = np.array(
        [
            (days, np.log(count), np.log(float(spend)))
            for _, _, days, count, spend in metrics
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.concatenate(
        [np.full(len(chunk), i) for i, chunk in enumerate(np.array_split(points, 5), 1)]
    )
    for _ in range(20):
        cluster_ids = np.unique(labels)
        distances = np.array(
            [
                np.linalg.norm(points - points[labels == i].mean(axis=0), axis=1)
                for i in cluster_ids
            ]
        )
        labels = cluster_ids[distances.argmin(axis=0)]
    expected = list(zip([row[0] for row in metrics], labels, distances.min(axis=0)))
    assert_same_rows(collect_rows(models.rfm_clusters(spark, data_dir)), expected)


def test_identical_customers_are_assigned_to_first_cluster(spark):
    fact = make_fact_df(spark, *[(key, "2024-01-01", "-0.1") for key in range(7)])
    assert sorted(collect_rows(clusters.rfm_clusters(fact))) == [
        (key, 1, 0.0) for key in range(7)
    ]


def test_churn_prediction_outperforms_recency_baseline(spark, large_bank):
    scored_df = models.churn_prediction(spark, large_bank)
    outcomes_sql = """
    SELECT customer_id, min(DATE '2026-03-03' - txn_date) FILTER (txn_date <= '2026-03-03') AS days_silent,
           max(txn_date) <= '2026-03-03' AS churned, customer_id % 5 = 0 AS held_out
    FROM fact_transaction JOIN dim_customer USING (customer_key)
    GROUP BY customer_id HAVING bool_or(txn_date BETWEEN '2025-12-04' AND '2026-03-03')"""
    assert_matches_sql(scored_df.drop("churn_probability"), outcomes_sql, large_bank)

    holdout_pdf = scored_df.where("held_out").toPandas()
    probability = holdout_pdf.churn_probability
    churned = holdout_pdf.churned
    assert probability.between(0, 1).all() and probability.mean() == pytest.approx(
        churned.mean(), abs=0.03
    )
    assert (
        area_under_curve(probability, churned)
        > area_under_curve(holdout_pdf.days_silent, churned) + 0.02
    )


def test_loan_propensity_outperforms_credit_score_baseline(spark, large_bank):
    scored_pdf = models.loan_propensity(spark, large_bank).toPandas()
    credit_pdf = (
        Warehouse(spark, large_bank)
        .customers.select("customer_id", "credit_score")
        .toPandas()
        .fillna(-1)
    )
    assert (
        len(scored_pdf) == len(credit_pdf) and scored_pdf.propensity.between(0, 1).all()
    )

    holdout_pdf = scored_pdf[scored_pdf.held_out].dropna().merge(credit_pdf)
    has_loan = holdout_pdf.has_active_loan.astype(bool)
    assert holdout_pdf.propensity.mean() == pytest.approx(has_loan.mean(), abs=0.05)
    assert (
        area_under_curve(holdout_pdf.propensity, has_loan)
        > area_under_curve(holdout_pdf.credit_score, has_loan) + 0.1
    )


@pytest.mark.parametrize("bank", ["sample_bank", "odd_bank"])
def test_all_leads_are_ranked_by_priority_and_propensity(spark, request, bank):
    data_dir = request.getfixturevalue(bank)
    ranked_df = models.ranked_leads(spark, data_dir)
    leads_sql = (
        f"SELECT customer_id, customer_name, cross_sell_priority FROM ({CROSS_SELL})"
    )
    assert_matches_sql(ranked_df.drop("call_order", "propensity"), leads_sql, data_dir)
    sorted_rows = sorted(
        ranked_df.collect(),
        key=lambda row: (row.cross_sell_priority, -row.propensity, row.customer_id),
    )
    assert [row.call_order for row in sorted_rows] == list(
        range(1, len(sorted_rows) + 1)
    )


def test_lift_counts_only_holdout_customers_with_known_outcome(spark):
    rows = [(i, True, 1 - i / 20, i in (0, 1, 2, 19)) for i in range(20)]
    rows += [(20, False, 1.0, True), (21, True, 1.0, None)]
    scored_df = make_df(
        spark, "customer_id bigint, held_out boolean, chance double, left boolean", rows
    )
    lift = collect_rows(predictions.lift_by_decile(scored_df, "chance", "left"))
    assert_same_rows(
        lift[:3],
        [
            (1, 2, 2, 0.975, 1.0, 50),
            (2, 2, 1, 0.875, 0.5, 75),
            (3, 2, 0, 0.775, 0.0, 75),
        ],
    )
    assert len(lift) == 10 and lift[-1][-1] == 100


def test_spend_prediction_outperforms_previous_quarter_baseline(spark, large_bank):
    scored_df = models.customer_spend_prediction(spark, large_bank)
    outcomes_sql = """
    SELECT customer_id,
           coalesce(sum(-amount) FILTER (amount < 0 AND txn_date BETWEEN '2025-12-01' AND '2026-02-28'), 0)
               AS previous_spend,
           coalesce(sum(-amount) FILTER (amount < 0 AND txn_date BETWEEN '2026-03-01' AND '2026-05-31'), 0)
               AS actual_spend,
           customer_id % 5 = 0 AS held_out
    FROM fact_transaction JOIN dim_customer USING (customer_key)
    GROUP BY customer_id HAVING min(txn_date) < '2026-03-01'"""
    assert_matches_sql(scored_df.drop("predicted_spend"), outcomes_sql, large_bank)

    log_pdf = np.log1p(scored_df.where("held_out").toPandas().astype(float))
    assert (
        np.isfinite(log_pdf.predicted_spend).all()
        and log_pdf.predicted_spend.min() >= 0
    )
    errors = [
        np.linalg.norm(pred - log_pdf.actual_spend)
        for pred in (log_pdf.predicted_spend, log_pdf.previous_spend)
    ]
    assert errors[0] < 0.9 * errors[1]


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_bank):
    warehouse = Warehouse(spark, odd_bank)
    fact = warehouse.fact
    dim_customer = warehouse.customers
    is_holdout = col("customer_id") % 5 == 0
    holdout_keys = column(dim_customer.where(is_holdout), "customer_key")
    truncated_df = fact.where(
        ~col("customer_key").isin(holdout_keys) | (col("txn_date") < date(2026, 3, 1))
    )
    flipped_labels_df = dim_customer.withColumn(
        "has_active_loan", col("has_active_loan") != is_holdout
    )

    def collect_predictions(fact_df, customers_df) -> list[tuple]:
        spend_df = predictions.predict_customer_spend(
            fact_df, dim_customer, "2026-03-01"
        )
        joined_df = predictions.predict_loan_propensity(customers_df).join(
            spend_df, "customer_id"
        )
        return collect_rows(
            joined_df.select("customer_id", "propensity", "predicted_spend")
        )

    assert_same_rows(
        collect_predictions(truncated_df, flipped_labels_df),
        collect_predictions(fact, dim_customer),
    )


@pytest.mark.parametrize(("flag", "expected"), [(True, 1.0), (False, 0.0), (None, 0.5)])
def test_propensity_is_constant_for_single_class_or_missing_labels(
    spark, flag, expected
):
    dim_customer = customers(
        spark,
        {"has_active_loan": flag, "age": 30},
        {"has_active_loan": flag, "age": 60},
        {},
    )
    assert (
        column(predictions.predict_loan_propensity(dim_customer), "propensity")
        == [expected] * 3
    )


def test_forecast_outperforms_previous_month_baseline(spark, large_bank):
    november_sql = """
    SELECT category_name, sum(-amount)::DOUBLE FROM fact_transaction JOIN dim_category USING (category_key)
    WHERE amount < 0 AND strftime(txn_date, '%Y-%m') = '2025-11' GROUP BY ALL"""
    forecast_pdf = models.category_spend_forecast(spark, large_bank).toPandas()
    actual = forecast_pdf.actual_spend.astype(float)
    baseline = forecast_pdf.category_name.map(
        dict(run_sql(november_sql, large_bank)[1])
    )
    assert len(forecast_pdf) == 60
    assert (forecast_pdf.forecast_spend - actual).abs().sum() < 0.6 * (
        baseline - actual
    ).abs().sum()


def test_forecast_extrapolates_trend_and_seasonality_and_ignores_future_rows(spark):
    def spend_at(offset: int) -> float:
        return (1000 + 10 * offset) * (1.5 if offset % 12 == 0 else 1)

    history = [
        (1, month_start("2025-12-01", offset), -spend_at(offset), 1)
        for offset in range(-36, 0)
    ]
    fact = make_fact_df(
        spark, *history, (1, "2025-12-01", -(10**9), 1), (1, "2026-05-31", -7, 2)
    )
    forecast_pdf = forecasts.category_spend_forecast(
        fact, build_dim_category(spark), "2025-12-01"
    ).toPandas()
    forecast_pdf = forecast_pdf.sort_values("month")
    groceries, dining = (
        forecast_pdf[forecast_pdf.category_name == name]
        for name in ("Groceries", "Dining")
    )
    assert list(groceries.forecast_spend) == pytest.approx(
        [spend_at(offset) for offset in range(6)], rel=0.03
    )
    assert list(dining.forecast_spend) == [0] * 6 and list(dining.actual_spend) == [
        0,
        0,
        0,
        0,
        0,
        7,
    ]


def test_earliest_month_affects_forecast(spark):
    def forecast_total(first_spend: int) -> float:
        history = [
            (1, month_start("2022-01-01", i), -spend, 1)
            for i, spend in enumerate([first_spend] + [100] * 46)
        ]
        result = forecasts.category_spend_forecast(
            make_fact_df(spark, *history), build_dim_category(spark), "2025-12-01"
        )
        return sum(column(result, "forecast_spend"))

    assert forecast_total(100) == pytest.approx(600) and forecast_total(
        900
    ) != pytest.approx(600)


def test_suggestions_and_personas_scale_to_1000_categories(spark):
    dim_category = spark.range(1000).selectExpr(
        "id AS category_key", "concat('Shop ', id) AS category_name"
    )
    fact = spark.range(60_000).selectExpr(
        "id AS transaction_key",
        "id DIV 600 AS transaction_id",
        "id % 600 + 1 AS customer_key",
        "if(id % 600 < 400, 0, 500) + pmod(xxhash64(id), 500) AS category_key",
        "-5.00 AS amount",
        "concat('Till ', category_key) AS channel",
        "DATE '2024-01-01' AS txn_date",
    )
    scored_pdf = categories.suggest_categories(
        fact.where("transaction_id <= 10"), dim_category
    ).toPandas()
    assert (
        len(scored_pdf) == 1800
        and (scored_pdf.actual_category == scored_pdf.suggested_category).mean() > 0.8
    )

    shares_df = personas.spending_personas(
        fact, customers(spark, *[{}] * 600), dim_category, personas=2
    )
    assert (
        column(shares_df.where("is_main").orderBy("customer_id"), "persona_no")
        == [1] * 400 + [2] * 200
    )


def test_loan_propensity_learns_arbitrary_categorical_values(spark):
    rows = [
        {"employment_status": job, "has_active_loan": job != "Poet"}
        for job in (" Seafarer", "Poet") * 100
    ]
    holdout_pdf = (
        predictions.predict_loan_propensity(customers(spark, *rows))
        .where("held_out")
        .toPandas()
    )
    assert ((holdout_pdf.propensity > 0.5) == holdout_pdf.has_active_loan).all()


def test_churn_lift_covers_holdout_set_by_descending_probability(spark, sample_bank):
    lift_pdf = models.churn_prediction_lift(spark, sample_bank).toPandas()
    holdout_pdf = (
        models.churn_prediction(spark, sample_bank).where("held_out").toPandas()
    )
    assert (
        list(lift_pdf.decile) == list(range(1, 11))
        and lift_pdf.predicted_rate.is_monotonic_decreasing
    )
    assert (lift_pdf.customers.sum(), lift_pdf.outcomes.sum()) == (
        len(holdout_pdf),
        holdout_pdf.churned.sum(),
    )
    assert lift_pdf.captured_pct.iloc[-1] == 100 and lift_pdf.captured_pct.iloc[2] > 30


def test_category_suggestions_outperform_per_channel_mode_baseline(spark, sample_bank):
    baseline_sql = """
    WITH labelled AS (FROM fact_transaction JOIN dim_category USING (category_key)),
    guesses AS (SELECT channel, mode(category_key) AS guess FROM labelled WHERE transaction_id % 5 <> 0 GROUP BY ALL)
    SELECT count(*), avg((guess IS NOT DISTINCT FROM category_key)::INT)
    FROM labelled LEFT JOIN guesses ON labelled.channel IS NOT DISTINCT FROM guesses.channel
    WHERE transaction_id % 5 = 0"""
    _, [(holdout_count, baseline_accuracy)] = run_sql(baseline_sql, sample_bank)
    holdout_pdf = models.category_suggestion(spark, sample_bank).toPandas().dropna()
    assert len(holdout_pdf) == holdout_count
    assert (
        holdout_pdf.suggested_category == holdout_pdf.actual_category
    ).mean() > baseline_accuracy + 0.15


def test_category_suggestions_cover_edge_cases_and_ignore_holdout_labels(
    spark, odd_bank
):
    warehouse = Warehouse(spark, odd_bank)
    expected_sql = """
    SELECT transaction_key, category_name AS actual_category FROM fact_transaction
    LEFT JOIN dim_category USING (category_key) WHERE category_name IS NULL OR transaction_id % 5 = 0"""
    scored_df = categories.suggest_categories(warehouse.fact, warehouse.categories)
    assert_matches_sql(scored_df.drop("suggested_category"), expected_sql, odd_bank)
    assert set(column(scored_df, "suggested_category")) <= set(
        column(warehouse.categories, "category_name")
    )

    relabelled_df = warehouse.fact.withColumn(
        "category_key", expr("if(transaction_id % 5 = 0, 3, category_key)")
    )
    rescored_df = categories.suggest_categories(relabelled_df, warehouse.categories)
    assert_same_rows(
        collect_rows(rescored_df.drop("actual_category")),
        collect_rows(scored_df.drop("actual_category")),
    )


def test_personas_recover_synthetic_spending_patterns(spark):
    shopper = [(1, "POS")] * 20 + [(2, " pos")] * 10
    traveller = [(4, "Online")] * 20 + [(8, None)] * 10
    patterns = (
        [shopper] * 30 + [traveller] * 15 + [shopper + traveller, [(None, "POS")]]
    )
    fact = make_fact_df(
        spark,
        *[
            (key, "2024-01-01", -1, *txn)
            for key, txns in enumerate(patterns, 1)
            for txn in txns
        ],
    )
    dim_customer = customers(spark, *[{}] * 48)
    shares_pdf = personas.spending_personas(
        fact, dim_customer, build_dim_category(spark), personas=2
    ).toPandas()

    first_share = (
        shares_pdf[shares_pdf.persona_no == 1].sort_values("customer_id").share
    )
    # The last two customers have no categorised debits, so they fall back to the average persona shares.
    assert list(first_share) == pytest.approx(
        [1] * 30 + [0] * 15 + [0.5] + [2 / 3] * 2, abs=0.05
    )
    assert list(shares_pdf.groupby("customer_id").share.sum()) == pytest.approx(
        [1] * 48
    )
    assert (shares_pdf.groupby("customer_id").is_main.sum() == 1).all()
    names = dict(zip(shares_pdf.persona_no, shares_pdf.persona))
    assert names[1].startswith("Groceries by POS, Dining by POS")
    assert names[2].startswith("Travel by Online, ATM Withdrawal by other channels")
