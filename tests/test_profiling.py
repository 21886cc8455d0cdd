"""Test data profiles against pandas and NumPy, and approximations against their documented error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tallyhouse.operators import profiling, trends
from tallyhouse.plans import profiling as profiling_plans
from tallyhouse.plans import rfm, rfm_sql, spending, spending_sql
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import column, make_df
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def measurements(spark):
    rng = np.random.default_rng(3)
    rows = [
        (float(x), int(n), 0.1, None)
        for x, n in zip(rng.normal(0, 900, 500), rng.integers(18, 85, 500))
    ]
    return make_df(
        spark,
        "x double, n int, constant double, empty int",
        [*rows, (float("nan"), None, 0.1, None)],
    )


def test_numeric_summary_matches_pandas(measurements):
    summary_pdf = measurements.toPandas()[["x", "n"]].describe().round(2)
    expected = [(name, *summary_pdf[name]) for name in summary_pdf] + [
        ("empty", 0, *[None] * 7)
    ]
    assert_same_rows(
        collect_rows(profiling.numeric_summary(measurements, ["x", "n", "empty"])),
        expected,
    )


def test_histogram_matches_numpy(measurements):
    pdf, expected = measurements.toPandas(), []
    for name in ("x", "n"):
        counts, edges = np.histogram(pdf[name].dropna(), bins=20)
        expected += [
            (name, i + 1, edges[i], edges[i + 1], count)
            for i, count in enumerate(counts)
        ]
    assert_same_rows(
        collect_rows(profiling.histogram(measurements, ["x", "n", "empty"])), expected
    )


def test_histogram_bins_are_half_open_except_last(spark):
    df = make_df(spark, "x decimal(5,2)", [("0.00",), ("0.10",), ("0.30",), ("0.40",)])
    assert column(
        profiling.histogram(df, ["x"], bins=4).orderBy("bin_no"), "frequency"
    ) == [1, 1, 0, 2]


def test_histogram_of_constant_column_has_unit_range(measurements):
    bins = collect_rows(profiling.histogram(measurements, ["constant"], bins=2))
    assert_same_rows(
        bins, [("constant", 1, -0.4, 0.1, 0), ("constant", 2, 0.1, 0.6, 501)]
    )


def test_missing_values_include_nan_but_not_empty_or_nan_strings(spark, measurements):
    assert sorted(collect_rows(profiling.missing_values(measurements))) == [
        ("empty", 501),
        ("n", 1),
        ("x", 1),
    ]
    assert (
        collect_rows(
            profiling.missing_values(
                make_df(spark, "`odd.name` string", [("",), ("nan",)])
            )
        )
        == []
    )


def test_value_counts_are_exact_and_sorted_descending(spark):
    df = make_df(
        spark, "kind string", [("b",), ("B",), ("b",), ("",), (None,), ("b",), ("",)]
    )
    assert collect_rows(profiling.value_counts(df, ["kind"])) == [
        ("kind", "b", 3),
        ("kind", "", 2),
        ("kind", "B", 1),
    ]


def test_correlations_match_pandas_and_are_null_for_constant_column(measurements):
    expected = measurements.toPandas()[["x", "n"]].corr().iloc[0, 1]
    assert_same_rows(
        collect_rows(
            profiling.correlations(measurements.repartition(7), ["x", "n", "constant"])
        ),
        [
            ("x", "n", 500, expected),
            ("x", "constant", 500, None),
            ("n", "constant", 500, None),
        ],
    )


@pytest.fixture(params=["odd_bank", "large_bank"])
def bank(request):
    return request.getfixturevalue(request.param)


def test_approx_active_customers_are_within_five_percent(spark, bank):
    _, exact = run_sql(
        f"FROM ({spending_sql.CALENDAR_ROLLUP}) WHERE grain <> 'weekday' AND active_customers > 0",
        bank,
    )
    estimates = {
        row.period_label: row
        for row in spending.approx_active_customers(spark, bank).collect()
    }
    assert len(estimates) == len(exact)
    assert [(estimates["all"].transactions,)] == run_sql(
        "SELECT count(customer_key) FROM fact_transaction", bank
    )[1]
    for _, label, _, customer_count, *_ in exact:
        assert estimates[label].active_customers == pytest.approx(
            customer_count, rel=0.05, abs=2
        )


def test_monthly_sketches_merge_over_month_range(spark, bank):
    sketches_df = trends.monthly_sketches(Warehouse(spark, bank).fact)
    estimate = trends.approx_active_between(
        sketches_df, "2023-11-01", "2024-02-01"
    ).first()
    range_sql = (
        "FROM fact_transaction WHERE txn_date BETWEEN '2023-11-01' AND '2024-02-29'"
    )
    exact_sql = f"SELECT count(customer_key), count(DISTINCT customer_key) {range_sql}"
    _, [(transaction_count, customer_count)] = run_sql(exact_sql, bank)
    assert tuple(estimate) == (
        transaction_count,
        pytest.approx(customer_count, rel=0.05, abs=2),
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, bank):
    estimates = profiling_plans.approx_numeric_summary(spark, bank).collect()
    assert len(estimates) == 30
    for name in {row.column_name for row in estimates}:
        table = "fact_transaction" if name == "amount" else "dim_customer"
        _, [(values,)] = run_sql(
            f"SELECT list_sort(list({name}::DOUBLE)) FROM {table} WHERE {name} IS NOT NULL",
            bank,
        )
        for row in (row for row in estimates if row.column_name == name):
            lower_rank = bisect_left(values, row.estimate)
            upper_rank = bisect_right(values, row.estimate)
            target_rank = row.percentile_no / 100 * len(values)
            tolerance = 0.001 * len(values) + 1
            assert row.value_count == len(values) and lower_rank < upper_rank
            assert lower_rank - tolerance <= target_rank <= upper_rank + tolerance


def test_approx_rfm_scores_match_percentile_ranks_within_tolerance(spark, bank):
    scores_df = rfm.approx_rfm_scores(spark, bank)
    metrics_sql = f"SELECT * EXCLUDE last_txn_date FROM ({rfm_sql.RFM_METRICS})"
    assert_matches_sql(scores_df.select(scores_df.columns[:4]), metrics_sql, bank)

    pdf = scores_df.toPandas().astype(float)
    tolerance = 0.005 + 2 / len(pdf)
    buckets = {
        "days_since_last_txn": 6 - pdf.r_score,
        "frequency": pdf.f_score,
        "monetary": pdf.m_score,
    }
    for measure, bucket in buckets.items():
        pct_rank = (pdf[measure].rank(method="min") - 1) / len(pdf)
        assert bucket.between(
            1 + 5 * (pct_rank - tolerance) // 1, 1 + 5 * (pct_rank + tolerance) // 1
        ).all()
        assert (bucket.groupby(pdf[measure]).nunique() == 1).all()
