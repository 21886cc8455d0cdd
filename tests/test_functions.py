from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.functions import dates, labels, money
from tallyhouse.operators import dimensions
from tests.builders import column, make_df

MAX_AMOUNT = Decimal("9999999999.99")
amounts = st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=2)


def evaluate(spark, schema, rows, expression) -> list:
    return column(
        make_df(spark, schema, rows).select(expression.alias("value")), "value"
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        amounts | st.sampled_from([MAX_AMOUNT, -MAX_AMOUNT]), min_size=1, max_size=200
    )
)
def test_total_is_exact(spark, values):
    rows = [(value,) for value in values]
    assert evaluate(spark, "amount decimal(12,2)", rows, money.total("amount")) == [
        sum(values)
    ]


def test_total_does_not_overflow_beyond_int64(spark):
    row_count = 12_000_000
    assert (
        spark.range(row_count).select(money.total(lit(MAX_AMOUNT))).first()[0]
        == MAX_AMOUNT * row_count
    )


def test_total_of_all_nulls_is_null(spark):
    assert evaluate(
        spark, "amount decimal(12,2)", [(None,)], money.total("amount")
    ) == [None]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.decimals(0, 10**16, places=2), st.integers(1, 10**13)),
        min_size=1,
        max_size=100,
    )
)
def test_ratio_avoids_double_rounding(spark, pairs):
    with localcontext(prec=60):
        expected = [
            (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for total, count in pairs
        ]
    assert (
        evaluate(
            spark, "a decimal(22,2), n bigint", pairs, money.ratio("a", "n", 22, 2)
        )
        == expected
    )


def test_means_and_percentages_round_half_up(spark):
    pairs = [("20100.99", 20001), ("15.01", 2), ("5", 0), (None, 3)]
    means = evaluate(
        spark, "a decimal(22,2), n bigint", pairs, money.mean_amount("a", "n")
    )
    assert means == [Decimal("1.00"), Decimal("7.51"), None, None]
    assert evaluate(
        spark, "a bigint, n bigint", [(23, 80), (7, 7)], money.percent("a", "n")
    ) == [Decimal("28.8"), 100]


def test_currency_labels_round_half_even(spark):
    rows = [("0.25",), ("0.35",), ("0.04",), ("12345.00",)]
    formatted = evaluate(
        spark, "a decimal(12,2)", rows, money.currency_label("a", 1, "M")
    )
    assert formatted == ["$0.2M", "$0.4M", "$0.0M", "$12345.0M"]
    assert evaluate(
        spark, "a decimal(12,2)", [("62.5",), ("63.5",)], money.currency_label("a")
    ) == ["$62", "$64"]


def test_completed_months(spark):
    cases = {
        ("2025-12-01", "2026-06-01"): 6,
        ("2025-12-02", "2026-06-01"): 5,
        ("2023-03-31", "2023-09-30"): 5,
        ("2026-09-15", "2026-06-01"): -3,
        ("2026-09-15", "2026-06-20"): -2,
        ("2026-06-20", "2026-06-01"): 0,
        (None, "2026-06-01"): None,
    }
    assert evaluate(
        spark, "a date, b date", cases, dates.completed_months("a", "b")
    ) == list(cases.values())


def test_dim_date_matches_python_datetime(spark):
    def build_expected_row(day: date) -> tuple:
        parts = (
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            int(f"{day:%W}"),
            day.day,
        )
        return (
            int(f"{day:%Y%m%d}"),
            day,
            *parts,
            day.weekday() + 1,
            f"{day:%A}",
            day.weekday() > 4,
        )

    date_rows = dimensions.build_dim_date(spark).collect()
    assert (len(date_rows), date_rows[0].date_key, date_rows[-1].date_key) == (
        1826,
        20220101,
        20261231,
    )
    assert [tuple(row) for row in date_rows] == [
        build_expected_row(row.full_date) for row in date_rows
    ]


def test_income_segment_lower_bounds_are_inclusive(spark):
    incomes_df = make_df(
        spark,
        "annual_income decimal(12,2)",
        [("29999.99",), (30000,), (75000,), (150000,), (None,)],
    )
    assert column(dimensions.income_segment(incomes_df), "segment") == [
        *labels.INCOME_SEGMENTS,
        None,
    ]
    assert (
        column(dimensions.income_segment(incomes_df, (1, 2, 3)), "segment")[0]
        == "High Net Worth"
    )


def test_credit_tier_lower_bounds_are_inclusive(spark):
    scores_df = make_df(
        spark, "credit_score int", [(579,), (580,), (670,), (740,), (800,), (None,)]
    )
    assert column(dimensions.credit_tier(scores_df), "credit_tier") == [
        *labels.CREDIT_TIERS,
        None,
    ]


@pytest.mark.parametrize("bounds", [(1, 2), (3, 2, 1)])
def test_bucketing_rejects_invalid_bounds(spark, bounds):
    with pytest.raises(ValueError, match="ascending bounds"):
        labels.churn_status("days", bounds)


def test_churn_status_bounds(spark):
    statuses = evaluate(
        spark,
        "days int",
        [(n,) for n in (-1, 29, 30, 59, 60, 89, 90)],
        labels.churn_status("days"),
    )
    assert statuses == [
        "Active",
        "Active",
        "Slipping",
        "Slipping",
        "At Risk",
        "At Risk",
        "Churned",
    ]


def test_rfm_segment_counts_over_all_score_combinations(spark):
    scores = range(1, 6)
    score_rows = [(r, r + f + m) for r in scores for f in scores for m in scores]
    segments = evaluate(
        spark, "r int, total int", score_rows, labels.rfm_label("r", "total")
    )
    assert {name: segments.count(name) for name in segments} == {
        "Champions": 10,
        "Loyal Customers": 43,
        "Potential Loyalists": 52,
        "New Customers": 1,
        "Lost": 16,
        "Needs Attention": 3,
    }
