"""Test reports against hand-calculated results, including row order."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators import (
    churn,
    cohorts,
    lifecycle,
    overview,
    rfm,
    spending,
    trends,
)
from tallyhouse.operators.dimensions import build_dim_category
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import column, customers, make_fact_df
from tests.comparison import collect_rows

AS_OF = "2024-04-30"
JANUARY = date(2024, 1, 1)
GROCERIES = 1
DINING = 2
TRANSFER = 7
PAYROLL = 9
FEES = 10


@pytest.fixture(scope="module")
def fact(spark):
    return make_fact_df(
        spark,
        (1, "2024-01-05", "-10.00", GROCERIES),
        (1, "2024-01-10", "-20.00", DINING),
        (1, "2024-01-31", "1000.00", PAYROLL),
        (1, "2024-04-01", "-5.01", GROCERIES),
        (2, "2024-01-20", "-40.00", TRANSFER),
        (2, "2024-03-01", "0.00", FEES),
        (3, "2024-01-31", "500.00", PAYROLL),
    )


@pytest.fixture(scope="module")
def dim_customer(spark):
    """Build four customers, the last of whom has no transactions."""
    affluent = {"segment": "Affluent", "credit_score": 700}
    return customers(spark, affluent, {"credit_score": 600}, {}, {"credit_score": 1})


def test_rfm_counts_only_debits(fact, dim_customer):
    passthrough_cols = ["customer_name", "segment", "credit_tier", "last_txn_date"]
    report_df = rfm.rfm_segments(fact, dim_customer, AS_OF).drop(*passthrough_cols)
    assert collect_rows(report_df) == [
        (101, 29, 3, Decimal("35.01"), 5, 2, 1, 8, "Potential Loyalists"),
        (102, 101, 1, Decimal("40.00"), 4, 1, 2, 7, "Potential Loyalists"),
    ]


def test_rfm_scores_break_ties_by_customer_key(spark):
    tied_df = make_fact_df(
        spark, *[(key, "2024-01-01", -1) for key in (7, 3, 5, 1, 6, 2, 4)]
    )
    scores_df = rfm.rfm_scores(rfm.rfm_metrics(tied_df, AS_OF)).orderBy("customer_key")
    assert column(scores_df, "f_score") == [1, 1, 2, 2, 3, 4, 5]
    assert column(scores_df, "r_score") == [5, 5, 4, 4, 3, 2, 1]


def test_as_of_date_defaults_to_today_and_does_not_filter_rows(spark, fact):
    today = spark.sql("SELECT current_date()").first()[0]
    assert (
        min(column(rfm.rfm_metrics(fact), "days_since_last_txn"))
        == (today - date(2024, 4, 1)).days
    )
    assert min(column(rfm.rfm_metrics(fact, "2024-03-31"), "days_since_last_txn")) == -1


def test_retention_omits_months_without_active_customers(fact):
    one_third_pct = Decimal("33.3")
    assert collect_rows(cohorts.cohort_retention(fact)) == [
        (JANUARY, 3, 0, 3, 100),
        (JANUARY, 3, 2, 1, one_third_pct),
        (JANUARY, 3, 3, 1, one_third_pct),
    ]
    assert collect_rows(cohorts.cohort_retention_strict(fact)) == [
        (JANUARY, 3, 0, 1, one_third_pct)
    ]


def test_cohorts_are_assigned_before_date_range_filter(spark):
    dates = {
        1: ["2022-05-31", "2022-06-01"],
        2: ["2022-06-30"],
        3: ["2025-06-30", "2026-06-30", "2026-07-01"],
        4: ["2025-07-01"],
    }
    report_df = cohorts.cohort_retention(
        make_fact_df(spark, *[(key, day, 0) for key in dates for day in dates[key]])
    )
    assert collect_rows(
        report_df.select("cohort_month", "total_customers", "month_number")
    ) == [
        (date(2022, 6, 1), 1, 0),
        (date(2025, 6, 1), 1, 0),
        (date(2025, 6, 1), 1, 12),
    ]


def test_retention_handles_months_spanning_multiple_bitmap_words(spark):
    dates = ["2005-03-09", "2005-04-01", "2005-05-01", "2010-09-30", "2011-02-01"]
    fact = make_fact_df(spark, *[(1, day, 0) for day in dates])
    report_df = cohorts.cohort_retention(
        fact, first="2000-01-01", last="2020-01-01", max_month=70
    )
    assert column(report_df, "month_number") == [0, 1, 2, 66]


def test_churn_counts_any_amount_and_excludes_customers_without_transactions(
    fact, dim_customer
):
    report_df = churn.churn_flags(fact, dim_customer, AS_OF)
    assert collect_rows(report_df.select("customer_id", *report_df.columns[-4:])) == [
        (103, 90, 1, None, "Churned"),
        (102, 60, 2, Decimal("40.00"), "At Risk"),
        (101, 29, 4, Decimal("35.01"), "Active"),
    ]
    strict_report_df = churn.churn_flags(fact, dim_customer, AS_OF, days=(7, 14, 61))
    assert column(strict_report_df, "churn_status") == ["Churned", "At Risk", "At Risk"]


def test_charts_include_all_four_statuses_ordered_by_risk(fact, dim_customer):
    expected = [
        ("Active", 700.0),
        ("Slipping", None),
        ("At Risk", 600.0),
        ("Churned", None),
    ]
    assert (
        collect_rows(
            overview.credit_by_churn(
                churn.churn_flags(fact, dim_customer, AS_OF), dim_customer
            )
        )
        == expected
    )
    overview_df = overview.risk_value_overview(fact, dim_customer, AS_OF)
    assert collect_rows(overview_df.select("label", "avg_credit_score")) == [
        *expected,
        ("Potential Loyalists", None),
    ]


def test_monthly_trends_have_null_sums_and_zero_counts(fact):
    assert collect_rows(trends.monthly_trends(fact)) == [
        (JANUARY, 5, 3, 70, Decimal("23.33"), 1500, 3, 2),
        (date(2024, 3, 1), 1, 1, None, None, None, 0, 0),
        (date(2024, 4, 1), 1, 1, Decimal("5.01"), Decimal("5.01"), None, 1, 0),
    ]


def test_category_spend_includes_outgoing_transfers(spark, fact):
    assert collect_rows(spending.category_spend(fact, build_dim_category(spark))) == [
        ("Transfer", "Transfer", 1, 40, 40),
        ("Dining", "Spending", 1, 20, 20),
        ("Groceries", "Spending", 2, Decimal("15.01"), Decimal("7.51")),
    ]


def test_segment_spend_date_range_is_inclusive(fact, dim_customer):
    report_df = spending.segment_spend(fact, dim_customer, "2024-01-10", "2024-01-20")
    assert collect_rows(report_df) == [(None, 1, 40, 40), ("Affluent", 1, 20, 20)]


@pytest.fixture(scope="module")
def applicants(spark):
    defaults = {"has_active_loan": False, "account_created_date": "2023-10-30"}
    credit_profiles = [
        (750, 75000),
        (750, "74999.99"),
        (650, 30000),
        (649, 90000),
        (700, "29999.99"),
    ]
    rows = [
        {**defaults, "credit_score": score, "annual_income": income}
        for score, income in credit_profiles
    ]
    rows += [
        {**rows[0], "has_active_loan": None},
        {**rows[0], "account_created_date": "2023-10-31"},
    ]
    return make_fact_df(
        spark, *[(key, "2024-04-01", 0) for key in range(1, 8)]
    ), customers(spark, *rows)


def test_cross_sell_thresholds_use_unrounded_income(applicants):
    leads_df = lifecycle.cross_sell(*applicants, AS_OF)
    assert collect_rows(
        leads_df.select(
            "customer_id",
            "annual_income",
            "avg_monthly_transactions",
            "cross_sell_priority",
        )
    ) == [
        (101, 75000, Decimal("0.2"), "Priority 1 — Pre-Approve Now"),
        (102, 75000, Decimal("0.2"), "Priority 2 — Strong Candidate"),
        (103, 30000, Decimal("0.2"), "Priority 3 — Standard Offer"),
    ]


def test_lower_thresholds_add_leads_with_monitor_priority(applicants):
    leads_df = lifecycle.cross_sell(
        *applicants, AS_OF, min_score=600, min_income=0, min_tenure=5
    )
    assert column(leads_df, "customer_id") == [101, 102, 107, 105, 103, 104]
    assert column(
        leads_df.filter("cross_sell_priority = 'Monitor'"), "customer_id"
    ) == [105, 104]


def test_segment_summary_is_sorted_by_size_descending(spark, odd_bank):
    sizes = column(rfm.rfm_summary(Warehouse(spark, odd_bank).fact), "customers")
    assert len(sizes) > 3 and sizes == sorted(sizes, reverse=True)


def test_status_history_uses_only_rows_before_each_snapshot(spark):
    fact = make_fact_df(spark, (1, "2024-01-02", 0), (1, "2024-05-01", 0))
    history_df = churn.churn_status_history(fact, "2024-01-01", "2024-06-01").orderBy(
        "snapshot_date"
    )
    assert [
        (row.snapshot_date.month, row.previous_status, row.churn_status)
        for row in history_df.collect()
    ] == [
        (2, "New", "Slipping"),
        (3, "Slipping", "Slipping"),
        (4, "Slipping", "Churned"),
        (5, "Churned", "Churned"),
        (6, "Churned", "Slipping"),
    ]
