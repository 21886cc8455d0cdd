"""Cross-report invariants that must hold for any dataset."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators import (
    activity,
    churn,
    cohorts,
    facts,
    overview,
    rfm,
    spending,
    trends,
)
from tallyhouse.schema import TRANSACTION_FEED
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import column
from tests.comparison import assert_same_rows, collect_rows

AS_OF = "2026-06-01"


@pytest.fixture(scope="module")
def bank(spark, odd_bank):
    return Warehouse(spark, odd_bank)


def test_loaded_and_rejected_counts_sum_to_feed_count(bank):
    inputs = (bank.read(TRANSACTION_FEED), bank.customers, bank.categories)
    loaded_count = facts.build_fact_transaction(*inputs).count()
    rejected_count = facts.rejected_transactions(*inputs).count()
    assert (
        loaded_count
        and rejected_count
        and loaded_count + rejected_count == inputs[0].count()
    )


def test_total_spend_reconciles_across_reports(bank):
    attributed_df = bank.fact.join(bank.categories, "category_key", "left_semi").filter(
        "customer_key IS NOT NULL"
    )
    reports = [
        trends.monthly_trends(attributed_df),
        spending.category_spend(attributed_df, bank.categories),
        activity.customer_activity(attributed_df),
        spending.channel_mix(attributed_df),
    ]
    assert (
        len({report_df.agg(F.sum("total_spend")).first()[0] for report_df in reports})
        == 1
    )


def test_cohorts_match_new_customers_with_full_retention_in_month_zero(bank):
    retention_df = cohorts.cohort_retention(
        bank.fact, "2000-01-01", "2030-01-01", max_month=0
    )
    new_customers_df = (
        cohorts.growth_accounting(bank.fact)
        .select("month", "new_customers")
        .filter("new_customers > 0")
    )
    assert set(column(retention_df, "retention_pct")) == {100}
    assert collect_rows(
        retention_df.select("cohort_month", "total_customers")
    ) == collect_rows(new_customers_df)


def test_active_customer_counts_reconcile_across_reports(bank):
    history_df = bank.fact.filter(col("txn_date") < AS_OF)
    status_df = churn.with_churn_status(activity.customer_activity(history_df), AS_OF)
    snapshot_df = (
        churn.churn_status_history(bank.fact, AS_OF, AS_OF)
        .groupBy("churn_status")
        .sum("customers")
    )
    assert_same_rows(
        collect_rows(snapshot_df), collect_rows(overview.churn_status_counts(status_df))
    )

    previous_day_row = churn.rolling_active_customers(
        bank.fact, "2026-05-31", "2026-05-31", spans=[29]
    ).first()
    assert previous_day_row.active_29 == dict(collect_rows(snapshot_df))["Active"]


def test_segments_do_not_depend_on_partitioning(bank, as_if_large):
    expected = collect_rows(rfm.rfm_segments(bank.fact, bank.customers, AS_OF))
    assert (
        collect_rows(
            rfm.rfm_segments(
                bank.fact.repartition(13), bank.customers.repartition(3), AS_OF
            )
        )
        == expected
    )
