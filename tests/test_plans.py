"""Test every plan that has a SQL equivalent against its reference query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.plans import transactions, transactions_sql
from tests.catalogue import PLANS, SQL
from tests.comparison import assert_matches_sql, run_sql
from tests.mishaps import losing_shuffle_output

JOIN_STRATEGY_SENSITIVE_PLANS = [
    "apply_corrections",
    "dedupe_fact",
    "load_deliveries_atomic",
    "point_in_time_transactions",
    "reconcile_feed",
    "rfm_segments",
]


@pytest.fixture(scope="module", params=["sample_bank", "odd_bank"])
def comparisons(spark, request) -> dict[str, Future]:
    """Compare the selected plans with their SQL on one dataset, concurrently since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    plan_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare(name: str) -> None:
        # Use a separate session per plan because several plans define views with the same names.
        assert_matches_sql(
            PLANS[name](spark.newSession(), data_dir), SQL[name], data_dir
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in sorted(plan_names)}


@pytest.mark.parametrize("name", SQL)
def test_plan_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOIN_STRATEGY_SENSITIVE_PLANS)
def test_plan_matches_sql_without_broadcast_joins(spark, odd_bank, as_if_large, name):
    assert_matches_sql(PLANS[name](spark, odd_bank), SQL[name], odd_bank)


@pytest.mark.parametrize("name", ["build_fact_transaction", "rfm_scores"])
def test_plan_matches_sql_when_shuffle_output_is_lost(
    spark, odd_bank, as_if_large, name
):
    with losing_shuffle_output(spark):
        assert_matches_sql(PLANS[name](spark, odd_bank), SQL[name], odd_bank)


@pytest.mark.parametrize(
    "name", ["build_dim_date", "calendar_rollup", "churn_status_history"]
)
def test_plan_is_independent_of_session_time_zone(spark, odd_bank, settings, name):
    settings({"spark.sql.session.timeZone": "America/Santiago"})
    assert_matches_sql(PLANS[name](spark, odd_bank), SQL[name], odd_bank)


@pytest.mark.parametrize("bank", ["sample_bank", "odd_bank"])
def test_incremental_load_appends_expected_rows_with_new_surrogate_keys(
    spark, request, bank
):
    data_dir = request.getfixturevalue(bank)
    appended_df = transactions.load_warehouse_incremental(spark, data_dir)
    assert_matches_sql(
        appended_df.drop("transaction_key"),
        transactions_sql.APPENDED_TRANSACTIONS,
        data_dir,
    )

    keys = [row.transaction_key for row in appended_df.collect()]
    _, [(max_existing_key,)] = run_sql(
        "SELECT max(transaction_key) FROM fact_transaction", data_dir
    )
    assert len(set(keys)) == len(keys) and min(keys) > max_existing_key
