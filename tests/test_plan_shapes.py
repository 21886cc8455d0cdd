"""Test the physical plan properties that determine scalability on large tables."""

import re

import pytest

from tests.catalogue import PLANS

SINGLE_SCAN = [
    "account_activation",
    "category_spend",
    "churn_flags",
    "churn_projection",
    "cohort_cumulative_spend",
    "cohort_retention",
    "cohort_retention_strict",
    "cross_sell",
    "customer_category_mix",
    "customer_months",
    "daily_balances",
    "dormancy_spells",
    "growth_accounting",
    "heavy_customers",
    "monthly_trends",
    "segment_spend",
    "spend_cube",
    "spend_distribution",
]

ROW_PER_CUSTOMER = [
    "assign_surrogate_keys",
    "churn_flags",
    "customer_360",
    "customer_months",
    "rfm_segments",
]


@pytest.fixture
def executed(spark, sample_bank, capsys):
    """Provide a function that runs a plan and returns its final adaptive (AQE) physical plan as text."""

    def get_final_plan(name: str) -> str:
        df = PLANS[name](spark, sample_bank)
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("name", SINGLE_SCAN)
def test_fact_is_scanned_once_without_python_udfs_or_cross_joins(executed, name):
    plan = executed(name)
    assert len(re.findall(r"FileScan .*fact_transaction", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["calendar_rollup", "rolling_active_customers"])
def test_fact_is_scanned_exactly_twice_to_avoid_larger_shuffle(executed, name):
    assert len(re.findall(r"FileScan .*fact_transaction", executed(name))) == 2


@pytest.mark.parametrize(
    "name", ["customer_360", "monthly_growth", "rfm_segments", "spend_concentration"]
)
def test_checkpointed_summary_is_not_recomputed(executed, name):
    assert "fact_transaction" not in executed(name)


@pytest.mark.parametrize("name", ROW_PER_CUSTOMER)
def test_large_results_avoid_single_partition_exchange(executed, name):
    assert "SinglePartition" not in executed(name)


def test_segment_spend_uses_predicate_pushdown_and_column_pruning(executed, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed("segment_spend")
    assert (
        "GreaterThanOrEqual(txn_date,2025-01-01)" in plan
        and "LessThan(amount,0.00)" in plan
    )
    assert "struct<customer_key:bigint,amount:decimal(12,2),txn_date:date>" in plan


def test_winback_limit_is_applied_before_shuffle(executed):
    assert re.search(r"WindowGroupLimit .*100, Partial", executed("winback_list"))
