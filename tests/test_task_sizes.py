"""Tests that partition count scales with input size, keeping rows per task bounded."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.feeds import reconcile_feed
from tallyhouse.operators.lifecycle import daily_balances
from tallyhouse.primitives import frames
from tests.comparison import assert_same_rows, max_partition_size, collect_rows

ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def small_tasks(as_if_large, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK)


def make_payments_df(
    spark, count: int, key_expr: str, day: str = "0", amount: str = "-5"
) -> DataFrame:
    txn_date_expr = f"date_add(DATE '2026-01-01', int({day})) AS txn_date"
    return spark.range(count).selectExpr(
        key_expr, txn_date_expr, f"CAST({amount} AS decimal(12,2)) AS amount"
    )


@pytest.mark.parametrize("ids", [4000, 12000])
def test_reconciliation_partition_size_is_bounded(spark, ids):
    feed_df = make_payments_df(spark, ids, "id AS transaction_id")
    fact_df = make_payments_df(
        spark, 1000, "id AS transaction_id", amount="-5 - id % 2"
    )
    outcomes_df = reconcile_feed(feed_df, fact_df)
    expected = [("new", ids - 1000), ("resent", 500), ("changed", 500)]
    assert_same_rows(collect_rows(outcomes_df.groupBy("outcome").count()), expected)
    assert max_partition_size(outcomes_df) < 1.5 * ROWS_PER_TASK


def test_reconciliation_returns_one_row_for_heavily_duplicated_id(spark):
    feed_df = make_payments_df(
        spark, 9000, "least(id, 1000) AS transaction_id", day="id % 4"
    )
    outcomes_df = reconcile_feed(
        feed_df, make_payments_df(spark, 3, "1000L AS transaction_id")
    )
    assert outcomes_df.count() == 1001
    assert collect_rows(outcomes_df.filter("outcome != 'new'")) == [
        (1000, 8000, 3, 4, 3, "changed")
    ]


@pytest.mark.parametrize("customers", [2000, 6000])
def test_daily_balances_partition_size_is_bounded(spark, customers):
    fact_df = make_payments_df(
        spark, 2 * customers, "id DIV 2 AS customer_key", day="id % 2"
    )
    customers_df = spark.range(customers).selectExpr(
        "id AS customer_key", "id AS customer_id", "20.00 AS current_balance"
    )
    balances_df = daily_balances(fact_df, customers_df)
    daily_counts_df = balances_df.groupBy(F.day("txn_date"), "closing_balance").count()
    assert_same_rows(
        collect_rows(daily_counts_df), [(1, 25, customers), (2, 20, customers)]
    )
    assert max_partition_size(balances_df) < 1.5 * ROWS_PER_TASK
