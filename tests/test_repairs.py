"""Test load rollbacks and corrections: which data they modify or preserve, and the refreshed summaries."""

from datetime import date

import pytest

from tallyhouse.jobs import refresh
from tallyhouse.jobs.load import load_rows
from tallyhouse.operators.activity import customer_activity
from tallyhouse.operators.facts import dedupe_fact
from tallyhouse.operators.filters import filter_by_months
from tallyhouse.operators.trends import monthly_trends
from tallyhouse.plans import transactions, transactions_sql
from tallyhouse.primitives.frames import build_date_range
from tallyhouse.primitives.scratch import checkpoint
from tallyhouse.schema import DIM_CATEGORY, DIM_CUSTOMER, FACT_TRANSACTION
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import CATEGORY_ROWS, column, delivered, feed, store
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Build a two-customer warehouse in ``bank``. The "spring" load adds a March and an April row for the first."""
    store(tmp_path / "bank", DIM_CATEGORY, CATEGORY_ROWS)
    store(
        tmp_path / "bank",
        DIM_CUSTOMER,
        [{"customer_key": key, "customer_id": 100 + key} for key in (1, 2)],
    )
    bank_warehouse = Warehouse(spark, str(tmp_path / "bank"))
    feed_df = feed(
        spark, delivered(1, txn_date="2026-03-01"), delivered(2, txn_date="2026-04-01")
    )
    load_rows(bank_warehouse, transactions=feed_df, name="spring")
    return bank_warehouse


def assert_refreshes_match_recompute(warehouse: Warehouse, output_dir) -> None:
    activity_df = refresh.refresh_customer_activity(
        warehouse, str(output_dir / "activity")
    )
    trends_df = refresh.refresh_monthly_trends(warehouse, str(output_dir / "trends"))
    assert_same_rows(
        collect_rows(activity_df), collect_rows(customer_activity(warehouse.fact))
    )
    assert_same_rows(
        collect_rows(trends_df.drop("restated")),
        collect_rows(monthly_trends(warehouse.fact)),
    )


def test_dedupe_checkpoints_and_compares_only_candidate_duplicates(
    spark, as_if_large, monkeypatch
):
    extra_ids = "array(-1, -1, 7, 100, 100, 200, 200, 200, NULL, NULL, 300)"
    id_expr = f"if(id < 5000, id, get({extra_ids}, int(id - 5000))) AS transaction_id"
    fact = spark.range(5011).selectExpr(
        "id AS transaction_key", id_expr, "if(id = 5010, 'ATM', 'POS') AS channel"
    )
    row_counts = []

    def checkpoint_spy(df):
        row_counts.append(df.count())
        return checkpoint(df)

    monkeypatch.setattr("tallyhouse.operators.facts.checkpoint", checkpoint_spy)
    deduped_df, duplicates_df = dedupe_fact(fact.to(FACT_TRANSACTION.schema))
    duplicate_key_map = {
        5001: 5000,
        5002: 7,
        5003: 100,
        5004: 100,
        5005: 200,
        5006: 200,
        5007: 200,
        5009: 5008,
    }
    assert_same_rows(
        collect_rows(duplicates_df.select("transaction_key", "kept_key")),
        list(duplicate_key_map.items()),
    )
    assert sorted(column(deduped_df, "transaction_key")) == [
        key for key in range(5011) if key not in duplicate_key_map
    ]
    assert max(row_counts) < 200


@pytest.mark.parametrize("step", [1, 2, 25])
def test_filter_by_months_builds_compact_predicate(spark, step, capsys):
    months = [
        date(2022 + offset // 12, offset % 12 + 1, 1) for offset in range(0, 54, step)
    ]
    dates_df = build_date_range(spark, "2021-12-01", "2026-12-31", "txn_date")
    filtered_df = filter_by_months(dates_df, months[::-1])
    assert column(filtered_df, "txn_date") == [
        day for day in column(dates_df, "txn_date") if day.replace(day=1) in months
    ]
    filtered_df.explain()
    assert capsys.readouterr().out.count(" OR ") < 6


@pytest.mark.parametrize("bank", ["sample_bank", "odd_bank", "empty_bank"])
def test_recovery_keeps_summaries_correct_and_keys_increasing(spark, request, bank):
    data_dir = request.getfixturevalue(bank)
    stages_df = transactions.repair_and_reload(spark, data_dir)
    summaries_df = stages_df.drop("first_new_key", "last_new_key")
    assert_matches_sql(
        summaries_df, transactions_sql.SUMMARIES_THROUGH_RECOVERY, data_dir
    )

    _, [(max_key,)] = run_sql(
        "SELECT max(transaction_key) FROM fact_transaction", data_dir
    )
    key_ranges = stages_df.dropna(subset="first_new_key").collect()
    load_stages = sorted({row.stage_no for row in key_ranges})
    assert load_stages == ([] if bank == "empty_bank" else [1, 4])
    for stage_no in load_stages:
        assert (
            min(row.first_new_key for row in key_ranges if row.stage_no == stage_no)
            > max_key
        )
        max_key = max(
            row.last_new_key for row in key_ranges if row.stage_no == stage_no
        )
