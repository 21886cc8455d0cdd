"""Tests that streaming jobs produce the same result regardless of arrival order or failure point."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.churn import churn_flags
from tallyhouse.primitives.folders import HadoopPath
from tallyhouse.schema import (
    CUSTOMER_FEED,
    FACT_TRANSACTION,
    REJECTED_TRANSACTIONS,
    TRANSACTION_FEED,
)
from tallyhouse.sources.versions import DeduplicatedTable, MergedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import loads, reports
from tallyhouse.streaming.base import read_deliveries
from tests.builders import column, delivered, feed, make_df, store
from tests.catalogue import SQL
from tests.comparison import assert_matches_sql, collect_rows, run_sql
from tests.mishaps import stopped_before

JOBS = {
    "stream_fact_load": (TRANSACTION_FEED, loads.FactLoad),
    "stream_new_customers": (CUSTOMER_FEED, loads.NewCustomers),
    "stream_monthly_trends": (
        TRANSACTION_FEED,
        lambda warehouse, path: reports.MonthlyTrends(warehouse.spark, path),
    ),
    "stream_churn_flags": (
        TRANSACTION_FEED,
        lambda warehouse, path: reports.ChurnFlags(warehouse, path, "2026-12-01"),
    ),
    "stream_segment_spend": (TRANSACTION_FEED, reports.SegmentSpend),
    "stream_cohort_retention": (
        FACT_TRANSACTION,
        lambda warehouse, path: reports.CohortRetention(warehouse.spark, path),
    ),
}


def run_stream_to_completion(job, table, input_dir: Path) -> None:
    job.start(
        read_deliveries(job.folder.spark, table, str(input_dir), files_per_batch=1)
    ).awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_out_of_order_rows_and_batch_replay(
    spark, odd_bank, tmp_path, name
):
    table, make_job = JOBS[name]
    rows = pq.read_table(f"{odd_bank}/{table.name}.parquet")
    (tmp_path / "inbox").mkdir()
    for i, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(rows)), 3)
    ):
        pq.write_table(rows.take(row_indices), tmp_path / "inbox" / f"{i}.parquet")

    warehouse = Warehouse(spark, odd_bank).working_copy()
    failing_job = make_job(warehouse, str(tmp_path / "job"))
    original_store = failing_job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped before the progress was saved")

    failing_job.store = store_then_fail
    with pytest.raises(Exception, match="stopped before"):
        run_stream_to_completion(failing_job, table, tmp_path / "inbox")

    restarted_job = make_job(warehouse, str(tmp_path / "job"))
    run_stream_to_completion(restarted_job, table, tmp_path / "inbox")
    assert_matches_sql(
        restarted_job.result().select(run_sql(SQL[name], odd_bank)[0]),
        SQL[name],
        odd_bank,
    )


def test_late_row_moves_customer_to_earlier_cohort(spark, tmp_path):
    job = reports.CohortRetention(spark, str(tmp_path / "job"))
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)

    def ingest_batch(batch_name: str, *rows: tuple) -> None:
        records = [{"customer_key": key, "txn_date": day} for key, day in rows]
        store(tmp_path / "inbox" / batch_name, FACT_TRANSACTION, records)
        run_stream_to_completion(job, FACT_TRANSACTION, tmp_path / "inbox")

    ingest_batch("first", (1, march), (2, march))
    assert collect_rows(job.result()) == [(march, 2, 0, 2, 100)]
    with stopped_before(lambda path: path.endswith("report/v1")):
        ingest_batch("late", (1, january))
    ingest_batch("before the first cohort", (2, "2022-01-01"))
    assert collect_rows(job.result()) == [
        (january, 1, 0, 1, 100),
        (january, 1, 2, 1, 100),
    ]


def test_invalid_rows_are_quarantined_exactly_once_despite_crash(
    spark, odd_bank, tmp_path
):
    job = loads.FactLoad(
        Warehouse(spark, odd_bank).working_copy(), str(tmp_path / "job")
    )
    rows = [
        delivered(9001, customer_id=1),
        delivered(9002, customer_id=-1),
        delivered(None),
    ]
    store(tmp_path / "inbox", TRANSACTION_FEED, rows)
    with stopped_before(lambda path: path.endswith("loaded/batch=0")):
        run_stream_to_completion(job, TRANSACTION_FEED, tmp_path / "inbox")
    run_stream_to_completion(job, TRANSACTION_FEED, tmp_path / "inbox")
    assert column(job.result(), "transaction_id") == [9001]
    assert sorted(column(job.quarantine.read(), "reason")) == [
        "missing_field",
        "unknown_customer",
    ]


@pytest.mark.parametrize("stop_at", ["/_changes/committed/", "/_changes/published/"])
def test_streamed_customers_and_transactions_appear_in_reports_exactly_once(
    spark, odd_bank, tmp_path, stop_at
):
    warehouse = Warehouse(spark, odd_bank).working_copy()
    job_classes = {CUSTOMER_FEED: loads.NewCustomers, TRANSACTION_FEED: loads.FactLoad}

    def ingest_with_restart(table, batch_name: str, *rows: dict) -> None:
        store(tmp_path / table.name / batch_name, table, rows)
        job = job_classes[table](warehouse, str(tmp_path / "jobs" / table.name))
        with stopped_before(lambda path: stop_at in path):
            run_stream_to_completion(job, table, tmp_path / table.name)
        run_stream_to_completion(job, table, tmp_path / table.name)

    ingest_with_restart(
        CUSTOMER_FEED,
        "first",
        {"line_no": 9, "customer_id": 7007, "customer_name": "From a later line"},
    )
    row = delivered(9001, customer_id=7007)
    ingest_with_restart(TRANSACTION_FEED, "first", row, row, delivered(None))
    ingest_with_restart(
        CUSTOMER_FEED,
        "second",
        {"line_no": 2, "customer_id": 7007, "customer_name": "From the first line"},
    )
    ingest_with_restart(TRANSACTION_FEED, "second", row, {**row, "amount": -2})

    flags_df = churn_flags(warehouse.fact, warehouse.customers, "2026-06-10").filter(
        "customer_id = 7007"
    )
    metrics_df = flags_df.select("customer_name", "total_transactions", "total_spend")
    assert collect_rows(metrics_df) == [("From the first line", 2, 7)]
    assert column(warehouse.read(REJECTED_TRANSACTIONS), "reason") == ["missing_field"]


def test_deduplication_reads_few_compacted_runs_and_prunes_by_month(spark, tmp_path):
    dedup_table = DeduplicatedTable(
        HadoopPath(spark, str(tmp_path)), TRANSACTION_FEED.schema
    )
    for batch_id in range(50):
        row = delivered(batch_id, txn_date=date(2026, batch_id % 12 + 1, 1))
        store(tmp_path / f"batch={batch_id}", TRANSACTION_FEED, [row])
        assert len(dedup_table.parts(batch_id)) <= 8
    pruned_files = [
        file
        for file in tmp_path.glob("_runs/*/*/part-*")
        if "2026-01-01" not in file.parent.name
    ]
    for file in [*pruned_files, *tmp_path.glob("batch=[0-9]/*.parquet")]:
        # Deliberately corrupt other months and already compacted batches so that scanning them fails the test.
        file.write_bytes(b"not parquet")
    late_df = feed(
        spark, delivered(0, txn_date="2026-01-01"), delivered(12, txn_date="2026-01-02")
    )
    assert column(dedup_table.add(late_df, 50), "transaction_id") == [12]


def test_monthly_trends_emit_and_update_only_affected_months(spark, tmp_path):
    job = reports.MonthlyTrends(spark, str(tmp_path / "job"))
    for batch_name, days in {
        "first": ["2022-01-05", "2026-06-02"],
        "very late": ["2022-01-09"],
    }.items():
        store(
            tmp_path / "inbox" / batch_name,
            TRANSACTION_FEED,
            [delivered(1, txn_date=day) for day in days],
        )
        run_stream_to_completion(job, TRANSACTION_FEED, tmp_path / "inbox")
    assert collect_rows(
        job.result().select("total_transactions", "active_customers")
    ) == [(2, 1), (1, 1)]
    assert column(
        spark.read.parquet(str(tmp_path / "job/blocks/updates/batch=1")), "month"
    ) == [date(2022, 1, 1)]


def test_merged_table_compacts_old_batches_into_snapshot(spark, tmp_path):
    table = MergedTable(
        HadoopPath(spark, str(tmp_path)),
        lambda df: df.groupBy("k").agg(F.max("v").alias("v")),
        3,
    )
    table.seed(make_df(spark, "k int, v int", [(1, 0), (2, 50)]))
    for batch_id in (0, 1, 2, 3, 3):
        table.update(
            make_df(spark, "k int, v int", [(1, batch_id), (2, batch_id)]), batch_id
        )
    assert sorted(collect_rows(table.read())) == [(1, 3), (2, 50)]
    assert [part_df.count() for part_df in table.parts()] == [2, 2]
    assert [sorted(collect_rows(part_df)) for part_df in table.parts(before=3)] == [
        [(1, 2), (2, 50)]
    ]
