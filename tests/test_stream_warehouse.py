"""Tests for the streaming load of both feeds: holding and releasing rows, surrogate keys and crash recovery."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tallyhouse.schema import (
    CUSTOMER_FEED,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    FACT_TRANSACTION,
    HELD_TRANSACTIONS,
    REJECTED_CUSTOMERS,
    REJECTED_TRANSACTIONS,
    TRANSACTION_FEED,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.base import read_feeds
from tallyhouse.streaming.warehouse import WarehouseLoad
from tests.builders import column, delivered, store
from tests.catalogue import SQL
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.mishaps import stopped_before

FEEDS = (CUSTOMER_FEED, TRANSACTION_FEED)


def run_warehouse_load(warehouse: Warehouse, base_dir: Path) -> WarehouseLoad:
    """Run a new job instance to completion, reading each feed from ``base_dir/<feed name>``."""
    job = WarehouseLoad(warehouse, str(base_dir / "job"), "2026-12-01")
    input_dirs = {table: str(base_dir / table.name) for table in FEEDS}
    job.start(
        read_feeds(warehouse.spark, input_dirs, files_per_batch=1)
    ).awaitTermination()
    return job


def test_result_is_unaffected_by_out_of_order_rows_and_crash_before_commit(
    spark, odd_bank, tmp_path
):
    for table, num_files in zip(FEEDS, (3, 2)):
        rows = pq.read_table(f"{odd_bank}/{table.name}.parquet")
        (tmp_path / table.name).mkdir()
        for i, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(rows)), num_files)
        ):
            pq.write_table(
                rows.take(row_indices), tmp_path / table.name / f"{i}.parquet"
            )

    warehouse = Warehouse(spark, odd_bank).working_copy()
    with stopped_before(
        lambda path: "/committed/stream-" in path and path.endswith("-1")
    ):
        run_warehouse_load(warehouse, tmp_path)
    assert_matches_sql(
        run_warehouse_load(warehouse, tmp_path).result(),
        SQL["stream_warehouse"],
        odd_bank,
    )
    for df, key_col in (
        (warehouse.fact, "transaction_key"),
        (warehouse.customers, "customer_key"),
    ):
        assert df.select(key_col).distinct().count() == df.count()


def test_customer_only_batch_releases_held_transaction_despite_crash(spark, tmp_path):
    warehouse_dir = tmp_path / "bank"
    store(
        warehouse_dir,
        DIM_CATEGORY,
        [{"category_key": key, "category_name": "Dining"} for key in (4, 3)],
    )
    store(
        warehouse_dir,
        DIM_CUSTOMER,
        [{"customer_key": key, "customer_id": 101} for key in (2, 1)],
    )
    store(warehouse_dir, FACT_TRANSACTION, [])
    warehouse = Warehouse(spark, str(warehouse_dir))
    early_rows = [
        delivered(2, customer_id=102, delivered_on=day)
        for day in ("2026-06-08", "2026-06-15")
    ]
    invalid_row = delivered(3, customer_id=102, category="?")
    store(
        tmp_path / "transaction_feed" / "first",
        TRANSACTION_FEED,
        [delivered(1), *early_rows, invalid_row],
    )
    store(tmp_path / "customer_feed" / "first", CUSTOMER_FEED, [{"line_no": 1}])

    states_df = (
        run_warehouse_load(warehouse, tmp_path)
        .result()
        .select("customer_id", "state", "total_transactions", "waiting_rows")
    )
    assert_same_rows(
        collect_rows(states_df), [(101, "stored", 1, 0), (102, "awaited", 0, 1)]
    )
    assert column(warehouse.read(REJECTED_TRANSACTIONS), "reason") == [
        "unknown_category"
    ]
    assert column(warehouse.read(REJECTED_CUSTOMERS), "reason") == ["missing_field"]

    store(
        tmp_path / "customer_feed" / "second",
        CUSTOMER_FEED,
        [{"line_no": 2, "customer_id": 102}],
    )
    with stopped_before(lambda path: path.endswith("bank/held_transactions.parquet")):
        run_warehouse_load(warehouse, tmp_path)
    run_warehouse_load(warehouse, tmp_path)
    published_df = warehouse.fact.select(
        "transaction_id", "customer_key", "category_key"
    )
    assert_same_rows(collect_rows(published_df), [(1, 1, 3), (2, 3, 3)])
    assert warehouse.read(HELD_TRANSACTIONS).isEmpty()
