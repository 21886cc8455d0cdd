"""Tests for the jobs that write to the warehouse: loaded data, rejected input and crash recovery."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.jobs import deliveries, refresh
from tallyhouse.jobs.load import build_load_audit, load_rows, load_warehouse
from tallyhouse.jobs.publish import csv_to_rfm_segments
from tallyhouse.operators import facts
from tallyhouse.operators.activity import customer_activity
from tallyhouse.operators.constraints import ConstraintViolation, check_constraints
from tallyhouse.operators.dimensions import build_dim_category
from tallyhouse.operators.trends import monthly_trends
from tallyhouse.schema import (
    CUSTOMER_FEED,
    CUSTOMER_FILE,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    FACT_TRANSACTION,
    REJECTED_TRANSACTIONS,
    TRANSACTION_FEED,
    TRANSACTION_FILE,
    Calendar,
    Rule,
)
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import (
    CATEGORY_ROWS,
    column,
    make_customer_feed_df,
    list_data_files,
    delivered,
    feed,
    make_df,
    store,
)
from tests.catalogue import SQL
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    max_partition_size,
    collect_rows,
)
from tests.mishaps import stopped_before

STORED_ROW = {
    "transaction_id": 1,
    "customer_key": 5,
    "category_key": 2,
    "amount": -9,
    "txn_date": "2026-04-20",
}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse working copy in ``copy`` with one customer and three fact rows, including a duplicate pair."""
    source_dir = tmp_path / "original"
    store(source_dir, DIM_CATEGORY, CATEGORY_ROWS)
    store(
        source_dir,
        DIM_CUSTOMER,
        [{"customer_key": 5, "customer_id": 101, "age": 40, "mortgage_balance": 0}],
    )
    rows = [STORED_ROW, STORED_ROW, {**STORED_ROW, "txn_date": "2026-05-20"}]
    store(
        source_dir,
        FACT_TRANSACTION,
        [{**row, "transaction_key": key} for key, row in enumerate(rows, 8)],
    )
    return Warehouse(spark, str(source_dir)).working_copy(str(tmp_path / "copy"))


@pytest.fixture
def csv_paths(tmp_path) -> list[str]:
    # The invalid fields are synthetic test data.
    customers = [
        {"customer_id": 102, "age": "forty"},
        {"customer_id": 103, "annual_income": "NA", "last_transaction_amount": "?"},
        {
            "customer_id": 101,
            "customer_name": 'Jo, "J"\nLee',
            "annual_income": "75000",
            "has_active_loan": "no",
        },
        {"customer_id": 101, "customer_name": "a later line"},
        {"customer_id": 104, "credit_tier": "x" * 21},
        {"customer_id": "nan"},
    ]
    transactions = [
        *[
            delivered(1),
            delivered(1),
            delivered(2, customer_id=103, txn_date="2022-01-01 10:00", channel="nan"),
        ],
        *[
            delivered(3, customer_id=102),
            delivered(4, category="dining"),
            delivered(5, txn_date="2027-01-01"),
        ],
        *[delivered(6, amount="$5"), delivered(7, channel="x" * 21)],
    ]
    for table_spec, rows in (
        (CUSTOMER_FILE, customers),
        (TRANSACTION_FILE, transactions),
    ):
        with open(tmp_path / f"{table_spec.name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, table_spec.columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(rows)
    return [
        str(tmp_path / f"{table_spec.name}.csv")
        for table_spec in (CUSTOMER_FILE, TRANSACTION_FILE)
    ]


def test_csv_to_rfm_segments_end_to_end(spark, csv_paths, tmp_path):
    report_df = csv_to_rfm_segments(
        spark, *csv_paths, str(tmp_path / "warehouse"), as_of="2026-06-03"
    )
    assert collect_rows(report_df.select("customer_id", "frequency", "rfm_total")) == [
        (101, 2, 9),
        (103, 1, 6),
    ]


def test_nothing_is_published_if_a_constraint_fails(spark, warehouse, tmp_path):
    overlong_category_df = build_dim_category(spark, [("x" * 51, "Spending")])
    with pytest.raises(ConstraintViolation) as exc_info:
        load_rows(
            warehouse,
            make_customer_feed_df(spark, {"customer_id": 102}),
            feed(spark, delivered(2)),
            overlong_category_df,
        )
    assert exc_info.value.violations == {
        ("dim_category", "category_name", "max_length"): 1
    }
    assert not list((tmp_path / "copy").rglob("part-*"))


def test_incremental_load_adds_categories_and_extends_calendar(spark, warehouse):
    load_rows(
        warehouse,
        transactions=feed(spark, delivered(2, category="Rent", txn_date="2027-01-31")),
        categories=build_dim_category(
            spark, [("Rent", "Spending"), ("Dining", "Income")]
        ),
        calendar=Calendar(date(2027, 1, 1), date(2027, 12, 31)),
    )
    existing_categories = [tuple(row.values()) for row in CATEGORY_ROWS]
    assert sorted(collect_rows(warehouse.categories)) == [
        *existing_categories,
        (11, "Rent", "Spending"),
    ]
    assert column(warehouse.fact.filter("transaction_id = 2"), "category_key") == [11]


def test_load_writes_rows_exactly_once_despite_repeated_crashes(spark, warehouse):
    customers_df = make_customer_feed_df(spark, {"customer_id": 102})
    # One ID spans two month partitions: a retry that only skipped existing IDs would lose the second row.
    transactions_df = feed(
        spark,
        delivered(3, customer_id=102),
        delivered(3, txn_date="2026-07-07"),
        delivered(4, category="?"),
    )
    load_rows(warehouse, transactions=feed(spark, delivered(2)))

    def get_row_counts() -> tuple[int, int]:
        return warehouse.customers.count(), warehouse.fact.count()

    for crash_point, expected in [
        ("/committed/", (1, 4)),
        ("copy/fact_transaction", (2, 4)),
        ("=2026-07-01", (2, 5)),
    ]:
        with stopped_before(lambda path: crash_point in path):
            load_rows(warehouse, customers_df, transactions_df)
        assert get_row_counts() == expected
    load_rows(warehouse, customers_df, transactions_df)

    assert (
        get_row_counts() == (2, 6)
        and len(set(column(warehouse.fact, "transaction_key"))) == 6
    )
    assert warehouse.read(REJECTED_TRANSACTIONS).count() == 1


def test_load_appends_to_single_file_tables(spark, warehouse, tmp_path):
    source_warehouse = Warehouse(spark, str(tmp_path / "original"))
    load_rows(
        source_warehouse,
        make_customer_feed_df(spark, {"customer_id": 102}),
        feed(spark, delivered(2, customer_id=102)),
    )
    assert sorted(column(source_warehouse.customers, "customer_id")) == [101, 102]
    assert sorted(column(source_warehouse.fact, "transaction_id")) == [1, 1, 1, 2]


def test_rejected_delivery_loads_no_rows_and_does_not_block_later_deliveries(
    spark, warehouse
):
    transactions_df = feed(
        spark,
        *[
            delivered(2, delivered_on="2026-06-08"),
            delivered(3, amount=None, delivered_on="2026-06-08"),
        ],
        *[delivered(n, amount=-1, delivered_on="2026-06-15") for n in (1, 2, 2)],
        delivered(None, customer_id=999, delivered_on="2026-06-15"),
        delivered(2, delivered_on="2026-06-22"),
        delivered(4, delivered_on=None),
    )
    assert collect_rows(
        deliveries.load_deliveries(warehouse, transactions_df).drop("delivered_on")
    ) == [
        (False, 2, 1, 0, 0, 0),
        (True, 4, 0, 1, 2, -2),
        (True, 1, 0, 0, 0, 0),
    ]
    appended_df = warehouse.fact.filter("transaction_key > 10")
    assert collect_rows(appended_df.select("transaction_id", "amount")) == [
        (2, -1),
        (2, -1),
    ]


def test_transactions_of_late_arriving_customer_are_released_and_loaded(
    spark, warehouse
):
    customers_df = make_customer_feed_df(
        spark, {"customer_id": 102, "delivered_on": "2026-06-22"}
    )
    same_day_txn = delivered(4, customer_id=102, delivered_on="2026-06-22")
    transactions_df = feed(
        spark,
        delivered(2, customer_id=102),
        delivered(3, customer_id=103),
        same_day_txn,
        delivered(5),
    )
    deliveries.retry_skipped_transactions(warehouse, transactions_df, customers_df)

    released_df = warehouse.read(deliveries.RELEASED_TABLE)
    assert collect_rows(released_df.select("transaction_id", "days_held")) == [(2, 14)]
    assert column(warehouse.read(deliveries.WAITING_TABLE), "transaction_id") == [3]
    assert load_rows(warehouse, customers_df, released_df)[-1].rows_inserted == 1


def test_incremental_retries_match_single_batch_result(spark, sample_bank, tmp_path):
    warehouse = Warehouse(spark, sample_bank).working_copy(str(tmp_path))
    transactions_df = warehouse.read(TRANSACTION_FEED)
    customers_df = warehouse.read(CUSTOMER_FEED)
    delivery_dates = sorted(
        column(
            transactions_df.select("delivered_on")
            .union(customers_df.select("delivered_on"))
            .distinct(),
            "delivered_on",
        )
    )
    for delivery_date in [*delivery_dates, delivery_dates[3], delivery_dates[-1]]:
        in_delivery = col("delivered_on") == delivery_date
        deliveries.retry_skipped_transactions(
            warehouse,
            transactions_df.filter(in_delivery),
            customers_df.filter(in_delivery),
        )
    skipped_df = warehouse.read(deliveries.RELEASED_TABLE).union(
        warehouse.read(deliveries.WAITING_TABLE)
    )
    assert_matches_sql(
        skipped_df.drop("category", "channel"),
        SQL["retry_skipped_transactions"],
        sample_bank,
    )


def test_skipped_transactions_are_retained_until_loaded(spark, warehouse):
    def run_retry(*rows: dict, customer_ids: tuple[int, ...] = ()) -> list[list[int]]:
        customers_df = make_customer_feed_df(
            spark,
            *[{"customer_id": n, "delivered_on": "2026-06-15"} for n in customer_ids],
        )
        deliveries.retry_skipped_transactions(
            warehouse, feed(spark, *rows), customers_df
        )
        tables = (deliveries.WAITING_TABLE, deliveries.RELEASED_TABLE)
        return [
            sorted(column(warehouse.read(table), "transaction_id")) for table in tables
        ]

    assert run_retry(
        *[delivered(2, customer_id=102)] * 2, delivered(3, customer_id=103)
    ) == [[2, 2, 3], []]
    assert run_retry(customer_ids=(102,)) == run_retry() == [[3], [2, 2]]
    late_customers_df = make_customer_feed_df(
        spark, {"customer_id": 102}, {"customer_id": 103}
    )
    load_rows(warehouse, late_customers_df, warehouse.read(deliveries.RELEASED_TABLE))
    assert run_retry() == [[], [3]]


def test_load_accepts_mixed_line_endings_and_aborts_on_unclosed_quote(spark, tmp_path):
    customers_path, transactions_path, warehouse_dir = (
        str(tmp_path / name) for name in ("customers.csv", "rows.csv", "bank")
    )
    Path(customers_path).write_text(",".join(CUSTOMER_FILE.columns) + "\n7" + "," * 18)
    lines = [
        f"{i},7,Dining,2024-01-02,-3,POS" + ("\r\n" if i < 500 else "\n")
        for i in range(1000)
    ]
    csv_text = ",".join(TRANSACTION_FILE.columns) + "\r\n" + "".join(lines)

    Path(transactions_path).write_text(
        csv_text.replace("\n10,7,", '\n10,7,"'), newline=""
    )
    with pytest.raises(Exception, match="not properly closed"):
        load_warehouse(spark, customers_path, transactions_path, warehouse_dir)
    assert not list_data_files(Path(warehouse_dir))

    Path(transactions_path).write_text(csv_text, newline="")
    assert load_warehouse(spark, customers_path, transactions_path, warehouse_dir)[
        -1
    ] == ("fact_transaction", 1000, 0, 1000, 0, 1000)
    assert set(column(Warehouse(spark, warehouse_dir).fact, "channel")) == {"POS"}


def test_load_without_broadcasts_scans_transactions_once(spark, warehouse, as_if_large):
    transactions_df = feed(spark, *map(delivered, range(2, 12)))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        load_rows(
            warehouse,
            transactions=transactions_df.mapInArrow(count_rows, transactions_df.schema),
        )[-1].rows_inserted
        == 10
    )
    assert rows_read.value == 10


def test_dedupe_fact_avoids_skew_and_shuffles_once(
    spark, as_if_large, monkeypatch, capsys
):
    select_exprs = "id AS transaction_key", "least(id DIV 2, 999) AS transaction_id"
    fact_df = (
        spark.range(9000, numPartitions=12)
        .selectExpr(*select_exprs)
        .to(FACT_TRANSACTION.schema)
    )
    monkeypatch.setattr(facts, "checkpoint", lambda df: df)
    deduped_df, duplicates_df = facts.dedupe_fact(fact_df)
    duplicates_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(digest") == 1
    assert sorted(column(deduped_df, "transaction_key")) == list(range(0, 2000, 2))
    assert (
        duplicates_df.filter("kept_key = 2 * transaction_id").count() == 8000
        and max_partition_size(duplicates_df) < 4000
    )


def test_summary_refresh_reflects_new_loads_and_ignores_replayed_feed(
    spark, warehouse, tmp_path
):
    def refresh_summaries():
        return (
            refresh.refresh_customer_activity(
                warehouse, str(tmp_path / "summaries" / "activity")
            ),
            refresh.refresh_monthly_trends(
                warehouse, str(tmp_path / "summaries" / "trends")
            ),
        )

    customers_df = make_customer_feed_df(spark, {"customer_id": 102})
    transactions_df = feed(
        spark,
        delivered(2, txn_date="2026-04-01"),
        delivered(3, customer_id=102, amount=5),
    )
    refresh_summaries()
    load_rows(warehouse, customers_df, transactions_df)
    refresh_summaries()
    files_before_replay = list_data_files(tmp_path / "summaries")
    load_rows(warehouse, customers_df, transactions_df)
    activity_df, trends_df = refresh_summaries()

    assert list_data_files(tmp_path / "summaries") == files_before_replay
    assert_same_rows(
        collect_rows(activity_df), collect_rows(customer_activity(warehouse.fact))
    )
    assert collect_rows(trends_df.drop("restated")) == collect_rows(
        monthly_trends(warehouse.fact)
    )
    assert column(trends_df, "restated") == [True, False, True]


def test_check_constraints_counts_violations_for_each_rule_kind(spark):
    rows = [
        (-1, "ab", 1e10),
        (-1, "𠮷𠮷", 5.0),
        (63, "abc", None),
        (64, None, -1e10),
        *[(None, "ab", 0.0)] * 2,
    ]
    rules = [
        Rule("t", "id", "not_null"),
        Rule("t", "id", "unique"),
        Rule("t", "name", "unique"),
        Rule("t", "name", "max_length", limit=2),
        Rule("t", "amount", "numeric_range", data_type="decimal(12,2)"),
        Rule("t", "id", "foreign_key", parents=("p.id",)),
    ]
    parent_df = make_df(spark, "id int", [(63,), (63,)])
    tables = {
        "t": make_df(spark, "id bigint, name string, amount double", rows),
        "p": parent_df,
    }
    counts = {
        (row.column_name, row.rule_name): row.violations
        for row in check_constraints(tables, rules).collect()
    }
    assert [counts[rule.column, rule.kind] for rule in rules] == [2, 1, 2, 1, 2, 3]
