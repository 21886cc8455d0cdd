"""Tests for table layout, the catalog, published reports and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs.load import load_rows
from tallyhouse.jobs.publish import publish_reports
from tallyhouse.operators.dimensions import build_dim_category
from tallyhouse.operators.spending import segment_spend
from tallyhouse.primitives import scratch
from tallyhouse.primitives.folders import HadoopPath
from tallyhouse.schema import DIM_CATEGORY, DIM_CUSTOMER, STAR_SCHEMA
from tallyhouse.sources import catalog
from tallyhouse.sources.changes import StagedChange, publish_committed_changes
from tallyhouse.sources.tables import (
    append_table,
    cluster_by_date,
    read_table,
    write_fact_clustered,
)
from tallyhouse.sources.views import register_views
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import (
    CATEGORY_ROWS,
    column,
    make_customer_feed_df,
    customers,
    delivered,
    feed,
    make_df,
    make_fact_df,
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


def test_clustered_fact_preserves_rows_in_sorted_monthly_partitions(
    spark, odd_bank, as_if_large, tmp_path
):
    fact_df = Warehouse(spark, odd_bank).fact
    written_df = write_fact_clustered(fact_df, str(tmp_path / "fact"))
    assert_same_rows(
        collect_rows(written_df.select(fact_df.columns)), collect_rows(fact_df)
    )
    assert_sorted_by_month(tmp_path / "fact")


def test_load_writes_sorted_monthly_partitions(spark, odd_bank, tmp_path):
    warehouse = Warehouse(spark, odd_bank).working_copy(str(tmp_path))
    load_rows(warehouse, transactions=warehouse.read("transaction_feed"))
    assert_sorted_by_month(tmp_path / "fact_transaction.parquet")


def assert_sorted_by_month(table_path: Path) -> None:
    files = list(table_path.rglob("part-*"))
    assert len(files) > 5
    for file in files:
        rows = [
            (row["txn_date"], row["amount"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert rows == sorted(rows)
        assert {f"txn_month={day:%Y-%m}-01" for day, _ in rows} == {file.parent.name}


def test_date_range_prunes_monthly_partitions(spark, tmp_path):
    warehouse_dir = tmp_path / "bank"
    fact_df = make_fact_df(
        spark, (1, "2024-01-31", -1), (1, "2024-02-10", -2), (1, "2024-03-01", -4)
    )
    written_df = write_fact_clustered(
        fact_df, str(warehouse_dir / "fact_transaction.parquet")
    )
    store(warehouse_dir, DIM_CUSTOMER, [{"customer_key": 1, "customer_id": 101}])
    store(warehouse_dir, DIM_CATEGORY, CATEGORY_ROWS)
    catalog.create_star_schema(spark, "pruned", str(warehouse_dir))
    working_copy = Warehouse(spark, str(warehouse_dir)).working_copy()
    load_rows(
        working_copy, transactions=feed(spark, delivered(9, txn_date="2024-02-29"))
    )
    register_views(working_copy)
    other_session = spark.newSession()
    other_session.sql("USE pruned")
    for file in warehouse_dir.glob("*/txn_month=2024-0[13]-01/part-*"):
        # Deliberately corrupt the out-of-range partitions so that scanning them fails the test.
        file.write_bytes(b"not parquet")

    for df, expected_spend in ((written_df, 2), (working_copy.fact, 7)):
        assert column(
            segment_spend(df, customers(spark, {}), "2024-02-05", "2024-02-29"),
            "total_spend",
        ) == [expected_spend]
    for session, expected_amounts in ((other_session, [-2]), (spark, [-5, -2])):
        in_range_df = session.sql(
            "SELECT * FROM transactions_between(DATE '2024-02-05', DATE '2024-02-29')"
        )
        assert (
            in_range_df.columns == fact_df.columns
            and sorted(column(in_range_df, "amount")) == expected_amounts
        )


@pytest.mark.parametrize(
    "days", [("2024-01-01", "2024-02-01"), ("2024-02-01", "2024-01-01")]
)
def test_next_transaction_key_uses_max_across_partitions(spark, tmp_path, days):
    write_fact_clustered(
        make_fact_df(spark, *[(1, day, -1) for day in days]),
        str(tmp_path / "fact_transaction.parquet"),
    )
    assert Warehouse(spark, str(tmp_path)).next_transaction_key() == 3


def test_cluster_by_date_splits_skewed_date_across_partitions(spark, as_if_large):
    skewed_df = spark.range(4000, numPartitions=16).selectExpr(
        "DATE '2024-01-01' AS txn_date", "-5 AS amount"
    )
    assert max_partition_size(cluster_by_date(skewed_df)) <= 1500


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, tmp_path):
    target_path = str(tmp_path / "notes.parquet")
    append_table(make_df(spark, "a int, b string", [(1, "x")]), target_path)
    append_table(make_df(spark, "b string, a int", [("x", 1)]), target_path)
    with pytest.raises(ValueError, match="has the columns"):
        append_table(make_df(spark, "a string, b string", [("1", "x")]), target_path)
    assert collect_rows(read_table(spark, "notes", str(tmp_path))) == [
        (1, "x"),
        (1, "x"),
    ]


def test_append_preserves_monthly_partitioning(spark, tmp_path):
    write_fact_clustered(
        make_fact_df(spark, (1, "2024-01-31", -1)), str(tmp_path / "fact")
    )
    append_table(make_fact_df(spark, (1, "2024-02-02", -1)), str(tmp_path / "fact"))
    months = column(spark.read.parquet(str(tmp_path / "fact")), "txn_month")
    assert sorted(months) == [date(2024, 1, 1), date(2024, 2, 1)]


def test_publish_completes_replace_interrupted_between_renames(spark, tmp_path):
    root = HadoopPath(spark, str(tmp_path))

    def replace_table(value: int) -> None:
        change = StagedChange(root)
        change.replace("numbers", make_df(spark, "n int", [(value,)]))
        change.commit()

    replace_table(1)
    with stopped_before(lambda path: path == f"{tmp_path}/numbers"):
        replace_table(2)
    publish_committed_changes(root)
    assert column(spark.read.parquet(f"{tmp_path}/numbers"), "n") == [2]
    assert (
        len(list(tmp_path.glob("_changes/published/*/_replaced/numbers/part-*"))) == 1
    )


def test_staged_steps_keep_order_when_concurrent_empty_append_is_dropped(
    spark, tmp_path, monkeypatch
):
    change = StagedChange(HadoopPath(spark, str(tmp_path)))
    single_row_df = make_df(spark, "n int", [(1,)])
    (tmp_path / "existing").mkdir()

    def append_and_report_empty(_) -> bool:
        change.append("parents", single_row_df)
        return True

    monkeypatch.setattr(type(single_row_df), "isEmpty", append_and_report_empty)
    change.append("existing", single_row_df.limit(0))
    change.append("children", single_row_df)
    with stopped_before(lambda path: path == f"{tmp_path}/children"):
        change.commit()
    assert (tmp_path / "parents").exists()


def test_stored_types_are_validated_against_declared_schema(spark, tmp_path):
    make_df(spark, "category_key int", [(1,)]).write.parquet(
        str(tmp_path / "dim_category.parquet")
    )
    with pytest.raises(TypeError, match=DIM_CATEGORY.name):
        Warehouse(spark, str(tmp_path)).check_types()


def test_create_star_schema_creates_empty_tables_and_is_idempotent(spark, tmp_path):
    location = str(tmp_path / "the bank's warehouse")
    catalog.create_star_schema(spark, "declared", location)
    assert [
        read_table(spark, f"declared.{table.name}").count() for table in STAR_SCHEMA
    ] == [0, 0, 0, 0]

    customer_feed_df = make_customer_feed_df(spark, {"customer_id": 101})
    load_rows(
        Warehouse(spark, location),
        customer_feed_df,
        feed(spark, delivered(1)),
        build_dim_category(spark),
    )
    catalog.create_star_schema(spark, "declared", location)
    assert [
        read_table(spark, f"declared.{table.name}").count() for table in STAR_SCHEMA
    ] == [1826, 10, 1, 1]
    assert catalog.read_catalog_rules(spark, "declared") == [
        rule for table in STAR_SCHEMA for rule in table.rules
    ]


def test_report_views_match_reference_sql(spark, odd_bank):
    register_views(Warehouse(spark, odd_bank), "2026-06-01")
    for name in ("rfm_segments", "churn_flags", "monthly_trends"):
        assert_matches_sql(spark.sql(f"SELECT * FROM v_{name}"), SQL[name], odd_bank)


def test_temporary_folder_uses_scratch_root_and_is_cleaned_up(spark):
    with scratch.temporary_folder(spark, "test") as folder:
        assert (
            folder.create().exists()
            and folder.parent.path == scratch.get_scratch_root(spark).rstrip("/")
        )
    assert not folder.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
