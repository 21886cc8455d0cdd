"""Tests for the warehouse's SQL views and table-valued functions."""

import re
from tallyhouse.jobs.load import load_rows
from tallyhouse.operators.churn import churn_flags
from tallyhouse.operators.dimensions import build_dim_category
from tallyhouse.operators.rfm import rfm_segments
from tallyhouse.operators.trends import monthly_trends
from tallyhouse.schema import DIM_CATEGORY, DIM_CUSTOMER
from tallyhouse.sources.catalog import create_star_schema
from tallyhouse.sources.views import register_views
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import CATEGORY_ROWS, make_fact_df, store
from tests.catalogue import SQL
from tests.comparison import assert_same_rows, collect_rows

AS_OF = "2026-07-01"


def assert_views_equal_reports(spark, warehouse: Warehouse) -> None:
    reports = {
        "v_rfm_segments": rfm_segments(warehouse.fact, warehouse.customers, AS_OF),
        "v_churn_flags": churn_flags(warehouse.fact, warehouse.customers, AS_OF),
        "v_monthly_trends": monthly_trends(warehouse.fact),
    }
    for view_name, report_df in reports.items():
        assert spark.table(view_name).dtypes == report_df.dtypes
        assert_same_rows(collect_rows(spark.table(view_name)), collect_rows(report_df))


def test_rfm_view_ranks_ties_across_key_ranges_in_single_scan(
    spark, tmp_path, as_if_large, capsys
):
    keys = [i * 20_011 for i in range(-40, 63)]
    rows = [
        (key, f"2026-0{5 + key % 4}-01", -5000 - key % 7 / 4)
        for key in keys + keys[::3]
    ]
    make_fact_df(spark, *rows).write.parquet(str(tmp_path / "fact_transaction.parquet"))
    store(
        tmp_path,
        DIM_CUSTOMER,
        [{"customer_key": key, "customer_id": key} for key in keys[1:]],
    )
    store(tmp_path, DIM_CATEGORY, CATEGORY_ROWS)
    warehouse = Warehouse(spark, str(tmp_path))
    register_views(warehouse, AS_OF)
    assert_views_equal_reports(spark, warehouse)

    segments_df = spark.table("v_rfm_segments")
    segments_df.collect()
    segments_df.explain("formatted")
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert len(re.findall("Scan parquet", plan)) == 2
    segments_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out
