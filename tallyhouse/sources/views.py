"""Expose the warehouse as temporary SQL views that stay current across loads and repairs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.functions.dates import DateLike
from tallyhouse.primitives.folders import HadoopPath
from tallyhouse.schema import (
    DIM_DATE,
    FACT_TRANSACTION,
    MONTH_PARTITION,
    STAR_SCHEMA,
    Table,
)
from tallyhouse.sources.catalog import register_date_range_function, identifier
from tallyhouse.sources.report_views import build_report_view_queries
from tallyhouse.sources.tables import is_unpartitioned
from tallyhouse.sources.warehouse import Warehouse

DETAILS_FUNCTION = "transaction_details_between"

_RAW_FACT_VIEW = "_fact_as_stored"

# Join customers last: with no downstream shuffle, AQE can split the skewed partition of a pooled account.
_DETAILS_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {DETAILS_FUNCTION}(first_day DATE, last_day DATE) RETURNS TABLE RETURN
SELECT transaction_key, transaction_id, txn_date, day_name, is_weekend,
       customer_id, segment, category_name, amount, channel
FROM {_RAW_FACT_VIEW}
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_category USING (category_key)
LEFT JOIN dim_customer USING (customer_key)
WHERE txn_date BETWEEN first_day AND last_day AND {MONTH_PARTITION} BETWEEN trunc(first_day, 'month') AND last_day"""


def register_views(warehouse: Warehouse, as_of: DateLike | None = None) -> list[str]:
    """Register the warehouse tables and the three reports as temporary views, and return their names.

    The views are lazy. Each query lists the table files again, so it sees the latest data published by
    any process. Only a working copy needs re-registering, after its first change to a table.

    Also registers two table functions that take an inclusive date range. ``transactions_between``
    returns fact rows. ``transaction_details_between``, which requires ``dim_date``, replaces the foreign
    keys with weekday, customer and category attributes, or null for unmatched keys. Both prune month
    partitions if the fact table is partitioned at registration time; otherwise they only filter rows.
    """
    spark = warehouse.spark
    tables = [
        table for table in STAR_SCHEMA if table is not DIM_DATE or warehouse.has(table)
    ]
    for table in tables:
        table_query = " UNION ALL ".join(
            _build_select_sql(path, table) for path in warehouse.locations(table)
        )
        if table is FACT_TRANSACTION:
            _create_temp_view(spark, _RAW_FACT_VIEW, table_query)
            table_query = f"SELECT * EXCEPT ({MONTH_PARTITION}) FROM {_RAW_FACT_VIEW}"
        _create_temp_view(spark, table.name, table_query)
    report_queries = build_report_view_queries(as_of)
    for name, query in report_queries.items():
        _create_temp_view(spark, name, query)
    register_date_range_function(spark, _RAW_FACT_VIEW)
    if DIM_DATE in tables:
        spark.sql(_DETAILS_FUNCTION_SQL)
    return [*(table.name for table in tables), *report_queries]


def _create_temp_view(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def _build_select_sql(table_path: HadoopPath, table: Table) -> str:
    """Build a SELECT over a table's files that casts to the declared types and adds the month for the fact table."""
    columns = [
        f"CAST({field.name} AS {field.data_type.simpleString()}) AS {field.name}"
        for field in table.fields
    ]
    if table is FACT_TRANSACTION:
        is_partitioned = table_path.children() and not is_unpartitioned(table_path)
        month_expr = (
            f"date({MONTH_PARTITION})" if is_partitioned else "trunc(txn_date, 'month')"
        )
        columns.append(f"{month_expr} AS {MONTH_PARTITION}")
    return f"SELECT {', '.join(columns)} FROM parquet.{identifier(table_path.absolute().path)}"
