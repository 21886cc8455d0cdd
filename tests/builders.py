"""Helpers for building small test tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.dimensions import DEFAULT_CATEGORIES
from tallyhouse.schema import (
    CUSTOMER_FEED,
    DIM_CUSTOMER,
    FACT_TRANSACTION,
    TRANSACTION_FEED,
    Table,
)

CATEGORY_ROWS = [
    {"category_key": key, "category_name": name, "category_group": group}
    for key, (name, group) in enumerate(DEFAULT_CATEGORIES, 1)
]


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table, accepting strings for dates and strings or numbers for decimals. Omitted columns are null."""

    def coerce_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return (
            date.fromisoformat(value)
            if isinstance(value, str) and isinstance(data_type, DateType)
            else value
        )

    records = [
        {
            field.name: coerce_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    parsed_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table(
            parsed_schema, [dict(zip(parsed_schema.names, row)) for row in rows]
        )
    )


def table(spark: SparkSession, table_def: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_def.schema, rows))


def store(folder: Path, table_def: Table, rows: Iterable[dict]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_def.schema, rows), folder / f"{table_def.name}.parquet"
    )


def make_fact_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a fact table from tuples of customer_key, txn_date, amount and, optionally, category_key and channel."""
    columns = ("customer_key", "txn_date", "amount", "category_key", "channel")
    records = [
        {"transaction_key": key, "transaction_id": key, **dict(zip(columns, row))}
        for key, row in enumerate(rows, 1)
    ]
    return table(spark, FACT_TRANSACTION, records)


def customers(spark: SparkSession, *attributes: dict) -> DataFrame:
    """Build a customer dimension with surrogate keys 1, 2, ... and IDs 101, 102, ..."""
    records = [
        {"customer_key": key, "customer_id": 100 + key, **row}
        for key, row in enumerate(attributes, 1)
    ]
    return table(spark, DIM_CUSTOMER, records)


def make_customer_feed_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(
        spark,
        CUSTOMER_FEED,
        [{"line_no": line_no, **row} for line_no, row in enumerate(rows, 1)],
    )


def delivered(transaction_id: int | None, **changes) -> dict:
    """Build a valid transaction feed row for customer 101, with ``changes`` overriding the defaults."""
    defaults = {
        "customer_id": 101,
        "category": "Dining",
        "txn_date": "2026-06-02",
        "amount": -5,
        "channel": "POS",
    }
    return {
        "transaction_id": transaction_id,
        **defaults,
        "delivered_on": "2026-06-08",
        **changes,
    }


def feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, TRANSACTION_FEED, rows)


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def list_data_files(folder: Path) -> set[Path]:
    """Return the Parquet data files of the tables under ``folder``."""
    return set(folder.glob("[!_]*/**/part-*.parquet"))
