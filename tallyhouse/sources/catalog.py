"""Register the star schema in the Spark catalog for SQL users and other sessions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.primitives.folders import HadoopPath
from tallyhouse.primitives.frames import literal_rows
from tallyhouse.schema import FACT_TRANSACTION, MONTH_PARTITION, STAR_SCHEMA, Rule
from tallyhouse.sources.tables import (
    SCHEMA_FILE,
    get_entry_name,
    is_unpartitioned,
    write_empty_file,
)

DATE_RANGE_FUNCTION = "transactions_between"

_RULES_PROPERTY = "tallyhouse.rules"


def create_star_schema(
    spark: SparkSession,
    namespace: str,
    location: str,
    schema_overrides: Mapping[str, StructType] | None = None,
) -> None:
    """Create the namespace and its four external tables over the warehouse directory at ``location``.

    Each table uses its declared schema unless ``schema_overrides`` has an entry for its name, and its rules
    are stored in the table properties. The fact table is partitioned by month unless its files are unpartitioned.
    After ``USE namespace``, ``transactions_between`` queries it by date range. Existing tables and their
    data are left unchanged. Rerun this after a load to register new month partitions.
    """
    root = HadoopPath(spark, location).create().absolute()
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {identifier(namespace)} LOCATION {_to_sql_literal(root.path)}"
    )
    for table in STAR_SCHEMA:
        name = f"{identifier(namespace)}.{table.name}"
        table_dir = root / get_entry_name(table)
        schema = (schema_overrides or {}).get(table.name, table.schema)
        if not table_dir.exists():
            write_empty_file(schema, table_dir / SCHEMA_FILE)
        is_partitioned = table is FACT_TRANSACTION and not is_unpartitioned(table_dir)
        layout = (
            f"PARTITIONED BY ({MONTH_PARTITION} DATE)"
            if is_partitioned
            else "OPTIONS (recursiveFileLookup true)"
        )
        rules_json = json.dumps([asdict(rule) for rule in table.rules])
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()})"
            f" USING parquet {layout} LOCATION {_to_sql_literal(table_dir.path)}"
            f" TBLPROPERTIES ({_to_sql_literal(_RULES_PROPERTY)} = {_to_sql_literal(rules_json)})"
        )
        if MONTH_PARTITION in spark.table(name).columns:
            spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
    register_date_range_function(
        spark, f"{identifier(namespace)}.{FACT_TRANSACTION.name}", namespace
    )


def register_date_range_function(
    spark: SparkSession, fact_table: str, namespace: str | None = None
) -> None:
    """Register the SQL table function ``transactions_between(first_day, last_day)`` over ``fact_table``.

    The range is inclusive, and partition pruning limits the scan to the matching months. Without a
    namespace, the function is temporary and scoped to the session.
    """
    function_prefix = (
        f"FUNCTION {identifier(namespace)}." if namespace else "TEMPORARY FUNCTION "
    )
    condition = "txn_date BETWEEN first_day AND last_day"
    if MONTH_PARTITION in spark.table(fact_table).columns:
        condition += (
            f" AND {MONTH_PARTITION} BETWEEN trunc(first_day, 'month') AND last_day"
        )
    columns = ", ".join(
        map(identifier, spark.table(fact_table).drop(MONTH_PARTITION).columns)
    )
    spark.sql(
        f"CREATE OR REPLACE {function_prefix}{DATE_RANGE_FUNCTION}(first_day DATE, last_day DATE)"
        f" RETURNS TABLE RETURN SELECT {columns} FROM {fact_table} WHERE {condition}"
    )


def read_catalog_rules(spark: SparkSession, namespace: str) -> list[Rule]:
    """Read the rules that ``create_star_schema`` stored in table properties, for use with ``check_constraints``."""
    rules = []
    for table in STAR_SCHEMA:
        property_df = spark.sql(
            f"SHOW TBLPROPERTIES {identifier(namespace)}.{table.name} ({_to_sql_literal(_RULES_PROPERTY)})"
        )
        rules += [
            Rule(**{**rule, "parents": tuple(rule["parents"])})
            for rule in json.loads(property_df.first().value)
        ]
    return rules


def describe_star_schema(spark: SparkSession, namespace: str) -> DataFrame:
    """Return catalog metadata for each column: its position, data type and whether it has a not-null constraint."""

    def read_catalog_table(table_name: str) -> DataFrame:
        # The partition column exists only in directory names, not in the data files.
        return spark.table(f"{identifier(namespace)}.{table_name}").drop(
            MONTH_PARTITION
        )

    required_cols = {
        (rule.table, rule.column)
        for rule in read_catalog_rules(spark, namespace)
        if rule.kind == "not_null"
    }
    column_metadata = [
        (table.name, name, position, data_type, (table.name, name) in required_cols)
        for table in STAR_SCHEMA
        for position, (name, data_type) in enumerate(
            read_catalog_table(table.name).dtypes, 1
        )
    ]
    schema = "table_name string, column_name string, column_no int, data_type string, required boolean"
    return literal_rows(spark, column_metadata, schema)


def identifier(name: str) -> str:
    """Quote a name or path as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
