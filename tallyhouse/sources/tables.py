"""Read, write and append to Parquet tables, and define the fact table's storage layout."""

from __future__ import annotations

import io
import uuid

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.primitives.folders import HadoopPath
from tallyhouse.schema import MONTH_PARTITION, Table

# Parquet's schema-only summary file. It lets readers infer the schema without opening a data file.
SCHEMA_FILE = "_common_metadata"


def get_entry_name(table: Table | str) -> str:
    """Return the name of a table's file or directory within the base directory."""
    return f"{table if isinstance(table, str) else table.name}.parquet"


def read_table(
    spark: SparkSession, table: Table | str, base_dir: str | None = None
) -> DataFrame:
    """Read a table from ``base_dir``, or a table or view from the catalog if no directory is given.

    A ``Table`` is read from files with its declared schema, which avoids schema inference.
    """
    if base_dir is None:
        return spark.table(table if isinstance(table, str) else table.name)
    reader = spark.read if isinstance(table, str) else spark.read.schema(table.schema)
    return reader.parquet(f"{base_dir}/{get_entry_name(table)}")


def read_with_inferred_schema(
    spark: SparkSession, table: Table, base_dir: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, or the declared schema if it has no files."""
    has_files = bool((HadoopPath(spark, base_dir) / get_entry_name(table)).children())
    return read_table(spark, table.name if has_files else table, base_dir).drop(
        MONTH_PARTITION
    )


def append_table(df: DataFrame, target: str) -> None:
    """Append rows to the Parquet table at ``target``, creating it if needed.

    Parquet does not enforce a schema on append, so the input is first validated against the stored schema.
    """
    table_path = HadoopPath(df.sparkSession, target)
    if table_path.children():
        df = df if is_unpartitioned(table_path) else cluster_by_date(df)
        existing_df = df.sparkSession.read.parquet(target)
        if dict(existing_df.dtypes) != dict(df.dtypes):
            raise ValueError(
                f"{target} has the columns {existing_df.dtypes}, not {df.dtypes}"
            )
        df = df.select(*existing_df.columns)
    create_writer(df).mode("append").parquet(target)


def is_unpartitioned(table_path: HadoopPath) -> bool:
    """Return whether a table has files outside month partition directories."""
    return any(
        not entry.name.startswith(f"{MONTH_PARTITION}=")
        for entry in table_path.children()
    )


def is_from_parquet(df: DataFrame) -> bool:
    """Return whether the DataFrame is backed only by Parquet files, which support column pruning."""
    files = df.inputFiles()
    return bool(files) and all(file.endswith(".parquet") for file in files)


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that partitions by month if ``df`` has the column added by ``cluster_by_date``."""
    return (
        df.write.partitionBy(MONTH_PARTITION)
        if MONTH_PARTITION in df.columns
        else df.write
    )


def write_table(df: DataFrame, target: HadoopPath) -> DataFrame:
    """Write a new table and read it back."""
    create_writer(df).parquet(target.path)
    return df.sparkSession.read.schema(df.schema).parquet(target.path)


def write_once(df: DataFrame, target: HadoopPath) -> DataFrame:
    """Write a table atomically, skipping the write if it already exists, and read it back."""
    if not target.exists():
        temp_dir = target.parent / f"_attempt-{uuid.uuid4().hex}"
        create_writer(df).parquet(temp_dir.path)
        temp_dir.move_to(target)
    return df.sparkSession.read.schema(df.schema).parquet(target.path)


def write_empty_file(schema: StructType, path: HadoopPath) -> None:
    """Write a schema-only Parquet file, omitting the month partition column as it exists only in directory names."""
    file_schema = StructType(
        [field for field in schema if field.name != MONTH_PARTITION]
    )
    buffer = io.BytesIO()
    pq.write_metadata(to_arrow_schema(file_schema), buffer)
    path.write_bytes(buffer.getvalue())


def cluster_by_date(fact_df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort transactions by date and amount, and add the month partition column.

    Partitioning by range rather than by month spreads a skewed month or day across many write
    tasks. Ties are split by source partition ID. If ``num_partitions`` is omitted, the session
    configuration determines it.
    """
    df = fact_df.withColumn("_origin", spark_partition_id())
    keys = ["txn_date", "amount", "_origin"]
    partitioned_df = (
        df.repartitionByRange(*keys)
        if num_partitions is None
        else df.repartitionByRange(num_partitions, *keys)
    )
    return (
        partitioned_df.drop("_origin")
        .withColumn(MONTH_PARTITION, trunc_to_month("txn_date"))
        .sortWithinPartitions(MONTH_PARTITION, "txn_date", "amount")
    )


def write_fact_clustered(fact_df: DataFrame, path: str) -> DataFrame:
    """Write transactions clustered for data skipping on date and amount, and return the stored table.

    The table is partitioned by month and each file is sorted by date, then amount, which keeps the
    min/max ranges in Parquet's row-group and page statistics narrow.
    """
    target = HadoopPath(fact_df.sparkSession, path)
    written_df = write_table(cluster_by_date(fact_df), target)
    write_empty_file(fact_df.schema, target / SCHEMA_FILE)
    return written_df
