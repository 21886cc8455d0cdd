"""Load customers and transactions into the warehouse.

Initial and incremental loads use the same job: new valid rows are inserted, and invalid rows are
quarantined with a rejection reason. Existing rows are never updated, so loads are idempotent and
an interrupted load can be completed by rerunning it. The ``loads`` table records the surrogate keys
assigned by each load, under a name that can be used to roll it back.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, to_json, when

from tallyhouse.operators import dimensions, facts
from tallyhouse.operators.constraints import enforce_constraints
from tallyhouse.primitives.concurrency import run_concurrently
from tallyhouse.primitives.folders import HadoopPath
from tallyhouse.primitives.frames import literal_rows, row_counts
from tallyhouse.primitives.joins import (
    anti_join_stored,
    can_broadcast,
    lookup_join,
    prefilter_by_keys_null_safe,
)
from tallyhouse.primitives.ranking import assign_unique_keys
from tallyhouse.primitives.scratch import temporary_folder
from tallyhouse.schema import (
    CALENDAR,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    FACT_TRANSACTION,
    HELD_TRANSACTIONS,
    LOADS,
    REJECTED_CUSTOMERS,
    REJECTED_TRANSACTIONS,
    STAR_SCHEMA,
    Calendar,
    Table,
)
from tallyhouse.sources.changes import StagedChange
from tallyhouse.sources.csv_files import (
    Paths,
    read_customers_csv,
    read_transactions_csv,
)
from tallyhouse.sources.tables import (
    cluster_by_date,
    get_entry_name,
    is_from_parquet,
    write_table,
)
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class TableLoadStats(NamedTuple):
    """Row counts for one table in a load. Ignored rows were valid, but already loaded or duplicate customers."""

    table_name: str
    rows_offered: int
    rows_refused: int
    rows_inserted: int
    rows_ignored: int
    rows_stored: int


class WarehouseLoad:
    """An atomic warehouse load. Add dimensions first, then transactions, then call ``publish``."""

    def __init__(
        self,
        warehouse: Warehouse,
        change: StagedChange,
        scratch_dir: HadoopPath,
        calendar: Calendar,
    ):
        self._warehouse = warehouse
        self._work = scratch_dir
        self._calendar = calendar
        self._change = change
        self._stored = {
            table: warehouse.read_or_empty(table)
            for table in (DIM_DATE, DIM_CATEGORY, DIM_CUSTOMER)
        }
        self._offered: dict[Table, DataFrame] = {}
        self._refused: dict[Table, DataFrame] = {}
        self._staged: dict[Table, DataFrame] = {}

    def add_calendar(self) -> None:
        dates_df = dimensions.build_dim_date(self._warehouse.spark, *self._calendar)
        self._stage(
            DIM_DATE,
            dates_df,
            dates_df.join(self._stored[DIM_DATE], "date_key", "left_anti"),
        )

    def add_categories(self, offered: DataFrame) -> None:
        self._stage(
            DIM_CATEGORY,
            offered,
            dimensions.get_new_categories(self._stored[DIM_CATEGORY], offered),
        )

    def add_customers(self, source_df: DataFrame) -> None:
        validated_df = write_table(
            dimensions.validate_customers(source_df), self._work / "customers"
        )
        self._refused[DIM_CUSTOMER] = validated_df.filter(col("reason").isNotNull())
        run_concurrently(
            source_df.sparkSession,
            lambda: self._stage(
                DIM_CUSTOMER,
                validated_df,
                dimensions.new_customers(self._stored[DIM_CUSTOMER], validated_df),
            ),
            lambda: self.quarantine(REJECTED_CUSTOMERS, self._refused[DIM_CUSTOMER]),
        )

    def add_transactions(self, source_df: DataFrame) -> None:
        """Stage transactions whose id is not yet in the fact table. Duplicates within this load are all inserted."""
        customers_df = self._whole(DIM_CUSTOMER).select("customer_id", "customer_key")
        if not is_from_parquet(source_df) and not can_broadcast(customers_df):
            # Detecting skewed customer keys takes an extra scan, so materialize the rows to avoid parsing them twice.
            source_df = write_table(source_df, self._work / "typed")
        validated_df = facts.validate_transactions(
            source_df, customers_df, self._whole(DIM_CATEGORY), self._calendar
        )
        validated_df = write_table(validated_df, self._work / "transactions")
        self._refused[FACT_TRANSACTION] = facts.get_rejected_rows(validated_df)
        run_concurrently(
            source_df.sparkSession,
            lambda: self.add_fact_rows(
                self._unstored(facts.get_valid_rows(validated_df)), offered=validated_df
            ),
            lambda: self.quarantine(
                REJECTED_TRANSACTIONS, self._refused[FACT_TRANSACTION]
            ),
        )

    def add_fact_rows(self, fact_df: DataFrame, offered: DataFrame) -> None:
        """Assign surrogate keys to prepared fact rows and stage them."""
        start_key = self._warehouse.next_transaction_key()
        self._stage(
            FACT_TRANSACTION,
            offered,
            assign_unique_keys(cluster_by_date(fact_df), "transaction_key", start_key),
        )

    def quarantine(self, table: Table, rejected_df: DataFrame) -> None:
        """Append rejected rows to a quarantine table, skipping those quarantined by an earlier load."""
        quarantine_df = _to_quarantine_schema(rejected_df, table)
        if self._warehouse.has(table):
            existing_df = prefilter_by_keys_null_safe(
                self._warehouse.read(table), quarantine_df, table.leading_column
            )
            quarantine_df = lookup_join(
                quarantine_df,
                existing_df.select("fingerprint").distinct(),
                "fingerprint",
                "left_anti",
            )
        self._change.append(get_entry_name(table), quarantine_df.select(*table.columns))

    def hold(self, held_df: DataFrame) -> None:
        """Overwrite the table of transactions waiting for a late-arriving customer."""
        self._change.replace(
            get_entry_name(HELD_TRANSACTIONS),
            held_df.select(*HELD_TRANSACTIONS.columns),
        )

    def commit(self, name: str | None = None) -> None:
        """Validate the staged rows against the schema constraints, and commit only if all of them pass."""
        run_concurrently(
            self._warehouse.spark, self._validate, lambda: self._record(name)
        )
        self._change.commit(name)

    def publish(self, name: str | None = None) -> list[TableLoadStats]:
        """Validate, commit and return per-table load statistics. Stored rows are counted after the commit."""
        *_, source_counts, rejected_counts, staged_counts = run_concurrently(
            self._warehouse.spark,
            self._validate,
            lambda: self._record(name),
            lambda: row_counts(self._offered),
            lambda: row_counts(self._refused),
            lambda: row_counts(self._staged),
        )
        self._change.commit()
        published_tables = {
            table: self._warehouse.read(table)
            for table in STAR_SCHEMA
            if table in self._staged
        }
        stats = []
        for table, stored in row_counts(published_tables).items():
            inserted = staged_counts[table]
            accepted = source_counts[table] - rejected_counts.get(table, 0)
            stats.append(
                TableLoadStats(
                    table.name,
                    source_counts[table],
                    rejected_counts.get(table, 0),
                    inserted,
                    accepted - inserted,
                    stored,
                )
            )
            logger.info("%s", stats[-1])
        return stats

    def _stage(self, table: Table, offered: DataFrame, new_df: DataFrame) -> None:
        self._offered[table] = offered
        self._staged[table] = self._change.append(get_entry_name(table), new_df)

    def _whole(self, table: Table) -> DataFrame:
        existing_df = self._stored[table]
        return (
            existing_df.unionByName(self._staged[table])
            if table in self._staged
            else existing_df
        )

    def _unstored(self, df: DataFrame) -> DataFrame:
        if not self._warehouse.has(FACT_TRANSACTION):
            return df
        return anti_join_stored(df, self._warehouse.fact, "transaction_id")

    def _record(self, name: str | None) -> None:
        """Stage the audit row in ``loads``. Unnamed loads get a generated name, or no row if no facts were added."""
        if FACT_TRANSACTION in self._staged:
            audit_df = self._staged[FACT_TRANSACTION].agg(
                lit(name or f"load-{uuid.uuid4().hex}").alias("load_name"),
                F.min("transaction_key").alias("first_key"),
                F.max("transaction_key").alias("last_key"),
                count("*").alias("transactions"),
            )
            self._change.append(
                get_entry_name(LOADS),
                audit_df if name else audit_df.filter(col("transactions") > 0),
            )

    def _validate(self) -> None:
        enforce_constraints(
            {table.name: df for table, df in self._staged.items()},
            [rule for table in self._staged for rule in table.rules],
            stored={table.name: df for table, df in self._stored.items()},
        )


@contextmanager
def loading(
    warehouse: Warehouse, calendar: Calendar = CALENDAR
) -> Iterator[WarehouseLoad]:
    """Yield a ``WarehouseLoad``, cleaning up its temporary files and uncommitted rows on exit."""
    change = warehouse.begin()
    with temporary_folder(warehouse.spark, "load") as scratch_dir:
        try:
            yield WarehouseLoad(warehouse, change, scratch_dir, calendar)
        finally:
            change.abandon()


def load_rows(
    warehouse: Warehouse,
    customers: DataFrame | None = None,
    transactions: DataFrame | None = None,
    categories: DataFrame | None = None,
    calendar: Calendar = CALENDAR,
    name: str | None = None,
) -> list[TableLoadStats]:
    """Load any combination of typed category, customer and transaction records as one batch."""
    with loading(warehouse, calendar) as load:
        steps = [
            (transactions, load.add_calendar),
            (categories, lambda: load.add_categories(categories)),
            (customers, lambda: load.add_customers(customers)),
        ]
        run_concurrently(
            warehouse.spark,
            *[step for source_df, step in steps if source_df is not None],
        )
        if transactions is not None:
            load.add_transactions(transactions)
        return load.publish(name)


def load_warehouse(
    spark: SparkSession,
    customers_path: Paths,
    transactions_path: Paths,
    warehouse_path: str,
    categories: DataFrame | None = None,
    calendar: Calendar = CALENDAR,
    name: str | None = None,
) -> list[TableLoadStats]:
    """Load CSV files with headers into the warehouse at ``warehouse_path``, creating it if needed.

    ``categories`` defaults to the standard categories.
    """
    customers, transactions = run_concurrently(
        spark,
        lambda: read_customers_csv(spark, customers_path),
        lambda: read_transactions_csv(spark, transactions_path),
    )
    categories = (
        dimensions.build_dim_category(spark) if categories is None else categories
    )
    return load_rows(
        Warehouse(spark, warehouse_path),
        customers,
        transactions,
        categories,
        calendar,
        name,
    )


def build_load_audit(
    spark: SparkSession, runs: Sequence[Sequence[TableLoadStats]]
) -> DataFrame:
    """Combine load statistics into one audit table, where input rows = rejected + inserted + ignored rows."""
    counts_ddl = ", ".join(f"{name} bigint" for name in TableLoadStats._fields[1:])
    rows = [
        (run_no, *table_stats)
        for run_no, run_stats in enumerate(runs, 1)
        for table_stats in run_stats
    ]
    return literal_rows(spark, rows, f"run_no int, table_name string, {counts_ddl}")


def _to_quarantine_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform rejected rows from a file or feed to the quarantine table's schema."""
    if "invalid_text" in df.columns:
        unparsed_json = when(col("invalid_fields") > 0, to_json("invalid_text"))
        df = df.withColumn("unread_text", coalesce("malformed_line", unparsed_json))
    data_cols = [
        (
            col(field.name)
            if field.name in df.columns
            else lit(None).cast(field.data_type).alias(field.name)
        )
        for field in table.fields
        if field.name != "fingerprint"
    ]
    return df.select(
        *data_cols, sha2(to_json(struct(*data_cols)), 256).alias("fingerprint")
    )
