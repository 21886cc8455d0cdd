"""Parquet storage for the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.primitives.folders import HadoopPath
from tallyhouse.primitives.frames import literal_rows, union_all
from tallyhouse.primitives.ranking import get_next_key
from tallyhouse.primitives.scratch import new_scratch_folder
from tallyhouse.schema import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    FACT_TRANSACTION,
    MONTH_PARTITION,
    REPAIR_AUDIT_TABLES,
    STAR_SCHEMA,
    Table,
)
from tallyhouse.sources.changes import (
    StagedChange,
    publish_committed_changes,
    list_pending_changes,
    was_replaced,
)
from tallyhouse.sources.tables import (
    get_entry_name,
    is_unpartitioned,
    read_with_inferred_schema,
    read_table,
)


class Warehouse:
    """A directory with one Parquet file or subdirectory per table, named ``<table>.parquet``.

    Passing ``original`` creates a copy-on-write working copy of that warehouse. It starts with the same
    rows and shares the original's files without modifying them. Appends and overwrites go to ``path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | HadoopPath,
        original: Warehouse | None = None,
    ):
        self.spark = spark
        self.root = path if isinstance(path, HadoopPath) else HadoopPath(spark, path)
        self._original = original

    @property
    def fact(self) -> DataFrame:
        return self.read(FACT_TRANSACTION)

    @property
    def customers(self) -> DataFrame:
        return self.read(DIM_CUSTOMER)

    @property
    def categories(self) -> DataFrame:
        return self.read(DIM_CATEGORY)

    def has(self, table: Table | str) -> bool:
        return bool(self._holders(table))

    def locations(self, table: Table | str) -> list[HadoopPath]:
        """Return the paths that make up a table. Only a working copy can have more than one."""
        roots = self._holders(table)
        if not roots:
            raise FileNotFoundError(f"{self.root} has no {get_entry_name(table)}")
        return [root / get_entry_name(table) for root in roots]

    def read(self, table: Table | str) -> DataFrame:
        """Read a table's current contents. A partitioned fact table includes the month column for partition pruning."""
        dfs = [
            read_table(self.spark, table, location.parent.path)
            for location in self.locations(table)
        ]
        if any(MONTH_PARTITION in df.columns for df in dfs):
            dfs = [_with_month(df) for df in dfs]
        return union_all(dfs)

    def read_or_empty(self, table: Table) -> DataFrame:
        return (
            self.read(table)
            if self.has(table)
            else literal_rows(self.spark, [], table.schema)
        )

    def next_transaction_key(self) -> int:
        """Return a key greater than any previously issued, without scanning the full history.

        A repair's key is greater than the keys it deletes. Recent loads write mostly to the latest
        month, so using that partition's maximum key as a lower bound skips most files.
        """
        if not self.has(FACT_TRANSACTION):
            return 1
        lower_bounds = [
            get_next_key(self.read(table), "repair_key")
            for table in REPAIR_AUDIT_TABLES
            if self.has(table)
        ]
        fact_path = self._holders(FACT_TRANSACTION)[-1] / get_entry_name(
            FACT_TRANSACTION
        )
        if not is_unpartitioned(fact_path):
            latest_partition_paths = [
                partition_dir.path for partition_dir in fact_path.children()[-1:]
            ]
            latest_month_df = self.spark.read.schema(FACT_TRANSACTION.schema).parquet(
                *latest_partition_paths
            )
            lower_bounds.append(get_next_key(latest_month_df, "transaction_key"))
        return get_next_key(
            self.fact, "transaction_key", at_least=max(lower_bounds, default=None)
        )

    def owns_months(self) -> bool:
        """Return whether all fact rows are in this warehouse's own month partitions, allowing partition overwrites."""
        owns_fact = self._holders(FACT_TRANSACTION) == [self.root]
        return owns_fact and not is_unpartitioned(
            self.root / get_entry_name(FACT_TRANSACTION)
        )

    def part_holding(self, condition: Column) -> Warehouse:
        """Restrict a working copy to its own files if its partitions hold all matching fact rows; else return self."""
        standalone = Warehouse(self.spark, self.root)
        if (
            standalone.owns_months()
            and not self.owns_months()
            and self._original.fact.filter(condition).isEmpty()
        ):
            return standalone
        return self

    def is_changing(self) -> bool:
        """Return whether any committed change is not yet fully published."""
        return bool(list_pending_changes(self.root))

    def begin(self) -> StagedChange:
        """Finish publishing any interrupted commits, then start a new change."""
        publish_committed_changes(self.root)
        return StagedChange(self.root)

    def working_copy(self, path: str | HadoopPath | None = None) -> Warehouse:
        """Create a zero-copy clone for testing changes. It is valid only while this warehouse is unchanged."""
        return Warehouse(
            self.spark,
            path or new_scratch_folder(self.spark, "warehouse"),
            original=self,
        )

    def stored_schema(self, table: Table) -> StructType:
        """Return the schema inferred from a table's files."""
        return read_with_inferred_schema(
            self.spark, table, self.locations(table)[0].parent.path
        ).schema

    def check_types(self) -> None:
        """Raise ``TypeError`` if a table's stored schema differs from its declared schema."""
        for table in STAR_SCHEMA:
            for root in self._holders(table):
                actual_schema = read_with_inferred_schema(
                    self.spark, table, root.path
                ).schema.simpleString()
                if actual_schema != table.schema.simpleString():
                    raise TypeError(
                        f"{table.name} in {root} is {actual_schema}, not {table.schema.simpleString()}"
                    )

    def size(self) -> int:
        """Return the total size of the star schema's files in bytes."""
        return sum(
            (root / get_entry_name(table)).size()
            for table in STAR_SCHEMA
            for root in self._holders(table)
        )

    def _holders(self, table: Table | str) -> list[HadoopPath]:
        """Return the warehouse root directories whose files make up a table."""
        entry = get_entry_name(table)
        own_roots = [self.root] if (self.root / entry).exists() else []
        if self._original is None or (own_roots and was_replaced(self.root, entry)):
            return own_roots
        return self._original._holders(table) + own_roots


def _with_month(df: DataFrame) -> DataFrame:
    return (
        df
        if MONTH_PARTITION in df.columns
        else df.withColumn(MONTH_PARTITION, trunc_to_month("txn_date"))
    )
