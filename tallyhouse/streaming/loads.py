"""Streaming loads of transactions and customers into the warehouse.

The warehouse allows one writer at a time, so run the loads sequentially, customers first, or together as a ``WarehouseLoad``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.jobs.load import WarehouseLoad, loading
from tallyhouse.jobs.maintenance import upsert_customers
from tallyhouse.operators import dimensions, facts
from tallyhouse.primitives.concurrency import run_concurrently
from tallyhouse.primitives.frames import first_per_key, union_all
from tallyhouse.primitives.joins import anti_join_stored, prefilter_by_keys
from tallyhouse.primitives.scratch import cached, checkpoint
from tallyhouse.schema import (
    CALENDAR,
    FACT_TRANSACTION,
    HELD_TRANSACTIONS,
    REJECTED_TRANSACTIONS,
    TRANSACTION_FILE,
    Calendar,
)
from tallyhouse.sources.changes import was_committed
from tallyhouse.sources.versions import BatchTable, DeduplicatedTable, MergedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.base import StreamJob


class FactLoad(StreamJob):
    """Loads each incoming transaction into the fact table exactly once and quarantines invalid rows.

    A row is skipped if another load has stored its ID, or if this job has loaded an identical row.
    The result is therefore independent of batch boundaries, and a quarantined row can still be
    loaded if it is redelivered after its customer has been added.
    """

    def __init__(self, warehouse: Warehouse, path: str, calendar: Calendar = CALENDAR):
        super().__init__(warehouse.spark, path)
        self._warehouse = warehouse
        self._calendar = calendar
        self._loaded = DeduplicatedTable(
            self.folder / "loaded", FACT_TRANSACTION.schema[1:]
        )
        self.quarantine = BatchTable(self.folder / "quarantine")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch to the job's own tables, then commit it to the warehouse under a batch-specific name."""
        warehouse = self._warehouse
        commit_name = f"stream-{self._identity()}-{batch_id}"
        with loading(warehouse, self._calendar) as load:
            if was_committed(warehouse.root, commit_name):
                return
            with cached(self._screen(batch)) as validated_df:
                rejected_df = self.quarantine.append(
                    self._set_aside(
                        facts.get_rejected_rows(validated_df), load, batch_id
                    ),
                    batch_id,
                )
                with cached(
                    self._not_from_elsewhere(
                        facts.get_valid_rows(validated_df), batch_id
                    )
                ) as candidates_df:
                    loaded_df = self._loaded.add(candidates_df, batch_id)
            run_concurrently(
                warehouse.spark,
                load.add_calendar,
                lambda: load.quarantine(REJECTED_TRANSACTIONS, rejected_df),
            )
            load.add_fact_rows(loaded_df, offered=loaded_df)
            load.commit(commit_name)

    def result(self) -> DataFrame:
        return self._loaded.read()

    def _screen(self, batch: DataFrame) -> DataFrame:
        return facts.validate_transactions(
            batch, self._warehouse.customers, self._warehouse.categories, self._calendar
        )

    def _set_aside(
        self, rejected_df: DataFrame, load: WarehouseLoad, batch_id: int
    ) -> DataFrame:
        """Stage any retryable rejected rows and return the rows to quarantine."""
        return rejected_df

    def _not_from_elsewhere(self, df: DataFrame, batch_id: int) -> DataFrame:
        stored_ids = self._warehouse.fact.select("transaction_id")
        if loaded_parts := self._loaded.parts(before=batch_id):
            stored_ids = checkpoint(prefilter_by_keys(stored_ids, df, "transaction_id"))
            job_loaded_ids = union_all(
                part.select("transaction_id") for part in loaded_parts
            )
            stored_ids = anti_join_stored(stored_ids, job_loaded_ids, "transaction_id")
        return anti_join_stored(df, stored_ids, "transaction_id")

    def _identity(self) -> str:
        """Get or create the ID persisted in the job's directory, so a fresh job is not mistaken for an earlier one."""
        identity_dir = self.folder / "identity"
        return (
            identity_dir.children() or [(identity_dir / uuid.uuid4().hex).create()]
        )[0].name


class BufferedFactLoad(FactLoad):
    """A ``FactLoad`` that buffers otherwise valid rows with an unknown customer in ``held_transactions``.

    Held rows are retried in every batch. The commit that publishes a row also removes it from the buffer,
    so after an interruption it is in exactly one of the two tables. Held rows are deduplicated, as they would be on load.
    If a dimension has duplicate IDs or names, the lowest surrogate key is used.
    """

    def _screen(self, batch: DataFrame) -> DataFrame:
        warehouse = self._warehouse
        transactions = batch.unionByName(warehouse.read_or_empty(HELD_TRANSACTIONS))
        referenced_customers = prefilter_by_keys(
            warehouse.customers, transactions, "customer_id"
        )
        customers = checkpoint(
            referenced_customers.groupBy("customer_id").agg(
                F.min("customer_key").alias("customer_key")
            )
        )
        categories = warehouse.categories.groupBy("category_name").agg(
            F.min("category_key").alias("category_key")
        )
        return facts.validate_transactions(
            transactions, customers, categories, self._calendar, customer_last=True
        )

    def _set_aside(
        self, rejected_df: DataFrame, load: WarehouseLoad, batch_id: int
    ) -> DataFrame:
        is_retryable = col("reason") == facts.UNKNOWN_CUSTOMER
        held_df = (
            rejected_df.filter(is_retryable)
            .groupBy(*TRANSACTION_FILE.columns)
            .agg(F.min("delivered_on").alias("delivered_on"))
        )
        load.hold(self._not_from_elsewhere(checkpoint(held_df), batch_id))
        return rejected_df.filter(~is_retryable)


class NewCustomers(StreamJob):
    """Inserts customers missing from the dimension, using each one's first valid record by ``line_no``.

    If that record arrives out of order, the stored customer is updated and keeps its surrogate key.
    Invalid records are quarantined in the warehouse.
    """

    def __init__(self, warehouse: Warehouse, path: str):
        super().__init__(warehouse.spark, path)
        self._warehouse = warehouse
        self._lines = MergedTable(self.folder / "lines", self._first_lines)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Record the batch's customer inserts and corrections, then apply them idempotently."""
        changes_df = self._lines.update(
            self._useful_lines(dimensions.filter_valid_customers(batch), batch_id),
            batch_id,
        )
        invalid_df = (
            dimensions.validate_customers(batch)
            .filter(col("reason").isNotNull())
            .drop("reason")
        )
        with loading(self._warehouse) as load:
            load.add_customers(
                changes_df.filter(~col("corrects"))
                .drop("corrects")
                .unionByName(invalid_df)
            )
            load.commit()
        if not changes_df.filter("corrects").isEmpty():
            upsert_customers(
                self._warehouse, changes_df.filter("corrects").drop("corrects")
            )

    def result(self) -> DataFrame:
        return dimensions.conform_customers(self._lines.read(), keep=["line_no"])

    def _useful_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        inserts_df = dimensions.insert_if_absent(
            self._warehouse.customers, batch, ["customer_id"], ["line_no"]
        )
        changes_df = inserts_df.withColumn("corrects", lit(False))
        if previous_parts := self._lines.parts(before=batch_id):
            applied_df = (
                union_all(previous_parts)
                .groupBy("customer_id")
                .agg(F.min("line_no").alias("taken"))
            )
            corrections_df = (
                self._first_lines(batch)
                .join(applied_df, "customer_id")
                .filter(col("line_no") < col("taken"))
            )
            changes_df = changes_df.unionByName(
                corrections_df.drop("taken").withColumn("corrects", lit(True))
            )
        return changes_df

    @staticmethod
    def _first_lines(df: DataFrame) -> DataFrame:
        return first_per_key(df, ["customer_id"], ["line_no"])
