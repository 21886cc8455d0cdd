"""End-to-end streaming warehouse load from the customer and transaction feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by

from tallyhouse.functions import money
from tallyhouse.functions.dates import DateLike
from tallyhouse.operators.activity import customer_activity
from tallyhouse.operators.churn import with_churn_status
from tallyhouse.schema import (
    CALENDAR,
    CUSTOMER_FEED,
    HELD_TRANSACTIONS,
    TRANSACTION_FEED,
    Calendar,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.base import StreamJob, select_feed_rows
from tallyhouse.streaming.loads import BufferedFactLoad, NewCustomers


class WarehouseLoad(StreamJob):
    """Loads customers and transactions as they arrive, buffering transactions for late-arriving customers.

    Both feeds are consumed as one stream from ``read_feeds``, giving a single warehouse writer and a single
    checkpoint. Each batch commits its customers, then its transactions. Both steps are idempotent,
    so the final tables do not depend on arrival order, batch sizes or restarts.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        path: str,
        as_of: DateLike | None = None,
        calendar: Calendar = CALENDAR,
    ):
        super().__init__(warehouse.spark, path)
        self._warehouse = warehouse
        self._as_of = as_of
        self._customers = NewCustomers(warehouse, (self.folder / "customers").path)
        self._transactions = BufferedFactLoad(
            warehouse, (self.folder / "transactions").path, calendar
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._customers.store(select_feed_rows(batch, CUSTOMER_FEED), batch_id)
        self._transactions.store(select_feed_rows(batch, TRANSACTION_FEED), batch_id)

    def result(self) -> DataFrame:
        """Return each customer's published activity, churn status and number of held transactions.

        ``state`` is ``stored`` for customers loaded outside this job, ``added`` for those this job
        inserted, and ``awaited`` for those that appear only in held transactions.
        """
        warehouse = self._warehouse
        published_activity = (
            warehouse.customers.join(
                customer_activity(warehouse.fact), "customer_key", "left"
            )
            .groupBy("customer_id")
            .agg(
                min_by("segment", "customer_key").alias("segment"),
                F.max("last_txn_date").alias("last_txn_date"),
                F.sum("total_transactions").alias("total_transactions"),
                money.grand_total("total_spend").alias("total_spend"),
            )
        )
        added_customers = self._customers.result().select(
            "customer_id", lit("added").alias("state")
        )
        held_by_customer = warehouse.read_or_empty(HELD_TRANSACTIONS).groupBy(
            "customer_id"
        )
        pending_customers = held_by_customer.agg(
            lit("awaited").alias("state"), count("*").alias("waiting_rows")
        )
        all_customers = (
            published_activity.join(added_customers, "customer_id", "left")
            .unionByName(pending_customers, allowMissingColumns=True)
            .fillna({"state": "stored", "total_transactions": 0, "waiting_rows": 0})
        )
        return with_churn_status(all_customers, self._as_of).select(
            "customer_id",
            "state",
            "segment",
            "last_txn_date",
            "total_transactions",
            "total_spend",
            "churn_status",
            "waiting_rows",
        )
