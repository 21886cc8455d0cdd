"""Reports maintained incrementally from a stream of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import money
from tallyhouse.functions.dates import DateLike, trunc_to_week
from tallyhouse.operators import cohorts, spending, trends
from tallyhouse.operators.activity import customer_activity
from tallyhouse.operators.churn import with_churn_status
from tallyhouse.operators.facts import in_calendar
from tallyhouse.operators.filters import drop_null_customers
from tallyhouse.primitives.frames import first_per_key, union_all
from tallyhouse.schema import CALENDAR, TRANSACTION_FILE, Calendar
from tallyhouse.sources.versions import DeduplicatedTable, MergedTable, VersionedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.base import StreamJob


class MonthlyTrends(StreamJob):
    """Maintains monthly volume, exact active customer counts, spending and income from the transaction feed.

    The state holds one aggregate per month and customer block rather than raw transactions. Each batch
    emits only the aggregates it updates, and only the affected months are recomputed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, calendar: Calendar = CALENDAR):
        super().__init__(spark, path)
        self._calendar = calendar
        self._blocks = MergedTable(self.folder / "blocks", self._latest)
        self._report = VersionedTable(self.folder / "report")

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter(
            col("amount").isNotNull() & in_calendar(self._calendar)
        )
        return trends.aggregate_monthly_blocks(valid_df, customer="customer_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._blocks.has(batch_id):
            # Force evaluation on replay: Spark commits a batch's state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
        updated_blocks = self._blocks.update(batch, batch_id)
        is_affected_month = col("month").isin(
            [month for (month,) in updated_blocks.select("month").distinct().collect()]
        )
        report = trends.trends_from_blocks(
            self._blocks.read().filter(is_affected_month)
        )
        if self._report.version() is not None:
            report = report.unionByName(self._report.read().filter(~is_affected_month))
        self._report.write(report, batch_id)

    def result(self) -> DataFrame:
        return self._report.read().orderBy("month")

    @staticmethod
    def _latest(blocks: DataFrame) -> DataFrame:
        # Transaction counts only increase, so the highest count identifies the latest version.
        return first_per_key(blocks, ["month", "block"], [-col("transactions")])


class SegmentSpend(StreamJob):
    """Maintains weekly spending per income segment, deduplicating redelivered rows however late they arrive."""

    def __init__(self, warehouse: Warehouse, path: str, calendar: Calendar = CALENDAR):
        super().__init__(warehouse.spark, path)
        self._warehouse = warehouse
        self._calendar = calendar
        self._counted = DeduplicatedTable(
            self.folder / "counted", TRANSACTION_FILE.schema
        )
        self._report = VersionedTable(self.folder / "report")

    def prepare(self, stream: DataFrame) -> DataFrame:
        debits = stream.filter(
            money.is_spending()
            & in_calendar(self._calendar)
            & col("customer_id").isNotNull()
        )
        return debits.select(*TRANSACTION_FILE.columns)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_debits = self._counted.add(batch, batch_id)
        customer_spend = spending.aggregate_spend(
            new_debits, trunc_to_week("txn_date").alias("week_start"), "customer_id"
        )
        spend_with_segment = customer_spend.join(
            self._warehouse.customers.select("customer_id", "segment"), "customer_id"
        )
        self._report.merge(
            spend_with_segment.drop("customer_id"), batch_id, self._weekly
        )

    def result(self) -> DataFrame:
        return self._report.read().orderBy("week_start", "segment")

    @staticmethod
    def _weekly(spend: DataFrame) -> DataFrame:
        return spending.with_avg_spend(
            spending.roll_up_spend(spend, "week_start", "segment")
        )


class ChurnFlags(StreamJob):
    """Maintains each customer's churn status, seeded from warehouse history and updated from the transaction feed.

    Each batch writes only the customers it contains. Inactivity alone can change a status, so it
    is recomputed from the last transaction date on every read.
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
        self._calendar = calendar
        self._statuses = MergedTable(self.folder / "statuses", self._latest)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        history = customer_activity(self._warehouse.fact).join(
            self._warehouse.customers, "customer_key"
        )
        self._statuses.seed(
            with_churn_status(
                history.select("customer_id", "last_txn_date"), self._as_of
            )
        )
        return super().start(stream, trigger_interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(in_calendar(self._calendar)).select(
            "customer_id", col("txn_date").alias("last_txn_date")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._statuses.update(
            self._latest(batch).join(
                self._warehouse.customers, "customer_id", "left_semi"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._statuses.read()

    def _latest(self, activity: DataFrame) -> DataFrame:
        latest_activity = activity.groupBy("customer_id").agg(
            F.max("last_txn_date").alias("last_txn_date")
        )
        return with_churn_status(latest_activity, self._as_of)


class CohortRetention(StreamJob):
    """Maintains cohort retention from a fact stream. Late-arriving rows can move a customer to an earlier cohort.

    For each customer in a batch, the previous contribution to the stored counts is retracted
    and the updated contribution is added. Other customers are not recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grid: cohorts.CohortGrid = cohorts.DEFAULT_GRID,
    ):
        super().__init__(spark, path)
        self._grid = grid
        self._customers = MergedTable(self.folder / "customers", grid.merge_bits)
        self._report = VersionedTable(self.folder / "report")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_bitmaps = self._customers.update(
            self._grid.month_bits(drop_null_customers(batch)), batch_id
        )
        self._report.merge(
            self._changes(batch_bitmaps, self._customers.parts(before=batch_id)),
            batch_id,
            self._restated,
        )

    def result(self) -> DataFrame:
        return self._report.read().orderBy("cohort_month", "month_number")

    def _changes(
        self, batch_bitmaps: DataFrame, previous_parts: list[DataFrame]
    ) -> DataFrame:
        if not previous_parts:
            return self._cells(batch_bitmaps, 1)
        previous_bitmaps = self._grid.merge_bits(
            union_all(previous_parts).join(batch_bitmaps, "customer_key", "left_semi")
        )
        updated_bitmaps = self._grid.merge_bits(
            previous_bitmaps.unionByName(batch_bitmaps)
        )
        return self._cells(updated_bitmaps, 1).unionByName(
            self._cells(previous_bitmaps, -1)
        )

    def _cells(self, bitmaps: DataFrame, sign: int) -> DataFrame:
        counts = cohorts.unpivot_retention_counts(
            cohorts.retention_counts(self._grid.members(bitmaps))
        )
        return counts.drop("total_customers").withColumn(
            "active_customers", col("active_customers") * sign
        )

    @staticmethod
    def _restated(counts: DataFrame) -> DataFrame:
        # Every member is active in month 0, so the maximum active count equals the cohort size.
        cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
        totals = counts.groupBy("cohort_month", "month_number").agg(
            F.sum("active_customers").alias("active_customers")
        )
        return cohorts.with_retention_pct(
            totals.withColumn("total_customers", cohort_size)
        )
