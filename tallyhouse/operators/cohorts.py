"""Acquisition cohort analysis: retention, spend and engagement.

A customer's cohort is the month of their first transaction of any amount, not the month in which the
account was opened. Cohorts are always assigned from the full history; a report's cohort filter
is applied afterwards. Rows are aggregated to customer-months before any window function, so a window
partition holds at most one row per month.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from tallyhouse.functions import bitmaps, money
from tallyhouse.functions.dates import (
    DateLike,
    trunc_to_month,
    calendar_month_diff,
    month_sequence,
    to_date,
)
from tallyhouse.operators.filters import drop_null_customers
from tallyhouse.primitives.frames import sorted_summary

# Default cohort range and month horizon for the retention reports.
FIRST_COHORT = date(2022, 6, 1)
LAST_COHORT = date(2025, 6, 1)
MAX_MONTH = 12

# Minimum number of transactions for a customer-month to count as engaged.
MIN_ENGAGED_TXNS = 3


@dataclass(frozen=True)
class CohortGrid:
    """A retention grid covering cohorts ``first`` to ``last`` and month offsets 0 to ``max_month``.

    The grid's calendar months fit in a bitmap of a few words per customer.
    Retention is then a single aggregate with one row per customer, and needs no distinct, window
    or self-join.
    """

    first: DateLike = FIRST_COHORT
    last: DateLike = LAST_COHORT
    max_month: int = MAX_MONTH

    def month_bits(
        self,
        activity: DataFrame,
        date_col: str = "txn_date",
        is_active: Column | bool = True,
    ) -> DataFrame:
        """Return each customer's ``cohort_month`` and a bitmap of their active months.

        Any row can determine the cohort, but only rows matching ``is_active`` mark a month as active.
        """
        words = [
            bitmaps.members(
                when((bitmaps.word_index("bit") == i) & is_active, col("bit"))
            ).alias(word)
            for i, word in enumerate(self._words)
        ]
        return (
            activity.withColumn("bit", self._bit_of(date_col))
            .groupBy("customer_key")
            .agg(trunc_to_month(F.min(date_col)).alias("cohort_month"), *words)
        )

    def merge_bits(self, month_bitmaps: DataFrame) -> DataFrame:
        """Merge partial ``month_bits`` results into one row per customer. The merge is order-independent."""
        words = [bit_or(word).alias(word) for word in self._words]
        return month_bitmaps.groupBy("customer_key").agg(
            F.min("cohort_month").alias("cohort_month"), *words
        )

    def members(self, month_bitmaps: DataFrame) -> DataFrame:
        """Return the customers in the grid's cohorts, with flags ``m0``, ``m1``, ... for their active months."""
        flags = [
            f"bit_get(words[(bit + {n}) div 64], (bit + {n}) % 64) = 1 AS m{n}"
            for n in range(self.max_month + 1)
        ]
        return (
            month_bitmaps.filter(
                col("cohort_month").between(to_date(self.first), to_date(self.last))
            )
            .withColumns(
                {"bit": self._bit_of("cohort_month"), "words": array(*self._words)}
            )
            .selectExpr("customer_key", "cohort_month", *flags)
        )

    @property
    def _words(self) -> list[str]:
        first = to_date(self.first)
        last = to_date(self.last)
        last_bit = (
            max((last.year - first.year) * 12 + last.month - first.month, 0)
            + self.max_month
        )
        return [f"word_{i}" for i in range(last_bit // bitmaps.WORD_BITS + 1)]

    def _bit_of(self, date_col: str) -> Column:
        return calendar_month_diff(lit(to_date(self.first)), date_col)


DEFAULT_GRID = CohortGrid()


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Return each customer's ``cohort_month``."""
    return (
        drop_null_customers(fact)
        .groupBy("customer_key")
        .agg(trunc_to_month(F.min("txn_date")).alias("cohort_month"))
    )


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Count the customers in each cohort."""
    return cohorts.groupBy("cohort_month").agg(count("*").alias("total_customers"))


def active_months(fact: DataFrame) -> DataFrame:
    """Return the distinct customer-months with at least one transaction."""
    return (
        drop_null_customers(fact)
        .select("customer_key", trunc_to_month("txn_date").alias("activity_month"))
        .distinct()
    )


def engaged_months(fact: DataFrame, min_txns: int = MIN_ENGAGED_TXNS) -> DataFrame:
    """Return the customer-months with at least ``min_txns`` transactions, and their transaction counts."""
    return _aggregate_by_customer_month(fact, count("*").alias("txn_count")).filter(
        col("txn_count") >= min_txns
    )


def customer_months(fact: DataFrame, min_txns: int = MIN_ENGAGED_TXNS) -> DataFrame:
    """Build the customer-month table behind the retention reports, with cohort, cohort size and an engagement flag."""
    months = _with_cohort(
        _aggregate_by_customer_month(fact, count("*").alias("txn_count"))
    )
    # Referencing txn_count keeps the aggregate identical on both sides of the join, so they share one scan.
    first_months = months.filter((col("month_number") == 0) & (col("txn_count") > 0))
    sizes = cohort_sizes(first_months).withColumnRenamed(
        "total_customers", "cohort_size"
    )
    return months.join(broadcast(sizes), "cohort_month").select(
        "customer_key",
        "activity_month",
        "cohort_month",
        "month_number",
        "cohort_size",
        "txn_count",
        (col("txn_count") >= min_txns).alias("engaged"),
    )


def cohort_retention(
    fact: DataFrame,
    first: DateLike = FIRST_COHORT,
    last: DateLike = LAST_COHORT,
    max_month: int = MAX_MONTH,
) -> DataFrame:
    """Compute the percentage of each cohort that transacts in each month from 0 to ``max_month``.

    Months are independent, so retention can rise again. Months with no active customers are omitted.
    """
    grid = CohortGrid(first, last, max_month)
    return _build_retention_report(
        grid.members(grid.month_bits(drop_null_customers(fact)))
    )


def cohort_retention_strict(
    fact: DataFrame,
    min_txns: int = MIN_ENGAGED_TXNS,
    first: DateLike = FIRST_COHORT,
    last: DateLike = LAST_COHORT,
    max_month: int = MAX_MONTH,
) -> DataFrame:
    """Compute ``cohort_retention`` counting only engaged months. Cohort assignments and sizes are unchanged."""
    monthly_counts = _aggregate_by_customer_month(fact, count("*").alias("txn_count"))
    return retention_from_monthly_counts(
        monthly_counts, min_txns, CohortGrid(first, last, max_month)
    )


def retention_from_monthly_counts(
    monthly_counts: DataFrame, min_txns: int, grid: CohortGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute retention from a precomputed ``txn_count`` per customer-month."""
    month_bitmaps = grid.month_bits(
        monthly_counts, "activity_month", col("txn_count") >= min_txns
    )
    return _build_retention_report(grid.members(month_bitmaps))


def retention_counts(members: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``CohortGrid.members`` by cohort into ``total_customers`` and active counts ``m0``, ``m1``, etc."""
    return members.groupBy(*group_cols, "cohort_month").agg(
        count("*").alias("total_customers"),
        *[count_if(name).alias(name) for name in _month_columns(members)],
    )


def unpivot_retention_counts(counts: DataFrame) -> DataFrame:
    """Unpivot ``retention_counts`` to one row per cohort and month."""
    cells = posexplode(array(*_month_columns(counts))).alias(
        "month_number", "active_customers"
    )
    return counts.select("cohort_month", "total_customers", cells)


def with_retention_pct(counts: DataFrame) -> DataFrame:
    """Add ``retention_pct`` and drop rows with no active customers."""
    return counts.filter(col("active_customers") > 0).select(
        "cohort_month",
        "total_customers",
        "month_number",
        "active_customers",
        money.percent("active_customers", "total_customers").alias("retention_pct"),
    )


def segment_retention_matrix(
    fact: DataFrame,
    dim_customer: DataFrame,
    first: DateLike = FIRST_COHORT,
    last: DateLike = LAST_COHORT,
    max_month: int = MAX_MONTH,
) -> DataFrame:
    """Build a retention matrix with one row per income segment and cohort, and one percentage per month offset."""
    grid = CohortGrid(first, last, max_month)
    members = grid.members(grid.month_bits(drop_null_customers(fact)))
    counts = retention_counts(
        members.join(dim_customer.select("customer_key", "segment"), "customer_key"),
        "segment",
    )
    return counts.withColumns(
        {
            name: money.percent(name, "total_customers")
            for name in _month_columns(counts)
        }
    )


def cohort_cumulative_spend(
    fact: DataFrame,
    first: DateLike = FIRST_COHORT,
    last: DateLike = LAST_COHORT,
    max_month: int = MAX_MONTH,
) -> DataFrame:
    """Compute each cohort's cumulative spend, in total and per acquired customer, for months 0 to ``max_month``."""
    month_number = col("month_number")
    months = _with_cohort(
        _aggregate_by_customer_month(
            fact, money.total(money.debit_amount()).alias("spend")
        )
    )
    cohort_spend = (
        months.filter(
            col("cohort_month").between(to_date(first), to_date(last))
            & (month_number <= max_month)
        )
        .groupBy("cohort_month", "month_number")
        .agg(count("*").alias("customers"), money.grand_total("spend").alias("spend"))
    )
    # Every member is active in month 0, so its count is the cohort size. Forward-fill months with no activity.
    window = Window.partitionBy("cohort_month").orderBy("month_number")
    running_totals = cohort_spend.select(
        "cohort_month",
        "spend",
        F.first("customers").over(window).alias("total_customers"),
        money.coalesce_zero(F.sum("spend").over(window)).alias("cumulative_spend"),
        sequence(
            month_number, lead(month_number, default=max_month + 1).over(window) - 1
        ).alias("covered"),
    )
    return running_totals.select(
        "*", posexplode("covered").alias("months_silent", "month_number")
    ).select(
        "cohort_month",
        "month_number",
        "total_customers",
        money.coalesce_zero(when(col("months_silent") == 0, col("spend"))).alias(
            "month_spend"
        ),
        "cumulative_spend",
        money.ratio("cumulative_spend", "total_customers", 22, 2).alias(
            "spend_per_customer"
        ),
    )


def engagement_streaks(fact: DataFrame, min_txns: int = MIN_ENGAGED_TXNS) -> DataFrame:
    """Return each customer's streaks of consecutive engaged months."""
    # Gaps and islands: subtracting the row number in months maps every month of a streak to the same date.
    row_number = F.row_number().over(
        Window.partitionBy("customer_key").orderBy("activity_month")
    )
    return (
        engaged_months(fact, min_txns)
        .withColumn("run", add_months("activity_month", -row_number))
        .groupBy("customer_key", "run")
        .agg(
            F.min("activity_month").alias("first_month"),
            F.max("activity_month").alias("last_month"),
            count("*").cast("int").alias("streak_months"),
            F.sum("txn_count").alias("transactions"),
        )
        .drop("run")
    )


def growth_accounting(fact: DataFrame) -> DataFrame:
    """Count active (new, retained or returned) and lapsed customers per month, including months with no activity."""
    window = Window.partitionBy("block").orderBy("activity_month")
    is_consecutive = lag("activity_month").over(window) == add_months(
        "activity_month", -1
    )
    previously_active = bit_or("active").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    monthly = (
        drop_null_customers(fact)
        .groupBy(
            bitmaps.word_index("customer_key").alias("block"),
            trunc_to_month("txn_date").alias("activity_month"),
        )
        .agg(bitmaps.members("customer_key").alias("active"))
        .withColumns(
            {
                "new": bitmaps.and_not("active", coalesce(previously_active, lit(0))),
                "retained": when(
                    is_consecutive, lag("active").over(window).bitwiseAND(col("active"))
                ).otherwise(0),
            }
        )
        .groupBy("activity_month")
        .agg(
            *[
                bitmaps.total_cardinality(kind).alias(f"{kind}_customers")
                for kind in ("active", "new", "retained")
            ]
        )
        .withColumn(
            "returned_customers",
            expr("active_customers - new_customers - retained_customers"),
        )
    )
    # From here on there is only one row per month. Explode each row to fill in any missing months after it.
    last_covered = add_months(
        lead("activity_month").over(Window.orderBy("activity_month")), -1
    )
    covered_months = posexplode(month_sequence("activity_month", "last_covered")).alias(
        "months_empty", "month"
    )
    has_activity = col("months_empty") == 0
    gap_filled = (
        monthly.withColumn("last_covered", coalesce(last_covered, "activity_month"))
        .select("*", covered_months)
        .select(
            "month",
            *[
                when(has_activity, col(name)).otherwise(0).alias(name)
                for name in monthly.columns[1:]
            ],
        )
    )
    prev_month_active = lag("active_customers", default=0).over(Window.orderBy("month"))
    return gap_filled.withColumn(
        "lapsed_customers", prev_month_active - col("retained_customers")
    ).orderBy("month")


def _build_retention_report(members: DataFrame) -> DataFrame:
    counts = unpivot_retention_counts(retention_counts(members))
    return sorted_summary(with_retention_pct(counts), "cohort_month", "month_number")


def _aggregate_by_customer_month(fact: DataFrame, *measures: Column) -> DataFrame:
    return (
        drop_null_customers(fact)
        .groupBy("customer_key", trunc_to_month("txn_date").alias("activity_month"))
        .agg(*measures)
    )


def _with_cohort(months: DataFrame) -> DataFrame:
    with_cohort = months.withColumn(
        "cohort_month", F.min("activity_month").over(Window.partitionBy("customer_key"))
    )
    return with_cohort.withColumn(
        "month_number", calendar_month_diff("cohort_month", "activity_month")
    )


def _month_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith("m") and name[1:].isdigit()]
