"""Transaction filters that support predicate pushdown and partition pruning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.dates import (
    DateLike,
    month_end,
    trunc_to_month,
    month_start,
    to_date,
)
from tallyhouse.schema import MONTH_PARTITION

# Too many date ranges make the whole-stage codegen method too large to JIT-compile, which slows every row.
_MAX_DATE_RANGES = 6


def drop_null_customers(fact: DataFrame) -> DataFrame:
    """Drop transactions with a null ``customer_key``."""
    return fact.filter(col("customer_key").isNotNull())


def filter_by_date_range(fact: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Filter transactions to an inclusive date range, pruning partitions if the table is partitioned by month."""
    start, end = to_date(start), to_date(end)
    if MONTH_PARTITION in fact.columns:
        fact = fact.filter(col(MONTH_PARTITION).between(month_start(start), end))
    return fact.filter(col("txn_date").between(start, end))


def filter_by_months(fact: DataFrame, months: Sequence[date]) -> DataFrame:
    """Filter transactions to the given months, each specified by its first day."""
    if MONTH_PARTITION in fact.columns:
        fact = fact.filter(col(MONTH_PARTITION).isin(*months))
    ranges = _contiguous_date_ranges(months)
    if len(ranges) > _MAX_DATE_RANGES:
        fact, ranges = fact.filter(trunc_to_month("txn_date").isin(*months)), [
            (min(months), month_end(max(months)))
        ]
    return fact.filter(
        any_of(col("txn_date").between(start, end) for start, end in ranges)
    )


def collect_months(transactions: DataFrame) -> list[date]:
    """Collect the distinct transaction months as a sorted list of month start dates."""
    return sorted(
        month
        for (month,) in transactions.select(trunc_to_month("txn_date"))
        .distinct()
        .collect()
    )


def _contiguous_date_ranges(months: Sequence[date]) -> list[tuple[date, date]]:
    """Merge consecutive months into inclusive (start, end) date ranges."""
    ranges = []
    for month in sorted(set(months)):
        is_contiguous = ranges and ranges[-1][1] + timedelta(days=1) == month
        start = ranges.pop()[0] if is_contiguous else month
        ranges.append((start, month_end(month)))
    return ranges
