"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    length,
    lit,
    stddev_pop,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, quoted to allow dots and spaces."""
    return col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms, lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals exactly, truncating the fractional part."""
    return call_function("div", dividend, lit(divisor))


def deviation(value: ColumnOrName) -> Column:
    """Return a group's population standard deviation, or null if its values are constant.

    Constant values are detected by comparing min and max, since floating-point variance may not be exactly zero.
    """
    return when(F.min(value) < F.max(value), stddev_pop(value))


def exceeds_max_length(limits: dict[str, int]) -> Column:
    """Check whether any of the given string columns exceeds its character limit. Nulls never exceed a limit."""
    return coalesce(
        any_of(length(name) > limit for name, limit in limits.items()), lit(False)
    )
