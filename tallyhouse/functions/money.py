"""Exact money arithmetic.

Negative amounts are spending and positive amounts are income, regardless of category. Zero is neither,
but still counts as activity.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, concat, lit, rint, when

from tallyhouse.functions.columns import ColumnOrName, as_column, integer_divide

TOTAL_TYPE = "decimal(22,2)"

_SPLIT_CENTS = 1_000_000


def is_spending() -> Column:
    return col("amount") < 0


def is_income() -> Column:
    return col("amount") > 0


def debit_amount() -> Column:
    """Return the absolute amount for debits, otherwise null."""
    return when(is_spending(), -col("amount"))


def credit_amount() -> Column:
    """Return the amount for credits, otherwise null."""
    return when(is_income(), col("amount"))


def to_cents(amount: ColumnOrName) -> Column:
    """A ``decimal(12,2)`` amount in whole cents. Twelve digits pass through a double unharmed."""
    return rint(as_column(amount).cast("double") * 100).cast("bigint")


def total(amount: ColumnOrName) -> Column:
    """The exact sum of ``decimal(12,2)`` amounts, or null if there are none.

    It equals ``F.sum`` but is up to twice as fast, because Spark keeps a decimal sum this wide as
    a big integer while this adds whole cents in two machine words. Each word grows by less than a
    million per row, so a group can hold nine trillion of the largest amounts.
    """
    cents = to_cents(amount)
    high = F.sum(integer_divide(cents, _SPLIT_CENTS))
    low = F.sum(cents % _SPLIT_CENTS)
    # Skip the decimal arithmetic when the high accumulator is zero, as it is for most small groups.
    total_cents = when(high == 0, low).otherwise(
        high.cast("decimal(19,0)") * _SPLIT_CENTS + low
    )
    return (total_cents * Decimal("0.01")).cast(TOTAL_TYPE)


def grand_total(totals: ColumnOrName) -> Column:
    """Sum pre-aggregated totals, which may exceed twelve digits."""
    return F.sum(totals).cast(TOTAL_TYPE)


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace a null total with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, precision: int, scale: int
) -> Column:
    """Return a non-negative quotient as ``decimal(precision,scale)``, rounded half-up exactly once.

    Decimal division and ``avg`` round to an intermediate scale first, which can cause double-rounding
    errors; integer division avoids them. The result is null if the denominator is zero.
    """
    divisor = as_column(denominator).cast(TOTAL_TYPE)
    scaled_numerator = as_column(numerator).cast("decimal(26,2)") * (2 * 10**scale)
    unscaled_value = integer_divide(
        scaled_numerator + divisor, when(divisor != 0, divisor * 2)
    )
    return (unscaled_value * Decimal(1).scaleb(-scale)).cast(
        f"decimal({precision},{scale})"
    )


def mean_amount(total_amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a total by its transaction count, rounding to the nearest cent."""
    return ratio(total_amount, count, 12, 2)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage from 0 to 100, rounded to one decimal place."""
    return ratio(as_column(numerator) * 100, denominator, 4, 1)


def currency_label(amount: ColumnOrName, places: int = 0, unit: str = "") -> Column:
    """Format a decimal as a chart label, such as ``$62`` or ``$0.4M``, using half-even rounding."""
    return concat(lit("$"), bround(amount, places).cast("string"), lit(unit))
