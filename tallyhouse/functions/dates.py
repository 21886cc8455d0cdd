"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    current_date,
    datediff,
    dayofmonth,
    dayofyear,
    lit,
    sequence,
    transform,
    trunc,
    weekday,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, integer_divide

DateLike = date | str


def to_date(value: DateLike) -> date:
    """Parse a yyyy-MM-dd string, or return a date unchanged."""
    return date.fromisoformat(value) if isinstance(value, str) else value


def month_start(day: DateLike, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    day = to_date(day)
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_end(day: DateLike, month_offset: int = 0) -> date:
    """Return the last day of the month ``month_offset`` months after ``day``."""
    return month_start(day, month_offset + 1) - timedelta(days=1)


def as_of_date(as_of: DateLike | None) -> Column:
    """Return a report's as-of date, defaulting to the current date."""
    return current_date() if as_of is None else lit(to_date(as_of))


def days_since(date_col: ColumnOrName, as_of: DateLike | None) -> Column:
    """Return the number of days from ``date_col`` to the as-of date, negative if ``date_col`` is later."""
    return datediff(as_of_date(as_of), date_col)


def trunc_to_month(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def trunc_to_week(date_col: ColumnOrName) -> Column:
    """Truncate a date to the Monday on or before it."""
    return trunc(date_col, "week")


def calendar_month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month start dates, from the month of ``start`` through the month of ``end``."""
    return transform(
        sequence(lit(0), calendar_month_diff(start, end)),
        lambda n: add_months(trunc_to_month(start), n),
    )


def completed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of complete months from ``start`` to ``end``, negative if ``end`` is earlier.

    A month is complete only when the starting day of the month is reached again: 31 March to
    30 September is five months, whereas ``months_between`` returns six.
    """
    months = calendar_month_diff(start, end)
    days = dayofmonth(end) - dayofmonth(start)
    return (
        when((months > 0) & (days < 0), months - 1)
        .when((months < 0) & (days > 0), months + 1)
        .otherwise(months)
    )


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)


def week_of_year(date_col: ColumnOrName) -> Column:
    """Return the week number (0 to 53), where week 1 starts on the year's first Monday. This is not the ISO week."""
    return integer_divide(dayofyear(date_col) + 6 - weekday(date_col), 7).cast("int")
