"""Strict parsing of CSV strings into their declared types.

Spark's built-in casts are both too lenient (``1e3``, ``2024-3``, tabs as padding) and too strict (``42.0``
as an integer), so the format is validated before casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from tallyhouse.functions.columns import any_of

# Strings that export tools write for missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")

_INTEGER_PATTERN = r"\A[+-]?[0-9]+(?:\.0+)?\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"


def null_if_missing(column: str) -> Column:
    """Replace missing-value markers with null, leaving other strings unchanged."""
    return F.expr(f"CASE WHEN `{column}` NOT IN {NULL_MARKERS} THEN `{column}` END")


def parse_column(column: str, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for missing, invalid or out-of-range values.

    Strings are not trimmed; other types ignore surrounding spaces. Decimals are cast directly from
    the string, rounding half away from zero. Any time after a date is discarded without parsing, so
    that time zone conversion cannot shift the date.
    """
    trimmed = f"trim(`{column}`)"

    def cast_if_matches(pattern: str, expr: str) -> Column:
        return F.expr(
            f"CASE WHEN {trimmed} RLIKE r'{pattern}' THEN try_cast({expr} AS {data_type.simpleString()}) END"
        )

    if isinstance(data_type, StringType):
        return null_if_missing(column)
    if isinstance(data_type, IntegralType):
        return cast_if_matches(_INTEGER_PATTERN, f"substring_index({trimmed}, '.', 1)")
    if isinstance(data_type, DecimalType):
        return cast_if_matches(_NUMBER_PATTERN, trimmed)
    if isinstance(data_type, DateType):
        return cast_if_matches(_DATE_PREFIX_PATTERN, f"left({trimmed}, 10)")
    if isinstance(data_type, BooleanType):
        lowered = f"lower({trimmed})"
        return F.expr(
            f"CASE WHEN {lowered} IN {TRUE_VALUES} THEN true WHEN {lowered} IN {FALSE_VALUES} THEN false END"
        )
    raise TypeError(f"no rule for reading {data_type.simpleString()} from text")


def parse_error_conditions(
    schema: StructType, forgiven: Sequence[str] = ()
) -> dict[str, Column]:
    """Return CSV parse error conditions by name, ignoring the ``forgiven`` fields. Typed feeds have none."""
    if "invalid_text" not in schema.names:
        return {}
    checked_fields = [
        name for name in schema["invalid_text"].dataType.names if name not in forgiven
    ]
    return {
        "malformed_line": col("malformed_line").isNotNull(),
        "invalid_field": any_of(
            col("invalid_text")[name].isNotNull() for name in checked_fields
        ),
    }
