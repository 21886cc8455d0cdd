"""Validation of relational constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split
from pyspark.sql.types import DateType, IntegralType

from tallyhouse.primitives.frames import union_all
from tallyhouse.schema import Rule

# SQL predicate templates that match the rows violating each row-level constraint.
_VIOLATION_PREDICATES = {
    "not_null": "`{0.column}` IS NULL",
    "max_length": "length(`{0.column}`) > {0.limit}",
    "numeric_range": "`{0.column}` IS NOT NULL AND try_cast(`{0.column}` AS {0.data_type}) IS NULL",
}
_CONSTRAINT_TYPES = (*_VIOLATION_PREDICATES, "unique", "foreign_key")


class ConstraintViolation(Exception):
    """Raised when rows violate schema constraints. ``violations`` maps (table, column, rule) to a row count."""

    def __init__(self, violations: dict[tuple[str, str, str], int]):
        self.violations = violations
        super().__init__(
            "; ".join(
                f"{t}.{c} {rule}: {n} rows"
                for (t, c, rule), n in sorted(violations.items())
            )
        )


class _CheckExprs(NamedTuple):
    """SQL expressions for one row's contribution to one constraint check.

    Rows are grouped by key value, held in ``number`` or ``text``. ``suspects`` counts candidate violations,
    which are cleared if any row in the group has ``is_parent`` set. Otherwise, one is subtracted for each
    distinct bit that is set in ``bits`` but not in ``taken``, the bitmap of stored keys.
    """

    rule_no: str
    number: str = "bigint(NULL)"
    text: str = "string(NULL)"
    suspects: str = "0"
    bits: str = "0L"
    taken: str = "0L"
    is_parent: str = "false"


def check_constraints(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    stored: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per rule with its number of ``violations`` in ``tables``.

    To validate new rows before publishing them, pass the published rows as ``stored``. These are used
    as foreign key parents and in uniqueness checks, but are not otherwise revalidated.

    Every table is projected to check rows with a common schema, and a single aggregation evaluates all
    rules. There is no join, so hot or null keys add no extra cost.
    """
    stored = stored or {}
    for rule in rules:
        parent_tables = {parent.split(".")[0] for parent in rule.parents}
        if (
            rule.kind not in _CONSTRAINT_TYPES
            or rule.table not in tables
            or not parent_tables <= {*tables, *stored}
        ):
            raise ValueError(f"cannot check {rule} on these tables")

    spark = next(iter(tables.values())).sparkSession
    check_dfs = [
        _stack_checks(
            spark.range(len(rules), numPartitions=1), [_CheckExprs("int(id)")]
        )
    ]
    for name, table in tables.items():
        check_dfs += [
            *_build_row_checks(name, table, rules),
            *_build_key_checks(name, table, rules, is_checked=True),
        ]
    for name, table in stored.items():
        check_dfs += _build_key_checks(name, table, rules, is_checked=False)

    def lookup_by_rule(values: list[str]) -> Column:
        return split(lit("\n".join(values)), "\n")[col("rule_no")]

    distinct_new_keys = "bit_count(bit_or(bits) & ~bit_or(taken))"
    return (
        union_all(check_dfs)
        .groupBy("rule_no", "number", "text")
        .agg(
            F.expr(
                f"if(bool_or(is_parent), 0, sum(suspects) - {distinct_new_keys})"
            ).alias("violations")
        )
        .groupBy("rule_no")
        .agg(F.sum("violations").alias("violations"))
        .select(
            lookup_by_rule([rule.table for rule in rules]).alias("table_name"),
            lookup_by_rule([rule.column for rule in rules]).alias("column_name"),
            lookup_by_rule([rule.kind for rule in rules]).alias("rule_name"),
            "violations",
        )
    )


def enforce_constraints(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    stored: Mapping[str, DataFrame] | None = None,
) -> None:
    """Raise ``ConstraintViolation`` if any rule is violated."""
    if not rules:
        return
    failed = (
        check_constraints(tables, rules, stored).filter(col("violations") > 0).collect()
    )
    if failed:
        raise ConstraintViolation(
            {
                (row.table_name, row.column_name, row.rule_name): row.violations
                for row in failed
            }
        )


def _build_row_checks(
    name: str, table: DataFrame, rules: Sequence[Rule]
) -> Iterator[DataFrame]:
    """Yield check rows for row-level violations. Columns that already have the declared type need no range check."""
    types = dict(table.dtypes)
    predicates = {
        rule_no: _VIOLATION_PREDICATES[rule.kind].format(rule)
        for rule_no, rule in enumerate(rules)
        if rule.table == name
        and rule.kind in _VIOLATION_PREDICATES
        and rule.data_type != types[rule.column]
    }
    if predicates:
        checks = [
            _CheckExprs(str(rule_no), suspects=f"if({expr}, 1, 0)")
            for rule_no, expr in predicates.items()
        ]
        yield _stack_checks(table.filter(" OR ".join(predicates.values())), checks)


def _build_key_checks(
    name: str, table: DataFrame, rules: Sequence[Rule], is_checked: bool
) -> Iterator[DataFrame]:
    """Yield check rows for a table's unique columns, foreign keys and referenced parent columns."""
    checks = []
    for rule_no, rule in enumerate(rules):
        not_null_flag = f"int(`{rule.column}` IS NOT NULL)"
        if rule.table == name and rule.kind == "unique":
            check = _as_bitmap(
                _build_value_check(rule_no, table, rule.column)._replace(
                    suspects=not_null_flag
                )
            )
            checks.append(
                check
                if is_checked
                else check._replace(suspects="0", bits="0L", taken=check.bits)
            )
        if rule.table == name and rule.kind == "foreign_key" and is_checked:
            checks.append(
                _build_value_check(rule_no, table, rule.column)._replace(
                    suspects=not_null_flag
                )
            )
        for parent_table, parent_column in (
            parent.split(".") for parent in rule.parents
        ):
            if parent_table == name:
                checks.append(
                    _build_value_check(rule_no, table, parent_column)._replace(
                        is_parent="true"
                    )
                )
    if checks:
        yield _stack_checks(table, checks)


def _build_value_check(rule_no: int, table: DataFrame, column: str) -> _CheckExprs:
    data_type = table.schema[column].dataType
    if isinstance(data_type, DateType):
        return _CheckExprs(str(rule_no), number=f"bigint(unix_date(`{column}`))")
    if isinstance(data_type, IntegralType):
        return _CheckExprs(str(rule_no), number=f"bigint(`{column}`)")
    return _CheckExprs(str(rule_no), text=f"string(`{column}`)")


def _as_bitmap(check: _CheckExprs) -> _CheckExprs:
    """Pack each block of 64 consecutive numbers into one bitmap word to reduce shuffle size for dense keys."""
    bit = f"shiftleft(bigint({check.suspects}), int(coalesce({check.number}, 0) & 63))"
    return check._replace(number=f"shiftright({check.number}, 6)", bits=bit)


def _stack_checks(table: DataFrame, checks: Sequence[_CheckExprs]) -> DataFrame:
    fields = ", ".join(field for check in checks for field in check)
    return table.selectExpr(
        f"stack({len(checks)}, {fields}) AS ({', '.join(_CheckExprs._fields)})"
    )
