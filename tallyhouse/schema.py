"""Table definitions and constraints for the star schema and its source feeds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
MONEY = DecimalType(12, 2)
SCORE = DecimalType(5, 2)
TEXT = StringType()


class Calendar(NamedTuple):
    """The inclusive range of transaction dates that the warehouse accepts."""

    start: date
    end: date


CALENDAR = Calendar(date(2022, 1, 1), date(2026, 12, 31))

# Partition column of the fact table: txn_date truncated to the first day of the month.
MONTH_PARTITION = "txn_month"


@dataclass(frozen=True)
class Rule:
    """A constraint on a single column.

    ``kind`` is ``not_null``, ``unique``, ``max_length`` (at most ``limit`` characters),
    ``numeric_range`` (fits ``data_type``) or ``foreign_key`` (exists in any of ``parents``, each
    given as ``table.column``).
    """

    table: str
    column: str
    kind: str
    limit: int | None = None
    data_type: str | None = None
    parents: tuple[str, ...] = ()


@dataclass(frozen=True)
class Field:
    """A column with its type and constraints."""

    name: str
    data_type: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    parents: tuple[str, ...] = ()

    def rules(self, table: str) -> list[Rule]:
        rules = []
        if self.required:
            rules.append(Rule(table, self.name, "not_null"))
        if self.unique:
            rules.append(Rule(table, self.name, "unique"))
        if self.max_length is not None:
            rules.append(Rule(table, self.name, "max_length", limit=self.max_length))
        if isinstance(self.data_type, NumericType):
            rules.append(
                Rule(
                    table,
                    self.name,
                    "numeric_range",
                    data_type=self.data_type.simpleString(),
                )
            )
        if self.parents:
            rules.append(Rule(table, self.name, "foreign_key", parents=self.parents))
        return rules


@dataclass(frozen=True)
class Table:
    """A table definition. Parquet does not enforce constraints, so ``rules`` are validated at load time."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def leading_column(self) -> str:
        """The name of the first column: the primary key, or the row ID if the table has no key."""
        return self.fields[0].name

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def rules(self) -> list[Rule]:
        return [rule for field in self.fields for rule in field.rules(self.name)]

    @property
    def text_limits(self) -> dict[str, int]:
        return {
            field.name: field.max_length
            for field in self.fields
            if field.max_length is not None
        }


DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", INT, required=True, unique=True),
        Field("full_date", DATE, required=True),
        Field("year", INT, required=True),
        Field("quarter", INT, required=True),
        Field("month", INT, required=True),
        Field("month_name", TEXT, required=True, max_length=10),
        Field("week", INT, required=True),
        Field("day_of_month", INT, required=True),
        Field("day_of_week", INT, required=True),
        Field("day_name", TEXT, required=True, max_length=10),
        Field("is_weekend", BOOLEAN, required=True),
    ),
)

DIM_CATEGORY = Table(
    "dim_category",
    (
        Field("category_key", BIGINT, required=True, unique=True),
        Field("category_name", TEXT, required=True, unique=True, max_length=50),
        Field("category_group", TEXT, max_length=30),
    ),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_key", BIGINT, required=True, unique=True),
        Field("customer_id", BIGINT, required=True, unique=True),
        Field("account_number", TEXT, max_length=30),
        Field("customer_name", TEXT, max_length=100),
        Field("age", INT),
        Field("employment_status", TEXT, max_length=30),
        Field("segment", TEXT, max_length=30),
        Field("credit_score", INT),
        Field("credit_tier", TEXT, max_length=20),
        Field("annual_income", MONEY),
        Field("has_active_loan", BOOLEAN),
        Field("mortgage_balance", MONEY),
        Field("overdraft_protection", BOOLEAN),
        Field("is_online_banking", BOOLEAN),
        Field("risk_score", SCORE),
        Field("account_type", TEXT, max_length=30),
        Field("account_created_date", DATE),
        Field("current_balance", MONEY),
    ),
)

FACT_TRANSACTION = Table(
    "fact_transaction",
    (
        Field("transaction_key", BIGINT, required=True, unique=True),
        Field("transaction_id", BIGINT, required=True),
        Field("date_key", INT, parents=("dim_date.date_key",)),
        Field("customer_key", BIGINT, parents=("dim_customer.customer_key",)),
        Field("category_key", BIGINT, parents=("dim_category.category_key",)),
        Field("amount", MONEY, required=True),
        Field("channel", TEXT, max_length=20),
        Field("txn_date", DATE, required=True),
    ),
)

# In load order: each table comes after the tables it references.
STAR_SCHEMA = (DIM_DATE, DIM_CATEGORY, DIM_CUSTOMER, FACT_TRANSACTION)

LINE_NO = Field("line_no", BIGINT)
_DELIVERED_ON = Field("delivered_on", DATE)

CUSTOMER_FILE = Table(
    "customer_file",
    (
        Field("customer_id", BIGINT, required=True, unique=True),
        Field("account_number", TEXT, max_length=30),
        Field("customer_name", TEXT, max_length=100),
        Field("email", TEXT),
        Field("phone", TEXT),
        Field("age", INT),
        Field("employment_status", TEXT, max_length=30),
        Field("account_type", TEXT, max_length=30),
        Field("current_balance", MONEY),
        Field("credit_score", INT),
        Field("credit_tier", TEXT, max_length=20),
        Field("annual_income", MONEY),
        Field("has_active_loan", BOOLEAN),
        Field("mortgage_balance", MONEY),
        Field("overdraft_protection", BOOLEAN),
        Field("is_online_banking_active", BOOLEAN),
        Field("last_transaction_amount", MONEY),
        Field("risk_score", SCORE),
        Field("account_created_date", DATE),
    ),
)

TRANSACTION_FILE = Table(
    "transaction_file",
    (
        Field("transaction_id", BIGINT, required=True),
        Field(
            "customer_id",
            BIGINT,
            parents=("dim_customer.customer_id", "customer_feed.customer_id"),
        ),
        Field("category", TEXT, parents=("dim_category.category_name",)),
        Field("txn_date", DATE, required=True, parents=("dim_date.full_date",)),
        Field("amount", MONEY, required=True),
        Field("channel", TEXT, max_length=20),
    ),
)

CUSTOMER_FEED = Table("customer_feed", (LINE_NO, *CUSTOMER_FILE.fields, _DELIVERED_ON))
TRANSACTION_FEED = Table("transaction_feed", (*TRANSACTION_FILE.fields, _DELIVERED_ON))

# Quarantined rows keep the unparseable CSV text and a fingerprint that identifies them on reruns.
_QUARANTINE_FIELDS = (
    Field("reason", TEXT),
    Field("unread_text", TEXT),
    Field("fingerprint", TEXT),
)

REJECTED_CUSTOMERS = Table(
    "rejected_customers", (*CUSTOMER_FEED.fields, *_QUARANTINE_FIELDS)
)
REJECTED_TRANSACTIONS = Table(
    "rejected_transactions", (*TRANSACTION_FEED.fields, *_QUARANTINE_FIELDS)
)

# Valid transactions that a streaming load holds until their customer record arrives.
HELD_TRANSACTIONS = Table("held_transactions", TRANSACTION_FEED.fields)

# The range of transaction keys assigned by each load. Each range is exclusive to that load's rows.
_LOAD_NAME = Field("load_name", TEXT)
LOADS = Table(
    "loads",
    (
        _LOAD_NAME,
        *[Field(name, BIGINT) for name in ("first_key", "last_key", "transactions")],
    ),
)

# Each repair logs the affected rows under a key allocated from the fact table's key sequence.
_REPAIR_KEY = Field("repair_key", BIGINT)
REMOVED_DUPLICATES = Table(
    "removed_copies", (*FACT_TRANSACTION.fields, Field("kept_key", BIGINT), _REPAIR_KEY)
)
ROLLED_BACK_TRANSACTIONS = Table(
    "undone_transactions", (*FACT_TRANSACTION.fields, _LOAD_NAME, _REPAIR_KEY)
)
CORRECTIONS = Table(
    "corrections",
    (
        *[
            Field(name, BIGINT)
            for name in (
                "transaction_key",
                "transaction_id",
                "customer_key",
                "customer_id",
            )
        ],
        Field("old_txn_date", DATE),
        Field("new_txn_date", DATE),
        Field("old_amount", MONEY),
        Field("new_amount", MONEY),
        _DELIVERED_ON,
        _REPAIR_KEY,
    ),
)
REPAIR_AUDIT_TABLES = (REMOVED_DUPLICATES, ROLLED_BACK_TRANSACTIONS, CORRECTIONS)
