"""Build and incrementally load the date, category and customer dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    date_format,
    dayofmonth,
    lag,
    lead,
    lit,
    month,
    quarter,
    row_number,
    struct,
    weekday,
    when,
    year,
)

from tallyhouse.functions import labels
from tallyhouse.functions.columns import first_matching_condition, exceeds_max_length
from tallyhouse.functions.dates import DateLike, date_key, week_of_year
from tallyhouse.functions.parsing import parse_error_conditions
from tallyhouse.primitives.frames import build_date_range, first_per_key, literal_rows
from tallyhouse.primitives.ranking import assign_surrogate_keys, get_next_key
from tallyhouse.schema import CALENDAR, CUSTOMER_FILE, DIM_CATEGORY, DIM_CUSTOMER

# The standard transaction categories with their groups, in key order.
DEFAULT_CATEGORIES = (
    ("Groceries", "Spending"),
    ("Dining", "Spending"),
    ("Utilities", "Spending"),
    ("Travel", "Spending"),
    ("Healthcare", "Spending"),
    ("Entertainment", "Spending"),
    ("Transfer", "Transfer"),
    ("ATM Withdrawal", "Transfer"),
    ("Payroll", "Income"),
    ("Fees", "Spending"),
)

_CUSTOMER_ATTRIBUTES = [
    name for name in DIM_CUSTOMER.columns if name not in ("customer_key", "customer_id")
]


def build_dim_date(
    spark: SparkSession, start: DateLike = CALENDAR.start, end: DateLike = CALENDAR.end
) -> DataFrame:
    """Build the date dimension with one row per day from ``start`` to ``end`` inclusive. Monday is weekday 1."""
    day = col("full_date")
    return build_date_range(spark, start, end, "full_date").select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        week_of_year(day).alias("week"),
        dayofmonth(day).alias("day_of_month"),
        (weekday(day) + 1).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        (weekday(day) >= 5).alias("is_weekend"),
    )


def build_dim_category(
    spark: SparkSession, categories: Sequence[tuple[str, str]] = DEFAULT_CATEGORIES
) -> DataFrame:
    """Build the category dimension from (name, group) pairs, assigning keys from 1 in list order."""
    return literal_rows(
        spark,
        [(key, *category) for key, category in enumerate(categories, 1)],
        DIM_CATEGORY.schema,
    )


def income_segment(
    customers: DataFrame, bounds: Sequence[int] = labels.INCOME_BOUNDS
) -> DataFrame:
    """Derive ``segment`` from ``annual_income``. A null income gives a null segment."""
    return customers.withColumn(
        "segment", labels.bucketize("annual_income", bounds, labels.INCOME_SEGMENTS)
    )


def credit_tier(
    customers: DataFrame, bounds: Sequence[int] = labels.CREDIT_BOUNDS
) -> DataFrame:
    """Derive ``credit_tier`` from ``credit_score``. A null score gives a null tier."""
    return customers.withColumn(
        "credit_tier", labels.bucketize("credit_score", bounds, labels.CREDIT_TIERS)
    )


def credit_tier_audit(dim_customer: DataFrame) -> DataFrame:
    """Compare each customer's supplied credit tier, which may be stale, with the tier derived from the score."""
    return credit_tier(
        dim_customer.withColumnRenamed("credit_tier", "supplied_tier")
    ).select(
        "customer_id",
        "credit_score",
        "supplied_tier",
        col("credit_tier").alias("derived_tier"),
        (col("supplied_tier") == col("credit_tier")).alias("agrees"),
    )


def validate_customers(records: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each record of a customer file or feed, or null if the record is valid."""
    reject_conditions = {
        # The last transaction amount is not stored, so its parse errors can be ignored.
        **parse_error_conditions(records.schema, forgiven=["last_transaction_amount"]),
        "missing_field": col("customer_id").isNull(),
        "text_too_long": exceeds_max_length(CUSTOMER_FILE.text_limits),
    }
    return records.withColumn("reason", first_matching_condition(reject_conditions))


def filter_valid_customers(records: DataFrame) -> DataFrame:
    """Return the records that pass ``validate_customers``."""
    return validate_customers(records).filter(col("reason").isNull()).drop("reason")


def conform_customers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform typed customer records to the dimension schema, minus the surrogate key, plus the ``keep`` columns.

    Contact details and the last transaction amount are dropped, a null mortgage balance defaults to 0,
    and the credit tier is kept as supplied.
    """
    enriched = income_segment(raw).withColumns(
        {
            "is_online_banking": col("is_online_banking_active"),
            "mortgage_balance": coalesce("mortgage_balance", lit(0)),
        }
    )
    fields = [field for field in DIM_CUSTOMER.fields if field.name != "customer_key"]
    return enriched.select(
        *[col(field.name).cast(field.data_type) for field in fields], *keep
    )


def insert_if_absent(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the rows to append: the first incoming row for each key that is not already in ``existing``."""
    deduplicated = first_per_key(incoming, keys, order_by)
    return deduplicated.join(existing.select(*keys), list(keys), "left_anti").select(
        *incoming.columns
    )


def deduplicate_customers(dim_customer: DataFrame) -> DataFrame:
    """Deduplicate the dimension on ``customer_id``, keeping the row with the lowest surrogate key."""
    return first_per_key(dim_customer, ["customer_id"], ["customer_key"])


def get_new_categories(dim_category: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return dimension rows for incoming categories whose names are not stored yet.

    The initial load keeps the incoming keys; later loads offset them by the highest stored key.
    """
    new_rows = insert_if_absent(
        dim_category, incoming, ["category_name"], ["category_key"]
    )
    return new_rows.withColumn(
        "category_key",
        col("category_key") + (get_next_key(dim_category, "category_key") - 1),
    )


def new_customers(dim_customer: DataFrame, records: DataFrame) -> DataFrame:
    """Build a dimension row from each new customer's first valid record, assigning surrogate keys in line order."""
    conformed = conform_customers(filter_valid_customers(records), keep=["line_no"])
    new_rows = insert_if_absent(dim_customer, conformed, ["customer_id"], ["line_no"])
    next_key = get_next_key(dim_customer, "customer_key")
    return assign_surrogate_keys(
        new_rows, "customer_key", ["line_no", "customer_id"], next_key
    ).drop("line_no")


def merge_customers(dim_customer: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert each customer's last valid record (SCD Type 1) and return the full dimension.

    ``outcome`` indicates whether a customer was inserted, updated or unchanged. Existing customers
    keep their surrogate keys, and new ones are assigned keys in id order.
    """
    conformed = conform_customers(filter_valid_customers(records), keep=["line_no"])
    latest = first_per_key(conformed, ["customer_id"], [-col("line_no")]).drop(
        "line_no"
    )

    attributes = struct(*_CUSTOMER_ATTRIBUTES)
    incoming_attributes = col("delivered")
    existing = (
        dim_customer.join(
            latest.select("customer_id", attributes.alias("delivered")),
            "customer_id",
            "left",
        )
        .withColumn(
            "outcome",
            when(incoming_attributes != attributes, "updated").otherwise("unchanged"),
        )
        .withColumn("current", coalesce(incoming_attributes, attributes))
        .select("customer_key", "customer_id", "current.*", "outcome")
    )
    new_rows = latest.join(
        dim_customer.select("customer_id"), "customer_id", "left_anti"
    )
    inserted = assign_surrogate_keys(
        new_rows,
        "customer_key",
        ["customer_id"],
        get_next_key(dim_customer, "customer_key"),
    )
    return existing.unionByName(inserted.withColumn("outcome", lit("inserted")))


def customer_history(dim_customer: DataFrame, records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer history, with one row per version and its validity period.

    The dimension keeps only one version, so it cannot provide a customer's segment or score as of
    a transaction date. ``valid_from`` is the delivery date, or null for the stored version;
    ``valid_until`` is the date of the next change, or null. Only a customer's last valid record in each
    delivery is used, and an unchanged record does not create a version.
    """
    dated = filter_valid_customers(records).filter(col("delivered_on").isNotNull())
    conformed = conform_customers(dated, keep=["line_no", "delivered_on"])
    incoming = first_per_key(
        conformed, ["customer_id", "delivered_on"], [-col("line_no")]
    ).drop("line_no")

    # Each window partition holds at most one row per delivery.
    customer_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("delivered_on")
    )
    return (
        incoming.unionByName(
            deduplicate_customers(dim_customer).drop("customer_key"),
            allowMissingColumns=True,
        )
        .select(
            "customer_id",
            "delivered_on",
            struct(*_CUSTOMER_ATTRIBUTES).alias("version"),
        )
        .withColumn(
            "is_repeat", col("version").eqNullSafe(lag("version").over(customer_window))
        )
        .filter(~col("is_repeat"))
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version_no"),
            col("delivered_on").alias("valid_from"),
            lead("delivered_on").over(customer_window).alias("valid_until"),
            "version.*",
        )
    )
