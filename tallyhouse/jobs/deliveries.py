"""Jobs that process the transaction feed per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions import money
from tallyhouse.jobs.load import loading
from tallyhouse.operators import facts, feeds
from tallyhouse.operators.dimensions import filter_valid_customers
from tallyhouse.primitives.frames import union_all
from tallyhouse.primitives.joins import anti_join_stored
from tallyhouse.primitives.scratch import checkpoint
from tallyhouse.schema import (
    CALENDAR,
    FACT_TRANSACTION,
    REJECTED_TRANSACTIONS,
    Calendar,
)
from tallyhouse.sources.tables import get_entry_name
from tallyhouse.sources.warehouse import Warehouse

RELEASED_TABLE = "released_transactions"
WAITING_TABLE = "waiting_transactions"
ARRIVALS_TABLE = "customer_arrivals"


def load_deliveries(
    warehouse: Warehouse, feed: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Load each delivery atomically and return one row per delivery with its outcome.

    A single invalid row rejects its entire delivery. Other deliveries are unaffected.
    """
    with loading(warehouse, calendar) as load:
        validated_df = checkpoint(
            feeds.validate_feed_rows(
                feed, warehouse.customers, warehouse.categories, calendar
            )
        )
        delivery_status_df = checkpoint(feeds.validate_deliveries(validated_df))
        inserted_df = checkpoint(
            feeds.get_rows_to_insert(validated_df, delivery_status_df, warehouse.fact)
        )
        load.add_calendar()
        load.add_fact_rows(facts.to_fact_rows(inserted_df), offered=inserted_df)
        load.publish()
    totals_df = inserted_df.groupBy("delivered_on").agg(
        count("*").alias("rows_inserted"),
        money.total("amount").alias("inserted_amount"),
    )
    return (
        delivery_status_df.join(totals_df, "delivered_on", "left")
        .fillna(0, subset=["rows_inserted", "inserted_amount"])
        .orderBy("delivered_on")
    )


def quarantine_transactions(
    warehouse: Warehouse,
    transaction_feed: DataFrame,
    customer_feed: DataFrame,
    calendar: Calendar = CALENDAR,
) -> None:
    """Quarantine the transactions that a load of both feeds would reject, without loading either feed."""
    ids_df = union_all(
        df.select("customer_id")
        for df in (warehouse.customers, filter_valid_customers(customer_feed))
    )
    # Only customer existence is checked here, so the id can substitute for the not-yet-assigned surrogate key.
    customer_keys_df = checkpoint(
        ids_df.distinct().withColumn("customer_key", col("customer_id"))
    )
    rejected_df = facts.rejected_transactions(
        transaction_feed, customer_keys_df, warehouse.categories, calendar
    )
    with loading(warehouse, calendar) as load:
        load.quarantine(REJECTED_TRANSACTIONS, rejected_df)
        load.publish()


def retry_skipped_transactions(
    warehouse: Warehouse, transaction_feed: DataFrame, customer_feed: DataFrame
) -> None:
    """Buffer the transactions of late-arriving customers, and release them once the customer arrives.

    A row stays in ``waiting_transactions`` until its customer is delivered or loaded. It then stays in
    ``released_transactions``, which can be loaded directly, until its id is in the fact table. The
    feeds may contain one or more deliveries, and reprocessing a delivery is idempotent.
    """
    change = warehouse.begin()
    customer_deliveries_df = customer_feed.select("customer_id", "delivered_on")
    previous_held_df = None
    if warehouse.has(ARRIVALS_TABLE):
        customer_deliveries_df = customer_deliveries_df.unionByName(
            warehouse.read(ARRIVALS_TABLE)
        )
    if warehouse.has(WAITING_TABLE):
        previous_held_df = warehouse.read(WAITING_TABLE).unionByName(
            warehouse.read(RELEASED_TABLE)
        )
    arrivals_df = change.replace(
        get_entry_name(ARRIVALS_TABLE),
        feeds.get_first_delivery_dates(customer_deliveries_df),
    )
    held_df = checkpoint(
        feeds.held_transactions(
            transaction_feed, arrivals_df, warehouse.customers, previous_held_df
        )
    )

    unmatched_df = held_df.filter(~col("stored"))
    released_df = unmatched_df.filter(col("released_on").isNotNull())
    if previous_held_df is not None:
        fact_df = warehouse.read_or_empty(FACT_TRANSACTION)
        released_df = released_df.unionByName(
            anti_join_stored(held_df.filter("stored"), fact_df, "transaction_id")
        )
    change.replace(get_entry_name(RELEASED_TABLE), released_df.drop("stored"))
    change.replace(
        get_entry_name(WAITING_TABLE),
        unmatched_df.filter(col("released_on").isNull()).drop("stored"),
    )
    change.commit()
