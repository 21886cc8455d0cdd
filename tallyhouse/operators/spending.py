"""Spending by customer, category and channel. Any negative amount is spending, including outgoing transfers.

Transactions are aggregated by key before any dimension is joined.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    lit,
    row_number,
    when,
)

from tallyhouse.functions import labels, money
from tallyhouse.functions.dates import DateLike, trunc_to_month
from tallyhouse.operators.filters import drop_null_customers, filter_by_date_range
from tallyhouse.primitives.frames import sorted_summary
from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.quantiles import QUARTILES, describe, count_values
from tallyhouse.primitives.ranking import assign_ntile_buckets


def aggregate_spend(transactions: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute the count (``transactions``) and sum (``total_spend``) of debits per key."""
    return (
        transactions.filter(money.is_spending())
        .groupBy(*keys)
        .agg(
            count("*").alias("transactions"),
            (-money.total("amount")).alias("total_spend"),
        )
    )


def roll_up_spend(spend: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up ``aggregate_spend`` output to a coarser grain."""
    return spend.groupBy(*keys).agg(
        F.sum("transactions").alias("transactions"),
        money.grand_total("total_spend").alias("total_spend"),
    )


def with_avg_spend(spend: DataFrame) -> DataFrame:
    """Add the mean debit amount (``avg_spend``) to ``aggregate_spend`` output."""
    return spend.withColumn(
        "avg_spend", money.mean_amount("total_spend", "transactions")
    )


def segment_spend(
    fact: DataFrame, dim_customer: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Aggregate spend per income segment from ``start`` to ``end`` inclusive, ordered by total descending."""
    per_customer = aggregate_spend(
        filter_by_date_range(fact, start, end), "customer_key"
    ).join(dim_customer, "customer_key")
    return sorted_summary(
        with_avg_spend(roll_up_spend(per_customer, "segment")),
        desc("total_spend"),
        "segment",
    )


def category_spend(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Compute the count, total and mean of debits per category, ordered by total descending."""
    return (
        with_avg_spend(aggregate_spend(fact, "category_key"))
        .join(dim_category, "category_key")
        .select(
            "category_name",
            "category_group",
            "transactions",
            "total_spend",
            "avg_spend",
        )
        .transform(sorted_summary, desc("total_spend"), "category_name")
    )


def category_spend_millions(spend: DataFrame) -> DataFrame:
    """Add chart columns to ``category_spend`` output: the total in millions, and labels for the total and mean."""
    millions = col("total_spend") * Decimal("0.000001")
    return spend.withColumns(
        {
            "spend_millions": millions.cast("double"),
            "total_label": money.currency_label(millions, places=1, unit="M"),
            "avg_label": money.currency_label("avg_spend"),
        }
    )


def spend_distribution(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Compute exact distribution statistics of debit amounts per category. Useful when outliers skew the mean."""
    debits = fact.filter(
        money.is_spending() & col("category_key").isNotNull()
    ).withColumn("size", -col("amount"))
    quantiles = {**QUARTILES, "p99": 0.99}
    return (
        describe(
            count_values(debits, "category_key", "size"), "category_key", quantiles
        )
        .join(dim_category, "category_key")
        .select(
            "category_name",
            "value_count",
            "mean",
            "stddev",
            "min_value",
            *quantiles,
            "max_value",
        )
        .withColumnsRenamed(
            {
                "value_count": "transactions",
                "min_value": "min_spend",
                "max_value": "max_spend",
            }
        )
    )


def customer_category_mix(
    fact: DataFrame, dim_customer: DataFrame, dim_category: DataFrame
) -> DataFrame:
    """Return each customer's spend per category, with the category's share and rank."""
    customer_window = Window.partitionBy("customer_key")
    return (
        lookup_join(
            aggregate_spend(drop_null_customers(fact), "customer_key", "category_key"),
            dim_category,
            "category_key",
            "inner",
        )
        .withColumn("customer_spend", F.sum("total_spend").over(customer_window))
        .withColumn(
            "category_rank",
            row_number().over(
                customer_window.orderBy(desc("total_spend"), "category_key")
            ),
        )
        .withColumn("share_pct", money.percent("total_spend", "customer_spend"))
        .join(dim_customer, "customer_key")
        .select(
            "customer_id",
            "category_name",
            "transactions",
            "total_spend",
            "share_pct",
            "category_rank",
        )
    )


def channel_mix(fact: DataFrame) -> DataFrame:
    """Return monthly spend per channel, with its share of transactions and spend. Channel names are normalised."""
    raw_channel_spend = aggregate_spend(
        fact, trunc_to_month("txn_date").alias("month"), "channel"
    )
    month_window = Window.partitionBy("month")
    return (
        roll_up_spend(
            raw_channel_spend, "month", labels.channel_label("channel").alias("channel")
        )
        .withColumn(
            "transactions_pct",
            money.percent("transactions", F.sum("transactions").over(month_window)),
        )
        .withColumn(
            "spend_pct",
            money.percent("total_spend", F.sum("total_spend").over(month_window)),
        )
    )


def spend_cube(
    fact: DataFrame, dim_customer: DataFrame, dim_category: DataFrame
) -> DataFrame:
    """Aggregate spend and exact customer counts by segment, category group and channel, with all subtotals.

    ``rolled_up`` is a grouping ID that distinguishes subtotals from null dimension values: it adds 4
    for all segments, 2 for all groups and 1 for all channels. Each customer has one segment, so counts
    are additive across segments and only half of the grouping sets need a distinct count.
    """
    enriched_fact = lookup_join(
        fact, dim_category.select("category_key", "category_group"), "category_key"
    )
    customer_spend = aggregate_spend(
        enriched_fact, "customer_key", "category_group", "channel"
    ).join(dim_customer.select("customer_key", "segment"), "customer_key", "left")
    per_segment = customer_spend.groupingSets(
        [
            ["segment", "category_group", "channel"],
            ["segment", "category_group"],
            ["segment", "channel"],
            ["segment"],
        ],
        "segment",
        "category_group",
        "channel",
    ).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("transactions").alias("transactions"),
        count_distinct("customer_key").alias("customers"),
        money.grand_total("total_spend").alias("total_spend"),
    )
    is_segment_rollup = col("all_segments")
    return (
        per_segment.withColumn("all_segments", explode(lit([False, True])))
        .groupBy(
            (col("rolled_up") + is_segment_rollup.cast("int") * 4).alias("rolled_up"),
            when(~is_segment_rollup, col("segment")).alias("segment"),
            "category_group",
            "channel",
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("customers").alias("customers"),
            money.grand_total("total_spend").alias("total_spend"),
        )
    )


def spend_concentration(fact: DataFrame) -> DataFrame:
    """Compute the share of total spend for each decile of spending customers, highest spenders first."""
    per_customer = aggregate_spend(drop_null_customers(fact), "customer_key").drop(
        "transactions"
    )
    deciles = (
        assign_ntile_buckets(
            per_customer, {"decile": -col("total_spend")}, "customer_key", 10
        )
        .groupBy("decile")
        .agg(
            count("*").alias("customers"),
            F.min("total_spend").alias("min_spend"),
            F.max("total_spend").alias("max_spend"),
            money.grand_total("total_spend").alias("total_spend"),
        )
    )
    # Unpartitioned windows are safe here because there are at most ten rows.
    overall_spend, cumulative_spend = (
        F.sum("total_spend").over(window)
        for window in (Window.partitionBy(), Window.orderBy("decile"))
    )
    return deciles.withColumns(
        {
            "share_pct": money.percent("total_spend", overall_spend),
            "cumulative_pct": money.percent(cumulative_spend, overall_spend),
        }
    ).orderBy("decile")
