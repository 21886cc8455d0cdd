"""Transaction volume, active customers, spending and income over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    struct,
    trunc,
    try_divide,
    weekday,
)

from tallyhouse.functions import bitmaps, money
from tallyhouse.functions.dates import (
    DateLike,
    trunc_to_week,
    trunc_to_month,
    month_start,
    month_sequence,
)
from tallyhouse.operators.filters import drop_null_customers
from tallyhouse.primitives.frames import sorted_summary
from tallyhouse.primitives.scratch import checkpoint

# The date_format pattern for each grain's period label.
_MONTH_GRAINS = {
    "total": "'all'",
    "year": "yyyy",
    "quarter": "yyyy-'Q'Q",
    "month": "yyyy-MM",
}
_GRAINS = {**_MONTH_GRAINS, "weekday": "EEEE"}


def monthly_trends(fact: DataFrame) -> DataFrame:
    """Return the transaction count, exact active customers, spend and income for each month with data.

    When no rows match a measure, sums and means are null and counts are 0.
    """
    return sorted_summary(trends_from_blocks(aggregate_monthly_blocks(fact)), "month")


def aggregate_monthly_blocks(
    transactions: DataFrame, customer: str = "customer_key"
) -> DataFrame:
    """Aggregate monthly measures per bitmap block of 64 customers. Unlike a distinct count, this works in streaming."""
    return transactions.groupBy(
        trunc_to_month("txn_date").alias("month"),
        bitmaps.word_index(customer).alias("block"),
    ).agg(
        count("*").alias("transactions"),
        bitmaps.members(customer).alias("customers"),
        money.total(money.debit_amount()).alias("spend"),
        money.total(money.credit_amount()).alias("income"),
        count_if(money.is_spending()).alias("debits"),
        count_if(money.is_income()).alias("credits"),
    )


def trends_from_blocks(blocks: DataFrame) -> DataFrame:
    """Roll up ``aggregate_monthly_blocks`` output into the monthly report."""
    return blocks.groupBy("month").agg(
        F.sum("transactions").alias("total_transactions"),
        bitmaps.total_cardinality("customers").alias("active_customers"),
        money.grand_total("spend").alias("total_spend"),
        money.mean_amount(F.sum("spend"), F.sum("debits")).alias(
            "avg_transaction_size"
        ),
        money.grand_total("income").alias("total_income_received"),
        F.sum("debits").alias("spending_transactions"),
        F.sum("credits").alias("income_transactions"),
    )


def monthly_growth(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Return monthly spend per category, with month-over-month and year-over-year growth and a year-to-date total."""
    by_month = fact.groupBy("category_key", trunc_to_month("txn_date").alias("month"))
    monthly_spend = checkpoint(
        by_month.agg(money.total(money.debit_amount()).alias("spend"))
    )
    first_month, last_month = (
        lit(month).cast("date")
        for month in monthly_spend.agg(F.min("month"), F.max("month")).first()
    )
    series = (
        dim_category.withColumn(
            "month", explode(month_sequence(first_month, last_month))
        )
        .join(monthly_spend, ["category_key", "month"], "left")
        .withColumn("total_spend", money.coalesce_zero("spend"))
    )

    def pct_change(lag_months: int) -> Column:
        prior_spend = lag("total_spend", lag_months).over(
            Window.partitionBy("category_key").orderBy("month")
        )
        return try_divide(
            ((col("total_spend") - prior_spend) * 100).cast("double"),
            prior_spend.cast("double"),
        )

    year_to_date = F.sum("total_spend").over(
        Window.partitionBy("category_key", F.year("month")).orderBy("month")
    )
    return series.select(
        "category_name",
        "month",
        "total_spend",
        pct_change(1).alias("mom_pct"),
        pct_change(12).alias("yoy_pct"),
        year_to_date.cast(money.TOTAL_TYPE).alias("year_to_date"),
    )


def calendar_rollup(fact: DataFrame) -> DataFrame:
    """Aggregate transactions, exact active customers, spend and income overall and by year, quarter, month and weekday.

    Data is pre-aggregated before it is exploded by grain. Sums are computed per day first. For distinct
    counts, each customer-year is reduced to bitmaps with one bit per month and one per weekday.
    """
    daily_totals = fact.groupBy("txn_date").agg(
        count("*").alias("transactions"),
        money.total(money.debit_amount()).alias("total_spend"),
        money.total(money.credit_amount()).alias("total_income"),
    )
    periods = array(*[_period_struct(grain, col("txn_date")) for grain in _GRAINS])
    return (
        daily_totals.select(
            inline(periods), "transactions", "total_spend", "total_income"
        )
        .unionByName(_customers_per_period(fact), allowMissingColumns=True)
        .groupBy("grain", "period_label")
        .agg(
            F.sum("transactions").alias("transactions"),
            coalesce(F.sum("customers"), lit(0)).alias("active_customers"),
            money.grand_total("total_spend").alias("total_spend"),
            money.grand_total("total_income").alias("total_income"),
        )
    )


def monthly_sketches(fact: DataFrame, precision: int = 14) -> DataFrame:
    """Return each month's customer transaction count and a HyperLogLog sketch of customer keys.

    At the default precision a sketch takes about 16 kB and has a standard error of 0.8%.
    """
    return (
        drop_null_customers(fact)
        .groupBy(trunc_to_month("txn_date").alias("month"))
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("customer_key", precision).alias("customers"),
        )
    )


def approx_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate active customers overall and per year, quarter and month, using only ``monthly_sketches`` output."""
    periods = array(*[_period_struct(grain, col("month")) for grain in _MONTH_GRAINS])
    per_period = sketches.select(inline(periods), "transactions", "customers")
    return per_period.groupBy("grain", "period_label").agg(*_merged_sketch_measures())


def approx_active_between(
    sketches: DataFrame, first_month: DateLike, last_month: DateLike
) -> DataFrame:
    """Merge ``monthly_sketches`` over an inclusive month range into one row with the estimated active customers."""
    in_range = col("month").between(month_start(first_month), month_start(last_month))
    return sketches.filter(in_range).agg(*_merged_sketch_measures())


def heavy_customers(fact: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return customers who account for at least ``min_share`` of a year's transactions, with exact counts."""
    counts = (
        drop_null_customers(fact)
        .groupBy(F.year("txn_date").alias("txn_year"), "customer_key")
        .count()
    )
    yearly_totals = counts.groupBy("txn_year").agg(
        F.sum("count").alias("year_transactions")
    )
    return (
        counts.join(broadcast(yearly_totals), "txn_year")
        .filter(col("count") / col("year_transactions") >= min_share)
        .select(
            "txn_year",
            "customer_key",
            "year_transactions",
            col("count").alias("transactions"),
        )
    )


def _merged_sketch_measures() -> list[Column]:
    return [
        coalesce(F.sum("transactions"), lit(0)).alias("transactions"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
    ]


def _period_struct(grain: str, date_col: Column) -> Column:
    return struct(
        lit(grain).alias("grain"),
        date_format(date_col, _GRAINS[grain]).alias("period_label"),
    )


def _customers_per_period(fact: DataFrame) -> DataFrame:
    """Return partial counts by ``grain`` and ``period_label`` that sum to each period's distinct customer count."""
    # To avoid double counting in periods that span years, count each customer only in their first active year there.
    prior_years_window = (
        Window.partitionBy("customer_key")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    customer_years = (
        drop_null_customers(fact)
        .groupBy("customer_key", trunc("txn_date", "year").alias("year"))
        .agg(
            bitmaps.members(F.month("txn_date") - 1).alias("months"),
            bitmaps.members(weekday("txn_date")).alias("weekdays"),
        )
        .withColumn(
            "seen", coalesce(bit_or("weekdays").over(prior_years_window), lit(0))
        )
        .withColumn("new_weekdays", bitmaps.and_not("weekdays", "seen"))
    )

    def count_active(grain: str, date_col: Column, is_active: Column) -> Column:
        return _period_struct(grain, date_col).withField(
            "customers", count_if(is_active)
        )

    def has_any_bit(column: str, mask: int) -> Column:
        return col(column).bitwiseAND(mask) != 0

    year = col("year")
    period_counts = array(
        count_active("total", year, col("seen") == 0),
        count_active("year", year, lit(True)),
        *[
            count_active(
                "quarter", add_months(year, n), has_any_bit("months", 0b111 << n)
            )
            for n in range(0, 12, 3)
        ],
        *[
            count_active("month", add_months(year, n), has_any_bit("months", 1 << n))
            for n in range(12)
        ],
        *[
            count_active(
                "weekday",
                date_add(trunc_to_week(year), n),
                has_any_bit("new_weekdays", 1 << n),
            )
            for n in range(7)
        ],
    )
    return (
        customer_years.groupBy("year")
        .agg(period_counts.alias("cells"))
        .select(inline("cells"))
        .filter(col("customers") > 0)
    )
