"""DuckDB reference queries for the spending plans."""

from tallyhouse.plans.common_sql import (
    INCOME,
    MONTH,
    SPEND,
    SPEND_MEASURES,
    percent,
    divide_half_up,
)


def monthly_trends_sql(fact: str) -> str:
    return f"""
    SELECT {MONTH} AS month, count(*) AS total_transactions, count(DISTINCT customer_key) AS active_customers,
           {SPEND} AS total_spend, {divide_half_up(SPEND, "count_if(amount < 0)", 12, 2)} AS avg_transaction_size,
           {INCOME} AS total_income_received,
           count_if(amount < 0)::BIGINT AS spending_transactions, count_if(amount > 0)::BIGINT AS income_transactions
    FROM {fact} GROUP BY month"""


def _divide_half_even(amount: str, divisor: int) -> str:
    """Build SQL that divides ``amount`` by ``divisor`` and rounds to an integer using half-even rounding."""
    cents = f"({amount} * 100)::HUGEINT"
    divisor_cents = divisor * 100
    return f"(({cents} + {divisor_cents // 2 - 1} + {cents} // {divisor_cents} % 2) // {divisor_cents})"


MONTHLY_TRENDS = monthly_trends_sql("fact_transaction")

MONTHLY_GROWTH = f"""
WITH grid AS (
    SELECT category_key, category_name,
           unnest((SELECT generate_series(min({MONTH}), max({MONTH}), INTERVAL 1 MONTH) FROM fact_transaction))::DATE
               AS month
    FROM dim_category
), series AS (
    SELECT category_name, month, coalesce(spend, 0) AS total_spend
    FROM grid LEFT JOIN (SELECT category_key, {MONTH} AS month, {SPEND} AS spend FROM fact_transaction GROUP BY ALL)
    USING (category_key, month)
)
SELECT *, 100 * (total_spend - lag(total_spend, 1) OVER w) / nullif(lag(total_spend, 1) OVER w, 0) AS mom_pct,
       100 * (total_spend - lag(total_spend, 12) OVER w) / nullif(lag(total_spend, 12) OVER w, 0) AS yoy_pct,
       sum(total_spend) OVER (PARTITION BY category_name, year(month) ORDER BY month) AS year_to_date
FROM series WINDOW w AS (PARTITION BY category_name ORDER BY month)"""

CALENDAR_ROLLUP = f"""
SELECT grain, period_label, count(*) AS transactions, count(DISTINCT customer_key) AS active_customers,
       {SPEND} AS total_spend, {INCOME} AS total_income
FROM (
    SELECT *, unnest(['total', 'year', 'quarter', 'month', 'weekday']) AS grain,
           unnest(['all', strftime(txn_date, '%Y'), strftime(txn_date, '%Y-Q') || quarter(txn_date),
                   strftime(txn_date, '%Y-%m'), dayname(txn_date)]) AS period_label
    FROM fact_transaction
) GROUP BY ALL"""

HEAVY_CUSTOMERS = """
SELECT year(txn_date)::INT AS txn_year, customer_key,
       (sum(count(*)) OVER (PARTITION BY txn_year))::BIGINT AS year_transactions, count(*) AS transactions
FROM fact_transaction WHERE customer_key IS NOT NULL GROUP BY txn_year, customer_key
QUALIFY transactions * 1000 >= year_transactions"""

SEGMENT_SPEND = f"""
SELECT segment, {SPEND_MEASURES}
FROM fact_transaction JOIN dim_customer USING (customer_key)
WHERE amount < 0 AND year(txn_date) = 2025 GROUP BY segment"""

CATEGORY_SPEND = f"""
SELECT *, total_spend / 1e6 AS spend_millions,
       '$' || {_divide_half_even("total_spend", 100_000)}::DECIMAL(30, 0) * 0.1 || 'M' AS total_label,
       '$' || {_divide_half_even("avg_spend", 1)} AS avg_label
FROM (
    SELECT category_name, category_group, {SPEND_MEASURES}
    FROM fact_transaction JOIN dim_category USING (category_key) WHERE amount < 0 GROUP BY ALL
)"""

CATEGORY_SPEND_MILLIONS = f"SELECT category_name, spend_millions, total_label, avg_label FROM ({CATEGORY_SPEND})"

SPEND_DISTRIBUTION = """
SELECT category_name, count(*) AS transactions, avg(size) AS mean, stddev_samp(size) AS stddev,
       min(-amount) AS min_spend, quantile_cont(size, 0.25) AS p25, quantile_cont(size, 0.5) AS p50,
       quantile_cont(size, 0.75) AS p75, quantile_cont(size, 0.99) AS p99, max(-amount) AS max_spend
FROM (SELECT *, -amount::DOUBLE AS size FROM fact_transaction WHERE amount < 0)
JOIN dim_category USING (category_key) GROUP BY ALL"""

CUSTOMER_CATEGORY_MIX = f"""
SELECT customer_id, category_name, transactions, total_spend,
       {percent("total_spend", "sum(total_spend) OVER (PARTITION BY customer_id)")} AS share_pct,
       (row_number() OVER (PARTITION BY customer_id ORDER BY total_spend DESC, category_key))::INT AS category_rank
FROM (
    SELECT customer_id, category_key, category_name, {SPEND_MEASURES}
    FROM fact_transaction JOIN dim_customer USING (customer_key) JOIN dim_category USING (category_key)
    WHERE amount < 0 GROUP BY ALL
)"""

CHANNEL_MIX = f"""
SELECT *, {percent("transactions", "sum(transactions) OVER (PARTITION BY month)")} AS transactions_pct,
       {percent("total_spend", "sum(total_spend) OVER (PARTITION BY month)")} AS spend_pct
FROM (
    SELECT {MONTH} AS month, coalesce(label, 'Other') AS channel, count(*) AS transactions, {SPEND} AS total_spend
    FROM fact_transaction
    LEFT JOIN (SELECT unnest(['POS', 'Online', 'Mobile', 'ATM', 'Branch', 'ACH']) AS label)
        ON lower(label) = lower(trim(channel, ' '))
    WHERE amount < 0 GROUP BY month, label
)"""

SPEND_CUBE = """
SELECT grouping(segment, category_group, channel)::INT AS rolled_up, segment, category_group, channel,
       count(*) AS transactions, count(DISTINCT customer_key) AS customers, sum(-amount) AS total_spend
FROM fact_transaction LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_category USING (category_key)
WHERE amount < 0 GROUP BY CUBE (segment, category_group, channel) HAVING count(*) > 0"""

SPEND_CONCENTRATION = f"""
WITH deciles AS (
    SELECT decile, count(*) AS customers, min(spend) AS min_spend, max(spend) AS max_spend, sum(spend) AS total_spend
    FROM (
        SELECT sum(-amount) AS spend, (ntile(10) OVER (ORDER BY spend DESC, customer_key))::INT AS decile
        FROM fact_transaction WHERE amount < 0 AND customer_key IS NOT NULL GROUP BY customer_key
    ) GROUP BY decile
)
SELECT *, {percent("total_spend", "sum(total_spend) OVER ()")} AS share_pct,
       {percent("sum(total_spend) OVER (ORDER BY decile)", "sum(total_spend) OVER ()")} AS cumulative_pct
FROM deciles"""
