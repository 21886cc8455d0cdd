"""DuckDB reference queries for the cohort plans."""

from tallyhouse.plans.common_sql import MONTH, SPEND, percent, divide_half_up

_COHORT_RANGE_FILTER = "cohort_month BETWEEN DATE '2022-06-01' AND DATE '2025-06-01'"

_MONTH_COUNTS = f"""
SELECT customer_key, {MONTH} AS activity_month, count(*) AS txn_count
FROM fact_transaction WHERE customer_key IS NOT NULL GROUP BY ALL"""

ACTIVE_MONTHS = f"SELECT customer_key, activity_month FROM ({_MONTH_COUNTS})"

ENGAGED_MONTHS = f"SELECT * FROM ({_MONTH_COUNTS}) WHERE txn_count >= 3"

CUSTOMER_COHORTS = f"SELECT customer_key, min(activity_month) AS cohort_month FROM ({_MONTH_COUNTS}) GROUP BY ALL"

COHORT_SIZES = f"SELECT cohort_month, count(*) AS total_customers FROM ({CUSTOMER_COHORTS}) GROUP BY ALL"

CUSTOMER_MONTHS = f"""
SELECT customer_key, activity_month, cohort_month,
       date_diff('month', cohort_month, activity_month)::INT AS month_number,
       total_customers AS cohort_size, txn_count, txn_count >= 3 AS engaged
FROM ({_MONTH_COUNTS}) JOIN ({CUSTOMER_COHORTS}) USING (customer_key) JOIN ({COHORT_SIZES}) USING (cohort_month)"""


def _retention_sql(min_txns: int) -> str:
    return f"""
    SELECT cohort_month, cohort_size AS total_customers, month_number, count(*) AS active_customers,
           {percent("count(*)", "cohort_size")} AS retention_pct
    FROM ({CUSTOMER_MONTHS}) WHERE {_COHORT_RANGE_FILTER} AND month_number <= 12 AND txn_count >= {min_txns}
    GROUP BY cohort_month, cohort_size, month_number"""


COHORT_RETENTION = _retention_sql(1)

COHORT_RETENTION_STRICT = _retention_sql(3)

SEGMENT_RETENTION_MATRIX = f"""
SELECT segment, cohort_month, count(DISTINCT customer_key) AS total_customers,
       {", ".join(percent(f"count_if(month_number = {n})", "total_customers") + f" AS m{n}" for n in range(13))}
FROM ({CUSTOMER_MONTHS}) JOIN dim_customer USING (customer_key) WHERE {_COHORT_RANGE_FILTER} GROUP BY segment, cohort_month"""

COHORT_CUMULATIVE_SPEND = f"""
WITH spend AS (
    SELECT cohort_month, date_diff('month', cohort_month, {MONTH}) AS month_number, {SPEND} AS spend
    FROM fact_transaction JOIN ({CUSTOMER_COHORTS}) USING (customer_key) GROUP BY ALL
), running AS (
    SELECT cohort_month, month_number::INT AS month_number, total_customers, coalesce(spend, 0) AS month_spend,
           sum(coalesce(spend, 0)) OVER (PARTITION BY cohort_month ORDER BY month_number) AS cumulative_spend
    FROM (SELECT *, unnest(range(13)) AS month_number FROM ({COHORT_SIZES}))
    LEFT JOIN spend USING (cohort_month, month_number) WHERE {_COHORT_RANGE_FILTER}
)
SELECT *, {divide_half_up("cumulative_spend", "total_customers", 22, 2)} AS spend_per_customer FROM running"""

ENGAGEMENT_STREAKS = f"""
WITH marked AS (
    SELECT *, lag(activity_month) OVER (PARTITION BY customer_key ORDER BY activity_month)
              IS DISTINCT FROM activity_month - INTERVAL 1 MONTH AS starts
    FROM ({ENGAGED_MONTHS})
)
SELECT customer_key, min(activity_month) AS first_month, max(activity_month) AS last_month,
       count(*)::INT AS streak_months, sum(txn_count)::BIGINT AS transactions
FROM (SELECT *, count_if(starts) OVER (PARTITION BY customer_key ORDER BY activity_month) AS streak FROM marked)
GROUP BY customer_key, streak"""

GROWTH_ACCOUNTING = f"""
WITH active AS ({ACTIVE_MONTHS}),
months AS (
    SELECT unnest(generate_series(min(activity_month), max(activity_month), INTERVAL 1 MONTH))::DATE AS month
    FROM active
), states AS (
    SELECT month, cohort_month = month AS is_new, this.customer_key IS NOT NULL AS is_active,
           previous.customer_key IS NOT NULL AS was_active
    FROM months JOIN ({CUSTOMER_COHORTS}) c ON cohort_month <= month
    LEFT JOIN active this ON this.customer_key = c.customer_key AND this.activity_month = month
    LEFT JOIN active previous
        ON previous.customer_key = c.customer_key AND previous.activity_month = month - INTERVAL 1 MONTH
)
SELECT month, count(*) FILTER (is_active) AS active_customers, count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained_customers,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_customers,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM states GROUP BY month"""
