"""DuckDB reference queries for the customer lifecycle plans."""

from tallyhouse.plans.common_sql import INCOME, SPEND, churn_status, divide_half_up
from tallyhouse.plans.rfm_sql import RFM_SEGMENT_COUNTS, RFM_SEGMENTS

_ACTIVE_DAYS = "SELECT DISTINCT customer_key, txn_date FROM fact_transaction WHERE customer_key IS NOT NULL"

ALL_CHURN_STATUSES = (
    "SELECT unnest(['Active', 'Slipping', 'At Risk', 'Churned']) AS churn_status"
)


def customer_activity_sql(fact_table: str) -> str:
    return f"""
    SELECT customer_key, min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date,
           count(*) AS total_transactions, {SPEND} AS total_spend
    FROM {fact_table} WHERE customer_key IS NOT NULL GROUP BY ALL"""


CUSTOMER_ACTIVITY = customer_activity_sql("fact_transaction")

_CUSTOMERS = f"""
SELECT *, (DATE '2026-06-01' - last_txn_date)::INT AS days_since_last_txn,
       {churn_status("days_since_last_txn")} AS churn_status,
       age(TIMESTAMP '2026-06-01', account_created_date::TIMESTAMP) AS tenure,
       (12 * year(tenure) + month(tenure))::INT AS tenure_months,
       {divide_half_up("total_transactions", "greatest(tenure_months, 1)", 20, 1)} AS avg_monthly_transactions
FROM dim_customer JOIN ({CUSTOMER_ACTIVITY}) USING (customer_key)"""

CHURN_FLAGS = f"""
SELECT customer_id, customer_name, segment, credit_tier, annual_income,
       last_txn_date, days_since_last_txn, total_transactions, total_spend, churn_status
FROM ({_CUSTOMERS})"""

CHURN_STATUS_COUNTS = (
    f"SELECT churn_status, count(*) AS customers FROM ({_CUSTOMERS}) GROUP BY ALL"
)

CREDIT_BY_CHURN = f"""
SELECT churn_status, avg(credit_score) AS avg_credit_score
FROM ({ALL_CHURN_STATUSES}) LEFT JOIN ({_CUSTOMERS}) USING (churn_status) GROUP BY ALL"""

RISK_VALUE_OVERVIEW = f"""
SELECT 'churn' AS chart, churn_status AS label, coalesce(customers, 0) AS customers, avg_credit_score
FROM ({CREDIT_BY_CHURN}) LEFT JOIN ({CHURN_STATUS_COUNTS}) USING (churn_status)
UNION ALL SELECT 'rfm', rfm_segment, customers, NULL FROM ({RFM_SEGMENT_COUNTS})"""

WINBACK_LIST = f"""
SELECT customer_id, customer_name, segment,
       (row_number() OVER (PARTITION BY segment ORDER BY total_spend DESC, customer_id))::INT AS call_order,
       days_since_last_txn, total_spend
FROM ({_CUSTOMERS}) WHERE days_since_last_txn BETWEEN 60 AND 89 AND total_spend > 0 QUALIFY call_order <= 100"""

CHURN_STATUS_HISTORY = f"""
WITH silences AS (
    SELECT day::DATE AS snapshot_date, customer_key, min(day::DATE - txn_date) AS silent
    FROM generate_series(DATE '2022-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) snapshots(day)
    JOIN ({_ACTIVE_DAYS}) ON txn_date < day GROUP BY ALL
), moves AS (
    SELECT snapshot_date,
           lag(churn_status, 1, 'New') OVER (PARTITION BY customer_key ORDER BY snapshot_date) AS previous_status,
           churn_status
    FROM (SELECT *, {churn_status("silent")} AS churn_status FROM silences)
)
SELECT *, count(*) AS customers FROM moves WHERE snapshot_date >= DATE '2022-02-01' GROUP BY ALL"""

DORMANCY_SPELLS = f"""
SELECT customer_key, (row_number() OVER (PARTITION BY customer_key ORDER BY txn_date))::INT AS spell_no,
       txn_date AS last_active, returned_on, (coalesce(returned_on, DATE '2026-06-01') - txn_date)::INT AS silent_days
FROM (SELECT *, lead(txn_date) OVER (PARTITION BY customer_key ORDER BY txn_date) AS returned_on FROM ({_ACTIVE_DAYS}))
WHERE silent_days >= 90"""

ROLLING_ACTIVE_CUSTOMERS = f"""
SELECT day::DATE AS report_date,
       count(DISTINCT customer_key) FILTER (days_later < 1) AS active_1,
       count(DISTINCT customer_key) FILTER (days_later < 30) AS active_30,
       count(DISTINCT customer_key) FILTER (days_later < 60) AS active_60,
       count(DISTINCT customer_key) AS active_90
FROM generate_series(DATE '2022-01-01', DATE '2026-06-01', INTERVAL 1 DAY) calendar(day)
LEFT JOIN (SELECT *, unnest(range(90))::INT AS days_later FROM ({_ACTIVE_DAYS})) ON txn_date + days_later = day::DATE
GROUP BY ALL"""

CUSTOMER_TENURE = f"""
SELECT customer_id, tenure_months, total_transactions, avg_monthly_transactions, churn_status AS status
FROM ({_CUSTOMERS})"""

CROSS_SELL = f"""
SELECT customer_id, customer_name, credit_score, credit_tier, c.annual_income::DECIMAL(11, 0) AS annual_income,
       segment, tenure_months, avg_monthly_transactions, churn_status AS status,
       CASE WHEN credit_score >= 750 AND c.annual_income >= 75000 THEN 'Priority 1 — Pre-Approve Now'
            WHEN credit_score >= 700 AND c.annual_income >= 50000 THEN 'Priority 2 — Strong Candidate'
            ELSE 'Priority 3 — Standard Offer' END AS cross_sell_priority
FROM ({_CUSTOMERS}) c
WHERE NOT has_active_loan AND credit_score >= 650 AND c.annual_income >= 30000
  AND account_created_date <= DATE '2025-12-01' AND last_txn_date >= DATE '2026-05-03'"""

ACCOUNT_ACTIVATION = f"""
SELECT date_trunc('month', account_created_date)::DATE AS opened_month, count(*) AS accounts,
       count(*) FILTER (first_txn_date IS NULL) AS never_used, count(*) FILTER (delay < 0) AS used_before_opening,
       count(*) FILTER (delay BETWEEN 0 AND 30) AS used_within_30_days,
       median(delay::DOUBLE) FILTER (delay >= 0) AS median_delay
FROM (
    SELECT *, first_txn_date - account_created_date AS delay
    FROM dim_customer LEFT JOIN ({CUSTOMER_ACTIVITY}) USING (customer_key)
) GROUP BY ALL"""

CUSTOMER_SURVIVAL = f"""
WITH lives AS (
    SELECT segment, date_diff('month', first_txn_date, last_txn_date)::INT AS lifetime_months, churn_status
    FROM ({_CUSTOMERS})
), steps AS (
    SELECT step.segment, step.lifetime_months, count(*) AS exposed,
           count(*) FILTER (lives.lifetime_months = step.lifetime_months AND churn_status = 'Churned') AS churned,
           count(*) FILTER (lives.lifetime_months = step.lifetime_months AND churn_status <> 'Churned') AS censored
    FROM (SELECT DISTINCT segment, lifetime_months FROM lives) step
    JOIN lives ON lives.segment IS NOT DISTINCT FROM step.segment AND lives.lifetime_months >= step.lifetime_months
    GROUP BY ALL
)
SELECT *, product(1 - churned / exposed) OVER (PARTITION BY segment ORDER BY lifetime_months) AS survival FROM steps"""

DAILY_BALANCES = """
SELECT customer_id, txn_date, transactions, net_amount,
       current_balance - sum(net_amount) OVER (PARTITION BY customer_key)
           + sum(net_amount) OVER (PARTITION BY customer_key ORDER BY txn_date) AS closing_balance
FROM (
    SELECT customer_key, txn_date, count(*) AS transactions, sum(amount) AS net_amount
    FROM fact_transaction GROUP BY ALL
) JOIN dim_customer USING (customer_key)"""

CUSTOMER_360 = f"""
WITH incomes AS (SELECT customer_key, {INCOME} AS total_income FROM fact_transaction GROUP BY ALL),
favourites AS (
    SELECT customer_key, category_name AS top_category
    FROM fact_transaction JOIN dim_category USING (category_key) WHERE amount < 0
    GROUP BY customer_key, category_key, category_name
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY sum(amount), category_key) = 1
)
SELECT customer_id, c.segment, date_trunc('month', first_txn_date)::DATE AS cohort_month,
       coalesce(a.total_transactions, 0) AS total_transactions, a.total_spend, total_income, top_category,
       churn_status, rfm_segment, cross_sell_priority
FROM dim_customer c
LEFT JOIN ({CUSTOMER_ACTIVITY}) a USING (customer_key)
LEFT JOIN incomes USING (customer_key)
LEFT JOIN favourites USING (customer_key)
LEFT JOIN ({CHURN_FLAGS}) USING (customer_id)
LEFT JOIN ({RFM_SEGMENTS}) USING (customer_id)
LEFT JOIN ({CROSS_SELL}) USING (customer_id)"""
