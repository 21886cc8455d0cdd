"""DuckDB reference queries for the final results of the streaming plans."""

from tallyhouse.plans.cohorts_sql import COHORT_RETENTION
from tallyhouse.plans.common_sql import (
    IN_CALENDAR,
    SPEND,
    SPEND_MEASURES,
    IS_VALID_TRANSACTION,
    churn_status,
)
from tallyhouse.plans.dimensions_sql import NEW_CUSTOMER_LINES
from tallyhouse.plans.spending_sql import monthly_trends_sql
from tallyhouse.plans.transactions_sql import NEW_TRANSACTIONS

STREAM_FACT_LOAD = f"SELECT DISTINCT * FROM ({NEW_TRANSACTIONS})"

STREAM_NEW_CUSTOMERS = f"""
SELECT customer_id, line_no, customer_name, segment, credit_score, credit_tier, annual_income,
       has_active_loan, mortgage_balance, account_created_date
FROM ({NEW_CUSTOMER_LINES})"""

STREAM_WAREHOUSE = f"""
WITH customers AS (
    SELECT customer_id, 'stored' AS state, segment FROM dim_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_key) = 1
    UNION ALL SELECT customer_id, 'added', segment FROM ({NEW_CUSTOMER_LINES})
), sound AS (
    SELECT DISTINCT * EXCLUDE (delivered_on) FROM transaction_feed ANTI JOIN fact_transaction USING (transaction_id)
    WHERE {IS_VALID_TRANSACTION} AND customer_id IS NOT NULL AND category IN (SELECT category_name FROM dim_category)
), transactions AS (
    SELECT customer_id, txn_date, amount FROM fact_transaction JOIN dim_customer USING (customer_key)
    UNION ALL SELECT customer_id, txn_date, amount FROM sound
)
SELECT customer_id, state, segment, max(txn_date) AS last_txn_date, count(txn_date) AS total_transactions,
       {SPEND} AS total_spend, {churn_status("DATE '2026-12-01' - last_txn_date")} AS churn_status, 0 AS waiting_rows
FROM customers LEFT JOIN transactions USING (customer_id) GROUP BY customer_id, state, segment
UNION ALL
SELECT customer_id, 'awaited', NULL, NULL, 0, NULL, NULL, count(*)
FROM sound ANTI JOIN customers USING (customer_id) GROUP BY customer_id"""

STREAM_MONTHLY_TRENDS = monthly_trends_sql(
    f"(SELECT *, customer_id AS customer_key FROM transaction_feed WHERE amount IS NOT NULL AND {IN_CALENDAR})"
)

STREAM_CHURN_FLAGS = f"""
SELECT customer_id, max(txn_date) AS last_txn_date, (DATE '2026-12-01' - last_txn_date)::INT AS days_since_last_txn,
       {churn_status("days_since_last_txn")} AS churn_status
FROM (
    SELECT customer_id, txn_date FROM fact_transaction JOIN dim_customer USING (customer_key)
    UNION ALL
    SELECT customer_id, txn_date FROM transaction_feed JOIN dim_customer USING (customer_id) WHERE {IN_CALENDAR}
) GROUP BY customer_id"""

STREAM_SEGMENT_SPEND = f"""
SELECT date_trunc('week', txn_date)::DATE AS week_start, segment, {SPEND_MEASURES}
FROM (SELECT DISTINCT * EXCLUDE (delivered_on) FROM transaction_feed) JOIN dim_customer USING (customer_id)
WHERE amount < 0 AND {IN_CALENDAR} GROUP BY week_start, segment"""

STREAM_COHORT_RETENTION = COHORT_RETENTION
