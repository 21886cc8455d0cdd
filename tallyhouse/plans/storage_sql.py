"""DuckDB reference queries for the storage plans."""

from tallyhouse.plans.cohorts_sql import COHORT_RETENTION, COHORT_RETENTION_STRICT
from tallyhouse.plans.common_sql import MONTH, SPEND, churn_status
from tallyhouse.plans.dimensions_sql import BUILD_DIM_DATE, INSERT_NEW_CUSTOMERS
from tallyhouse.plans.lifecycle_sql import (
    CHURN_FLAGS,
    CROSS_SELL,
    customer_activity_sql,
)
from tallyhouse.plans.profiling_sql import TABLE_PROFILE
from tallyhouse.plans.rfm_sql import RFM_SEGMENTS, RFM_SUMMARY, rfm_scores_sql
from tallyhouse.plans.spending_sql import (
    CATEGORY_SPEND,
    MONTHLY_TRENDS,
    SEGMENT_SPEND,
    monthly_trends_sql,
)
from tallyhouse.plans.transactions_sql import APPENDED_TRANSACTIONS

CREATE_STAR_SCHEMA = f"""
SELECT table_name, column_name, column_no, data_type,
       column_no <= 2 OR column_name IN ('amount', 'txn_date') AS required
FROM ({TABLE_PROFILE}) WHERE table_name NOT LIKE '%feed'
UNION ALL
SELECT 'dim_date',
       unnest(['date_key', 'full_date', 'year', 'quarter', 'month', 'month_name', 'week',
               'day_of_month', 'day_of_week', 'day_name', 'is_weekend']),
       unnest(range(1, 12))::INT,
       unnest(['int', 'date', 'int', 'int', 'int', 'string', 'int', 'int', 'int', 'string', 'boolean']),
       true"""

READ_TABLE = "SELECT * FROM fact_transaction"

APPEND_TABLE = "SELECT * FROM transaction_feed"

WRITE_JDBC = "SELECT * FROM transaction_feed"

WRITE_FACT_CLUSTERED = f"""
SELECT {MONTH} AS txn_month, count(*) AS transactions, min(txn_date) AS first_date, max(txn_date) AS last_date,
       min(amount) AS min_amount, max(amount) AS max_amount, sum(amount) AS net_amount
FROM fact_transaction GROUP BY ALL"""

EXPORT_TO_DATABASE = """
SELECT category_key, category_name, count(*) AS transactions, count(DISTINCT dim_customer.customer_key) AS customers,
       sum(amount) AS net_amount, min(txn_date) AS first_date, max(txn_date) AS last_date
FROM fact_transaction LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_category USING (category_key)
GROUP BY ALL"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, DATE '2026-06-01' AS as_of, count(*) AS row_count,
           coalesce(sum({control_column}), 0)::DECIMAL(22, 2) AS control_total
    FROM ({query})"""
    for name, control_column, query in [
        ("rfm_segments", "rfm_total", RFM_SEGMENTS),
        ("rfm_summary", "customers", RFM_SUMMARY),
        ("cohort_retention", "active_customers", COHORT_RETENTION),
        ("cohort_retention_strict", "active_customers", COHORT_RETENTION_STRICT),
        ("churn_flags", "total_spend", CHURN_FLAGS),
        ("cross_sell", "annual_income", CROSS_SELL),
        ("monthly_trends", "total_spend", MONTHLY_TRENDS),
        ("segment_spend", "total_spend", SEGMENT_SPEND),
        ("category_spend", "total_spend", CATEGORY_SPEND),
    ]
)

REGISTER_VIEWS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS relation_name, count(*) AS row_count, {column_count} AS column_count,
           ({spend_expr})::DECIMAL(22, 2) AS total_spend
    FROM ({query})"""
    for name, column_count, spend_expr, query in [
        ("dim_customer", 18, "NULL", "FROM dim_customer"),
        ("dim_category", 3, "NULL", "FROM dim_category"),
        ("fact_transaction", 8, SPEND, "FROM fact_transaction"),
        ("v_rfm_segments", 13, "sum(monetary)", RFM_SEGMENTS),
        ("v_churn_flags", 10, "sum(total_spend)", CHURN_FLAGS),
        ("v_monthly_trends", 8, "sum(total_spend)", MONTHLY_TRENDS),
    ]
)


def _view_totals_sql(stage: str, fact: str, customers: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, 'v_rfm_segments' AS view_name, rfm_segment AS label, count(*) AS customers,
           sum(frequency)::BIGINT AS transactions, sum(monetary)::DECIMAL(22, 2) AS total_spend
    FROM ({rfm_scores_sql(fact, "2026-12-01")}) JOIN {customers} USING (customer_key) GROUP BY rfm_segment
    UNION ALL
    SELECT '{stage}', 'v_churn_flags', {churn_status("DATE '2026-12-01' - last_txn_date")} AS status, count(*),
           sum(total_transactions)::BIGINT, sum(total_spend)::DECIMAL(22, 2)
    FROM ({customer_activity_sql(fact)}) JOIN {customers} USING (customer_key) GROUP BY status
    UNION ALL
    SELECT '{stage}', 'v_monthly_trends', strftime(month, '%Y-%m'), active_customers, total_transactions,
           total_spend::DECIMAL(22, 2)
    FROM ({monthly_trends_sql(fact)})"""


LIVE_REPORT_VIEWS = f"""
WITH all_customers AS ({INSERT_NEW_CUSTOMERS}), all_rows AS (
    FROM fact_transaction
    UNION ALL BY NAME
    SELECT customer_key, amount, txn_date FROM ({APPENDED_TRANSACTIONS}) JOIN all_customers USING (customer_id)
)
{_view_totals_sql("before", "fact_transaction", "dim_customer")}
UNION ALL {_view_totals_sql("after", "all_rows", "all_customers")}"""

SQL_DATE_RANGE = f"""
SELECT transaction_key, transaction_id, txn_date, day_name, is_weekend,
       customer_id, segment, category_name, amount, channel
FROM fact_transaction LEFT JOIN ({BUILD_DIM_DATE}) USING (date_key)
LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_category USING (category_key)
WHERE txn_date BETWEEN DATE '2025-11-15' AND DATE '2026-02-14'"""

_EXPORT_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, column_name, (SELECT count(*) FROM {valid_table}) AS rows_stored,
           (SELECT count(*) FROM {source_table}) - (SELECT count(*) FROM {valid_table}) AS rows_refused, non_null_values
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {valid_table}) ON COLUMNS(*) INTO NAME column_name VALUE non_null_values)
    """
    for name, source_table, valid_table in [
        ("dim_date", "calendar", "calendar"),
        ("dim_category", "dim_category", "categories"),
        ("dim_customer", "dim_customer", "customers"),
        ("fact_transaction", "fact_transaction", "transactions"),
    ]
)

EXPORT_ENFORCED_SCHEMA = f"""
WITH calendar AS ({BUILD_DIM_DATE}), categories AS (
    FROM dim_category WHERE length(category_name) <= 50 AND coalesce(length(category_group), 0) <= 30
    QUALIFY row_number() OVER (PARTITION BY category_name ORDER BY category_key) = 1
), customers AS (
    FROM dim_customer
    WHERE coalesce(length(customer_name), 0) <= 100 AND coalesce(length(credit_tier), 0) <= 20
      AND greatest(0, length(account_number), length(employment_status), length(segment), length(account_type)) <= 30
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_key) = 1
), transactions AS (
    FROM fact_transaction
    WHERE coalesce(length(channel), 0) <= 20 AND (date_key IS NULL OR date_key IN (SELECT date_key FROM calendar))
      AND (customer_key IS NULL OR customer_key IN (SELECT customer_key FROM customers))
      AND (category_key IS NULL OR category_key IN (SELECT category_key FROM categories))
)
SELECT table_name, column_name, column_no = 1 AS primary_key,
       column_no = 1 OR column_name IN ('customer_id', 'category_name') AS is_unique, required,
       CASE WHEN column_name = 'customer_name' THEN 100 WHEN column_name = 'category_name' THEN 50
            WHEN column_name IN ('credit_tier', 'channel') THEN 20
            WHEN column_name IN ('month_name', 'day_name') THEN 10 WHEN data_type = 'string' THEN 30 END AS max_length,
       CASE WHEN column_no > 1 AND column_name LIKE '%key' THEN 'dim_' || column_name[:-5] END AS refers_to,
       rows_stored, rows_refused, non_null_values
FROM ({CREATE_STAR_SCHEMA}) JOIN ({_EXPORT_COUNTS}) USING (table_name, column_name)"""
