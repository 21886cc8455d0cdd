"""DuckDB reference queries for the RFM plans."""

from tallyhouse.plans.common_sql import churn_status, percent


def rfm_metrics_sql(fact_table: str, as_of: str = "2026-06-01") -> str:
    return f"""
    SELECT customer_key, max(txn_date) AS last_txn_date, (DATE '{as_of}' - max(txn_date))::INT AS days_since_last_txn,
           count(*) AS frequency, sum(-amount) AS monetary
    FROM {fact_table} WHERE amount < 0 AND customer_key IS NOT NULL GROUP BY customer_key"""


def rfm_scores_sql(fact_table: str, as_of: str = "2026-06-01") -> str:
    return f"""
    SELECT *, r_score + f_score + m_score AS rfm_total,
           CASE WHEN rfm_total >= 13 THEN 'Champions' WHEN rfm_total >= 10 THEN 'Loyal Customers'
                WHEN rfm_total >= 7 THEN 'Potential Loyalists' WHEN r_score >= 4 THEN 'New Customers'
                WHEN r_score <= 2 THEN 'Lost' ELSE 'Needs Attention' END AS rfm_segment
    FROM (
        SELECT *, (6 - ntile(5) OVER (ORDER BY days_since_last_txn, customer_key))::INT AS r_score,
               (ntile(5) OVER (ORDER BY frequency, customer_key))::INT AS f_score,
               (ntile(5) OVER (ORDER BY monetary, customer_key))::INT AS m_score
        FROM ({rfm_metrics_sql(fact_table, as_of)})
    )"""


def _rfm_scores_before_sql(cutoff_date: str) -> str:
    return rfm_scores_sql(
        f"(FROM fact_transaction WHERE txn_date < DATE '{cutoff_date}')", cutoff_date
    )


RFM_METRICS = rfm_metrics_sql("fact_transaction")

RFM_SCORES = rfm_scores_sql("fact_transaction")

RFM_SEGMENTS = f"""
SELECT customer_id, customer_name, segment, credit_tier, scores.* EXCLUDE (customer_key)
FROM ({RFM_SCORES}) scores JOIN dim_customer USING (customer_key)"""

RFM_SUMMARY = f"""
SELECT rfm_segment, count(*) AS customers, {percent("count(*)", "sum(count(*)) OVER ()")} AS pct
FROM ({RFM_SCORES}) GROUP BY rfm_segment"""

RFM_SEGMENT_COUNTS = (
    f"SELECT rfm_segment, count(*) AS customers FROM ({RFM_SEGMENTS}) GROUP BY ALL"
)

RFM_CHURN_MATRIX = f"""
WITH silences AS (SELECT customer_key, DATE '2026-06-01' - max(txn_date) AS silent FROM fact_transaction GROUP BY ALL)
SELECT rfm_segment, {churn_status("silent")} AS churn_status, count(*) AS customers, sum(monetary) AS total_spend
FROM ({RFM_SCORES}) JOIN silences USING (customer_key) GROUP BY ALL"""

RFM_MIGRATION = f"""
SELECT coalesce(earlier.rfm_segment, 'Unscored') AS from_segment, later.rfm_segment AS to_segment, count(*) AS customers
FROM ({_rfm_scores_before_sql("2026-06-01")}) later LEFT JOIN ({_rfm_scores_before_sql("2025-06-01")}) earlier USING (customer_key)
GROUP BY ALL"""
