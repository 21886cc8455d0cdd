"""Spark SQL definitions of the three report views.

A DataFrame-backed view keeps its initial file listing, and building the segment report's DataFrame
ranks customers eagerly. A SQL-defined view is replanned on every query, so these views require no
computation to define and always reflect the current table contents.
"""

from __future__ import annotations

from collections.abc import Iterable

from tallyhouse.functions import labels
from tallyhouse.functions.dates import DateLike, to_date
from tallyhouse.functions.money import TOTAL_TYPE

_SPEND = f"CAST(sum(-amount) FILTER (WHERE amount < 0) AS {TOTAL_TYPE})"

_MONTHLY_TRENDS = f"""
SELECT month, total_transactions, active_customers, total_spend,
       CAST((total_spend * 200 + debits) DIV (2 * nullif(debits, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_transaction_size,
       total_income_received, debits AS spending_transactions, credits AS income_transactions
FROM (
    SELECT trunc(txn_date, 'month') AS month, count(*) AS total_transactions,
           count(DISTINCT customer_key) AS active_customers, {_SPEND} AS total_spend,
           CAST(sum(amount) FILTER (WHERE amount > 0) AS {TOTAL_TYPE}) AS total_income_received,
           count_if(amount < 0) AS debits, count_if(amount > 0) AS credits
    FROM fact_transaction GROUP BY ALL
) ORDER BY month"""

# Compute ntile(5) per measure, ordered by value and key, without a single-partition sort. A customer's rank is the sum
# of three offsets: its band's (a log-scale value bucket about 0.1% wide), its cell's within that band (one value and a
# block of 65,536 keys), and its key's within that cell. Each measure has at most about 50,000 bands.
_QUINTILE_CTES = """
cells AS (
    SELECT measure, value, key_block, floor(sign(value) * log1p(abs(value)) * 1000) AS band, count(*) AS size
    FROM measured GROUP BY measure, value, key_block
), bands AS (
    SELECT measure, band, sum(sum(size)) OVER (PARTITION BY measure) AS ranked,
           sum(sum(size)) OVER (PARTITION BY measure ORDER BY band) - sum(size) AS before_band
    FROM cells GROUP BY measure, band
), cell_starts AS (
    SELECT measure, value, key_block, ranked DIV 5 AS least_size, ranked % 5 AS larger_fifths,
           before_band + sum(size) OVER (PARTITION BY measure, band ORDER BY value, key_block) - size AS before_cell
    FROM cells LEFT JOIN bands USING (measure, band)
), places AS (
    SELECT *,
           before_cell + row_number() OVER (PARTITION BY measure, value, key_block ORDER BY customer_key) - 1 AS place
    FROM measured LEFT JOIN cell_starts USING (measure, value, key_block)
), fifths AS (
    SELECT customer_key, measure, value,
           1 + int(greatest(place DIV (least_size + 1), (place - larger_fifths) DIV nullif(least_size, 0))) AS fifth
    FROM places
)"""


def build_report_view_queries(as_of: DateLike | None = None) -> dict[str, str]:
    """Return each view's SQL over ``fact_transaction`` and ``dim_customer``. ``as_of`` defaults to the query date."""
    as_of_sql = "current_date()" if as_of is None else f"DATE '{to_date(as_of)}'"
    return {
        "v_rfm_segments": _build_rfm_segments_sql(as_of_sql),
        "v_churn_flags": _build_churn_flags_sql(as_of_sql),
        "v_monthly_trends": _MONTHLY_TRENDS,
    }


def _build_rfm_segments_sql(as_of_sql: str) -> str:
    def pivot(measure: str, column: str) -> str:
        return f"max({column}) FILTER (WHERE measure = '{measure}')"

    return f"""
    WITH metrics AS (
        SELECT customer_key, datediff({as_of_sql}, max(txn_date)) AS r, count(*) AS f, sum(-amount) AS m
        FROM fact_transaction WHERE amount < 0 AND customer_key IS NOT NULL GROUP BY customer_key
    ), measured AS (
        SELECT customer_key, shiftright(customer_key, 16) AS key_block,
               explode(map('r', r, 'f', f, 'm', m)) AS (measure, value)
        FROM metrics
    ), {_QUINTILE_CTES}, scores AS (
        SELECT customer_key, int({pivot("r", "value")}) AS days_since_last_txn, bigint({pivot("f", "value")}) AS frequency,
               {pivot("m", "value")} AS monetary, 6 - {pivot("r", "fifth")} AS r_score,
               {pivot("f", "fifth")} AS f_score, {pivot("m", "fifth")} AS m_score
        FROM fifths GROUP BY customer_key
    )
    SELECT customer_id, customer_name, segment, credit_tier, date_sub({as_of_sql}, days_since_last_txn) AS last_txn_date,
           days_since_last_txn, frequency, monetary, r_score, f_score, m_score, rfm_total,
           CASE {_build_case_branches("rfm_total", labels.SEGMENTS_BY_TOTAL)}
                {_build_case_branches("r_score", labels.SEGMENTS_BY_RECENCY)} END AS rfm_segment
    FROM (SELECT *, r_score + f_score + m_score AS rfm_total FROM scores) JOIN dim_customer USING (customer_key)
    ORDER BY rfm_total DESC, customer_id"""


def _build_churn_flags_sql(as_of_sql: str) -> str:
    thresholds = zip(reversed(labels.CHURN_STATUSES), reversed(labels.CHURN_DAYS))
    return f"""
    SELECT customer_id, customer_name, segment, credit_tier, annual_income,
           last_txn_date, days_since_last_txn, total_transactions, total_spend,
           CASE {_build_case_branches("days_since_last_txn", thresholds)} ELSE '{labels.ACTIVE}' END AS churn_status
    FROM (
        SELECT customer_key, max(txn_date) AS last_txn_date, datediff({as_of_sql}, max(txn_date)) AS days_since_last_txn,
               count(*) AS total_transactions, {_SPEND} AS total_spend
        FROM fact_transaction GROUP BY customer_key
    ) JOIN dim_customer USING (customer_key)
    ORDER BY days_since_last_txn DESC, customer_id"""


def _build_case_branches(column: str, thresholds: Iterable[tuple[str, int]]) -> str:
    """Build CASE branches from (label, minimum value) pairs, which must be in descending threshold order."""
    return " ".join(
        f"WHEN {column} >= {min_value} THEN '{label}'"
        for label, min_value in thresholds
    )
