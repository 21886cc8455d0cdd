"""DuckDB reference queries for the transaction plans."""

from tallyhouse.plans.common_sql import (
    DATE_KEY,
    IN_CALENDAR,
    MONTH,
    IS_VALID_TRANSACTION,
    percent,
)
from tallyhouse.plans.dimensions_sql import (
    BUILD_DIM_DATE,
    CUSTOMER_HISTORY,
    INSERT_NEW_CUSTOMERS,
)
from tallyhouse.plans.lifecycle_sql import customer_activity_sql
from tallyhouse.plans.spending_sql import monthly_trends_sql


def _valid_transactions_sql(customers: str) -> str:
    return f"""
    SELECT transaction_id, {DATE_KEY} AS date_key, customer_key, category_key, amount, channel, txn_date
    FROM transaction_feed JOIN {customers} USING (customer_id) JOIN dim_category ON category = category_name
    WHERE {IS_VALID_TRANSACTION}"""


def _violations_sql(table: str, column: str, rule: str, count: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, {count} AS violations
    FROM {table}"""


def _not_null_sql(table: str, column: str) -> str:
    return _violations_sql(table, column, "not_null", f"count(*) - count({column})")


def _unique_sql(table: str, column: str) -> str:
    return _violations_sql(
        table, column, "unique", f"count({column}) - count(DISTINCT {column})"
    )


def _max_length_sql(table: str, column: str, max_length: int) -> str:
    return _violations_sql(
        table,
        column,
        "max_length",
        f"count(*) FILTER (length({column}) > {max_length})",
    )


def _foreign_key_sql(table: str, column: str, parent_keys_query: str) -> str:
    count_query = _violations_sql(table, column, "foreign_key", f"count({column})")
    return f"{count_query} ANTI JOIN ({parent_keys_query}) parents(id) ON id = {column}"


CHECK_CONSTRAINTS = " UNION ALL ".join(
    [
        _not_null_sql("customer_feed", "customer_id"),
        _unique_sql("customer_feed", "customer_id"),
        _max_length_sql("customer_feed", "customer_name", 100),
        _max_length_sql("customer_feed", "credit_tier", 20),
        *[
            _max_length_sql("customer_feed", name, 30)
            for name in ("account_number", "employment_status", "account_type")
        ],
        *[
            _not_null_sql("transaction_feed", name)
            for name in ("transaction_id", "amount", "txn_date")
        ],
        _max_length_sql("transaction_feed", "channel", 20),
        _foreign_key_sql(
            "transaction_feed",
            "customer_id",
            "SELECT customer_id FROM dim_customer UNION SELECT customer_id FROM customer_feed",
        ),
        _foreign_key_sql(
            "transaction_feed", "category", "SELECT category_name FROM dim_category"
        ),
        _foreign_key_sql(
            "transaction_feed", "txn_date", f"SELECT full_date FROM ({BUILD_DIM_DATE})"
        ),
        _unique_sql("dim_customer", "customer_key"),
        _unique_sql("dim_customer", "customer_id"),
        _unique_sql("fact_transaction", "transaction_key"),
        _foreign_key_sql(
            "fact_transaction", "customer_key", "SELECT customer_key FROM dim_customer"
        ),
        _foreign_key_sql(
            "fact_transaction", "category_key", "SELECT category_key FROM dim_category"
        ),
        _foreign_key_sql(
            "fact_transaction", "date_key", f"SELECT date_key FROM ({BUILD_DIM_DATE})"
        ),
    ]
)

ASSIGN_SURROGATE_KEYS = """
SELECT (SELECT coalesce(max(transaction_key), 0) FROM fact_transaction)
       + row_number() OVER (ORDER BY transaction_id, customer_id, txn_date, amount, delivered_on, category, channel)
       AS transaction_key, *
FROM transaction_feed"""

BUILD_FACT_TRANSACTION = f"""
SELECT row_number() OVER (ORDER BY transaction_id, date_key, customer_key, category_key, amount, channel)
       AS transaction_key, *
FROM ({_valid_transactions_sql("dim_customer")})"""

REJECTED_TRANSACTIONS = f"""
SELECT * FROM (
    SELECT *, CASE
        WHEN transaction_id IS NULL OR customer_id IS NULL OR txn_date IS NULL OR amount IS NULL THEN 'missing_field'
        WHEN customer_id NOT IN (SELECT customer_id FROM ({INSERT_NEW_CUSTOMERS})) THEN 'unknown_customer'
        WHEN category IS NULL OR category NOT IN (SELECT category_name FROM dim_category) THEN 'unknown_category'
        WHEN NOT {IN_CALENDAR} THEN 'outside_calendar'
        WHEN length(channel) > 20 THEN 'channel_too_long' END AS reason
    FROM transaction_feed
) WHERE reason IS NOT NULL"""

# Rows appended by loading both feeds. Transaction keys are excluded because their assignment is unspecified.
APPENDED_TRANSACTIONS = f"""
WITH customers AS ({INSERT_NEW_CUSTOMERS})
SELECT transaction_id, date_key, customer_id, category_key, amount, channel, txn_date
FROM ({_valid_transactions_sql("customers")}) JOIN customers USING (customer_key) ANTI JOIN fact_transaction USING (transaction_id)"""

NEW_TRANSACTIONS = f"SELECT * FROM ({_valid_transactions_sql('dim_customer')}) ANTI JOIN fact_transaction USING (transaction_id)"

LOAD_DELIVERIES_ATOMIC = f"""
WITH screened AS (
    SELECT *, customer_id IS NOT NULL AND txn_date IS NOT NULL
              AND (customer_key IS NULL OR category_key IS NULL) AS skipped,
           NOT skipped AND (customer_id IS NULL OR txn_date IS NULL OR NOT ({IS_VALID_TRANSACTION})) AS fatal
    FROM transaction_feed LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_category ON category = category_name
    WHERE delivered_on IS NOT NULL
), offered AS (
    FROM screened WHERE NOT skipped AND delivered_on NOT IN (SELECT delivered_on FROM screened WHERE fatal)
), inserted AS (
    SELECT delivered_on, count(*) AS inserted_rows, sum(amount) AS inserted_sum
    FROM offered o ANTI JOIN fact_transaction USING (transaction_id)
    WHERE NOT EXISTS (FROM offered e WHERE e.transaction_id = o.transaction_id AND e.delivered_on < o.delivered_on)
    GROUP BY ALL
)
SELECT delivered_on, NOT bool_or(fatal) AS committed, count(*) AS rows_offered, count(*) FILTER (fatal) AS rows_fatal,
       count(*) FILTER (skipped) AS rows_skipped, coalesce(max(inserted_rows), 0) AS rows_inserted,
       coalesce(max(inserted_sum), 0) AS inserted_amount
FROM screened LEFT JOIN inserted USING (delivered_on) GROUP BY delivered_on"""

RETRY_SKIPPED_TRANSACTIONS = """
SELECT transaction_id, customer_id, txn_date, amount, delivered_on, released_on,
       (released_on - delivered_on)::INT AS days_held
FROM transaction_feed ANTI JOIN dim_customer USING (customer_id)
LEFT JOIN (SELECT customer_id, min(delivered_on) AS released_on FROM customer_feed GROUP BY ALL) USING (customer_id)
WHERE customer_id IS NOT NULL AND delivered_on IS NOT NULL AND (released_on IS NULL OR released_on > delivered_on)"""

RECONCILE_FEED = """
WITH versions AS (
    SELECT transaction_id, count(*) AS copies, EXISTS (
        FROM fact_transaction f
        WHERE f.transaction_id = d.transaction_id AND f.txn_date = d.txn_date AND f.amount = d.amount
    ) AS seen
    FROM transaction_feed d WHERE transaction_id IS NOT NULL GROUP BY transaction_id, txn_date, amount
), ids AS (
    SELECT transaction_id, sum(copies)::BIGINT AS feed_rows,
           (SELECT count(*) FROM fact_transaction f WHERE f.transaction_id = v.transaction_id) AS stored_rows,
           count(*) AS feed_versions, count(*) FILTER (NOT seen) AS unseen_versions
    FROM versions v GROUP BY transaction_id
)
SELECT *, CASE WHEN stored_rows = 0 THEN if(feed_versions = 1, 'new', 'conflicting')
               ELSE if(unseen_versions = 0, 'resent', 'changed') END AS outcome
FROM ids"""

DELIVERY_LATENESS = f"""
SELECT delivered_on, count(txn_date) AS transactions, count(*) - count(txn_date) AS undated_transactions,
       count(*) FILTER (delay > 7) AS late_transactions,
       median(delay::DOUBLE) AS median_delay, max(delay)::INT AS longest_delay,
       count(DISTINCT {MONTH}) FILTER (delay > 7 AND date_diff('month', txn_date, delivered_on) > 0) AS months_reopened,
       {percent("late_transactions", "transactions")} AS late_pct
FROM (
    SELECT *, delivered_on - txn_date AS delay
    FROM (SELECT delivered_on, CASE WHEN {IN_CALENDAR} THEN txn_date END AS txn_date FROM transaction_feed)
) GROUP BY delivered_on"""

DEDUPE_FACT = """
SELECT transaction_key,
       min(transaction_key) OVER (
           PARTITION BY transaction_id, date_key, customer_key, category_key, amount, channel, txn_date
       ) AS kept_key,
       transaction_id, customer_key, txn_date, amount
FROM fact_transaction QUALIFY transaction_key > kept_key"""

_FACT_AFTER_LOAD = (
    f"(SELECT * FROM fact_transaction UNION ALL BY NAME {NEW_TRANSACTIONS})"
)

REFRESH_CUSTOMER_ACTIVITY = customer_activity_sql(_FACT_AFTER_LOAD)

REFRESH_MONTHLY_TRENDS = f"""
SELECT *, month IN (SELECT {MONTH} FROM ({NEW_TRANSACTIONS})) AS restated FROM ({monthly_trends_sql(_FACT_AFTER_LOAD)})"""

APPLY_CORRECTIONS = f"""
WITH latest AS (
    SELECT *, {DATE_KEY} AS date_key FROM transaction_feed
    WHERE amount IS NOT NULL AND delivered_on IS NOT NULL AND {IN_CALENDAR}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, customer_id ORDER BY delivered_on DESC, txn_date DESC, amount
    ) = 1
)
SELECT transaction_key, transaction_id, customer_id, f.txn_date AS old_txn_date, latest.txn_date AS new_txn_date,
       f.amount AS old_amount, latest.amount AS new_amount, latest.date_key, delivered_on
FROM fact_transaction f JOIN dim_customer USING (customer_key) JOIN latest USING (transaction_id, customer_id)
WHERE f.txn_date <> latest.txn_date OR f.amount <> latest.amount"""

POINT_IN_TIME_TRANSACTIONS = f"""
WITH history AS ({CUSTOMER_HISTORY}), transactions AS (
    SELECT 'stored' AS source, transaction_id, customer_id, txn_date, amount
    FROM fact_transaction LEFT JOIN dim_customer USING (customer_key)
    UNION ALL SELECT 'feed', transaction_id, customer_id, txn_date, amount FROM transaction_feed
)
SELECT t.*, v.version_no, v.segment, v.credit_score, v.has_active_loan, latest.segment AS current_segment
FROM transactions t
LEFT JOIN history v ON v.customer_id = t.customer_id
    AND coalesce(v.valid_from, DATE '-infinity') <= txn_date AND txn_date < coalesce(v.valid_until, DATE 'infinity')
LEFT JOIN (FROM history WHERE valid_until IS NULL) latest ON latest.customer_id = t.customer_id"""

_DEDUPLICATED_FACT = (
    f"SELECT * FROM fact_transaction ANTI JOIN ({DEDUPE_FACT}) USING (transaction_key)"
)

# Summaries recomputed after each recovery stage. New keys are excluded because their assignment is unspecified.
SUMMARIES_THROUGH_RECOVERY = " UNION ALL ".join(
    f"""
    SELECT {stage_no} AS stage_no, month, total_transactions, active_customers, total_spend,
           coalesce(customers, 0) AS last_seen_customers, coalesce(transactions, 0)::BIGINT AS last_seen_transactions
    FROM ({monthly_trends_sql(fact)}) LEFT JOIN (
        SELECT date_trunc('month', last_txn_date)::DATE AS month, count(*) AS customers,
               sum(total_transactions) AS transactions
        FROM ({customer_activity_sql(fact)}) GROUP BY ALL
    ) USING (month)"""
    for stage_no, fact in enumerate(
        [
            _FACT_AFTER_LOAD,
            "fact_transaction",
            f"({_DEDUPLICATED_FACT})",
            f"({_DEDUPLICATED_FACT} UNION ALL BY NAME {NEW_TRANSACTIONS})",
        ],
        start=1,
    )
)
