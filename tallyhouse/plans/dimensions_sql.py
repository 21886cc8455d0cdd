"""DuckDB reference queries for the dimension plans."""

from tallyhouse.operators.dimensions import DEFAULT_CATEGORIES
from tallyhouse.plans import common_sql
from tallyhouse.plans.common_sql import IS_VALID_CUSTOMER

_CONFORMED_COLUMNS = f"""
customer_id, account_number, customer_name, age, employment_status, {common_sql.INCOME_SEGMENT} AS segment,
credit_score, credit_tier, annual_income, has_active_loan, coalesce(mortgage_balance, 0) AS mortgage_balance,
overdraft_protection, is_online_banking_active AS is_online_banking, risk_score, account_type,
account_created_date, current_balance"""

_MAX_CUSTOMER_KEY = "(SELECT coalesce(max(customer_key), 0) FROM dim_customer)"

BUILD_DIM_DATE = """
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, monthname(d) AS month_name, strftime(d, '%W')::INT AS week, day(d)::INT AS day_of_month,
       isodow(d)::INT AS day_of_week, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend,
       (SELECT count(*) FROM fact_transaction f WHERE f.date_key = strftime(d, '%Y%m%d')::INT) AS transactions
FROM generate_series(DATE '2022-01-01', DATE '2026-12-31', INTERVAL 1 DAY) calendar(d)"""

BUILD_DIM_CATEGORY = f"""
SELECT category_key::BIGINT AS category_key, category_name, category_group,
       (SELECT count(*) FROM transaction_feed WHERE category = category_name) AS transactions
FROM (VALUES {", ".join(str((key, *category)) for key, category in enumerate(DEFAULT_CATEGORIES, 1))})
    categories(category_key, category_name, category_group)"""

INCOME_SEGMENT = f"""
SELECT line_no, customer_id, annual_income, {common_sql.INCOME_SEGMENT} AS segment FROM customer_feed"""

CREDIT_TIER = """
SELECT customer_id, credit_score,
       CASE WHEN credit_score < 580 THEN 'Poor' WHEN credit_score < 670 THEN 'Fair' WHEN credit_score < 740 THEN 'Good'
            WHEN credit_score < 800 THEN 'Very Good' WHEN credit_score >= 800 THEN 'Exceptional' END AS credit_tier
FROM dim_customer"""

CREDIT_TIER_AUDIT = f"""
SELECT customer_id, c.credit_score, c.credit_tier AS supplied_tier, derived.credit_tier AS derived_tier,
       supplied_tier = derived_tier AS agrees
FROM dim_customer c JOIN ({CREDIT_TIER}) derived USING (customer_id)"""

CONFORM_CUSTOMERS = f"SELECT {_CONFORMED_COLUMNS}, line_no FROM customer_feed"

INSERT_IF_ABSENT = """
SELECT * FROM customer_feed ANTI JOIN dim_customer USING (customer_id) WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1"""

NEW_CUSTOMER_LINES = f"""
SELECT * FROM ({CONFORM_CUSTOMERS}) ANTI JOIN dim_customer USING (customer_id) WHERE {IS_VALID_CUSTOMER}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1"""

INSERT_NEW_CUSTOMERS = f"""
SELECT * FROM dim_customer
UNION ALL SELECT {_MAX_CUSTOMER_KEY} + row_number() OVER (ORDER BY line_no), * EXCLUDE (line_no)
FROM ({NEW_CUSTOMER_LINES})"""

UPSERT_CUSTOMERS = f"""
WITH latest AS (
    SELECT {_CONFORMED_COLUMNS} FROM customer_feed WHERE {IS_VALID_CUSTOMER}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) = 1
), updated AS (
    SELECT customer_key, latest.* FROM latest JOIN dim_customer USING (customer_id) EXCEPT SELECT * FROM dim_customer
)
SELECT *, 'updated' AS outcome FROM updated
UNION ALL SELECT *, 'unchanged' FROM dim_customer ANTI JOIN updated USING (customer_key)
UNION ALL SELECT {_MAX_CUSTOMER_KEY} + row_number() OVER (ORDER BY customer_id), *, 'inserted'
FROM latest ANTI JOIN dim_customer USING (customer_id)"""

CUSTOMER_HISTORY = f"""
WITH known AS (
    SELECT NULL::DATE AS valid_from, * EXCLUDE (customer_key) FROM dim_customer
    UNION ALL SELECT delivered_on, {_CONFORMED_COLUMNS}
    FROM customer_feed WHERE {IS_VALID_CUSTOMER} AND delivered_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, delivered_on ORDER BY line_no DESC) = 1
), changes AS (
    FROM known
    EXCEPT SELECT lead(valid_from, 1, DATE 'infinity') OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST),
                  * EXCLUDE (valid_from)
    FROM known
)
SELECT customer_id, (row_number() OVER w)::INT AS version_no, valid_from, lead(valid_from) OVER w AS valid_until,
       * EXCLUDE (customer_id, valid_from)
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)"""

LINKED_CUSTOMERS = """
WITH RECURSIVE contacts AS (
    SELECT customer_id,
           'e' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM customer_feed WHERE trim(email, ' ') <> ''
    UNION SELECT customer_id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM customer_feed WHERE regexp_matches(phone, '[1-9]')
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other_id FROM contacts a JOIN contacts b USING (contact)
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS origin FROM customer_feed WHERE customer_id IS NOT NULL
    UNION SELECT other_id, origin FROM reached JOIN links USING (customer_id) WHERE other_id > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)"""
