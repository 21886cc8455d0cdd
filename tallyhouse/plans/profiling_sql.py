"""DuckDB reference queries for the profiling plans."""

from itertools import combinations

from tallyhouse.plans.lifecycle_sql import CUSTOMER_ACTIVITY

_HISTOGRAM_COLUMNS = ("age", "credit_score", "annual_income")
_MEASURES = (*_HISTOGRAM_COLUMNS, "current_balance", "risk_score")
_CATEGORICAL_COLUMNS = ("segment", "account_type", "employment_status")
_FLAGS = ("credit_tier", "has_active_loan", "overdraft_protection", "is_online_banking")
_TABLES = (
    "dim_customer",
    "dim_category",
    "fact_transaction",
    "customer_feed",
    "transaction_feed",
)


def _unpivot_sql(columns: tuple[str, ...], data_type: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name}::{data_type} AS value FROM dim_customer"
        for name in columns
    )


def _column_profile_sql(table: str) -> str:
    return f"""
    SELECT table_name, column_name, ordinal_position AS column_no,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
           (SELECT count(*) FROM {table}) AS row_count, (count(*) OVER ())::INT AS column_count, null_count
    FROM information_schema.columns
    JOIN (SELECT count(*) - count(COLUMNS(*)) FROM {table}) UNPIVOT (null_count FOR column_name IN (*))
    USING (column_name) WHERE table_name = '{table}'"""


def _histogram_sql(columns: tuple[str, ...], count_alias: str) -> str:
    return f"""
    WITH numbers AS (FROM ({_unpivot_sql(columns, "DECIMAL(24, 2)")}) WHERE value IS NOT NULL),
    ranges AS (
        SELECT column_name, if(min(value) = max(value), min(value) - 0.5, min(value)) AS low,
               if(min(value) = max(value), 1, max(value) - min(value)) * 0.05 AS width
        FROM numbers GROUP BY ALL
    ), bins AS (
        SELECT column_name, bin_no::INT AS bin_no, low + width * (bin_no - 1) AS lower, low + width * bin_no AS upper
        FROM (SELECT *, unnest(range(1, 21)) AS bin_no FROM ranges)
    )
    SELECT column_name, bin_no, lower::DOUBLE AS lower_edge, upper::DOUBLE AS upper_edge,
           count(*) FILTER (value >= lower AND (value < upper OR bin_no = 20)) AS {count_alias}
    FROM bins JOIN numbers USING (column_name) GROUP BY ALL"""


def _value_counts_sql(columns: tuple[str, ...], count_alias: str) -> str:
    return f"""
    SELECT column_name, value AS column_value, count(*) AS {count_alias}
    FROM ({_unpivot_sql(columns, "VARCHAR")}) WHERE value IS NOT NULL GROUP BY ALL"""


def _correlation_sql(a: str, b: str) -> str:
    return f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS customers,
           CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS correlation
    FROM measures WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""


_SUMMARY = f"""
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT unnest({list(_MEASURES)}) AS column_name)
LEFT JOIN ({_unpivot_sql(_MEASURES, "DOUBLE")}) USING (column_name) GROUP BY ALL"""

TABLE_PROFILE = " UNION ALL ".join(map(_column_profile_sql, _TABLES))

CUSTOMER_PROFILE = f"""
SELECT * EXCLUDE (table_name, column_count)
FROM ({_column_profile_sql("dim_customer")}) LEFT JOIN ({_SUMMARY}) USING (column_name)"""

MISSING_VALUES = f"SELECT column_name, null_count FROM ({_column_profile_sql('dim_customer')}) WHERE null_count > 0"

NUMERIC_SUMMARY = f"""
SELECT column_name, value_count, round_even(COLUMNS(* EXCLUDE (column_name, value_count)) * 100, 0) / 100
FROM ({_SUMMARY})"""

CENTRAL_TENDENCY = f"""
SELECT column_name, mean, p50 AS median FROM ({_SUMMARY}) WHERE column_name IN {_HISTOGRAM_COLUMNS} AND value_count > 0"""

HISTOGRAM = _histogram_sql(_MEASURES, "frequency")

CUSTOMER_HISTOGRAMS = f"""
SELECT bars.*, if(column_name = 'annual_income', median, mean) AS marker
FROM ({_histogram_sql(_HISTOGRAM_COLUMNS, "customers")}) bars JOIN ({CENTRAL_TENDENCY}) USING (column_name)"""

VALUE_COUNTS = _value_counts_sql(_CATEGORICAL_COLUMNS + _FLAGS, "frequency")

CUSTOMER_VALUE_COUNTS = _value_counts_sql(_CATEGORICAL_COLUMNS, "customers")

_CORRELATION_COLUMNS = sorted([*_MEASURES, "total_spend", "total_transactions"])

CUSTOMER_CORRELATIONS = f"""
WITH measures AS (
    SELECT * REPLACE (coalesce(total_spend, 0) AS total_spend, coalesce(total_transactions, 0) AS total_transactions)
    FROM dim_customer LEFT JOIN ({CUSTOMER_ACTIVITY}) USING (customer_key)
)
{" UNION ALL ".join(_correlation_sql(a, b) for a, b in combinations(_CORRELATION_COLUMNS, 2))}"""
