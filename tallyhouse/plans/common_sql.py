"""Shared DuckDB SQL fragments for the reference queries."""

IN_CALENDAR = "txn_date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'"
MONTH = "date_trunc('month', txn_date)::DATE"
DATE_KEY = "strftime(txn_date, '%Y%m%d')::INT"
SPEND = "sum(-amount) FILTER (amount < 0)"
INCOME = "sum(amount) FILTER (amount > 0)"

INCOME_SEGMENT = """
CASE WHEN annual_income < 30000 THEN 'Mass Market' WHEN annual_income < 75000 THEN 'Mass Affluent'
     WHEN annual_income < 150000 THEN 'Affluent' WHEN annual_income IS NOT NULL THEN 'High Net Worth' END"""

IS_VALID_CUSTOMER = """
customer_id IS NOT NULL
AND coalesce(length(customer_name), 0) <= 100 AND coalesce(length(credit_tier), 0) <= 20
AND coalesce(greatest(length(account_number), length(employment_status), length(account_type)), 0) <= 30"""

IS_VALID_TRANSACTION = f"""
transaction_id IS NOT NULL AND amount IS NOT NULL AND {IN_CALENDAR} AND coalesce(length(channel), 0) <= 20"""


def churn_status(days_inactive: str) -> str:
    return f"""
    CASE WHEN {days_inactive} >= 90 THEN 'Churned' WHEN {days_inactive} >= 60 THEN 'At Risk'
         WHEN {days_inactive} >= 30 THEN 'Slipping' WHEN {days_inactive} < 30 THEN 'Active' END"""


def divide_half_up(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Build SQL for half-up division, using integer arithmetic because DuckDB divides decimals as doubles."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    unscaled_value = f"(({dividend} * {2 * 10**scale} + {divisor}) // (2 * {divisor}))"
    return f"({unscaled_value}::DECIMAL(30, 0) * {10**-scale})::DECIMAL({precision}, {scale})"


def percent(numerator: str, denominator: str) -> str:
    return divide_half_up(f"100 * ({numerator})", denominator, 4, 1)


SPEND_MEASURES = f"""
count(*) AS transactions, sum(-amount) AS total_spend, {divide_half_up("sum(-amount)", "count(*)", 12, 2)} AS avg_spend"""
