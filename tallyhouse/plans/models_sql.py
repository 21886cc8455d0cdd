"""DuckDB reference queries for the model plans with deterministic results."""

from tallyhouse.plans.lifecycle_sql import CHURN_STATUS_HISTORY, ALL_CHURN_STATUSES

CHURN_PROJECTION = f"""
WITH RECURSIVE history AS MATERIALIZED ({CHURN_STATUS_HISTORY}),
seen_rates AS (
    SELECT previous_status AS origin, churn_status,
           sum(customers) / sum(sum(customers)) OVER (PARTITION BY previous_status) AS rate
    FROM history WHERE snapshot_date > DATE '2022-02-01' AND previous_status <> 'New'
    GROUP BY previous_status, churn_status
), rates AS (
    FROM seen_rates
    UNION ALL SELECT churn_status, churn_status, 1 FROM ({ALL_CHURN_STATUSES})
    WHERE churn_status NOT IN (SELECT origin FROM seen_rates)
), mixes AS (
    SELECT 0 AS months_ahead, churn_status, sum(customers)::DOUBLE AS expected
    FROM history WHERE snapshot_date = DATE '2026-06-01' GROUP BY churn_status
    UNION ALL
    SELECT months_ahead + 1, rates.churn_status, sum(expected * rate)
    FROM mixes JOIN rates ON origin = mixes.churn_status WHERE months_ahead < 12 GROUP BY ALL
)
SELECT months_ahead, churn_status, coalesce(expected, 0) AS expected_customers
FROM (SELECT unnest(range(13))::INT AS months_ahead, churn_status FROM ({ALL_CHURN_STATUSES}))
LEFT JOIN mixes USING (months_ahead, churn_status)"""
