"""Reference SQL (DuckDB dialect) for the forecast's training table.

Each statement of a feature is a plain query over all pairs of a past date and a
customer's records; the tests compare its rows with those of the job.
"""

from __future__ import annotations

from churnscope.plans.warehouse_sql import _CATEGORIES

FORECAST_TRAINING_SET_SQL = f"""
WITH dates AS (
  SELECT unnest([TIMESTAMP '2024-04-01', TIMESTAMP '2024-07-01', TIMESTAMP '2024-10-01']) AS s
),
cust AS (
  SELECT s, customer_id,
    {_CATEGORIES},
    num_products, created_at, churned_at
  FROM (SELECT DISTINCT * FROM customers), dates
  WHERE created_at <= s AND (churned_at IS NULL OR churned_at > s)
),
bill AS (
  SELECT s, customer_id, monthly_charges, total_charges, contract_months_remaining
  FROM (SELECT DISTINCT * FROM billing), dates WHERE updated_at <= s
  QUALIFY row_number() OVER (PARTITION BY s, customer_id ORDER BY updated_at DESC) = 1
),
tick AS (
  SELECT s, customer_id, count(DISTINCT ticket_id) AS calls,
    count(DISTINCT CASE WHEN escalated THEN ticket_id END) AS escalations
  FROM support_tickets, dates WHERE created_at <= s GROUP BY ALL
),
eng AS (
  SELECT s, customer_id,
    count(DISTINCT CASE WHEN created_at >= s - INTERVAL 30 DAY THEN session_id END) AS sessions,
    avg(CASE WHEN created_at >= s - INTERVAL 30 DAY THEN session_duration_mins END) AS minutes,
    max(created_at) AS last_at
  FROM (SELECT DISTINCT * FROM login_sessions), dates
  WHERE created_at <= s AND ingested_at <= s GROUP BY s, customer_id
),
txn AS (
  SELECT s, customer_id, count(*) AS n, sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE AS spend
  FROM (SELECT DISTINCT * FROM customer_transactions), dates
  WHERE created_at BETWEEN s - INTERVAL 90 DAY AND s GROUP BY s, customer_id
),
nps AS (
  SELECT s, customer_id, avg(score) AS score
  FROM (SELECT DISTINCT response_id, customer_id, score, responded_at FROM nps_responses), dates
  WHERE responded_at <= s GROUP BY s, customer_id
)
SELECT CAST(s AS DATE) AS snapshot_date, customer_id, acquisition_channel, contract_type, payment_method,
  internet_service, customer_segment, region, num_products,
  CAST(12 * (year(s) - year(created_at)) + (month(s) - month(created_at)) AS BIGINT) AS tenure_months,
  monthly_charges, total_charges, contract_months_remaining,
  coalesce(calls, 0)::BIGINT, coalesce(escalations, 0)::BIGINT, coalesce(sessions, 0)::BIGINT, minutes, last_at,
  CAST(date_diff('day', CAST(last_at AS DATE), CAST(s AS DATE)) AS INTEGER),
  coalesce(n, 0)::BIGINT, spend, score,
  CAST(coalesce(churned_at <= s + INTERVAL 3 MONTH, false) AS INTEGER) AS churns_next_quarter
FROM cust
LEFT JOIN bill USING (s, customer_id)
LEFT JOIN tick USING (s, customer_id)
LEFT JOIN eng USING (s, customer_id)
LEFT JOIN txn USING (s, customer_id)
LEFT JOIN nps USING (s, customer_id)
"""
