"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

Once every row has arrived, each stream's table equals a batch query over
the whole table; these state those queries.
"""

from __future__ import annotations

from churnscope.plans.warehouse_sql import _canonical

STREAM_ENGAGEMENT_SQL = """
WITH rows AS (SELECT DISTINCT * FROM login_sessions)
SELECT customer_id,
  count(DISTINCT session_id)::BIGINT AS n_sessions,
  count(*)::BIGINT AS n_records,
  avg(session_duration_mins) AS avg_session_duration_mins,
  min(created_at) AS first_activity_at,
  max(created_at) AS last_activity_at
FROM rows
GROUP BY customer_id
"""

STREAM_TICKET_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT ticket_id, customer_id, created_at, escalated FROM support_tickets)
SELECT customer_id,
  count(*)::BIGINT AS num_support_calls,
  count(*) FILTER (WHERE escalated)::BIGINT AS support_escalations,
  max(created_at) AS last_ticket_at
FROM t
GROUP BY customer_id
"""

STREAM_DAILY_SPEND_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, customer_id, amount, created_at FROM customer_transactions),
c AS (
  SELECT customer_id, {_canonical('customer_segment')}
  FROM (SELECT DISTINCT customer_id, customer_segment FROM customers)
)
SELECT CAST(t.created_at AS DATE) AS txn_date, c.customer_segment,
  count(*)::BIGINT AS n_transactions,
  CAST(coalesce(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE amount > 0), 0) AS DECIMAL(18,2)) AS gross_amount,
  CAST(coalesce(sum(-CAST(amount AS DECIMAL(18,2))) FILTER (WHERE amount < 0), 0) AS DECIMAL(18,2)) AS refunds
FROM t LEFT JOIN c USING (customer_id)
GROUP BY 1, 2
"""

STREAM_DAILY_ACTIVE_SQL = """
WITH rows AS (
  SELECT CAST(created_at AS DATE) AS activity_date, customer_id, session_id
  FROM login_sessions
  WHERE ingested_at <= CAST(CAST(created_at AS DATE) + 1 AS TIMESTAMP) + INTERVAL 48 HOUR
)
SELECT activity_date, count(DISTINCT customer_id)::BIGINT AS active_customers,
  count(DISTINCT session_id)::BIGINT AS sessions
FROM rows
GROUP BY activity_date
ORDER BY activity_date
"""
