"""Reference SQL (DuckDB dialect) for the dashboard exports over the scored frame."""

from __future__ import annotations

from churnscope.plans.profiles_sql import ENGINEER_FEATURES_SQL
from churnscope.plans.warehouse_sql import LATEST_PREDICTIONS_SQL, _TIER


def _even(expr: str, places: int) -> str:
    """Round the double half to even, as rint(x * 10^d) / 10^d."""
    s = 10**places
    return f"(round_even(({expr}) * {s}, 0) / {s})"


SCORED_PROFILES_SQL = f"""
SELECT e.*, p.churn_probability,
  {_TIER.replace('churn_probability', 'p.churn_probability')} AS churn_risk_tier,
  s.segment_id, s.segment_label, s.retention_tactic
FROM ({ENGINEER_FEATURES_SQL}) e
LEFT JOIN ({LATEST_PREDICTIONS_SQL}) p USING (customer_id)
LEFT JOIN customer_segments s USING (customer_id)
"""

EXECUTIVE_OVERVIEW_SQL = f"""
WITH s AS ({SCORED_PROFILES_SQL}),
a AS (
  SELECT count(*) AS n, avg(churned) AS rate, count(*) FILTER (WHERE churn_risk_tier = 'High') AS high,
    avg(monthly_charges) AS charges, avg(tenure_months) AS tenure
  FROM s
)
SELECT 'Total Customers' AS metric, format('{{:,}}', n) AS value FROM a
UNION ALL SELECT 'Overall Churn Rate', printf('%.2f', rate * 100) || '%' FROM a
UNION ALL SELECT 'High Risk Customers', format('{{:,}}', high) FROM a
UNION ALL SELECT 'Avg Monthly Charges', '$' || printf('%.2f', charges) FROM a
UNION ALL SELECT 'Avg Tenure (months)', printf('%.1f', tenure) FROM a
"""

SEGMENT_CHURN_ANALYSIS_SQL = f"""
SELECT customer_segment, contract_type, count(*)::BIGINT AS n_customers,
  {_even('avg(churned)', 4)} AS churn_rate,
  {_even('avg(monthly_charges)', 4)} AS avg_monthly_charges,
  {_even('avg(churn_probability)', 4)} AS avg_churn_probability,
  {_even('avg(tenure_months)', 4)} AS avg_tenure
FROM ({SCORED_PROFILES_SQL})
WHERE customer_segment IS NOT NULL AND contract_type IS NOT NULL
GROUP BY customer_segment, contract_type
ORDER BY customer_segment, contract_type
"""

CLUSTER_PROFILE_SQL = f"""
SELECT segment_label, count(*)::BIGINT AS n_customers,
  {_even('avg(churned)', 4)} AS churn_rate,
  {_even('avg(monthly_charges)', 4)} AS avg_monthly_charges,
  {_even('avg(tenure_months)', 4)} AS avg_tenure,
  {_even('avg(churn_probability)', 4)} AS avg_churn_probability,
  CASE segment_label
    WHEN 'High-Value Loyal' THEN 'Loyalty rewards program'
    WHEN 'At-Risk Churners' THEN 'Proactive outreach + discount'
    WHEN 'Low Engagement' THEN 'Re-engagement campaign'
    WHEN 'New Customers' THEN 'Onboarding check-in'
    WHEN 'Price Sensitive' THEN 'Annual plan discount' END AS retention_tactic
FROM ({SCORED_PROFILES_SQL})
WHERE segment_label IS NOT NULL
GROUP BY segment_label
ORDER BY segment_label
"""

_DRIVERS = [
    (0, "Inactive 30+ days", "days_since_last_activity > 30"),
    (1, "Monthly contract", "contract_type = 'monthly'"),
    (2, "High support calls (>5)", "num_support_calls > 5"),
    (3, "Low NPS (<5)", "nps_score < 5"),
    (4, "New customer (<6 months)", "tenure_months < 6"),
    (5, "No escalations, high NPS", "support_escalations = 0 AND nps_score >= 8"),
]

CHURN_DRIVERS_SQL = f"""
WITH s AS ({SCORED_PROFILES_SQL}), o AS (SELECT avg(churned) AS overall FROM s),
r AS (
{' UNION ALL '.join(
    f"SELECT {i} AS k, '{name}' AS risk_signal, {_even(f'avg(churned) FILTER (WHERE {cond})', 4)} AS churn_rate FROM s"
    for i, name, cond in _DRIVERS
)}
)
SELECT risk_signal, churn_rate, {_even('churn_rate / o.overall', 2)} AS vs_average
FROM r, o
ORDER BY k
"""

CUMULATIVE_LIFT_SQL = f"""
WITH s AS (SELECT customer_id, churned, churn_probability FROM ({SCORED_PROFILES_SQL}) WHERE churn_probability IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY churn_probability DESC, customer_id) AS rk, count(*) OVER () AS total FROM s
),
dec AS (
  SELECT *, CASE WHEN rk <= (total % 10) * (total // 10 + 1) THEN (rk - 1) // (total // 10 + 1) + 1
    ELSE (total % 10) + (rk - 1 - (total % 10) * (total // 10 + 1)) // greatest(total // 10, 1) + 1 END AS decile
  FROM ranked
),
per AS (SELECT decile, count(*) AS n, sum(churned) AS c FROM dec GROUP BY decile),
base AS (SELECT avg(churned) AS b FROM s)
SELECT CAST(decile AS INTEGER) AS decile, n::BIGINT AS n_customers, c / n AS churn_rate,
  CASE WHEN b <> 0 THEN (sum(c) OVER (ORDER BY decile) / sum(n) OVER (ORDER BY decile)) / b END AS cumulative_lift
FROM per, base
ORDER BY decile
"""

CAMPAIGN_LIST_SQL = f"""
WITH s AS ({SCORED_PROFILES_SQL}),
k AS (SELECT (count(*) * 2) // 10 AS k FROM s),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY churn_probability DESC, customer_id) AS rk
  FROM s WHERE churn_probability IS NOT NULL
)
SELECT customer_id, customer_segment, contract_type, {_even('monthly_charges', 4)} AS monthly_charges,
  tenure_months, {_even('churn_probability', 4)} AS churn_probability, churn_risk_tier, segment_label,
  retention_tactic
FROM ranked, k
WHERE rk <= k.k
ORDER BY rk
"""
