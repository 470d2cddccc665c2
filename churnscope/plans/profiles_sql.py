"""Reference SQL (DuckDB dialect) for the wide-table jobs, over a view ``customer_profiles``."""

from __future__ import annotations

from churnscope.constants import CATEGORY_VALUES
from churnscope.operators.profiles import CORRELATION_COLUMNS
from churnscope.plans.warehouse_sql import _canonical
from churnscope.sources.schemas import CUSTOMER_PROFILES

_DOUBLES = {f.name for f in CUSTOMER_PROFILES.fields if f.dataType.simpleString() == "double"}


def _clean(name: str) -> str:
    if name in _DOUBLES:
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    if name in CATEGORY_VALUES:
        return _canonical(name)
    return name


INGEST_PROFILES_SQL = f"""
SELECT {', '.join(_clean(f.name) for f in CUSTOMER_PROFILES.fields)}
FROM customer_profiles
QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
"""

ENGINEER_FEATURES_SQL = f"""
WITH p AS ({INGEST_PROFILES_SQL}),
h AS (SELECT quantile_cont(monthly_charges, 0.75) AS threshold FROM p),
c AS (
  SELECT * REPLACE (CASE WHEN tenure_months < 1 THEN 1 ELSE tenure_months END AS tenure_months) FROM p
)
SELECT c.*,
  num_support_calls / tenure_months AS support_rate,
  total_charges / tenure_months AS spend_per_month,
  num_logins_30d * avg_session_duration_mins / 30.0 AS engagement_score,
  CASE WHEN days_since_last_activity > 30 THEN 1 ELSE 0 END AS is_recently_inactive,
  CASE WHEN tenure_months > 24 THEN 1 ELSE 0 END AS is_long_tenure,
  CASE WHEN monthly_charges > h.threshold THEN 1 ELSE 0 END AS is_high_spender,
  support_escalations / greatest(num_support_calls, 1) AS escalation_rate,
  CASE WHEN monthly_charges > total_charges / tenure_months THEN 1 ELSE 0 END AS charge_increase_flag
FROM c, h
"""

_POINTS = """(5 + CASE WHEN contract_type = 'monthly' THEN 15 ELSE 0 END
  + CASE WHEN num_support_calls > 5 THEN 10 ELSE 0 END
  + CASE WHEN days_since_last_activity > 30 THEN 12 ELSE 0 END
  + CASE WHEN nps_score < 5 THEN 8 ELSE 0 END
  + CASE WHEN num_logins_30d < 3 THEN 6 ELSE 0 END
  - CASE WHEN tenure_months > 24 THEN 8 ELSE 0 END
  - CASE WHEN contract_type = 'two_year' THEN 5 ELSE 0 END)"""

RULE_RISK_SCORE_SQL = f"""
SELECT customer_id, CAST({_POINTS} AS INTEGER) AS points,
  least(greatest({_POINTS}, 0), 100) / 100.0 AS rule_score
FROM ({INGEST_PROFILES_SQL})
"""

DATASET_OVERVIEW_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, 21 AS n_columns,
  count(*) FILTER (WHERE churned = 1)::BIGINT AS n_churned,
  count(*) FILTER (WHERE churned = 0)::BIGINT AS n_active,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE churned = 1)) / count(*) END AS churn_rate
FROM ({INGEST_PROFILES_SQL})
"""

CHURN_RATE_BY_DIMENSION_SQL = f"""
WITH p AS ({INGEST_PROFILES_SQL})
SELECT 'contract_type' AS dimension, contract_type AS value, count(*)::BIGINT AS n_customers, avg(churned) AS churn_rate
FROM p WHERE contract_type IS NOT NULL GROUP BY contract_type
UNION ALL
SELECT 'customer_segment', customer_segment, count(*)::BIGINT, avg(churned)
FROM p WHERE customer_segment IS NOT NULL GROUP BY customer_segment
"""


def _pair(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    s = f"(stddev_pop({a}) FILTER (WHERE {both}) * stddev_pop({b}) FILTER (WHERE {both}))"
    r = f"covar_pop({a}, {b}) FILTER (WHERE {both}) / {s}"
    n = f"count(*) FILTER (WHERE {both})"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, {n}::BIGINT AS n_pairs, "
        f"CASE WHEN {n} >= 2 AND {s} > 0 THEN least(greatest({r}, -1.0), 1.0) END AS r FROM p"
    )


_PAIRS = [
    (CORRELATION_COLUMNS[i], CORRELATION_COLUMNS[j])
    for i in range(len(CORRELATION_COLUMNS))
    for j in range(i + 1, len(CORRELATION_COLUMNS))
]

CORRELATION_MATRIX_SQL = f"""
WITH p AS ({INGEST_PROFILES_SQL})
{' UNION ALL '.join(_pair(a, b) for a, b in _PAIRS)}
"""

TARGET_CORRELATIONS_SQL = f"""
SELECT col_a AS feature, r FROM ({CORRELATION_MATRIX_SQL}) WHERE col_b = 'churned'
ORDER BY abs(r) DESC NULLS LAST
"""

_SIGNALS = [
    ("Inactive 30+ days", "days_since_last_activity > 30"),
    ("Monthly contract", "contract_type = 'monthly'"),
    ("High support (>5 calls)", "num_support_calls > 5"),
    ("Low NPS (<5)", "nps_score < 5"),
    ("New customer (<6mo)", "tenure_months < 6"),
    ("Low engagement (<3 logins)", "num_logins_30d < 3"),
]

SIGNAL_LIFT_SQL = f"""
WITH p AS ({INGEST_PROFILES_SQL}), o AS (SELECT avg(churned) AS overall FROM p)
{' UNION ALL '.join(
    f"SELECT '{name}' AS signal, avg(churned) FILTER (WHERE {cond}) AS churn_rate, "
    f"avg(churned) FILTER (WHERE {cond}) / any_value(o.overall) AS vs_average, "
    f"count(*) FILTER (WHERE {cond})::BIGINT AS n_customers FROM p, o"
    for name, cond in _SIGNALS
)}
ORDER BY churn_rate DESC NULLS LAST
"""

PREVIEW_PROFILES_SQL = f"""
SELECT * FROM ({INGEST_PROFILES_SQL}) ORDER BY customer_id LIMIT 5
"""
