"""Reference SQL (DuckDB dialect) for the table-maintenance jobs."""

from __future__ import annotations

from churnscope.constants import CATEGORY_VALUES
from churnscope.plans.warehouse_sql import AS_OF_SQL, FEATURE_BASE_SQL

CURRENT_BILLING_SQL = """
SELECT customer_id, monthly_charges, total_charges, contract_months_remaining, updated_at
FROM (SELECT DISTINCT * FROM billing)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
"""

# After the last scheduled run the maintained table equals the feature table.
REFRESHED_FEATURE_TABLE_SQL = FEATURE_BASE_SQL

_DATE = {
    "billing": "updated_at",
    "support_tickets": "created_at",
    "login_sessions": "created_at",
    "customer_transactions": "created_at",
    "nps_responses": "responded_at",
    "churn_predictions": "scored_at",
}
_NULL_MEASURE = {
    "billing": "monthly_charges IS NULL OR total_charges IS NULL",
    "customer_transactions": "amount IS NULL",
    "login_sessions": "session_duration_mins IS NULL",
    "nps_responses": "score IS NULL",
    "churn_predictions": "churn_probability IS NULL",
}
_OUT_OF_RANGE = {
    "billing": "monthly_charges < 0",
    "login_sessions": "session_duration_mins < 0",
    "nps_responses": "score < 0 OR score > 10",
    "churn_predictions": "churn_probability < 0 OR churn_probability > 1",
}


def _bad_category() -> str:
    parts = []
    for col, values in CATEGORY_VALUES.items():
        listed = ", ".join(f"'{v.lower()}'" for v in values)
        key = f"lower(replace(trim({col}, ' ' || chr(9)), '-', '_'))"
        parts.append(f"({col} IS NOT NULL AND {key} NOT IN ({listed}))")
    return " OR ".join(parts)


def _table_checks(table: str) -> str:
    selects = [
        f"SELECT '{table}' AS table_name, 'exact_copy' AS check, "
        f"((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT AS failing_rows"
    ]
    distinct = f"(SELECT DISTINCT * FROM {table})"
    checks = []
    if table != "customers":
        checks.append(("orphan_customer", "customer_id NOT IN (SELECT customer_id FROM customers)"))
        checks.append(("after_as_of", f"{_DATE[table]} > {AS_OF_SQL}"))
    if table in _NULL_MEASURE:
        checks.append(("null_measure", _NULL_MEASURE[table]))
    if table in _OUT_OF_RANGE:
        checks.append(("out_of_range", _OUT_OF_RANGE[table]))
    if table == "customers":
        checks.append(("bad_category", _bad_category()))
        checks.append(("churn_before_signup", "churned_at < created_at"))
    for name, cond in checks:
        selects.append(
            f"SELECT '{table}', '{name}', (SELECT count(*) FROM {distinct} WHERE coalesce({cond}, FALSE))::BIGINT"
        )
    return "\nUNION ALL\n".join(selects)


VALIDATION_COUNTS_SQL = "\nUNION ALL\n".join(
    _table_checks(t)
    for t in [
        "customers",
        "billing",
        "support_tickets",
        "login_sessions",
        "customer_transactions",
        "nps_responses",
        "churn_predictions",
    ]
)
