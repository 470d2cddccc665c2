"""Declared schemas of every input table; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("customer_id", S),
    ("acquisition_channel", S),
    ("contract_type", S),
    ("payment_method", S),
    ("internet_service", S),
    ("customer_segment", S),
    ("region", S),
    ("num_products", L),
    ("created_at", TS),
    ("churned_at", TS),
)

BILLING = _struct(
    ("customer_id", S),
    ("monthly_charges", D),
    ("total_charges", D),
    ("contract_months_remaining", L),
    ("updated_at", TS),
)

SUPPORT_TICKETS = _struct(
    ("ticket_id", L),
    ("customer_id", S),
    ("created_at", TS),
    ("channel", S),
    ("subject", S),
    ("description", S),
    ("escalated", B),
)

LOGIN_SESSIONS = _struct(
    ("session_id", L),
    ("customer_id", S),
    ("created_at", TS),
    ("session_duration_mins", D),
    ("device", S),
    ("ingested_at", TS),
)

CUSTOMER_TRANSACTIONS = _struct(
    ("transaction_id", L),
    ("customer_id", S),
    ("amount", D),
    ("created_at", TS),
)

NPS_RESPONSES = _struct(
    ("response_id", L),
    ("customer_id", S),
    ("score", D),
    ("responded_at", TS),
    ("comment", S),
)

CHURN_PREDICTIONS = _struct(
    ("customer_id", S),
    ("churn_probability", D),
    ("model_version", S),
    ("scored_at", TS),
)

CUSTOMER_SEGMENTS = _struct(
    ("customer_id", S),
    ("segment_id", I),
    ("segment_label", S),
    ("retention_tactic", S),
    ("scored_at", TS),
)

CUSTOMER_PROFILES = _struct(
    ("customer_id", S),
    ("tenure_months", L),
    ("monthly_charges", D),
    ("total_charges", D),
    ("num_products", L),
    ("num_support_calls", L),
    ("support_escalations", L),
    ("days_since_last_activity", L),
    ("avg_session_duration_mins", D),
    ("num_logins_30d", L),
    ("num_transactions_90d", L),
    ("total_spend_90d", D),
    ("nps_score", D),
    ("contract_months_remaining", L),
    ("contract_type", S),
    ("payment_method", S),
    ("internet_service", S),
    ("customer_segment", S),
    ("region", S),
    ("acquisition_channel", S),
    ("churned", I),
)

TABLES = {
    "customers": CUSTOMERS,
    "billing": BILLING,
    "support_tickets": SUPPORT_TICKETS,
    "login_sessions": LOGIN_SESSIONS,
    "customer_transactions": CUSTOMER_TRANSACTIONS,
    "nps_responses": NPS_RESPONSES,
    "churn_predictions": CHURN_PREDICTIONS,
    "customer_segments": CUSTOMER_SEGMENTS,
    "customer_profiles": CUSTOMER_PROFILES,
}

# The six warehouse tables that feed the per-customer feature table.
WAREHOUSE_TABLES = [
    "customers",
    "billing",
    "support_tickets",
    "login_sessions",
    "customer_transactions",
    "nps_responses",
]
