"""Business constants shared by the jobs."""

from __future__ import annotations

import datetime as _dt

# Snapshot time of the warehouse extract; the natural as-of date of every job.
AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

# Canonical category values per column (matching ignores case, outer blanks
# and '-' versus '_').
CATEGORY_VALUES = {
    "acquisition_channel": ["organic", "paid", "referral"],
    "contract_type": ["monthly", "annual", "two_year"],
    "payment_method": ["credit_card", "bank_transfer", "electronic_check"],
    "internet_service": ["fiber", "DSL", "none"],
    "customer_segment": ["enterprise", "smb", "consumer"],
    "region": ["northeast", "southeast", "midwest", "west", "south"],
}

CATEGORY_COLUMNS = list(CATEGORY_VALUES)

# Retention tactic for each named customer segment.
SEGMENT_TACTICS = {
    "High-Value Loyal": "Loyalty rewards program",
    "At-Risk Churners": "Proactive outreach + discount",
    "Low Engagement": "Re-engagement campaign",
    "New Customers": "Onboarding check-in",
    "Price Sensitive": "Annual plan discount",
}

# Risk tiers: (label, lower bound exclusive, upper bound inclusive).
RISK_TIERS = [("Low", 0.0, 0.3), ("Medium", 0.3, 0.6), ("High", 0.6, 1.0)]

# Model inputs of the wide table, in the order the preprocessor emits them.
RAW_NUMERIC_FEATURES = [
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "num_products",
    "num_support_calls",
    "days_since_last_activity",
    "avg_session_duration_mins",
    "num_logins_30d",
    "num_transactions_90d",
    "total_spend_90d",
    "support_escalations",
    "nps_score",
    "contract_months_remaining",
]
DERIVED_NUMERIC_FEATURES = [
    "support_rate",
    "spend_per_month",
    "engagement_score",
    "is_recently_inactive",
    "is_long_tenure",
    "is_high_spender",
    "escalation_rate",
    "charge_increase_flag",
]
NUMERIC_FEATURES = RAW_NUMERIC_FEATURES + DERIVED_NUMERIC_FEATURES
# Category inputs in the order the encoder emits them.
CATEGORY_FEATURES = [
    "acquisition_channel",
    "contract_type",
    "payment_method",
    "internet_service",
    "customer_segment",
    "region",
]
