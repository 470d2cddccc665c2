"""Hand-made edge cases of the feature table, true counts and the legacy fan-out view."""

from __future__ import annotations

import datetime as dt

import pytest

from churnscope.operators.rollups import feature_base, feature_base_literal
from churnscope.sources import schemas as S
from churnscope.sources.warehouse import Warehouse

T = dt.datetime(2025, 1, 1)


def d(days_before: float) -> dt.datetime:
    return T - dt.timedelta(days=days_before)


@pytest.fixture(scope="module")
def warehouse(spark):
    # small made-up accounts, one per case
    customers = [
        ("FAN", "paid", "monthly", "credit_card", "fiber", "smb", "west", 2, dt.datetime(2022, 3, 5), None),
        ("IDLE", "paid", "annual", "credit_card", "fiber", "smb", "west", 1, dt.datetime(2023, 1, 1), None),
        ("OLD", "paid", "annual", "credit_card", "fiber", "smb", "west", 1, dt.datetime(2023, 1, 1), None),
        ("EDGE", "paid", "annual", "credit_card", "fiber", "smb", "west", 1, dt.datetime(2024, 12, 31), None),
        ("LATE", "paid", "annual", "credit_card", "fiber", "smb", "west", 1, dt.datetime(2023, 1, 1),
         dt.datetime(2025, 3, 1)),
    ]
    billing = [(c[0], 50.0, 500.0, 0, dt.datetime(2024, 1, 1)) for c in customers]
    tickets = [(1, "FAN", d(100), "phone", "s", None, True), (2, "FAN", d(50), "chat", "s", None, False)]
    logins = [
        (10, "FAN", d(5), 10.0, "web", d(5)),
        (10, "FAN", d(4), 20.0, "web", d(4)),
        (11, "FAN", d(3), 30.0, "ios", d(3)),
        (20, "OLD", d(45), 12.0, "web", d(45)),
        (30, "EDGE", d(30), 7.0, "web", d(30)),
    ]
    txns = [(100, "FAN", 10.0, d(10)), (101, "FAN", 30.0, d(20))]
    nps = [(1000, "FAN", 4.0, d(200), None), (1001, "FAN", 8.0, d(100), None)]
    return Warehouse(
        customers=spark.createDataFrame(customers, S.CUSTOMERS),
        billing=spark.createDataFrame(billing, S.BILLING),
        support_tickets=spark.createDataFrame(tickets, S.SUPPORT_TICKETS),
        login_sessions=spark.createDataFrame(logins, S.LOGIN_SESSIONS),
        customer_transactions=spark.createDataFrame(txns, S.CUSTOMER_TRANSACTIONS),
        nps_responses=spark.createDataFrame(nps, S.NPS_RESPONSES),
    )


def _rows(df):
    return {r.customer_id: r for r in df.collect()}


def test_true_counts(warehouse):
    r = _rows(feature_base(warehouse, T))
    fan = r["FAN"]
    assert (fan.num_support_calls, fan.support_escalations, fan.num_transactions_90d) == (2, 1, 2)
    assert fan.total_spend_90d == 40.0 and fan.num_logins_30d == 2 and fan.nps_score == 6.0
    assert fan.avg_session_duration_mins == 20.0 and fan.days_since_last_activity == 3
    idle = r["IDLE"]
    assert (idle.num_support_calls, idle.num_logins_30d, idle.num_transactions_90d) == (0, 0, 0)
    assert idle.total_spend_90d is None and idle.avg_session_duration_mins is None and idle.nps_score is None
    assert idle.days_since_last_activity is None
    old = r["OLD"]
    assert old.num_logins_30d == 0 and old.days_since_last_activity == 45
    edge = r["EDGE"]
    assert edge.num_logins_30d == 1 and edge.days_since_last_activity == 30 and edge.tenure_months == 1
    assert r["LATE"].churned == 0


def test_legacy_fan_out(warehouse):
    r = _rows(feature_base_literal(warehouse, T))
    fan = r["FAN"]
    # 2 tickets x 3 login rows x 2 transactions x 2 answers
    assert (fan.num_support_calls, fan.support_escalations) == (24, 12)
    assert (fan.num_transactions_90d, fan.total_spend_90d) == (24, 480.0)
    assert fan.num_logins_30d == 2 and fan.nps_score == 6.0
    assert r["OLD"].num_logins_30d == 0 and r["OLD"].days_since_last_activity is None
    assert r["EDGE"].num_logins_30d == 1 and r["EDGE"].days_since_last_activity == 30
