"""Revenue reports on hand-made customers: missing, credit and out-of-range values; price changes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from churnscope.operators.reports import revenue_at_risk
from churnscope.operators.revenue import revenue_bridge
from churnscope.sources.schemas import BILLING, CUSTOMERS


def test_revenue_at_risk(spark):
    features = spark.createDataFrame(
        [
            ("a", "smb", "annual", 100.0, 0),
            ("b", "smb", "annual", 50.0, 0),
            ("c", "smb", "annual", None, 0),
            ("d", "smb", "annual", -10.0, 0),
            ("e", "smb", "annual", 999.0, 1),  # closed
            ("f", None, "annual", float("nan"), 0),
            ("g", "smb", "annual", 7.0, 0),  # not scored
        ],
        "customer_id string, customer_segment string, contract_type string, monthly_charges double, churned int",
    )
    scores = spark.createDataFrame(
        [("a", 0.7), ("b", 1.5), ("c", 0.9), ("d", -0.2), ("e", 0.9), ("f", float("nan"))],
        "customer_id string, churn_probability double",
    )
    got = {r.customer_segment: tuple(r)[2:] for r in revenue_at_risk(features, scores).collect()}
    assert got["smb"] == (5, 147.0, 140.0, 120.0, 100.0)
    assert got[None] == (1, None, None, None, None)


def test_revenue_bridge_adds_up(spark):
    day = dt.datetime
    people = [("a", day(2024, 1, 1), None), ("b", day(2024, 1, 1), day(2024, 2, 1)), ("c", day(2024, 1, 9), None), ("d", day(2024, 1, 1), None)]
    blank = dict.fromkeys(CUSTOMERS.names)
    customers = [blank | {"customer_id": i, "created_at": c, "churned_at": x, "customer_segment": "smb"} for i, c, x in people]
    versions = [("a", 10.0, day(2024, 1, 1)), ("a", 12.5, day(2024, 1, 20)), ("a", 11.0, day(2024, 2, 1)), ("a", None, day(2024, 2, 5)), ("b", 7.0, day(2024, 1, 5)), ("c", 3.0, day(2024, 5, 5))]
    billing = [dict.fromkeys(BILLING.names) | {"customer_id": i, "monthly_charges": p, "updated_at": u} for i, p, u in versions]
    found = revenue_bridge(
        spark.createDataFrame(customers + customers[:1], CUSTOMERS), spark.createDataFrame(billing, BILLING), day(2024, 3, 1)
    ).orderBy("month").collect()
    assert [tuple(r)[2:] for r in found] == [tuple(map(Decimal, row)) for row in ((17, 3, 1, 0, 7, 14), (14, 0, 0, 0, 0, 14))]
    assert revenue_bridge(spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame([], BILLING)).count() == 0
