"""Score drift and outcomes of silences on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from churnscope.operators.monitoring import inactivity_outcomes, score_drift

LOG = "customer_id string, churn_probability double, model_version string, scored_at timestamp_ntz"


def test_score_drift_between_versions(spark):
    first, second, third = (dt.datetime(2024, month, 1) for month in (10, 11, 12))
    rows = [(f"c{i:02}", i / 20, "b", first) for i in range(20)]
    rows += [(f"c{i:02}", i / 20, "a", second) for i in range(20)]  # unchanged
    rows += [(f"c{i:02}", 0.99, "c", third) for i in range(20)]  # all in the riskiest decile
    rows += [rows[0], ("c00", None, "a", second), ("only", 0.5, "b", first), ("c01", float("nan"), "c", third), ("x", None, "d", third)]
    got = {(r.baseline_version, r.current_version, r.decile): r for r in score_drift(spark.createDataFrame(rows, LOG)).collect()}
    assert sorted(got) == [("a", "c", d) for d in range(1, 11)] + [("b", "a", d) for d in range(1, 11)]
    for d in range(1, 11):
        same, moved = got["b", "a", d], got["a", "c", d]
        assert same.n_baseline == same.n_current and same.psi == 0 and not same.drifted
        assert moved.n_current == (20 if d == 1 else 0) and moved.drifted
    assert sum(got["a", "c", d].n_baseline for d in range(1, 11)) == 20
    p = got["a", "c", 5].n_baseline / 20
    assert got["a", "c", 5].psi == pytest.approx((0.0001 - p) * math.log(0.0001 / p))


def test_outcomes_of_silences(spark):
    def day(month, number, hour=12):
        return dt.datetime(2024, month, number, hour)

    logins = [
        ("back", day(12, 1)), ("back", day(12, 1, 13)), ("back", day(12, 9)), ("back", day(12, 31)),  # 8 and 22 days, then 1
        ("gone", day(1, 1)),  # closed after 40 days
        ("silent", day(11, 2)), ("silent", day(11, 2)),  # 60 days to the end
        ("late", day(3, 1)), ("late", dt.datetime(2025, 1, 2)),  # the second lies ahead
        ("after", day(5, 5)),  # last login after closing
        ("unknown", day(1, 1)),
    ]
    customers = [
        ("back", None), ("back", None), ("gone", day(2, 10)), ("silent", dt.datetime(2025, 3, 1)), ("late", None), ("after", day(5, 1)),
    ]
    got = inactivity_outcomes(
        spark.createDataFrame(logins, "customer_id string, created_at timestamp_ntz"),
        spark.createDataFrame([(*c, day(1, 1)) for c in customers], "customer_id string, churned_at timestamp_ntz, created_at timestamp_ntz"),
        dt.datetime(2025, 1, 1),
    )
    assert [tuple(r)[:6] for r in got.collect()] == [
        (7, 5, 4, 2, 1, 2), (14, 4, 4, 1, 1, 2), (30, 3, 3, 0, 1, 2), (60, 1, 1, 0, 0, 1), (90, 1, 1, 0, 0, 1), (180, 1, 1, 0, 0, 1),
    ]
    assert got.first().return_pct == 40
