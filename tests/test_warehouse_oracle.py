"""Warehouse jobs against their reference SQL, on the small and on the odd table sets."""

from __future__ import annotations

import os

import pytest

from churnscope.plans import warehouse as W


def test_feature_base_one_row_per_customer(spark, small_dir, duck):
    fb = W.feature_table(spark, small_dir)
    n = fb.count()
    assert n == fb.select("customer_id").distinct().count()
    assert n == duck.execute("SELECT count(DISTINCT customer_id) FROM customers").fetchone()[0]


def test_signal_groups_cover_everyone(spark, small_dir):
    total = W.feature_table(spark, small_dir).count()
    rows = W.report_churn_by_risk_signal(spark, small_dir).collect()
    assert sum(r.n_customers for r in rows) == total


def test_build_feature_base_writes_and_registers(spark, small_dir, tmp_path):
    out = str(tmp_path / "fb")
    stored = W.build_feature_base(spark, small_dir, out=out)
    assert stored.count() == spark.table(W.FEATURE_VIEW).count()
    assert os.path.isdir(out)


def test_latest_billing_keeps_null_of_latest_version(spark):
    import datetime as dt

    from churnscope.operators.rollups import latest_billing
    from churnscope.sources.schemas import BILLING

    rows = [
        ("C1", 10.0, 100.0, 3, dt.datetime(2024, 1, 1)),
        ("C1", None, 120.0, None, dt.datetime(2024, 6, 1)),
        ("C1", None, 120.0, None, dt.datetime(2024, 6, 1)),  # exact copy
    ]
    got = latest_billing(spark.createDataFrame(rows, BILLING)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.monthly_charges, r.total_charges, r.contract_months_remaining) == (None, 120.0, None)
