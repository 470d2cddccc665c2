"""Maintenance jobs: validation, current billing, segment loads and the feature refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnscope.plans import maintenance as MT
from churnscope.plans import maintenance_sql as Q
from churnscope.plans.refresh import refresh_feature_base_incremental, refresh_feature_table
from churnscope.sources.schemas import BILLING, CUSTOMER_SEGMENTS
from churnscope.sources.versioned import VersionedTable
from churnscope.sources.warehouse import read_table
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_root, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_counts_and_quarantine(spark, folder, tmp_path):
    location = os.path.join(data_root(), folder)
    out = str(tmp_path / "v")
    counts = MT.validate_warehouse_tables(spark, location, out)
    assert_same_rows(rows_of_spark(counts), rows_of_duck(duck_for(location), Q.VALIDATION_COUNTS_SQL))
    # clean plus quarantined distinct rows add up to the distinct rows of each table
    for table in MT.VALIDATED_TABLES:
        clean = spark.read.parquet(f"{out}/clean/{table}").count()
        bad = spark.read.parquet(f"{out}/quarantine/{table}").count()
        assert clean + bad == read_table(spark, location, table).distinct().count()


def test_billing_merge_is_order_and_repeat_independent(spark, small_dir, tmp_path):
    billing = read_table(spark, small_dir, "billing")
    parts = billing.randomSplit([0.3, 0.3, 0.4], seed=7)
    a = MT.upsert_billing_batches(spark, str(tmp_path / "a"), [parts[2], parts[0], parts[1], parts[0]])
    b = MT.upsert_billing_batches(spark, str(tmp_path / "b"), [billing])
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))
    assert_same_rows(rows_of_spark(b), rows_of_duck(duck_for(small_dir), Q.CURRENT_BILLING_SQL))


def test_billing_later_null_replaces_value(spark, tmp_path):
    rows = [
        ("CUST_1", 10.0, 100.0, 1, dt.datetime(2024, 1, 1)),
        ("CUST_1", None, -5.0, 1, dt.datetime(2024, 6, 1)),
    ]
    df = spark.createDataFrame(rows, BILLING)
    got = MT.upsert_billing_batches(spark, str(tmp_path / "t"), [df.limit(1), df]).collect()
    assert len(got) == 1 and got[0].monthly_charges is None and got[0].total_charges == -5.0


def _batch(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, segment_id int, segment_label string, retention_tactic string")


def test_segment_load_upserts_and_rejects(spark, tmp_path):
    path = str(tmp_path / "segments")
    seed = spark.createDataFrame(
        [("A", 0, "Old", None, dt.datetime(2024, 1, 1)), ("B", 1, "Old", "x", dt.datetime(2024, 1, 1))], CUSTOMER_SEGMENTS
    )
    load_time = dt.datetime(2025, 1, 2, 3, 4, 5)
    batch = _batch(spark, [("B", 3, "New Customers", "Onboarding check-in"), ("C", 4, "Price Sensitive", None)])
    first = {r.customer_id: r for r in MT.load_customer_segments_into(spark, path, batch, load_time, seed).collect()}
    assert set(first) == {"A", "B", "C"}
    assert first["A"].segment_label == "Old" and first["A"].scored_at == dt.datetime(2024, 1, 1)
    assert first["B"].segment_id == 3 and first["B"].scored_at == load_time
    assert first["C"].retention_tactic is None
    again = MT.load_customer_segments_into(spark, path, batch, load_time, seed)
    assert_same_rows(rows_of_spark(again), [tuple(r) for r in first.values()])
    for bad in ([("D", 1, "x", None), ("D", 2, "y", None)], [(None, 1, "x", None)]):
        with pytest.raises(ValueError):
            MT.load_customer_segments_into(spark, path, _batch(spark, bad), load_time, seed)
    assert VersionedTable(spark, path).read(CUSTOMER_SEGMENTS).count() == 3


def test_feature_refresh_removes_departed_customers(spark, small_dir, tmp_path):
    path = str(tmp_path / "features")
    refresh_feature_table(spark, path, small_dir, dt.datetime(2025, 1, 1))
    trimmed = str(tmp_path / "trimmed")
    for name in ["customers", "billing", "support_tickets", "login_sessions", "customer_transactions", "nps_responses"]:
        df = read_table(spark, small_dir, name)
        if name == "customers":
            df = df.filter(F.col("customer_id") != "CUST_00000000")
        df.write.parquet(f"{trimmed}/{name}.parquet")
    after = refresh_feature_table(spark, path, trimmed, dt.datetime(2025, 1, 1))
    assert after.filter(F.col("customer_id") == "CUST_00000000").count() == 0
    assert after.count() == read_table(spark, trimmed, "customers").select("customer_id").distinct().count()
