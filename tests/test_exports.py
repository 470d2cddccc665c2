"""Dashboard exports against reference SQL, plus formatting and small-input cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnscope.operators import exports as E
from churnscope.plans import exports as X
from churnscope.plans import exports_sql as Q
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_root, duck_for

CASES = [
    (X.scored_profiles, Q.SCORED_PROFILES_SQL, False),
    (X.executive_overview, Q.EXECUTIVE_OVERVIEW_SQL, True),
    (X.segment_churn_analysis, Q.SEGMENT_CHURN_ANALYSIS_SQL, True),
    (X.cluster_profile, Q.CLUSTER_PROFILE_SQL, True),
    (X.churn_drivers, Q.CHURN_DRIVERS_SQL, True),
    (X.cumulative_lift, Q.CUMULATIVE_LIFT_SQL, True),
    (X.campaign_list, Q.CAMPAIGN_LIST_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, ordered, folder):
    location = os.path.join(data_root(), folder)
    actual = rows_of_spark(job(spark, location))
    expected = rows_of_duck(duck_for(location), sql)
    assert_same_rows(actual, expected, ordered=ordered)


def _scored(spark, rows):
    return spark.createDataFrame(
        rows,
        "customer_id string, churned int, churn_probability double, churn_risk_tier string, monthly_charges double, "
        "tenure_months bigint, customer_segment string, contract_type string, segment_label string, "
        "retention_tactic string",
    )


def test_small_campaign_is_empty(spark):
    rows = [(f"c{i}", 0, 0.5, "Medium", 10.0, 3, "smb", "annual", None, None) for i in range(4)]
    assert E.campaign_list(_scored(spark, rows)).count() == 0


def test_campaign_never_picks_unscored(spark):
    rows = [(f"c{i}", 0, None, None, 10.0, 3, "smb", "annual", None, None) for i in range(9)]
    rows.append(("z", 1, 0.9, "High", 12.345678, 3, "smb", "annual", None, None))
    got = E.campaign_list(_scored(spark, rows)).collect()
    assert [r.customer_id for r in got] == ["z"] and got[0].monthly_charges == 12.3457


def test_overview_formats_like_python(spark):
    rows = [("a", 1, 0.7, "High", 1234.5, 24, "smb", "annual", None, None),
            ("b", 0, 0.1, "Low", 0.125, 25, "smb", "annual", None, None)]
    got = dict((r.metric, r.value) for r in E.executive_overview(_scored(spark, rows)).collect())
    mean_charges = (1234.5 + 0.125) / 2
    assert got == {
        "Total Customers": "2",
        "Overall Churn Rate": f"{0.5:.2%}",
        "High Risk Customers": "1",
        "Avg Monthly Charges": f"${mean_charges:.2f}",
        "Avg Tenure (months)": f"{24.5:.1f}",
    }


def test_cumulative_lift_ends_at_one(spark, small_dir):
    rows = X.cumulative_lift(spark, small_dir).collect()
    assert len(rows) == 10
    assert rows[-1].cumulative_lift == pytest.approx(1.0, rel=1e-12)
    sizes = [r.n_customers for r in rows]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_exports_share_the_stored_frame_until_a_table_changes(spark, tiny_dir, tmp_path):
    for name in ["customer_profiles", "churn_predictions", "customers", "customer_segments"]:
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    first, again = X.scored_profiles(spark, str(tmp_path)), X.scored_profiles(spark, str(tmp_path))
    assert first.inputFiles() == again.inputFiles()
    profiles = spark.read.parquet(f"{tiny_dir}/customer_profiles.parquet").limit(1)
    profiles.withColumn("customer_id", F.lit("new")).write.mode("append").parquet(str(tmp_path / "customer_profiles.parquet"))
    assert X.scored_profiles(spark, str(tmp_path)).count() == first.count() + 1
