"""A tenth of every tier and segment is held back, whatever the order of the list."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from churnscope.operators.exports import with_control_group
from churnscope.plans.exports import campaign_control_group, campaign_list


def test_exact_share_in_each_group_and_the_same_arms_for_any_layout(spark):
    rows = spark.range(2010).select(
        F.format_string("c%d", "id").alias("customer_id"), (F.col("id") / 2010).alias("churn_probability"),
        F.when(F.col("id") < 1500, "High").when(F.col("id") < 1990, "Low").alias("churn_risk_tier"),
        F.when(F.col("id") % 3 > 0, F.col("id") % 3).cast("string").alias("segment_label"), F.lit(None).cast("string").alias("retention_tactic"),
    )
    drawn = with_control_group(rows).collect()
    sizes = Counter((r.churn_risk_tier, r.segment_label) for r in drawn)
    held = Counter((r.churn_risk_tier, r.segment_label) for r in drawn if r.arm == "control")
    assert len(drawn) == 2010 and len(sizes) == 9
    assert all(held[group] == n // 10 for group, n in sizes.items())
    assert set(drawn) == set(with_control_group(rows.orderBy(F.desc("customer_id")).repartition(5)).collect())
    assert set(drawn) != set(with_control_group(rows, seed=1).collect())


def test_campaign_list_is_assigned_and_stored(spark, small_dir, tmp_path):
    arms = campaign_control_group(spark, small_dir, out=str(tmp_path / "arms"))
    columns = ["customer_id", "churn_probability", "churn_risk_tier", "segment_label", "retention_tactic"]
    assert set(arms.select(columns).collect()) == set(campaign_list(spark, small_dir).select(columns).collect())
    assert spark.read.parquet(str(tmp_path / "arms")).filter("arm = 'control'").count() > 0
