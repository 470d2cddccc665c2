"""Distributed ranks, deciles, ROC area and top-k against brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnscope.operators.evaluation import auc_by_group, floor_share, retention_lift
from churnscope.operators.ranking import decile_of_rank, global_rank


def _shuffled_scores(spark, n=20000, groups=7):
    # the frame comes out of an aggregation, so its rows arrive in shuffle order
    base = spark.range(n).select(
        F.format_string("C%06d", "id").alias("customer_id"),
        (F.col("id") % groups).cast("string").alias("g"),
        (F.floor(F.rand(3) * 50) / 50).alias("score"),
    )
    return base.groupBy("customer_id", "g").agg(F.max("score").alias("score"))


@pytest.mark.parametrize("grouped", [False, True])
def test_global_rank_matches_row_number(spark, grouped):
    df = _shuffled_scores(spark)
    groups = ["g"] if grouped else []
    order = [F.col("score").desc(), F.col("customer_id").asc()]
    ranked = global_rank(df, order, group_cols=groups, rank_col="rk", count_col="n")
    w = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy(*order)
    expected = df.withColumn("rk2", F.row_number().over(w))
    joined = ranked.join(expected, ["customer_id"])
    assert joined.count() == df.count()
    assert joined.filter(F.col("rk") != F.col("rk2")).count() == 0


@pytest.mark.parametrize("n", [1, 7, 23, 100, 1003])
def test_deciles_equal_ntile(spark, n):
    df = spark.range(n).select(F.col("id").alias("rk"))
    got = df.select("rk", decile_of_rank(F.col("rk") + 1, F.lit(n)).alias("d")).orderBy("rk").collect()
    expected = spark.range(n).select(F.ntile(10).over(Window.orderBy("id")).alias("d")).collect()
    assert [r.d for r in got] == [r.d for r in expected]


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(5)
    scores = np.round(rng.random(400), 1)  # coarse scores: many ties
    labels = (rng.random(400) < scores).astype(int)
    rows = [(f"c{i}", float(s), int(y)) for i, (s, y) in enumerate(zip(scores, labels))]
    df = spark.createDataFrame(rows, "customer_id string, churn_probability double, churned int")
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    got = auc_by_group(df).first()
    assert got.n_scored == 400 and got.n_churners == int(labels.sum())
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([("a", 0.2, 1), ("b", 0.4, 1)], "customer_id string, churn_probability double, churned int")
    assert auc_by_group(df).first().auc is None


def test_floor_share_is_exact(spark):
    df = spark.range(0, 200).select(F.col("id").alias("n"))
    got = [r.k for r in df.select(floor_share(F.col("n"), 0.2).alias("k")).orderBy("n").collect()]
    assert got == [n * 2 // 10 for n in range(200)]


def test_retention_lift_small_input(spark):
    rows = [("a", 0.9, 1), ("b", 0.8, 0), ("c", 0.1, 0), ("d", 0.5, 1), ("e", 0.3, 0)]
    df = spark.createDataFrame(rows, "customer_id string, churn_probability double, churned int")
    r = retention_lift(df, 0.2, 100.0).first()
    # k = 1: the top customer churned; baseline 2/5
    assert (r.n_customers, r.k_contacted) == (5, 1)
    assert r.model_precision == 1.0 and r.baseline_precision == 0.4
    assert r.lift_pct == pytest.approx(150.0)
    assert r.extra_churners_identified == 1 and r.estimated_revenue_saved_usd == 100.0
