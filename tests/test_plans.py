"""Physical-plan properties: no Python UDFs, ranking without a single-partition sort, pushdown."""

from __future__ import annotations

import re

import pytest

from churnscope.plans import exports as X
from churnscope.plans import profiles as PR
from churnscope.plans import warehouse as W


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    W.feature_table,
    W.feature_base_literal,
    W.report_churn_by_segment_contract,
    W.report_monthly_churn_trend,
    W.customer_360_view,
    PR.engineer_features,
    PR.feature_histograms,
    PR.correlation_matrix,
    PR.signal_lift,
    X.scored_profiles,
    X.scored_frame,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_feature_filters_reach_the_scan(spark, small_dir):
    plan = W.feature_table(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), LessThanOrEqual(created_at,2025-01-01T00:00)" in plan
    assert "ntile" not in plan.lower()


def test_ranked_reports_use_range_partitioning(spark, small_dir):
    from churnscope.operators.ranking import global_rank
    from pyspark.sql import functions as F

    df = W.latest_churn_predictions(spark, small_dir)
    ranked = global_rank(df, [F.col("churn_probability").desc(), F.col("customer_id").asc()])
    # the rows come from a checkpoint written after a range exchange, not a single-partition window
    lineage = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in lineage
    plan = _plan(ranked)
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


@pytest.mark.parametrize("job", [W.feature_table, W.customer_360_view], ids=lambda j: j.__name__)
def test_only_recent_logins_are_clustered_by_session(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    clustered = [part.split("Relation")[0] for part in plan.split("RepartitionByExpression")[1:] if "session_id" in part.split("\n")[0]]
    # older rows would fill the tasks' memory, though only their latest time counts
    assert clustered and all(">= 2024-12-02 00:00:00" in part for part in clustered)


def test_figures_reach_the_customers_through_one_join(spark, small_dir):
    plan = W.feature_table(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # joins that share a task all hold memory until it ends
    assert plan.count("Join LeftOuter") == 1


def test_customer_copies_are_gone_before_the_join(spark, small_dir):
    plan = W.customer_360_view(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # the tasks that join the customers hash neither their rows nor the ids that scores are checked against
    assert not re.search(r"RepartitionByExpression \[customer_id#\d+\]", plan)
    assert "Aggregate" not in plan.split("Join LeftSemi")[1]
