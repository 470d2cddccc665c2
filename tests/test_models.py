"""Preprocessing, split, classifiers, scoring, importance and segments."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from churnscope.ml import models as M
from churnscope.ml import preprocess as PP
from churnscope.ml import segments as SG
from churnscope.plans import models as PM
from churnscope.plans.exports import campaign_list
from churnscope.plans.profiles import profiles_table
from churnscope.plans.warehouse import feature_table, latest_churn_predictions, report_decile_lift
from churnscope.sources.schemas import CHURN_PREDICTIONS
from churnscope.sources.versioned import VersionedTable
from compare import assert_same_rows, rows_of_spark


def test_preprocessor_fit_and_apply(spark):
    rows = [("a", 1.0, "fiber"), ("b", 2.0, "DSL"), ("c", 3.0, "none"), ("d", 10.0, "fiber"), ("e", None, None)]
    df = spark.createDataFrame(rows, "customer_id string, monthly_charges double, internet_service string")
    df = df.withColumn("churned", F.lit(0)).withColumn("num_products", F.lit(None).cast("long"))
    stats = {r.column_name: r for r in PP.fit_preprocessor(df).collect()}
    assert "num_products" not in stats  # entirely NULL: dropped
    m = stats["monthly_charges"]
    assert m.fill_number == 2.5
    filled = [1.0, 2.0, 3.0, 10.0, 2.5]
    assert m.mean == pytest.approx(statistics.fmean(filled))
    assert m.scale == pytest.approx(statistics.pstdev(filled))
    c = stats["internet_service"]
    assert c.fill_text == "fiber" and c.categories == ["DSL", "fiber", "none"]
    new = spark.createDataFrame([("x", None, "cable"), ("y", 2.5, "DSL")], "customer_id string, monthly_charges double, internet_service string")
    out = {r.customer_id: r for r in PP.preprocess(new, list(stats.values())).collect()}
    assert out["x"].internet_service == -1.0 and out["y"].internet_service == 0.0
    assert out["x"].monthly_charges == pytest.approx((2.5 - m.mean) / m.scale)


def test_constant_column_scale_is_one(spark):
    df = spark.createDataFrame([("a", 4.0), ("b", 4.0)], "customer_id string, nps_score double")
    r = PP.fit_preprocessor(df).first()
    assert r.scale == 1.0 and r.mean == 4.0


def test_holdout_split_is_stable_and_balanced(spark, small_dir):
    profiles = profiles_table(spark, small_dir)
    a = M.holdout_split(profiles, 42)
    b = M.holdout_split(profiles.repartition(7).orderBy(F.rand(1)), 42)
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))
    n = a.count()
    share = a.filter("split = 'test'").count() / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)
    labelled = a.join(profiles.select("customer_id", "churned"), "customer_id").filter("churned = 1")
    c = labelled.count()
    assert abs(labelled.filter("split = 'test'").count() / c - 0.2) <= 3 * math.sqrt(0.16 / c)


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models"))
    held_out = PM.train_boosted_trees(spark, small_dir, model_dir=model_dir)
    return model_dir, held_out


def test_boosted_trees_scores_held_out_only(spark, small_dir, trained):
    model_dir, held_out = trained
    split = PM.holdout_split(spark, small_dir)
    test_ids = {r.customer_id for r in split.filter("split = 'test'").collect()}
    rows = held_out.collect()
    assert {r.customer_id for r in rows} == test_ids
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)


def test_saved_model_reproduces_held_out_scores(spark, small_dir, trained, tmp_path):
    model_dir, held_out = trained
    scored = PM.score_customers(spark, small_dir, model_dir=model_dir, score_log=str(tmp_path / "log"))
    assert scored.count() == profiles_table(spark, small_dir).count()
    joined = held_out.join(scored.withColumnRenamed("churn_probability", "again"), "customer_id")
    assert joined.filter(F.abs(F.col("churn_probability") - F.col("again")) > 1e-12).count() == 0
    assert joined.count() == held_out.count()
    PM.score_customers(spark, small_dir, model_dir=model_dir, score_log=str(tmp_path / "log"))
    log = logged(spark, str(tmp_path / "log"))
    assert log.count() == scored.count()  # the second run took the place of the first


def test_warehouse_customers_are_encoded_and_scored_with_saved_state(spark, small_dir, trained, tmp_path):
    model_dir, _ = trained
    PM.fit_preprocessor(spark, small_dir, model_dir)
    encoded = PM.encode_warehouse_customers(spark, small_dir, model_dir)
    assert encoded.columns == PM.preprocess_features(spark, small_dir, model_dir).columns
    saved = {r.column_name: r for r in VersionedTable(spark, f"{model_dir}/preprocessor").read().collect()}
    charges = saved["monthly_charges"]
    raw = feature_table(spark, small_dir).select("customer_id", F.col("monthly_charges").alias("raw"))
    expected = (F.coalesce("raw", F.lit(charges.fill_number)) - charges.mean) / charges.scale
    paired = encoded.join(raw, "customer_id")
    assert paired.count() == encoded.count() == raw.count()
    assert paired.filter(F.abs(F.col("monthly_charges") - expected) > 1e-9).count() == 0
    scored = PM.score_warehouse_customers(spark, small_dir, model_dir, str(tmp_path / "log"))
    assert scored.count() == raw.count() and scored.select("model_version").distinct().count() == 1
    assert scored.filter("churn_probability between 0 and 1").count() == scored.count()


def left_joins(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter")


def test_encoded_customers_get_their_figures_in_one_join(spark, small_dir, trained):
    model_dir, _ = trained
    # joins that share a task all hold memory until it ends
    assert left_joins(PM.encode_warehouse_customers(spark, small_dir, model_dir)) == 1


def test_scored_customers_get_their_figures_in_one_join(spark, small_dir, trained, tmp_path, monkeypatch):
    model_dir, _ = trained
    scored, score = [], M.TrainedModel.score
    monkeypatch.setattr(M.TrainedModel, "score", lambda model, customers: scored.append(customers) or score(model, customers))
    PM.score_warehouse_customers(spark, small_dir, model_dir, str(tmp_path / "log"))
    assert [left_joins(customers) for customers in scored] == [1]


def logged(spark, log):
    return VersionedTable(spark, log).read_newest_by("model_version", CHURN_PREDICTIONS)


def test_reports_read_logged_scores(spark, small_dir, trained, tmp_path):
    model_dir, _ = trained
    log = str(tmp_path / "log")
    scored = PM.score_warehouse_customers(spark, small_dir, model_dir, log)
    PM.log_scores(scored.filter("churn_probability > 0.5"), log, "another_model")
    assert logged(spark, log).groupBy("model_version").count().count() == 2
    PM.log_scores(scored, log, "another_model")
    assert logged(spark, log).count() == 2 * scored.count()
    current = latest_churn_predictions(spark, small_dir, log)
    assert_same_rows(
        rows_of_spark(current.select("customer_id", "churn_probability")), rows_of_spark(scored.select("customer_id", "churn_probability"))
    )
    lift = report_decile_lift(spark, small_dir, log)
    assert lift.agg(F.sum("n_customers")).first()[0] == scored.count()
    listed = campaign_list(spark, small_dir, score_log=log).collect()
    assert listed and [r.churn_probability for r in listed] == sorted((r.churn_probability for r in listed), reverse=True)


def test_retraining_leaves_earlier_results_readable(spark, small_dir, trained):
    model_dir, held_out = trained
    before = held_out.count()
    PM.train_logistic(spark, small_dir, model_dir=model_dir)
    first = PM.score_customers(spark, small_dir, model_dir=model_dir)
    PM.train_boosted_trees(spark, small_dir, seed=7, model_dir=model_dir)
    assert held_out.count() == before and first.count() > before


def test_feature_importance_ranks(spark, small_dir, trained, tmp_path):
    model_dir, _ = trained
    ranking = PM.feature_importance(spark, small_dir, model_dir=model_dir, out=str(tmp_path / "fi")).collect()
    assert len(ranking) == 27
    assert sum(r.importance for r in ranking) == pytest.approx(1.0)
    assert [r.rank for r in ranking] == list(range(1, 28))
    ordered = sorted(ranking, key=lambda r: (-r.importance, r.feature))
    assert [r.feature for r in ordered] == [r.feature for r in ranking]
    top = PM.top_features(spark, small_dir, model_dir=model_dir).collect()
    assert [r.feature for r in top] == [r.feature for r in ranking[:15]]


def test_segments_have_five_names(spark, small_dir):
    clean = profiles_table(spark, small_dir)
    from churnscope.operators.profiles import engineer_features, high_spender_threshold

    engineered = engineer_features(clean, high_spender_threshold(clean))
    assignments, centres = SG.segment_customers(engineered)
    labels = {r.segment_label for r in centres.collect()}
    assert labels == {"At-Risk Churners", "High-Value Loyal", "Low Engagement", "New Customers", "Price Sensitive"}
    assert assignments.count() == engineered.count()
    assert assignments.filter(F.col("retention_tactic").isNull()).count() == 0


def test_name_order_rules():
    centres = {
        0: {"num_support_calls": 2.0, "days_since_last_activity": 1.0, "nps_score": -1.0, "tenure_months": 0.0,
            "monthly_charges": 0.0, "engagement_score": 0.0},
        1: {"num_support_calls": 0.0, "days_since_last_activity": 0.0, "nps_score": 0.0, "tenure_months": 2.0,
            "monthly_charges": 1.0, "engagement_score": 0.5},
        2: {"num_support_calls": 0.0, "days_since_last_activity": 0.0, "nps_score": 0.0, "tenure_months": 0.0,
            "monthly_charges": 0.0, "engagement_score": -2.0},
        3: {"num_support_calls": 0.0, "days_since_last_activity": 0.0, "nps_score": 0.0, "tenure_months": -1.5,
            "monthly_charges": 0.0, "engagement_score": 0.0},
        4: {"num_support_calls": 0.0, "days_since_last_activity": 0.0, "nps_score": 0.0, "tenure_months": 0.0,
            "monthly_charges": 0.0, "engagement_score": 0.0},
    }
    assert SG._name_order(centres) == {
        0: "At-Risk Churners", 1: "High-Value Loyal", 2: "Low Engagement", 3: "New Customers", 4: "Price Sensitive",
    }


def test_label_segments_names_largest_ids(spark, small_dir):
    got = PM.label_segments(spark, small_dir).collect()
    named = [r for r in got if not r.segment_label.startswith("Segment ")]
    assert len(named) == min(5, len(got))
    for r in got:
        if r.segment_label.startswith("Segment "):
            assert r.retention_tactic is None


def test_retraining_gives_the_same_probabilities(spark, small_dir, trained, tmp_path):
    _, held_out = trained
    again = PM.train_boosted_trees(spark, small_dir, model_dir=str(tmp_path / "again"))
    assert_same_rows(rows_of_spark(again), rows_of_spark(held_out), rel=0, abs_tol=0)
