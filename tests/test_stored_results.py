"""Training, export and summary jobs as they are registered, against plain recomputation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.ml import preprocess as PP
from churnscope.ml.artifacts import read_stored_results
from churnscope.operators.profiles import engineer_features
from churnscope.plans import approximate, exports, models
from churnscope.plans.maintenance import load_customer_segments
from churnscope.plans.profiles import explore_customer_profiles, feature_state, profiles_table
from churnscope.plans.warehouse import latest_churn_predictions, warehouse_report_run
from churnscope.sources.versioned import VersionedTable


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    return folder, models.train_churn_models(spark, small_dir, model_dir=folder).collect()


def plain_auc(scored):
    by = {c: np.array([r.churn_probability for r in scored if r.churned == c]) for c in (0, 1)}
    return (np.sign(by[1][:, None] - by[0]) / 2 + 0.5).mean()


def test_stored_evaluation_and_results(spark, small_dir, trained):
    folder, evaluation = trained
    held_out = {kind: VersionedTable(spark, f"{folder}/{kind}/runs").read().collect() for kind in ("boosted_trees", "logistic")}
    assert {r.model for r in evaluation} == {*held_out, "rule"}
    for row in evaluation:
        if row.model in held_out:
            assert row.auc == pytest.approx(plain_auc(held_out[row.model])) and row.n_test == len(held_out[row.model])
    stored = read_stored_results(spark, folder)
    lift, trees = stored["retention_lift"].first(), sorted(held_out["boosted_trees"], key=lambda r: (-r.churn_probability, r.customer_id))
    contacted = trees[: len(trees) // 5]
    assert (lift.k_contacted, lift.model_precision) == (len(contacted), pytest.approx(np.mean([r.churned for r in contacted])))
    assert stored["decile_lift"].agg(F.sum("n_customers")).first()[0] == len(trees)
    assert stored["feature_importance"].count() == 27
    assert read_stored_results(spark, f"{folder}/none") == {}


def test_logistic_weights_solve_their_equations(spark, small_dir, trained):
    """At the optimum, residuals are uncorrelated with every input but for the small penalty."""
    folder, _ = trained
    path = VersionedTable(spark, f"{folder}/logistic/runs").current_info()["model"]
    model = models.M.load_model(spark, path)
    split = models.holdout_split(spark, small_dir).filter("split = 'train'")
    train = engineer_features(profiles_table(spark, small_dir).join(split, "customer_id", "left_semi"), model.high_spender_threshold)
    rows = PP.preprocess(train, model.stats).join(model.score(train).select("customer_id", "churn_probability"), "customer_id").toPandas()
    inputs = rows[model.inputs].to_numpy(float)
    inputs = (inputs - inputs.mean(0)) / np.maximum(inputs.std(0), 1e-9)
    residual = rows.churn_probability.to_numpy() - rows.churned.to_numpy()
    assert abs(residual.mean()) < 1e-5
    assert np.abs(inputs.T @ residual / len(rows)).max() < 1e-3


def test_customers_belong_to_the_nearest_centre(spark, small_dir, tmp_path):
    assigned = models.segment_customers(spark, small_dir, model_dir=str(tmp_path))
    centres = VersionedTable(spark, f"{tmp_path}/segment_centres").read().toPandas().set_index("segment_id").drop(columns="segment_label")
    clean = profiles_table(spark, small_dir)
    engineered = engineer_features(clean, models.P.high_spender_threshold(clean))
    rows = models.SG.standardized(engineered.select("customer_id", *centres.columns), list(centres.columns)).join(assigned, "customer_id").toPandas()
    away = ((rows[centres.columns].to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(2)
    assert len(rows) == clean.count() and (centres.index[away.argmin(1)] == rows.segment_id).all()
    table = load_customer_segments(spark, small_dir, str(tmp_path / "segments"))
    assert table.join(assigned, "customer_id", "left_semi").count() == assigned.count()


def test_threshold_of_the_feature_job_is_the_one_used_for_encoding(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    models.fit_preprocessor(spark, small_dir, folder)
    feature_state(spark, folder).commit(spark.createDataFrame([(-1.0,)], "high_spender_threshold double"))
    encoded = models.preprocess_features(spark, small_dir, folder)
    priced = profiles_table(spark, small_dir).filter("monthly_charges > 0").select("customer_id")
    assert encoded.join(priced, "customer_id", "left_semi").select("is_high_spender").distinct().count() == 1


def test_all_exports_and_reports_are_written(spark, small_dir, trained, tmp_path):
    folder, _ = trained
    for written in (
        exports.export_dashboard_reports(spark, small_dir, str(tmp_path / "dashboard"), folder),
        explore_customer_profiles(spark, small_dir, str(tmp_path / "exploration"), folder),
        warehouse_report_run(spark, small_dir, str(tmp_path / "reports")),
    ):
        for row in written.collect():
            assert spark.read.option("header", True).csv(row.path).count() == row.n_rows > 0


def test_sketches_lie_near_exact_values(spark, small_dir):
    scores = np.sort([r.churn_probability for r in latest_churn_predictions(spark, small_dir).collect()])
    for row in approximate.approx_score_deciles(spark, small_dir).collect():
        low, high = (np.searchsorted(scores, row.boundary, side) / len(scores) for side in ("left", "right"))
        assert low - 0.002 <= 1 - row.d / 10 <= high + 0.002
    charges = approximate.approx_charge_quantiles(spark, small_dir).collect()
    assert [r.monthly_charges for r in charges] == sorted(r.monthly_charges for r in charges) and len(charges) == 10
    days = spark.read.parquet(f"{small_dir}/login_sessions.parquet").groupBy(F.to_date("created_at").alias("day")).agg(F.countDistinct("customer_id").alias("n"))
    exact = {r.day: r.n for r in days.collect()}
    found = {r.activity_date: r.approx_active_customers for r in approximate.approx_daily_active_customers(spark, small_dir).collect()}
    assert found.keys() == exact.keys() and all(abs(found[d] - n) <= max(2, 0.05 * n) for d, n in exact.items())
