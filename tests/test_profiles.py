"""Wide-table jobs: reference SQL, NumPy and pandas cross-checks, and edge cases."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from churnscope.operators import profiles as P
from churnscope.plans import profiles as J
from churnscope.plans import profiles_sql as Q
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_root, duck_for

CASES = [
    (J.profiles_table, Q.INGEST_PROFILES_SQL),
    (lambda s, loc: J.engineered_profiles(s, loc)[0], Q.ENGINEER_FEATURES_SQL),
    (J.rule_risk_score, Q.RULE_RISK_SCORE_SQL),
    (J.dataset_overview, Q.DATASET_OVERVIEW_SQL),
    (J.churn_rate_by_dimension, Q.CHURN_RATE_BY_DIMENSION_SQL),
    (J.correlation_matrix, Q.CORRELATION_MATRIX_SQL),
    (J.target_correlations, Q.TARGET_CORRELATIONS_SQL),
    (J.signal_lift, Q.SIGNAL_LIFT_SQL),
    (J.preview_profiles, Q.PREVIEW_PROFILES_SQL),
]
IDS = ["ingest", "engineer", "rule", "overview", "by_dimension", "corr", "target_corr", "signal_lift", "preview"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, job, sql, folder):
    location = os.path.join(data_root(), folder)
    actual = rows_of_spark(job(spark, location))
    expected = rows_of_duck(duck_for(location), sql)
    assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-12)


def _clean_pandas(location):
    con = duck_for(location)
    return con.execute(Q.INGEST_PROFILES_SQL).df()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_histograms_match_numpy(spark, folder):
    location = os.path.join(data_root(), folder)
    pdf = _clean_pandas(location)
    got = J.feature_histograms(spark, location).toPandas()
    for feature in P.HISTOGRAM_FEATURES:
        for cls in (0, 1):
            x = pdf.loc[pdf.churned == cls, feature].dropna().astype(float).to_numpy()
            part = got[(got.feature == feature) & (got.churned == cls)].sort_values("bin")
            if len(x) == 0:
                assert part.empty
                continue
            counts, edges = np.histogram(x, bins=40)
            dens, _ = np.histogram(x, bins=40, density=True)
            assert part["count"].tolist() == counts.tolist(), feature
            np.testing.assert_allclose(part["bin_start"].to_numpy(), edges[:-1], rtol=0, atol=0)
            np.testing.assert_allclose(part["density"].to_numpy(), dens, rtol=1e-12)
            w = (edges[-1] - edges[0]) / 40
            assert math.isclose((part["density"] * w).sum(), 1.0, rel_tol=1e-9)


def test_histogram_constant_feature_spans_one(spark):
    df = spark.createDataFrame(
        [("a", 3, 0), ("b", 3, 0), ("c", None, 1)], "customer_id string, tenure_months bigint, churned int"
    )
    got = P.feature_histograms(df, ["tenure_months"]).collect()
    assert [r.bin for r in got] == list(range(40))
    assert got[0].bin_start == 2.5 and got[-1].bin_end == 3.5
    assert sum(r["count"] for r in got) == 2


def test_column_profile_counts_nulls(spark, small_dir):
    pdf = _clean_pandas(small_dir)
    got = {r.column_name: r for r in J.column_profile(spark, small_dir).collect()}
    assert len(got) == 21
    for name in pdf.columns:
        assert got[name].missing == int(pdf[name].isna().sum()), name
    types = [r.data_type for r in got.values()]
    for r in got.values():
        assert r.n_columns_of_type == types.count(r.data_type)
    assert got["churned"].data_type == "int" and got["tenure_months"].data_type == "bigint"


def test_correlation_matches_pandas(spark, small_dir):
    pdf = _clean_pandas(small_dir)[P.CORRELATION_COLUMNS].astype(float)
    expected = pdf.corr()
    for r in J.correlation_matrix(spark, small_dir).collect():
        assert math.isclose(r.r, expected.loc[r.col_a, r.col_b], rel_tol=1e-9, abs_tol=1e-12)
    assert J.correlation_matrix(spark, small_dir).count() == 28


def test_high_spender_threshold_interpolates(spark):
    df = spark.createDataFrame(
        [(f"c{i}", v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])] + [("c9", None)],
        "customer_id string, monthly_charges double",
    )
    assert P.high_spender_threshold(df) == 4.75
    one = spark.createDataFrame([("a", 7.0)], "customer_id string, monthly_charges double")
    assert P.high_spender_threshold(one) == 7.0


def test_engineer_edge_cases(spark):
    rows = [
        # tenure 0 is clipped to 1; NULL tenure stays NULL and its ratios are NULL
        ("a", 0, 50.0, 100.0, 3, 1, 40, 10.0, 15),
        ("b", None, 60.0, None, 0, 0, None, None, 2),
    ]
    schema = (
        "customer_id string, tenure_months bigint, monthly_charges double, total_charges double, "
        "num_support_calls bigint, support_escalations bigint, days_since_last_activity bigint, "
        "avg_session_duration_mins double, num_logins_30d bigint"
    )
    out = {r.customer_id: r for r in P.engineer_features(spark.createDataFrame(rows, schema), 55.0).collect()}
    a, b = out["a"], out["b"]
    assert a.tenure_months == 1 and a.support_rate == 3.0 and a.spend_per_month == 100.0
    assert a.engagement_score == 5.0 and a.escalation_rate == pytest.approx(1 / 3)
    assert (a.is_recently_inactive, a.is_long_tenure, a.is_high_spender, a.charge_increase_flag) == (1, 0, 0, 0)
    assert b.tenure_months is None and b.support_rate is None and b.spend_per_month is None
    assert b.engagement_score is None and b.escalation_rate == 0.0
    assert (b.is_recently_inactive, b.is_long_tenure, b.is_high_spender, b.charge_increase_flag) == (0, 0, 1, 0)


def test_ingest_appends_batches_by_name(spark, tmp_path):
    # two made-up CSV batch files with their columns in different orders
    from churnscope.sources.profiles import read_profiles

    a = pd.DataFrame({"customer_id": ["CUST_1"], "churned": [1], "contract_type": [" Monthly"], "nps_score": ["NaN"]})
    b = pd.DataFrame({"nps_score": [7.0], "customer_id": ["CUST_2"], "churned": [0], "contract_type": ["two-year"]})
    a.to_csv(tmp_path / "a.csv", index=False)
    b.to_csv(tmp_path / "b.csv", index=False)
    raw = read_profiles(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv"), str(tmp_path / "a.csv")], "csv")
    clean = {r.customer_id: r for r in P.ingest_profiles(raw).collect()}
    assert len(clean) == 2
    assert clean["CUST_1"].contract_type == "monthly" and clean["CUST_1"].nps_score is None
    assert clean["CUST_2"].contract_type == "two_year" and clean["CUST_2"].nps_score == 7.0
    assert P.ingest_profiles(raw).columns == P.PROFILE_COLUMNS


def test_signal_lift_keeps_empty_cohorts(spark):
    df = spark.createDataFrame(
        [("a", 1, "annual", 0, 10, 9.0, 30, 10), ("b", 0, "annual", 1, 2, 8.0, 30, 12)],
        "customer_id string, churned int, contract_type string, num_support_calls bigint, "
        "days_since_last_activity bigint, nps_score double, tenure_months bigint, num_logins_30d bigint",
    )
    got = {r.signal: r for r in P.signal_lift(df).collect()}
    assert len(got) == 6
    assert got["Monthly contract"].n_customers == 0 and got["Monthly contract"].churn_rate is None
    assert got["Monthly contract"].vs_average is None


def test_rule_score_nulls_are_false(spark):
    df = spark.createDataFrame(
        [("a", None, None, None, None, None, None)],
        "customer_id string, contract_type string, num_support_calls bigint, days_since_last_activity bigint, "
        "nps_score double, num_logins_30d bigint, tenure_months bigint",
    )
    r = P.rule_risk_score(df).first()
    assert r.points == 5 and r.rule_score == 0.05


def test_load_and_prepare_reads_csv_batches(spark, small_dir, tmp_path):
    from churnscope.plans.profiles import engineered_profiles, load_and_prepare

    profiles = spark.read.parquet(f"{small_dir}/customer_profiles.parquet")
    first, second = profiles.randomSplit([0.5, 0.5], seed=3)
    first.write.option("header", True).csv(str(tmp_path / "a"))
    second.write.option("header", True).csv(str(tmp_path / "b"))
    got = load_and_prepare(spark, [str(tmp_path / "a"), str(tmp_path / "b")], "csv")
    expected, _ = engineered_profiles(spark, small_dir)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_undefined_correlations_are_null_and_rank_last(spark):
    rows = [(1.0, 0.1, None, 0), (2.0, 0.1, 5.0, 1), (3.0, 0.1, None, 1)]
    df = spark.createDataFrame(rows, "grows double, constant double, single double, churned int")
    matrix = {(r.col_a, r.col_b): r for r in P.correlation_matrix(df, ["grows", "constant", "single", "churned"]).collect()}
    assert matrix["grows", "churned"].r == pytest.approx(0.8660254)
    assert matrix["grows", "constant"].r is None and matrix["grows", "single"].r is None
    ranked = [r.feature for r in P.target_correlations(df, ["grows", "constant", "single"]).collect()]
    assert ranked == ["grows", "constant", "single"]


def test_features_of_an_extract_without_durations_and_escalations(spark):
    df = spark.createDataFrame(
        [(5, 2, 100.0, 60, 40, 20.0)],
        "tenure_months long, num_support_calls long, total_charges double, num_logins_30d long,"
        " days_since_last_activity long, monthly_charges double",
    )
    row = P.engineer_features(df, 50.0).first()
    assert row.engagement_score == 2.0 and row.escalation_rate == 0.0
