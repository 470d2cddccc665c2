"""Dashboard export jobs: the shared scored frame and reports 01 to 07."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.ml import models as M
from churnscope.ml.segments import segment_customers as cluster_customers
from churnscope.operators import exports as E
from churnscope.operators import profiles as P
from churnscope.plans.models import DEFAULT_SEED, _model_path, default_model_dir
from churnscope.plans.profiles import profiles_table
from churnscope.plans.warehouse import latest_churn_predictions
from churnscope.session import job_dir, location_key, run_concurrently
from churnscope.sources.sinks import publish_report, write_report, write_table
from churnscope.sources.versioned import VersionedTable
from churnscope.sources.warehouse import read_table, tables_stamp


def scored_frame(spark: SparkSession, location: str, score_log: str | None = None) -> DataFrame:
    """Engineered wide table with the logged current score, its tier and the stored segment (no write)."""
    clean = profiles_table(spark, location)
    engineered = P.engineer_features(clean, P.high_spender_threshold(clean))
    return E.scored_profiles(
        engineered, latest_churn_predictions(spark, location, score_log), read_table(spark, location, "customer_segments")
    )


def scored_profiles(spark: SparkSession, location: str) -> DataFrame:
    """The scored customer frame that the dashboard exports share.

    The frame is stored once and every export reads it; it is built anew when
    the files of a source table have changed.
    """
    frame = VersionedTable(spark, f"{job_dir(spark, 'scored_profiles')}/{location_key(location)}")
    stamp = tables_stamp(spark, location, ["customer_profiles", "churn_predictions", "customers", "customer_segments"])
    if frame.current_info().get("tables") == stamp:
        return frame.read()
    return frame.commit(scored_frame(spark, location), {"tables": stamp})


def executive_overview(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Export 01: five headline figures."""
    return _publish(spark, E.executive_overview(scored_profiles(spark, location)), out, "01_executive_overview")


def segment_churn_analysis(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Export 02: churn, charges, score and tenure per segment and contract."""
    return _publish(spark, E.segment_churn_analysis(scored_profiles(spark, location)), out, "02_segment_churn_analysis")


def cluster_profile(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Export 03: size, churn, charges, tenure and score per segment."""
    return _publish(spark, E.cluster_profile(scored_profiles(spark, location)), out, "03_kmeans_segments")


def cumulative_lift(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Export 05: churn rate and cumulative lift per score decile."""
    return _publish(spark, E.cumulative_lift(scored_profiles(spark, location)), out, "05_decile_lift")


def campaign_list(spark: SparkSession, location: str, out: str | None = None, score_log: str | None = None) -> DataFrame:
    """Export 06: the riskiest fifth of customers for the retention campaign, by the newest scores of ``score_log`` if given."""
    scored = scored_profiles(spark, location) if score_log is None else scored_frame(spark, location, score_log)
    return _publish(spark, E.campaign_list(scored), out, "06_retention_campaign_list", False)


def campaign_control_group(spark: SparkSession, location: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Hold back a tenth of the campaign list, so that the campaign's effect can be measured against it.

    The assignment is written to ``out`` (default: a new folder per run), to be joined
    with later closures.
    """
    assigned = E.with_control_group(E.campaign_list(scored_profiles(spark, location)), seed=seed)
    return write_table(assigned, out or f"{job_dir(spark, 'campaign_arms', unique=True)}/arms")


def churn_drivers(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Export 07: churn rate and ratio to the overall rate for six risk cohorts."""
    return _publish(spark, E.churn_drivers(scored_profiles(spark, location)), out, "07_churn_drivers")


def _publish(spark: SparkSession, df: DataFrame, out: str | None, name: str, single_file: bool = True) -> DataFrame:
    """Write one dashboard export as CSV (default: a fresh folder under the shared folder)."""
    return publish_report(df, out or f"{job_dir(spark, 'dashboard', unique=True)}/{name}", single_file)


def export_dashboard_reports(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One job: features, model scores, tiers, segments, then reports 01 to 07 as CSV.

    Customers are scored with the saved boosted-tree model (trained first
    when absent) and clustered into named segments; the scored frame is
    persisted once and every report reads it.  Returns one row per written
    report with its path and row count.
    """
    base = out or job_dir(spark, "dashboard", unique=True)
    models = model_dir or default_model_dir(spark, location)
    path = _model_path(spark, location, M.BOOSTED_TREES, models, seed)
    model = M.load_model(spark, path)
    engineered = P.engineer_features(profiles_table(spark, location), model.high_spender_threshold)
    engineered = engineered.persist(StorageLevel.MEMORY_AND_DISK)
    scores = M.scores_with_tiers(model.score(engineered))
    segments, _ = cluster_customers(engineered, 5, seed)
    scored = (
        engineered.join(scores, "customer_id", "left")
        .join(segments.select("customer_id", "segment_id", "segment_label", "retention_tactic"), "customer_id", "left")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    importance = M.feature_importance(model)
    reports = {
        "01_executive_overview": E.executive_overview(scored),
        "02_segment_churn_analysis": E.segment_churn_analysis(scored),
        "03_kmeans_segments": E.cluster_profile(scored),
        "04_feature_importance": importance.filter(F.col("rank") <= 15).orderBy("rank").select("feature", "importance"),
        "05_decile_lift": E.cumulative_lift(scored),
        "06_retention_campaign_list": E.campaign_list(scored),
        "07_churn_drivers": E.churn_drivers(scored),
    }
    def publish(name: str, df: DataFrame) -> tuple:
        write_report(df, f"{base}/{name}", single_file=name != "06_retention_campaign_list")
        return name, f"{base}/{name}", spark.read.option("header", True).csv(f"{base}/{name}").count()

    try:
        # the seven reports read the same persisted frame and run side by side
        done = run_concurrently({name: (lambda n=name, d=df: publish(n, d)) for name, df in reports.items()})
        written = [done[name] for name in reports]
    finally:
        scored.unpersist()
        engineered.unpersist()
    return spark.createDataFrame(written, "report string, path string, n_rows bigint").orderBy("report")
