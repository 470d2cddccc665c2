"""Warehouse jobs: the churn feature table and the reports built on it.

Every function takes the session and the folder holding the tables and
returns a DataFrame; optional output folders make the job also write its
result.  Feature-table reports share one lazy plan, so the optimizer prunes
the columns each report does not use back to the Parquet scans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.constants import AS_OF
from churnscope.operators import feedback, monitoring, reports, revenue, rollups, scores
from churnscope.operators.evaluation import auc_by_group, retention_lift as _retention_lift
from churnscope.sources.sinks import publish_report, write_json_record, write_report, write_table
from churnscope.sources.warehouse import read_table, read_warehouse
from churnscope.session import job_dir, run_concurrently
from churnscope.sources.versioned import VersionedTable

FEATURE_VIEW = "churn_feature_base"


def feature_table(spark: SparkSession, location: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The per-customer feature table as a lazy plan (no write)."""
    return rollups.feature_base(read_warehouse(spark, location), as_of)


def build_feature_base(
    spark: SparkSession, location: str, as_of: _dt.datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Build, store and register the churn feature table.

    The table is written to ``out`` (default: the job folder under the
    shared folder), read back, and registered as the view
    ``churn_feature_base`` for the report jobs.
    """
    path = out or f"{job_dir(spark, 'feature_base', unique=True)}/churn_feature_base"
    stored = write_table(feature_table(spark, location, as_of), path)
    stored.createOrReplaceTempView(FEATURE_VIEW)
    return stored


def feature_base_literal(spark: SparkSession, location: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The legacy view's numbers, fan-out included, for reconciliation."""
    return rollups.feature_base_literal(read_warehouse(spark, location), as_of)


def latest_churn_predictions(spark: SparkSession, location: str, score_log: str | None = None) -> DataFrame:
    """One current score per known customer from the table of predictions and, if given, the log of later scoring runs."""
    predictions = read_table(spark, location, "churn_predictions")
    if score_log is not None:
        predictions = predictions.unionByName(VersionedTable(spark, score_log).read_newest_by("model_version", predictions.schema))
    return scores.latest_predictions(predictions, read_table(spark, location, "customers"))


def assign_risk_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Risk tier of every customer's current score."""
    return scores.assign_risk_tiers(latest_churn_predictions(spark, location))


def customer_360_view(spark: SparkSession, location: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Features, current score, tier and segment per customer, as a lazy plan."""
    return scores.customer_360(
        feature_table(spark, location, as_of),
        latest_churn_predictions(spark, location),
        read_table(spark, location, "customer_segments"),
    )


def customer_360(spark: SparkSession, location: str, as_of: _dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Write the wide customer table (features, score, tier, segment) and return it."""
    path = out or f"{job_dir(spark, 'customer_360', unique=True)}/customer_360"
    return write_table(customer_360_view(spark, location, as_of), path)


def tier_churn_summary(spark: SparkSession, location: str) -> DataFrame:
    """Churn rate per current risk tier."""
    return scores.tier_churn_summary(customer_360_view(spark, location))


def inactive_customer_list(spark: SparkSession, location: str) -> DataFrame:
    """Open customers idle for over 30 days, with score and segment."""
    return scores.inactive_customers(customer_360_view(spark, location))


def report_churn_by_segment_contract(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Churn, charges and tenure per segment and contract type, written as CSV."""
    result = reports.churn_by_segment_contract(feature_table(spark, location))
    path = out or f"{job_dir(spark, 'reports', unique=True)}/churn_by_segment_contract"
    return publish_report(result, path)


def report_churn_by_risk_signal(spark: SparkSession, location: str) -> DataFrame:
    """Churn by each customer's first matching risk signal."""
    return reports.churn_by_risk_signal(feature_table(spark, location))


def report_segment_summary(spark: SparkSession, location: str) -> DataFrame:
    """Churn, charges and tenure per loaded segment and tactic."""
    return reports.segment_summary(read_table(spark, location, "customer_segments"), feature_table(spark, location))


def _scored_features(spark: SparkSession, location: str, score_log: str | None = None) -> tuple[DataFrame, DataFrame]:
    base = feature_table(spark, location)
    scored = base.select("customer_id", "churned").join(
        latest_churn_predictions(spark, location, score_log).select("customer_id", "churn_probability"), "customer_id"
    )
    return base, scored


def report_decile_lift(spark: SparkSession, location: str, score_log: str | None = None) -> DataFrame:
    """Churners, churn rate and lift per decile of the current scores."""
    base, scored = _scored_features(spark, location, score_log)
    return reports.decile_lift(base, scored)


def _scores_by_version(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    base = feature_table(spark, location)
    log = read_table(spark, location, "churn_predictions").filter(F.col("churn_probability").isNotNull())
    # one score per customer and version (rows equal in both are copies)
    per_version = log.groupBy("customer_id", "model_version").agg(F.max("churn_probability").alias("churn_probability"))
    scored = per_version.join(base.select("customer_id", "churned"), "customer_id")
    return base, scored


def decile_lift_by_model_version(spark: SparkSession, location: str) -> DataFrame:
    """Decile churn rates and lift computed separately for each logged model version."""
    base, scored = _scores_by_version(spark, location)
    return reports.decile_lift(base, scored, group_cols=["model_version"])


def model_auc_by_version(spark: SparkSession, location: str) -> DataFrame:
    """ROC area of each logged model version against the feature-table label."""
    _, scored = _scores_by_version(spark, location)
    return auc_by_group(scored, group_cols=["model_version"]).orderBy("model_version")


def report_monthly_churn_trend(spark: SparkSession, location: str) -> DataFrame:
    """Customers and monthly revenue lost per churn month, segment and contract."""
    return reports.monthly_churn_trend(read_table(spark, location, "customers"), read_table(spark, location, "billing"))


def retention_lift(
    spark: SparkSession, location: str, value_per_churner: float = 1000.0, out: str | None = None
) -> DataFrame:
    """Top-20% targeting versus random contact on the current scores, written as JSON."""
    _, scored = _scored_features(spark, location)
    result = _retention_lift(scored, 0.2, value_per_churner).cache()
    write_json_record(result, out or f"{job_dir(spark, 'retention_lift', unique=True)}/retention_lift")
    return result


def warehouse_report_run(
    spark: SparkSession, location: str, out: str | None = None, as_of: _dt.datetime = AS_OF
) -> DataFrame:
    """The warehouse script as one batch: feature view, segment table, five reports.

    Stores and registers the feature table, makes sure the segment table
    exists (a copy of ``customer_segments`` on first use), then writes the
    segment-contract, risk-signal, segment, decile-lift and monthly-trend
    reports as CSV under ``out``.  Every report reads the stored feature
    table, so the roll-ups run once.  Returns one row per report.
    """
    from churnscope.plans.maintenance import ensure_segment_table

    base = out or job_dir(spark, "warehouse_reports", unique=True)
    features = build_feature_base(spark, location, as_of, f"{base}/churn_feature_base")
    segments = ensure_segment_table(spark, f"{base}/customer_segments", read_table(spark, location, "customer_segments"))
    latest = latest_churn_predictions(spark, location)
    scored = features.select("customer_id", "churned").join(latest.select("customer_id", "churn_probability"), "customer_id")
    written = {
        "churn_by_segment_contract": reports.churn_by_segment_contract(features),
        "churn_by_risk_signal": reports.churn_by_risk_signal(features),
        "segment_summary": reports.segment_summary(segments, features),
        "decile_lift": reports.decile_lift(features, scored),
        "monthly_churn_trend": reports.monthly_churn_trend(
            read_table(spark, location, "customers"), read_table(spark, location, "billing")
        ),
    }
    def publish(name: str, df: DataFrame) -> tuple:
        write_report(df, f"{base}/{name}")
        return name, f"{base}/{name}", spark.read.option("header", True).csv(f"{base}/{name}").count()

    # the reports read the stored feature table; their jobs run side by side
    done = run_concurrently({name: (lambda n=name, d=df: publish(n, d)) for name, df in written.items()})
    rows = [done[name] for name in written]
    return spark.createDataFrame(rows, "report string, path string, n_rows bigint")


def signup_cohort_retention(spark: SparkSession, location: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Retention 1, 3, 6 and 12 months after sign-up per monthly sign-up cohort."""
    return reports.signup_cohort_retention(read_table(spark, location, "customers"), as_of)


def support_before_churn(spark: SparkSession, location: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Support tickets per customer by channel in the 90 days before churn, against open customers."""
    return reports.support_before_churn(
        read_table(spark, location, "customers"), read_table(spark, location, "support_tickets"), as_of
    )


def revenue_at_risk(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue expected to be lost to churn per customer segment and contract type."""
    return reports.revenue_at_risk(feature_table(spark, location), latest_churn_predictions(spark, location))


def recurring_revenue_bridge(spark: SparkSession, location: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """How recurring revenue moved from each month's start to its end, per customer segment, for finance."""
    return revenue.revenue_bridge(read_table(spark, location, "customers"), read_table(spark, location, "billing"), as_of)


def score_drift_by_version(spark: SparkSession, location: str) -> DataFrame:
    """Shift of the logged scores from each model version to the next, per decile, to see drift before tiers are reset."""
    return monitoring.score_drift(read_table(spark, location, "churn_predictions"))


def inactivity_outcomes(spark: SparkSession, location: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Customers who came back, left or stayed silent after 7 to 180 days without a login, to check the inactivity rule."""
    return monitoring.inactivity_outcomes(
        read_table(spark, location, "login_sessions"), read_table(spark, location, "customers"), as_of
    )


def complaint_words(spark: SparkSession, location: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Words in support tickets and survey comments, with the churn rate of the customers who used them."""
    tables = (read_table(spark, location, name) for name in ("support_tickets", "nps_responses", "customers"))
    return feedback.churn_by_word(*tables, as_of)
