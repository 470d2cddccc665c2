"""Jobs over the wide per-customer extract: ingest, features, rule score and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import profiles as P
from churnscope.session import job_dir, run_concurrently
from churnscope.sources.profiles import read_profiles
from churnscope.sources.sinks import write_report, write_table
from churnscope.sources.versioned import VersionedTable
from churnscope.sources.warehouse import table_path


def profiles_table(spark: SparkSession, location: str) -> DataFrame:
    """The cleaned wide table as a lazy plan."""
    return P.ingest_profiles(read_profiles(spark, table_path(location, "customer_profiles")))


def ingest_customer_profiles(
    spark: SparkSession, location: str, batches: list[str] | None = None, fmt: str = "parquet", out: str | None = None
) -> DataFrame:
    """Read all batch files with the declared schema, clean, de-duplicate and store.

    ``batches`` lists the batch files (default: the extract under
    ``location``); the clean table goes to ``out`` (default: the job folder).
    """
    raw = read_profiles(spark, batches or [table_path(location, "customer_profiles")], fmt)
    path = out or f"{job_dir(spark, 'profiles', unique=True)}/customer_profiles_clean"
    return write_table(P.ingest_profiles(raw), path)


def engineered_profiles(spark: SparkSession, location: str) -> tuple[DataFrame, float | None]:
    """Cleaned wide table with the eight derived features, and the high-spender threshold."""
    clean = profiles_table(spark, location)
    threshold = P.high_spender_threshold(clean)
    return P.engineer_features(clean, threshold), threshold


def feature_state(spark: SparkSession, folder: str) -> VersionedTable:
    """The high-spender threshold kept with the fitted state of a model folder."""
    return VersionedTable(spark, f"{folder}/feature_state")


def engineer_features(spark: SparkSession, location: str, state_dir: str | None = None) -> DataFrame:
    """Derived behavioural features for every customer.

    The high-spender threshold is kept with the fitted state under ``state_dir``
    (default: the location's model folder), from which ``preprocess_features`` and
    ``encode_warehouse_customers`` take it.
    """
    from churnscope.plans.models import default_model_dir

    df, threshold = engineered_profiles(spark, location)
    state = spark.createDataFrame([(threshold,)], "high_spender_threshold double").coalesce(1)
    feature_state(spark, state_dir or default_model_dir(spark, location)).commit(state)
    return df


def rule_risk_score(spark: SparkSession, location: str) -> DataFrame:
    """Additive rule-based churn risk score for every customer."""
    return P.rule_risk_score(profiles_table(spark, location))


def dataset_overview(spark: SparkSession, location: str) -> DataFrame:
    """Rows, columns, churned and active counts and churn rate of the wide table."""
    return P.dataset_overview(profiles_table(spark, location))


def column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Missing values per column and the number of columns of each type."""
    return P.column_profile(profiles_table(spark, location))


def churn_rate_by_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Churn rate by contract type and by customer segment."""
    return P.churn_rate_by_dimension(profiles_table(spark, location))


def feature_histograms(spark: SparkSession, location: str) -> DataFrame:
    """Forty-bin density histograms of six features for churned and retained customers."""
    return P.feature_histograms(profiles_table(spark, location))


def correlation_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Pearson correlations among eight behavioural columns and the churn label."""
    return P.correlation_matrix(profiles_table(spark, location))


def target_correlations(spark: SparkSession, location: str) -> DataFrame:
    """Correlation of each behavioural column with the churn label, strongest first."""
    return P.target_correlations(profiles_table(spark, location))


def signal_lift(spark: SparkSession, location: str) -> DataFrame:
    """Churn rate and lift over the average for six overlapping behavioural cohorts."""
    return P.signal_lift(profiles_table(spark, location))


def preview_profiles(spark: SparkSession, location: str) -> DataFrame:
    """The five customers with the smallest ids."""
    return P.preview(profiles_table(spark, location))


def explore_customer_profiles(
    spark: SparkSession, location: str, out: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """The exploratory profile of the wide table as one job: every profile table, written as CSV.

    The cleaned table is stored once and every profile reads the stored
    copy.  Stored model lift (the decile table and lift record of a training
    run) is included when ``model_dir`` (default: the location's model
    folder) holds them.  Returns one row per
    written table with its row count.
    """
    base = out or job_dir(spark, "exploration", unique=True)
    clean = write_table(profiles_table(spark, location), f"{base}/_clean")
    tables = {
        "overview": P.dataset_overview(clean),
        "column_profile": P.column_profile(clean),
        "churn_rate_by_dimension": P.churn_rate_by_dimension(clean),
        "feature_histograms": P.feature_histograms(clean),
        "correlation_matrix": P.correlation_matrix(clean),
        "target_correlations": P.target_correlations(clean),
        "signal_lift": P.signal_lift(clean),
        "preview": P.preview(clean),
    }
    from churnscope.ml.artifacts import read_stored_results
    from churnscope.plans.models import default_model_dir

    tables.update(read_stored_results(spark, model_dir or default_model_dir(spark, location)))
    def publish(name: str, df: DataFrame) -> tuple:
        write_report(df, f"{base}/{name}")
        return name, f"{base}/{name}", spark.read.option("header", True).csv(f"{base}/{name}").count()

    # every table reads the stored copy; their jobs run side by side
    done = run_concurrently({name: (lambda n=name, d=df: publish(n, d)) for name, df in tables.items()})
    written = [done[name] for name in tables]
    return spark.createDataFrame(written, "table string, path string, n_rows bigint").orderBy(F.col("table"))


def load_and_prepare(
    spark: SparkSession, paths: str | list[str], fmt: str = "csv", threshold: float | None = None
) -> DataFrame:
    """Read wide-table batch files (CSV with a header, or Parquet) and add the derived features.

    One lazy plan over all files: Spark splits the files itself, so no
    chunking is needed.  The high-spender threshold is fitted on all rows
    unless a stored one is passed, so the result never depends on batching.
    """
    clean = P.ingest_profiles(read_profiles(spark, paths, fmt))
    return P.engineer_features(clean, P.high_spender_threshold(clean) if threshold is None else threshold)
