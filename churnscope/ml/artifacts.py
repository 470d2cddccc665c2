"""Read back the results a training run stored next to its models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.sources.versioned import VersionedTable

DECILE_SCHEMA = "decile int, n_customers bigint, churn_rate double, cumulative_lift double"
LIFT_SCHEMA = (
    "n_customers bigint, k_contacted bigint, baseline_precision double, model_precision double, "
    "lift_pct double, extra_churners_identified bigint, estimated_revenue_saved_usd double"
)
IMPORTANCE_SCHEMA = "feature string, importance double, rank int"


def stored_evaluations(spark: SparkSession, model_dir: str) -> VersionedTable:
    """Evaluations of the training runs; each commit names the folder of the run's other results."""
    return VersionedTable(spark, f"{model_dir}/evaluations")


def read_stored_results(spark: SparkSession, model_dir: str) -> dict[str, DataFrame]:
    """Held-out decile table, targeting-lift record and importance ranking of the newest training run; empty without one."""
    folder = stored_evaluations(spark, model_dir).current_info().get("results")
    if folder is None:
        return {}
    csv = spark.read.option("header", True)
    return {
        "decile_lift": csv.schema(DECILE_SCHEMA).csv(f"{folder}/decile_lift_table"),
        "retention_lift": spark.read.schema(LIFT_SCHEMA).json(f"{folder}/retention_lift"),
        "feature_importance": csv.schema(IMPORTANCE_SCHEMA).csv(f"{folder}/feature_importance"),
    }
