"""Current churn scores, risk tiers and the wide customer view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import risk_tier


def latest_predictions(predictions: DataFrame, customers: DataFrame) -> DataFrame:
    """One current score per known customer: the latest non-null score in the log.

    ``max_by`` over ``scored_at`` is a plain aggregate (map-side combined);
    copies in the log have equal values, so the winner is well defined.
    Unknown customers are removed with a semi join against the customer ids,
    in which repeated ids do no harm.
    """
    scored = predictions.filter(F.col("churn_probability").isNotNull())
    latest = scored.groupBy("customer_id").agg(
        F.max_by(F.struct("churn_probability", "model_version", "scored_at"), F.col("scored_at")).alias("_p")
    )
    return latest.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id",
        F.col("_p.churn_probability").alias("churn_probability"),
        F.col("_p.model_version").alias("model_version"),
        F.col("_p.scored_at").alias("scored_at"),
    )


def assign_risk_tiers(latest: DataFrame) -> DataFrame:
    """customer_id, churn_probability and its risk tier."""
    return latest.select(
        "customer_id", "churn_probability", risk_tier(F.col("churn_probability")).alias("churn_risk_tier")
    )


def customer_360(features: DataFrame, latest: DataFrame, segments: DataFrame) -> DataFrame:
    """Feature row plus current score, tier and stored segment, one row per customer."""
    seg = segments.select("customer_id", "segment_id", "segment_label", "retention_tactic")
    joined = features.join(latest.select("customer_id", "churn_probability", "model_version"), "customer_id", "left")
    joined = joined.join(seg, "customer_id", "left")
    return joined.select(
        *features.columns,
        "churn_probability",
        "model_version",
        risk_tier(F.col("churn_probability")).alias("churn_risk_tier"),
        "segment_id",
        "segment_label",
        "retention_tactic",
    )


def tier_churn_summary(wide: DataFrame) -> DataFrame:
    """Customers, churners, churn rate and mean score per risk tier (NULL tier included)."""
    return wide.groupBy("churn_risk_tier").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("churned").cast("long").alias("n_churners"),
        (F.sum("churned") / F.count(F.lit(1))).alias("churn_rate"),
        F.avg("churn_probability").alias("avg_churn_probability"),
    ).orderBy(F.col("churn_risk_tier").asc_nulls_last())


def inactive_customers(wide: DataFrame, days: int = 30) -> DataFrame:
    """Open customers whose last login is more than ``days`` days old."""
    return wide.filter((F.col("churned") == 0) & (F.col("days_since_last_activity") > days)).select(
        "customer_id",
        "days_since_last_activity",
        "last_activity_at",
        "churn_probability",
        "churn_risk_tier",
        "segment_label",
        "contract_type",
        "monthly_charges",
    )
