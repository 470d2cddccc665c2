"""Approximate dashboard jobs: charge quantiles, score decile cut-offs, daily actives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import approximate as A
from churnscope.plans.maintenance import merge_latest
from churnscope.plans.warehouse import latest_churn_predictions
from churnscope.sources.schemas import BILLING
from churnscope.sources.warehouse import read_table


def approx_charge_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate quantiles of each account's current monthly charge."""
    billing = read_table(spark, location, "billing")
    current = merge_latest(None, billing, "customer_id", "updated_at", [f.name for f in BILLING.fields])
    return A.charge_quantiles(current)


def approx_score_deciles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate score cut-offs of the riskiest 10%, 20%, ... 90% of customers."""
    return A.score_decile_boundaries(latest_churn_predictions(spark, location))


def approx_daily_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct active customers per day over the whole login history."""
    return A.daily_active_customers(read_table(spark, location, "login_sessions"))
