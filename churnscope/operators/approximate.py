"""Sketch-based summaries for dashboards at scale.

``percentile_approx`` (a Greenwald-Khanna summary) and
``approx_count_distinct`` (HyperLogLog++) build small partial sketches per
task and merge them, so neither a global sort nor a per-group set of ids is
ever materialised.  Exact counts ride along in the same aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of percentile_approx is about 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, column: str, levels: list[float], out_name: str) -> DataFrame:
    """One row per level: q, a value of ``column`` near that quantile, and the exact count n."""
    rows = df.filter(F.col(column).isNotNull())
    agg = rows.agg(
        F.percentile_approx(column, list(levels), QUANTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in levels]).alias("q"), F.col("_v").alias("v"))
    return agg.select(F.explode(pairs).alias("p"), "n").select(
        F.col("p.q").alias("q"), F.col("p.v").alias(out_name), "n"
    )


def charge_quantiles(current_billing: DataFrame) -> DataFrame:
    """Monthly-charge quantiles 0.1 to 0.9 and 0.75 of the current billing rows."""
    levels = [round(0.1 * i, 1) for i in range(1, 10)] + [0.75]
    return approx_quantiles(current_billing, "monthly_charges", levels, "monthly_charges").orderBy("q")


def score_decile_boundaries(latest: DataFrame) -> DataFrame:
    """Boundaries of score deciles counted from the top: d = 1..9 at level 1 - d/10."""
    levels = [round(1 - d / 10, 1) for d in range(1, 10)]
    q = approx_quantiles(latest, "churn_probability", levels, "boundary")
    return q.select(
        F.round((1 - F.col("q")) * 10).cast("int").alias("d"), "boundary", "n"
    ).orderBy("d")


def daily_active_customers(logins: DataFrame) -> DataFrame:
    """Estimated distinct customers per UTC day of activity."""
    return (
        logins.groupBy(F.to_date("created_at").alias("activity_date"))
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_active_customers"))
        .orderBy("activity_date")
    )
