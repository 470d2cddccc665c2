"""Ranking quality of churn scores: ROC area and targeting lift."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.ranking import global_rank, score_order


def auc_by_group(
    scored: DataFrame,
    score: str = "churn_probability",
    label: str = "churned",
    group_cols: list[str] | None = None,
    key: str = "customer_id",
) -> DataFrame:
    """Area under the ROC curve per group, ties counting one half.

    Mann-Whitney form: with rows ranked by score ascending, the positives'
    mid-ranks sum to ``R`` and ``AUC = (R - P(P+1)/2) / (P N)``.  A score's
    mid-rank is (rows below it) + (rows with it + 1) / 2; the rows below come
    from the distributed global rank, so no group is sorted in one task.
    Returns group columns, ``n_scored``, ``n_churners`` and ``auc`` (NULL when
    a class is empty).
    """
    group_cols = list(group_cols or [])
    ranked = global_rank(
        scored.select(*group_cols, key, score, label),
        [F.col(score).asc(), F.col(key).asc()],
        group_cols=group_cols,
        rank_col="_rank",
    )
    per_score = ranked.groupBy(*group_cols, score).agg(
        F.min("_rank").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(label)).cast("long").alias("_pos"),
    )
    # mid-rank * 2 keeps the sum in whole numbers: 2 * (first - 1) + n + 1
    per_score = per_score.withColumn("_twice_mid", (F.col("_first") - 1) * 2 + F.col("_n") + 1)
    agg = per_score.groupBy(*group_cols).agg(
        F.sum("_n").alias("n_scored"),
        F.sum("_pos").alias("n_churners"),
        F.sum(F.col("_pos").cast("decimal(38,0)") * F.col("_twice_mid")).alias("_r2"),
    )
    p = F.col("n_churners").cast("decimal(38,0)")
    neg = (F.col("n_scored") - F.col("n_churners")).cast("decimal(38,0)")
    u2 = F.col("_r2") - p * (p + 1)
    auc = F.when((F.col("n_churners") > 0) & (neg > 0), u2.cast("double") / (p * neg * 2).cast("double"))
    return agg.select(
        *group_cols,
        F.col("n_scored").cast("long").alias("n_scored"),
        F.col("n_churners").cast("long").alias("n_churners"),
        auc.alias("auc"),
    )


def retention_lift(scored: DataFrame, budget: float = 0.2, value_per_churner: float = 1000.0) -> DataFrame:
    """Churners caught by contacting the riskiest ``budget`` share versus random contact.

    ``k = floor(budget * N)``; the top ``k`` by score descending then
    customer_id.  ``extra_churners_identified`` is churners in the top k
    minus ``k * baseline_precision``, rounded half to even exactly (it is a
    ratio of whole numbers), and revenue saved is that times
    ``value_per_churner``.
    """
    ranked = global_rank(scored.select("customer_id", "churn_probability", "churned"), score_order(),
                         rank_col="_rank", count_col="_total")
    n_expr = F.count(F.lit(1))
    agg = ranked.agg(
        n_expr.cast("long").alias("n_customers"),
        floor_share(n_expr, budget).alias("k_contacted"),
        F.sum("churned").cast("long").alias("_churners"),
        F.sum(F.when(F.col("_rank") <= floor_share(F.col("_total"), budget), F.col("churned")).otherwise(0))
        .cast("long").alias("_top"),
    )
    n, k, c, top = F.col("n_customers"), F.col("k_contacted"), F.col("_churners"), F.col("_top")
    baseline = F.when(n > 0, c / n)
    model = F.when(k > 0, top / k)
    lift = F.when((k > 0) & (c > 0), (model / baseline - 1) * 100)
    # extra = top - k * c / n = (top * n - k * c) / n, rounded half to even
    wide = [x.cast("decimal(18,0)") for x in (n, k, c, top)]
    num = wide[3] * wide[0] - wide[1] * wide[2]
    floor_q = ((num - F.pmod(num, n)) / n).cast("decimal(18,0)")
    rem2 = (num - floor_q * n) * 2
    extra = (
        F.when(rem2 > n, floor_q + 1)
        .when((rem2 == n) & (F.pmod(floor_q, F.lit(2)) == 1), floor_q + 1)
        .otherwise(floor_q)
    )
    extra = F.when(n > 0, extra).cast("long")
    return agg.select(
        "n_customers",
        "k_contacted",
        baseline.alias("baseline_precision"),
        model.alias("model_precision"),
        lift.alias("lift_pct"),
        extra.alias("extra_churners_identified"),
        (extra * F.lit(float(value_per_churner))).alias("estimated_revenue_saved_usd"),
    )


def floor_share(count, share: float):
    """``floor(share * count)`` in whole numbers (``share`` as an exact fraction)."""
    frac = Fraction(share).limit_denominator(1_000_000)
    top = count.cast("long") * frac.numerator
    return ((top - F.pmod(top, F.lit(frac.denominator))) / frac.denominator).cast("long")
