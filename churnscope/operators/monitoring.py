"""Checks on rules in use: drift of the logged scores, and what follows a silence of a customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import nan_to_null, ts_literal
from churnscope.operators.ranking import global_rank
from churnscope.operators.rollups import distinct_customers

SILENCE_DAYS = (7, 14, 30, 60, 90, 180)
LEAST_SHARE = 0.0001  # stands for the share of an empty decile
DRIFT = 0.2


def score_drift(predictions: DataFrame) -> DataFrame:
    """Population stability index per decile between each model version and the next.

    Deciles are cut on the earlier version's scores of the customers that both
    versions scored; equal scores share a decile.  Versions follow each other by
    their first scoring time.
    """
    pair = ["baseline_version", "current_version"]
    usable = predictions.withColumn("churn_probability", nan_to_null(F.col("churn_probability"))).where("churn_probability is not null")
    scores = usable.groupBy("customer_id", "model_version").agg(F.max("churn_probability").alias("score"))
    versions = usable.groupBy("model_version").agg(F.min("scored_at").alias("started"))
    following = F.lead("model_version").over(Window.orderBy("started", "model_version"))  # one row per version
    pairs = versions.select(F.col("model_version").alias(pair[0]), following.alias(pair[1])).where("current_version is not null")
    before = scores.select("customer_id", F.col("model_version").alias(pair[0]), F.col("score").alias("baseline")).join(pairs, pair[0])
    after = scores.select("customer_id", F.col("model_version").alias(pair[1]), F.col("score").alias("current"))
    ranked = global_rank(
        before.join(after, ["customer_id", pair[1]]), [F.col("baseline").desc(), F.col("customer_id").asc()], pair, "rank", "n"
    )

    cut = F.explode(F.filter(F.sequence(F.lit(1), F.lit(9)), lambda i: F.floor((i * F.col("n") + 9) / 10) == F.col("rank")))
    edges = ranked.select(*pair, "n", "baseline", cut.alias("i")).groupBy(*pair, "n").agg(F.collect_list("baseline").alias("edges"))
    side = F.explode(F.array(F.struct(F.col("baseline").alias("x"), F.lit(1).alias("b")), F.struct(F.col("current").alias("x"), F.lit(0).alias("b"))))
    placed = ranked.select(*pair, side.alias("s")).join(F.broadcast(edges), pair)  # one row per pair of versions
    decile = (F.size(F.filter("edges", lambda e: e > F.col("s.x"))) + 1).alias("decile")
    counts = placed.groupBy(*pair, decile).agg(
        F.sum("s.b").alias("n_baseline"), F.sum(1 - F.col("s.b")).alias("n_current")
    )
    grid = edges.select(*pair, "n", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("decile"))
    filled = grid.join(counts, [*pair, "decile"], "left").fillna(0, ["n_baseline", "n_current"])
    p, q = (F.greatest(F.col(c) / F.col("n"), F.lit(LEAST_SHARE)) for c in ("n_baseline", "n_current"))
    shifts = filled.withColumn("psi", (q - p) * F.log(q / p))
    total = F.sum("psi").over(Window.partitionBy(*pair))
    return shifts.select(*pair, "decile", "n_baseline", "n_current", "psi", total.alias("psi_total")).withColumn(
        "drifted", F.col("psi_total") > DRIFT
    )


def inactivity_outcomes(logins: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """How silences longer than 7 to 180 days ended: with a login, a closed account, or not yet.

    Logins are first reduced to one row per customer and day, so an account with
    very many logins has no more rows to order than there are days.
    """
    end = ts_literal(as_of)
    days = logins.where(F.col("created_at") <= end).groupBy("customer_id", F.to_date("created_at").alias("day"))
    known = distinct_customers(customers).select("customer_id", "churned_at")
    seen = days.agg(F.max("created_at").alias("last_login")).join(known, "customer_id")
    seen = seen.withColumn("next_day", F.lead("day").over(Window.partitionBy("customer_id").orderBy("day")))
    closed = F.col("churned_at") <= end
    outcome = (
        F.when(F.col("next_day").isNotNull(), "returned")
        .when(closed & (F.col("churned_at") > F.col("last_login")), "closed")
        .when(closed, None)
        .otherwise("inactive")
    )
    until = F.coalesce("next_day", F.to_date(F.when(closed, F.col("churned_at")).otherwise(end)))
    silences = seen.select("customer_id", outcome.alias("outcome"), F.datediff(until, "day").alias("length")).where("outcome is not null")

    thresholds = F.array(*[F.lit(d) for d in SILENCE_DAYS])
    longer = silences.withColumn("threshold_days", F.explode(F.filter(thresholds, lambda d: d < F.col("length"))))
    kinds = ["returned", "closed", "inactive"]
    per_customer = longer.groupBy("threshold_days", "customer_id").agg(*[F.count_if(F.col("outcome") == k).alias(k) for k in kinds])
    totals = per_customer.groupBy("threshold_days").agg(F.count(F.lit(1)).alias("n_customers"), *[F.sum(k).alias(f"n_{k}") for k in kinds])
    grid = logins.sparkSession.createDataFrame([(d,) for d in SILENCE_DAYS], "threshold_days int")
    filled = grid.join(totals, "threshold_days", "left").fillna(0)
    n = F.col("n_returned") + F.col("n_closed") + F.col("n_inactive")
    return filled.select(
        "threshold_days", n.alias("n_silences"), "n_customers", "n_returned", "n_closed", "n_inactive",
        F.when(n > 0, 100 * F.col("n_returned") / n).alias("return_pct"),
    ).orderBy("threshold_days")
