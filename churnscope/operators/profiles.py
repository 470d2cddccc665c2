"""The wide per-customer table: cleaning, derived features and exploratory profiles.

All profiles are single-pass aggregates: one scan computes every cohort,
every correlation pair or every histogram bin, instead of one scan per mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.constants import CATEGORY_COLUMNS
from churnscope.functions.columns import clean_categories, flag, nan_to_null
from churnscope.operators.selection import exact_quantiles
from churnscope.sources.schemas import CUSTOMER_PROFILES

PROFILE_COLUMNS = [f.name for f in CUSTOMER_PROFILES.fields]


def ingest_profiles(raw: DataFrame) -> DataFrame:
    """Analysis-ready wide table: NaN as NULL, canonical categories, one row per customer.

    Rows sharing a customer_id are copies; one survives.  Column names,
    order and types are those of the declared schema.
    """
    doubles = [f.name for f in CUSTOMER_PROFILES.fields if isinstance(f.dataType, T.DoubleType)]
    cleaned = raw.select(*PROFILE_COLUMNS).withColumns({c: nan_to_null(F.col(c)) for c in doubles})
    cleaned = clean_categories(cleaned, CATEGORY_COLUMNS)
    # rows sharing a customer_id are exact copies: distinct keeps one (hash
    # aggregate); clustering by customer_id first also serves later joins
    return cleaned.repartition("customer_id").distinct().select(*PROFILE_COLUMNS)


def high_spender_threshold(profiles: DataFrame) -> float | None:
    """The 75th percentile of monthly charges; a scalar kept with the model state."""
    return exact_quantiles(profiles, ["monthly_charges"], 0.75)["monthly_charges"]


def engineer_features(profiles: DataFrame, threshold: float | None) -> DataFrame:
    """Add the eight derived behavioural features; tenure is clipped to at least 1.

    A ratio is NULL when an operand is NULL; a flag is 0 when its condition
    is false or cannot be decided.  Older extracts may lack the session
    duration, which then counts as one minute, or the escalations, which then
    count as none.
    """
    minutes = F.col("avg_session_duration_mins") if "avg_session_duration_mins" in profiles.columns else F.lit(1.0)
    escalations = F.col("support_escalations") if "support_escalations" in profiles.columns else F.lit(0)
    t = F.when(F.col("tenure_months") < 1, F.lit(1).cast("long")).otherwise(F.col("tenure_months"))
    clipped = profiles.withColumn("tenure_months", t)
    high = F.lit(threshold).cast("double")
    return clipped.withColumns(
        {
            "support_rate": F.col("num_support_calls") / F.col("tenure_months"),
            "spend_per_month": F.col("total_charges") / F.col("tenure_months"),
            "engagement_score": F.col("num_logins_30d") * minutes / 30.0,
            "is_recently_inactive": flag(F.col("days_since_last_activity") > 30),
            "is_long_tenure": flag(F.col("tenure_months") > 24),
            "is_high_spender": flag(F.col("monthly_charges") > high),
            "escalation_rate": escalations
            / F.when(F.col("num_support_calls") < 1, F.lit(1)).otherwise(F.col("num_support_calls")),
            "charge_increase_flag": flag(F.col("monthly_charges") > F.col("total_charges") / F.col("tenure_months")),
        }
    )


def rule_points() -> Column:
    """Additive churn-risk points of the transparent rule score."""
    terms = [
        (F.col("contract_type") == "monthly", 15),
        (F.col("num_support_calls") > 5, 10),
        (F.col("days_since_last_activity") > 30, 12),
        (F.col("nps_score") < 5, 8),
        (F.col("num_logins_30d") < 3, 6),
        (F.col("tenure_months") > 24, -8),
        (F.col("contract_type") == "two_year", -5),
    ]
    points = F.lit(5)
    for cond, weight in terms:
        points = points + F.when(cond, F.lit(weight)).otherwise(F.lit(0))
    return points.cast("int")


def rule_risk_score(profiles: DataFrame) -> DataFrame:
    """customer_id, points and rule_score = clip(points, 0, 100) / 100."""
    pts = rule_points()
    return profiles.select(
        "customer_id",
        pts.alias("points"),
        (F.least(F.greatest(pts, F.lit(0)), F.lit(100)) / 100.0).alias("rule_score"),
    )


def dataset_overview(profiles: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    churned = F.count_if(F.col("churned") == 1)
    return profiles.agg(
        n.alias("n_rows"),
        F.lit(len(PROFILE_COLUMNS)).cast("int").alias("n_columns"),
        churned.alias("n_churned"),
        F.count_if(F.col("churned") == 0).alias("n_active"),
        F.when(n > 0, churned / n).alias("churn_rate"),
    )


def column_profile(profiles: DataFrame) -> DataFrame:
    """Missing values per column and the number of columns of each type."""
    spark: SparkSession = profiles.sparkSession
    missing = profiles.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in profiles.columns])
    long_form = missing.unpivot([], profiles.columns, "column_name", "missing")
    types = [(f.name, f.dataType.simpleString()) for f in profiles.schema.fields]
    counts = {t: sum(1 for _, x in types if x == t) for _, t in types}
    meta = spark.createDataFrame(
        [(name, t, counts[t]) for name, t in types],
        "column_name string, data_type string, n_columns_of_type bigint",
    )
    return meta.join(F.broadcast(long_form), "column_name").select(
        "column_name", "data_type", F.col("missing").cast("long").alias("missing"), "n_columns_of_type"
    )


def churn_rate_by_dimension(profiles: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Mean label per value of each dimension, in one scan (NULL values left out)."""
    dims = dimensions or ["contract_type", "customer_segment"]
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims]))
    long_form = profiles.select(pairs.alias("p"), "churned").select("p.dimension", "p.value", "churned")
    return (
        long_form.filter(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.avg("churned").alias("churn_rate"))
        .orderBy("dimension", F.col("churn_rate").desc(), "value")
    )


HISTOGRAM_FEATURES = [
    "tenure_months",
    "monthly_charges",
    "num_support_calls",
    "days_since_last_activity",
    "nps_score",
    "num_logins_30d",
]


def feature_histograms(profiles: DataFrame, features: list[str] | None = None, bins: int = 40) -> DataFrame:
    """Density histograms per feature and class, each with its own range.

    Bin ``b`` covers ``[lo + b*w, lo + (b+1)*w)``, the last bin also holds the
    maximum, and a constant feature spans ``lo - 0.5`` to ``hi + 0.5``.  The
    per-class ranges form a tiny table (features x classes rows) that is
    broadcast to the rows.
    """
    feats = features or HISTOGRAM_FEATURES
    long_form = profiles.select(
        "churned",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in feats])).alias("p"),
    ).select("p.feature", "churned", "p.x").filter(F.col("x").isNotNull())
    ranges = long_form.groupBy("feature", "churned").agg(
        F.min("x").alias("_lo"), F.max("x").alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    same = F.col("_lo") == F.col("_hi")
    ranges = ranges.select(
        "feature",
        "churned",
        "_n",
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)

    def edge(b: Column) -> Column:
        return F.when(b >= bins, F.col("_hi")).otherwise(F.col("_lo") + b * F.col("_w"))

    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("_lo")) / F.col("_w")), F.lit(0)), F.lit(bins - 1))
    binned = long_form.join(F.broadcast(ranges), ["feature", "churned"]).withColumn("_b", guess.cast("int"))
    binned = binned.withColumn(
        "_b",
        F.when(F.col("x") < edge(F.col("_b")), F.col("_b") - 1)
        .when((F.col("_b") < bins - 1) & (F.col("x") >= edge(F.col("_b") + 1)), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = binned.groupBy("feature", "churned", F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    # every bin of every (feature, class), empty ones included
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    full = grid.join(counts, ["feature", "churned", "bin"], "left")
    return full.select(
        "feature",
        F.col("churned").cast("int").alias("churned"),
        "bin",
        edge(F.col("bin")).alias("bin_start"),
        edge(F.col("bin") + 1).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("_n") * F.col("_w"))).alias("density"),
    ).orderBy("feature", "churned", "bin")


CORRELATION_COLUMNS = [
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "num_support_calls",
    "days_since_last_activity",
    "nps_score",
    "num_logins_30d",
    "churned",
]


def _pair_stats(a: str, b: str) -> list[Column]:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    tag = f"{a}__{b}"
    return [
        F.count(x).alias(f"n__{tag}"),
        F.covar_pop(x, y).alias(f"c__{tag}"),
        F.stddev_pop(x).alias(f"sa__{tag}"),
        F.stddev_pop(y).alias(f"sb__{tag}"),
        # rounding can leave a constant column a tiny deviation; its extremes are equal
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias(f"v__{tag}"),
    ]


def correlation_matrix(profiles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r for every unordered pair, over the rows where both are set (one scan).

    r is NULL for fewer than two rows and where a column is constant.
    """
    cols = columns or CORRELATION_COLUMNS
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    stats = profiles.agg(*[s for a, b in pairs for s in _pair_stats(a, b)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("col_a"),
                    F.lit(b).alias("col_b"),
                    F.col(f"n__{a}__{b}").alias("n_pairs"),
                    F.col(f"c__{a}__{b}").alias("c"),
                    F.col(f"v__{a}__{b}").alias("varies"),
                    (F.col(f"sa__{a}__{b}") * F.col(f"sb__{a}__{b}")).alias("s"),
                )
                for a, b in pairs
            ]
        )
    )
    long_form = stats.select(rows.alias("p")).select("p.*")
    r = F.least(F.greatest(F.col("c") / F.col("s"), F.lit(-1.0)), F.lit(1.0))
    defined = (F.col("n_pairs") >= 2) & F.col("varies") & (F.col("s") > 0)
    return long_form.select(
        "col_a", "col_b", "n_pairs", F.when(defined, r).alias("r")
    )


def target_correlations(profiles: DataFrame, columns: list[str] | None = None, target: str = "churned") -> DataFrame:
    """Correlation of each column with the label, strongest first."""
    cols = [c for c in (columns or CORRELATION_COLUMNS) if c != target]
    matrix = correlation_matrix(profiles, cols + [target])
    return (
        matrix.filter(F.col("col_b") == target)
        .select(F.col("col_a").alias("feature"), "r")
        .orderBy(F.abs("r").desc_nulls_last(), "feature")
    )


def cohort_rates(df: DataFrame, cohorts: list[tuple[str, Column]], label: str = "churned") -> DataFrame:
    """Size, label mean and ratio to the overall mean of overlapping cohorts, in one scan."""
    aggs = [F.avg(label).alias("_overall")]
    for i, (_, cond) in enumerate(cohorts):
        aggs += [
            F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_n{i}"),
            F.avg(F.when(cond, F.col(label))).alias(f"_r{i}"),
        ]
    one = df.agg(*aggs)
    items = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("_order"),
                    F.lit(name).alias("cohort"),
                    F.col(f"_r{i}").alias("churn_rate"),
                    F.col(f"_n{i}").alias("n_customers"),
                    F.col("_overall").alias("_overall"),
                )
                for i, (name, _) in enumerate(cohorts)
            ]
        )
    )
    return one.select(items.alias("p")).select("p.*")


def behaviour_signals() -> list[tuple[str, Column]]:
    """Six overlapping behavioural cohorts used to explore churn drivers."""
    return [
        ("Inactive 30+ days", F.col("days_since_last_activity") > 30),
        ("Monthly contract", F.col("contract_type") == "monthly"),
        ("High support (>5 calls)", F.col("num_support_calls") > 5),
        ("Low NPS (<5)", F.col("nps_score") < 5),
        ("New customer (<6mo)", F.col("tenure_months") < 6),
        ("Low engagement (<3 logins)", F.col("num_logins_30d") < 3),
    ]


def signal_lift(profiles: DataFrame) -> DataFrame:
    """Churn rate, lift over the average and size of six overlapping cohorts."""
    rates = cohort_rates(profiles, behaviour_signals())
    return rates.select(
        F.col("cohort").alias("signal"),
        "churn_rate",
        F.when(F.col("_overall") != 0, F.col("churn_rate") / F.col("_overall")).alias("vs_average"),
        F.col("n_customers").cast("long").alias("n_customers"),
    ).orderBy(F.col("churn_rate").desc_nulls_last(), "signal")


def preview(profiles: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the smallest ids."""
    return profiles.orderBy("customer_id").limit(n)
