"""Dashboard exports over the scored customer frame.

The scored frame is the engineered wide table with each customer's current
score, risk tier and segment.  Export means and rates are rounded the way a
dataframe library rounds doubles (``rint(x * 10^d) / 10^d``, ties to even),
and the headline figures are formatted like Python's format specifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import retention_tactic, risk_tier, round_half_even
from churnscope.operators.evaluation import floor_share
from churnscope.operators.profiles import cohort_rates
from churnscope.operators.ranking import decile_of_rank, global_rank, score_order


def scored_profiles(engineered: DataFrame, latest: DataFrame, segments: DataFrame) -> DataFrame:
    """Engineered rows plus current score, tier and stored segment (NULL when absent)."""
    seg = segments.select("customer_id", "segment_id", "segment_label", "retention_tactic")
    joined = engineered.join(latest.select("customer_id", "churn_probability"), "customer_id", "left").join(
        seg, "customer_id", "left"
    )
    return joined.select(
        *engineered.columns,
        "churn_probability",
        risk_tier(F.col("churn_probability")).alias("churn_risk_tier"),
        "segment_id",
        "segment_label",
        "retention_tactic",
    )


def _fmt(col: Column, pattern: str) -> Column:
    return F.call_function("format_number", col, F.lit(pattern))


def executive_overview(scored: DataFrame) -> DataFrame:
    """Five headline figures as formatted text."""
    n = F.count(F.lit(1))
    one = scored.agg(
        n.alias("_n"),
        F.avg("churned").alias("_rate"),
        F.count_if(F.col("churn_risk_tier") == "High").alias("_high"),
        F.avg("monthly_charges").alias("_charges"),
        F.avg("tenure_months").alias("_tenure"),
    )
    figures = [
        ("Total Customers", F.format_number("_n", 0)),
        ("Overall Churn Rate", F.concat(_fmt(F.col("_rate") * 100, "0.00"), F.lit("%"))),
        ("High Risk Customers", F.format_number("_high", 0)),
        ("Avg Monthly Charges", F.concat(F.lit("$"), _fmt(F.col("_charges"), "0.00"))),
        ("Avg Tenure (months)", _fmt(F.col("_tenure"), "0.0")),
    ]
    items = [
        F.struct(F.lit(i).alias("_o"), F.lit(name).alias("metric"), value.alias("value"))
        for i, (name, value) in enumerate(figures)
    ]
    return one.select(
        F.explode(F.array(*items)).alias("p")
    ).select("p.metric", "p.value", "p._o").orderBy("_o").drop("_o")


def _means4(*pairs: tuple[str, str]) -> list[Column]:
    return [round_half_even(F.avg(src), 4).alias(name) for name, src in pairs]


def segment_churn_analysis(scored: DataFrame) -> DataFrame:
    """Churn, charges, mean score and tenure per (customer_segment, contract_type), both set."""
    keys = ["customer_segment", "contract_type"]
    rows = scored.filter(F.col("customer_segment").isNotNull() & F.col("contract_type").isNotNull())
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_customers"),
        *_means4(
            ("churn_rate", "churned"),
            ("avg_monthly_charges", "monthly_charges"),
            ("avg_churn_probability", "churn_probability"),
            ("avg_tenure", "tenure_months"),
        ),
    ).orderBy(*keys)


def cluster_profile(scored: DataFrame) -> DataFrame:
    """Size, churn, charges, tenure and mean score per segment, with its tactic."""
    rows = scored.filter(F.col("segment_label").isNotNull())
    agg = rows.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("n_customers"),
        *_means4(
            ("churn_rate", "churned"),
            ("avg_monthly_charges", "monthly_charges"),
            ("avg_tenure", "tenure_months"),
            ("avg_churn_probability", "churn_probability"),
        ),
    )
    return agg.withColumn("retention_tactic", retention_tactic(F.col("segment_label"))).orderBy("segment_label")


def driver_cohorts() -> list[tuple[str, Column]]:
    """The six overlapping risk cohorts of the churn-drivers export, in report order."""
    return [
        ("Inactive 30+ days", F.col("days_since_last_activity") > 30),
        ("Monthly contract", F.col("contract_type") == "monthly"),
        ("High support calls (>5)", F.col("num_support_calls") > 5),
        ("Low NPS (<5)", F.col("nps_score") < 5),
        ("New customer (<6 months)", F.col("tenure_months") < 6),
        ("No escalations, high NPS", (F.col("support_escalations") == 0) & (F.col("nps_score") >= 8)),
    ]


def churn_drivers(scored: DataFrame) -> DataFrame:
    """Churn rate (4 dp) and its ratio to the overall rate (2 dp) for six cohorts, one scan."""
    rates = cohort_rates(scored, driver_cohorts())
    rounded = round_half_even(F.col("churn_rate"), 4)
    return rates.orderBy("_order").select(
        F.col("cohort").alias("risk_signal"),
        rounded.alias("churn_rate"),
        round_half_even(F.when(F.col("_overall") != 0, rounded / F.col("_overall")), 2).alias("vs_average"),
    )


def cumulative_lift(scored: DataFrame) -> DataFrame:
    """Churn rate per score decile and the cumulative lift of contacting deciles in order."""
    rows = scored.filter(F.col("churn_probability").isNotNull()).select("customer_id", "churned", "churn_probability")
    ranked = global_rank(rows, score_order(), rank_col="_rank", count_col="_total")
    per = ranked.withColumn("decile", decile_of_rank(F.col("_rank"), F.col("_total"))).groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("churned").cast("long").alias("_churners")
    )
    base = rows.agg(F.avg("churned")).scalar()
    # at most ten rows: the running sums use a window over a fixed-size table
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per.withColumns(
        {"_base": base, "_cc": F.sum("_churners").over(upto), "_cn": F.sum("n_customers").over(upto)}
    )
    return cum.select(
        "decile",
        "n_customers",
        (F.col("_churners") / F.col("n_customers")).alias("churn_rate"),
        F.when(F.col("_base") != 0, (F.col("_cc") / F.col("_cn")) / F.col("_base")).alias("cumulative_lift"),
    ).orderBy("decile")


def campaign_list(scored: DataFrame, share: float = 0.2) -> DataFrame:
    """The riskiest ``share`` of all customers (scored ones only), ranked, for outreach.

    ``k = floor(share * N)`` over every row; rows without a score are never
    picked.  Ranking uses the distributed rank, so the list (a fifth of all
    customers) is never funnelled through one task.
    """
    total = scored.agg(F.count(F.lit(1))).scalar()
    listed = ["customer_id", "customer_segment", "contract_type", "monthly_charges", "tenure_months",
              "churn_probability", "churn_risk_tier", "segment_label", "retention_tactic"]
    # only the listed columns are ranked (and checkpointed by the rank)
    rows = scored.filter(F.col("churn_probability").isNotNull()).select(*listed)
    ranked = global_rank(rows, score_order(), rank_col="_rank")
    picked = ranked.filter(F.col("_rank") <= floor_share(total, share))
    return picked.orderBy("_rank").select(
        "customer_id",
        "customer_segment",
        "contract_type",
        round_half_even(F.col("monthly_charges"), 4).alias("monthly_charges"),
        "tenure_months",
        round_half_even(F.col("churn_probability"), 4).alias("churn_probability"),
        "churn_risk_tier",
        "segment_label",
        "retention_tactic",
    )


def with_control_group(campaign: DataFrame, share: int = 10, seed: int = 42) -> DataFrame:
    """Campaign rows with their ``arm``: in each group of tier and segment, one in ``share`` is 'control', the others 'contact'.

    Chance decides, by a seeded hash of the id, so the same list and seed give the same
    arms.  Of n rows in a group exactly ``n div share`` are held back; the draw uses the
    distributed rank, so a group may be of any size.
    """
    # as text, since missing tiers and segments form groups as well
    group = F.to_json(F.struct("churn_risk_tier", "segment_label"))
    drawn = campaign.select(
        "customer_id", "churn_probability", "churn_risk_tier", "segment_label", "retention_tactic",
        group.alias("_group"), F.xxhash64(F.lit(seed), "customer_id").alias("_draw"),
    )
    ranked = global_rank(drawn, [F.col("_draw").asc(), F.col("customer_id").asc()], ["_group"], "_rank", "_size")
    held_back = F.col("_rank") * share <= F.col("_size")
    return ranked.withColumn("arm", F.when(held_back, "control").otherwise("contact")).drop("_group", "_draw", "_rank", "_size")
