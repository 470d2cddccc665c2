"""Warehouse reports over the feature table: segment, signal, decile and trend views.

Rates and means are rounded half away from zero from their exact values:
counts and cents are summed as whole numbers and the ratio is rounded in
integer arithmetic, so no floating-point sum can move a tie.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import cents, half_away_ratio, nan_to_null, risk_tier, ts_literal
from churnscope.operators.ranking import decile_of_rank, global_rank, score_order
from churnscope.operators.rollups import distinct_customers, latest_billing


def _churn_money_tenure(group: list[str]) -> list[Column]:
    n = F.count(F.lit(1))
    return [
        n.alias("_n"),
        F.sum("churned").cast("long").alias("_churned"),
        F.sum(cents(F.col("monthly_charges"))).alias("_cents"),
        F.count("monthly_charges").alias("_charged"),
        F.sum("tenure_months").alias("_tenure"),
        F.count("tenure_months").alias("_tenured"),
    ]


def _rounded_rates() -> dict[str, Column]:
    return {
        "churn_rate_pct": half_away_ratio(F.col("_churned") * 100, F.col("_n"), 2),
        "avg_monthly_charges": half_away_ratio(F.col("_cents"), F.col("_charged") * 100, 2),
        "avg_tenure_months": half_away_ratio(F.col("_tenure"), F.col("_tenured"), 1),
    }


def churn_by_segment_contract(base: DataFrame) -> DataFrame:
    """Churn rate, mean charges and tenure per (customer_segment, contract_type)."""
    keys = ["customer_segment", "contract_type"]
    agg = base.groupBy(*keys).agg(*_churn_money_tenure(keys)).withColumns(_rounded_rates())
    return agg.select(
        *keys,
        F.col("_n").alias("total_customers"),
        F.col("_churned").alias("churned_count"),
        "churn_rate_pct",
        "avg_monthly_charges",
        "avg_tenure_months",
    ).orderBy(F.col("churn_rate_pct").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def risk_signal_order() -> list[tuple[str, Column]]:
    """Behavioural risk signals in priority order: the first that matches wins."""
    return [
        ("Inactive 30+ days", F.col("days_since_last_activity") > 30),
        ("High support calls", F.col("num_support_calls") > 5),
        ("Low NPS (<5)", F.col("nps_score") < 5),
        ("Monthly contract", F.col("contract_type") == "monthly"),
        ("New customer (<6mo)", F.col("tenure_months") < 6),
    ]


def first_risk_signal() -> Column:
    expr = None
    for label, cond in risk_signal_order():
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Other"))


def churn_by_risk_signal(base: DataFrame) -> DataFrame:
    """Customers and churn rate per first matching risk signal; groups are disjoint."""
    agg = base.groupBy(first_risk_signal().alias("risk_signal")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("churned").cast("long").alias("_churned")
    )
    return agg.select(
        "risk_signal",
        "n_customers",
        half_away_ratio(F.col("_churned") * 100, F.col("n_customers"), 2).alias("churn_rate_pct"),
    ).orderBy(F.col("churn_rate_pct").desc_nulls_last(), "risk_signal")


def segment_summary(segments: DataFrame, base: DataFrame) -> DataFrame:
    """Churn, charges and tenure per loaded (segment_label, retention_tactic)."""
    joined = segments.select("customer_id", "segment_label", "retention_tactic").join(base, "customer_id")
    keys = ["segment_label", "retention_tactic"]
    agg = joined.groupBy(*keys).agg(*_churn_money_tenure(keys)).withColumns(_rounded_rates())
    return agg.select(
        "segment_label",
        F.col("_n").alias("n_customers"),
        "churn_rate_pct",
        "avg_monthly_charges",
        "avg_tenure_months",
        "retention_tactic",
    ).orderBy(F.col("churn_rate_pct").desc_nulls_last(), F.col("segment_label").asc_nulls_last(),
              F.col("retention_tactic").asc_nulls_last())


def scored_deciles(scored: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Add ``decile`` (1 = riskiest) by score descending then customer_id, per group."""
    ranked = global_rank(scored, score_order(), group_cols=group_cols, rank_col="_rank", count_col="_total")
    return ranked.withColumn("decile", decile_of_rank(F.col("_rank"), F.col("_total"))).drop("_total")


def decile_lift(base: DataFrame, scored: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Churners, churn rate and lift per score decile.

    The base rate covers every feature-table customer, scored or not.  Lift
    is ``(churners / n) / (all churners / all customers)``, a ratio of whole
    numbers, rounded exactly; NULL when nobody churned.
    """
    group_cols = list(group_cols or [])
    # all customers and all churners: scalar subqueries, computed once
    all_n = base.agg(F.count(F.lit(1))).scalar()
    all_churned = base.agg(F.sum("churned").cast("long")).scalar()
    deciles = scored_deciles(scored, group_cols)
    agg = deciles.groupBy(*group_cols, "decile").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("churned").cast("long").alias("n_churners")
    ).withColumns({"_all": all_n, "_all_churned": all_churned})
    return agg.select(
        *group_cols,
        "decile",
        "n_customers",
        "n_churners",
        half_away_ratio(F.col("n_churners") * 100, F.col("n_customers"), 2).alias("churn_rate_pct"),
        half_away_ratio(
            F.col("n_churners") * F.col("_all"), F.col("n_customers") * F.col("_all_churned"), 2
        ).alias("lift"),
    ).orderBy(*group_cols, "decile")


def monthly_churn_trend(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Customers lost and monthly revenue lost per churn month, segment and contract."""
    closed = distinct_customers(customers).filter(F.col("churned_at").isNotNull())
    charges = latest_billing(billing).select("customer_id", "monthly_charges")
    joined = closed.join(charges, "customer_id", "left")
    keys = [F.to_date(F.date_trunc("month", "churned_at")).alias("churn_month"), "customer_segment", "contract_type"]
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("churned_customers"),
        F.sum(F.col("monthly_charges").cast("decimal(18,2)")).cast("decimal(18,2)").alias("lost_mrr"),
    ).orderBy(F.col("churn_month").desc(), F.col("customer_segment").asc_nulls_last(),
              F.col("contract_type").asc_nulls_last())


def signup_cohort_retention(customers: DataFrame, as_of, horizons: tuple[int, ...] = (1, 3, 6, 12)) -> DataFrame:
    """Share of each monthly sign-up cohort still open ``m`` months after sign-up.

    A customer counts for horizon ``m`` once ``m`` months have passed since
    sign-up by ``as_of``, and is retained unless the account closed before
    that anniversary.  Each customer contributes one row per horizon, then
    one aggregate (combined map-side) per cohort and horizon.
    """
    people = customers.select("customer_id", "created_at", "churned_at").distinct()
    per_horizon = people.select(
        F.to_date(F.date_trunc("month", "created_at")).alias("cohort_month"),
        "created_at",
        "churned_at",
        F.explode(F.array(*[F.lit(m) for m in horizons])).alias("months_since_signup"),
    ).withColumn("_anniversary", F.timestamp_add("MONTH", F.col("months_since_signup"), F.col("created_at")))
    eligible = per_horizon.filter(F.col("_anniversary") <= ts_literal(as_of))
    retained = F.col("churned_at").isNull() | (F.col("churned_at") >= F.col("_anniversary"))
    return (
        eligible.groupBy("cohort_month", "months_since_signup")
        .agg(F.count(F.lit(1)).alias("cohort_customers"), F.count_if(retained).alias("retained"))
        .withColumn("retention_rate", F.col("retained") / F.col("cohort_customers"))
        .select(
            "cohort_month",
            F.col("months_since_signup").cast("int").alias("months_since_signup"),
            "cohort_customers",
            "retained",
            "retention_rate",
        )
        .orderBy("cohort_month", "months_since_signup")
    )


def support_before_churn(customers: DataFrame, tickets: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Tickets per customer by channel in the ``days`` before churn, against open customers.

    A churned customer (closed on or before ``as_of``) is looked at in the
    ``days`` before its closing time, an open customer in the ``days`` before
    ``as_of``.  Tickets are first reduced to counts per (customer, channel,
    day) so the join with the customers moves one row per active day
    instead of every ticket; distinct ticket ids count once.
    """
    people = (
        customers.select("customer_id", "churned_at")
        .distinct()
        .select(
            "customer_id",
            (F.col("churned_at") <= ts_literal(as_of)).alias("_churned"),
            F.when(F.col("churned_at") <= ts_literal(as_of), F.col("churned_at"))
            .otherwise(ts_literal(as_of))
            .alias("_until"),
        )
        .withColumn("_churned", F.coalesce("_churned", F.lit(False)))
    )
    per_ticket = tickets.groupBy("customer_id", "ticket_id").agg(
        F.first("channel", ignorenulls=True).alias("channel"),
        F.min("created_at").alias("created_at"),
        F.max(F.coalesce(F.col("escalated"), F.lit(False)).cast("int")).alias("_esc"),
    )
    per_day = per_ticket.groupBy("customer_id", "channel", "created_at").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_esc").alias("_esc")
    )
    window = (F.col("created_at") <= F.col("_until")) & (
        F.col("created_at") > F.col("_until") - F.lit(_dt.timedelta(days=days))
    )
    joined = per_day.join(people, "customer_id").filter(window)
    counts = joined.groupBy("channel").agg(
        F.sum(F.when(F.col("_churned"), F.col("_n")).otherwise(0)).alias("churned_tickets"),
        F.sum(F.when(~F.col("_churned"), F.col("_n")).otherwise(0)).alias("open_tickets"),
        F.sum(F.when(F.col("_churned"), F.col("_esc")).otherwise(0)).alias("churned_escalations"),
        F.sum(F.when(~F.col("_churned"), F.col("_esc")).otherwise(0)).alias("open_escalations"),
    )
    out = counts.withColumns(
        {
            "churned_customers": people.agg(F.count_if(F.col("_churned"))).scalar(),
            "open_customers": people.agg(F.count_if(~F.col("_churned"))).scalar(),
        }
    )
    churned_rate = F.when(F.col("churned_customers") > 0, F.col("churned_tickets") / F.col("churned_customers"))
    open_rate = F.when(F.col("open_customers") > 0, F.col("open_tickets") / F.col("open_customers"))
    return out.select(
        "channel",
        "churned_customers",
        F.col("churned_tickets").cast("long").alias("churned_tickets"),
        churned_rate.alias("tickets_per_churned_customer"),
        "open_customers",
        F.col("open_tickets").cast("long").alias("open_tickets"),
        open_rate.alias("tickets_per_open_customer"),
        F.when(open_rate > 0, churned_rate / open_rate).alias("churned_vs_open"),
        F.when(F.col("churned_tickets") > 0, F.col("churned_escalations") / F.col("churned_tickets")).alias(
            "churned_escalation_share"
        ),
        F.when(F.col("open_tickets") > 0, F.col("open_escalations") / F.col("open_tickets")).alias(
            "open_escalation_share"
        ),
    ).orderBy(F.col("churned_vs_open").desc_nulls_last(), F.col("channel").asc_nulls_last())


def revenue_at_risk(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Monthly revenue of open customers, and the part expected to be lost, per segment and contract type.

    ``scores`` has one churn_probability per customer.  Customers without a
    score or a price count as open customers only.
    """
    price, risk = F.col("monthly_charges"), F.col("churn_probability")
    open_customers = features.filter("churned = 0").select(
        "customer_id", "customer_segment", "contract_type", nan_to_null(price).alias("monthly_charges")
    )
    current = scores.select("customer_id", nan_to_null(risk).alias("churn_probability"))
    within = F.when(risk < 0, 0.0).when(risk > 1, 1.0).otherwise(risk)
    return open_customers.join(current, "customer_id", "left").groupBy("customer_segment", "contract_type").agg(
        F.count(F.lit(1)).alias("open_customers"),
        F.sum(price).alias("monthly_revenue"),
        F.sum(F.when(risk.isNotNull(), price)).alias("scored_revenue"),
        F.sum(within * price).alias("expected_monthly_loss"),
        F.sum(F.when(risk_tier(risk) == "High", price)).alias("high_tier_revenue"),
    )
