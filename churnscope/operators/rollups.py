"""Per-customer roll-ups of the warehouse tables and the churn feature table.

Each child table is de-duplicated and aggregated on its own before it is
joined to the customers, so a customer with many tickets and many logins
does not multiply one by the other.  The roll-ups are stacked and merged to
one row per customer, which a single left join adds to the customers: every
join and aggregate that shares a task holds memory of its own until the task ends.

Skew: one account may hold a large share of the login rows.  Recent login rows
are first de-duplicated and reduced to one row per (customer, session), a
shuffle keyed by the session as well as the customer, so a hot customer is
spread over many tasks.  Only the per-session rows and the times of older
logins reach the final ``customer_id`` aggregate, and it combines map-side.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.constants import AS_OF, CATEGORY_COLUMNS
from churnscope.functions.columns import (
    clean_categories,
    months_between_calendar,
    ts_literal,
)
from churnscope.sources.warehouse import Warehouse

FEATURE_BASE_COLUMNS = [
    "customer_id",
    "acquisition_channel",
    "contract_type",
    "payment_method",
    "internet_service",
    "customer_segment",
    "region",
    "num_products",
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "contract_months_remaining",
    "num_support_calls",
    "support_escalations",
    "num_logins_30d",
    "avg_session_duration_mins",
    "last_activity_at",
    "days_since_last_activity",
    "num_transactions_90d",
    "total_spend_90d",
    "nps_score",
    "churned",
]


def _days_before(as_of: _dt.datetime, days: int):
    return ts_literal(as_of - _dt.timedelta(days=days))


def distinct_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id, categories canonical.

    Rows equal in customer_id are exact copies, so a plain ``distinct``
    removes them; it hashes whole rows, where keeping the first row per id
    would need a sort-based aggregate for the text columns.  The copies go
    before the rows are clustered by customer_id, so that the tasks which join
    the customers do not hold the hashed rows as well.
    """
    return clean_categories(customers.distinct())


def _latest_charges() -> list[Column]:
    """Aggregates that take the billing values from the row with the greatest ``updated_at``.

    Rows equal in (customer_id, updated_at) are copies, so taking each value
    from the latest row column by column gives one consistent row; fixed-width
    buffers keep this a hash aggregate.
    """
    values = ["monthly_charges", "total_charges", "contract_months_remaining"]
    return [F.max_by(c, "updated_at").alias(c) for c in values]


def latest_billing(billing: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """The billing version with the greatest ``updated_at`` per customer.

    ``max_by`` is an ordinary aggregate, so it combines map-side and a hot
    account costs one partial row per task.
    """
    if as_of is not None:
        billing = billing.filter(F.col("updated_at") <= ts_literal(as_of))
    return billing.groupBy("customer_id").agg(*_latest_charges(), F.max("updated_at").alias("updated_at"))


def support_rollup(tickets: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Distinct tickets and escalated tickets per customer up to ``as_of``."""
    per_ticket = (
        tickets.filter(F.col("created_at") <= ts_literal(as_of))
        .groupBy("customer_id", "ticket_id")
        .agg(F.max(F.coalesce(F.col("escalated"), F.lit(False)).cast("int")).alias("_esc"))
    )
    return per_ticket.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_support_calls"),
        F.sum("_esc").cast("long").alias("support_escalations"),
    )


def engagement_rollup(logins: DataFrame, as_of: _dt.datetime, days: int = 30) -> DataFrame:
    """Recent sessions, their mean duration and the last activity of any age.

    Rows equal in (session_id, created_at) are copies and count once.  Only the
    recent rows are clustered by (customer_id, session_id); the record-level
    de-duplication and the per-session reduction then both run inside those
    partitions without another exchange.  Of older rows only the latest time
    counts, so they combine map-side to one row per customer and task.
    """
    since = _days_before(as_of, days)
    rows = logins.filter(F.col("created_at") <= ts_literal(as_of))
    records = (
        rows.filter(F.col("created_at") >= since)
        .select("customer_id", "session_id", "created_at", "session_duration_mins")
        .repartition("customer_id", "session_id")
        .groupBy("customer_id", "session_id", "created_at")
        .agg(F.first("session_duration_mins", ignorenulls=True).alias("_dur"))
    )
    per_session = records.groupBy("customer_id", "session_id").agg(
        F.sum("_dur").alias("_dur_sum"),
        F.count("_dur").alias("_dur_n"),
        F.max("created_at").alias("_last"),
    )
    older = rows.filter(F.col("created_at") < since).select(
        "customer_id",
        F.lit(0).alias("_recent"),
        F.lit(None).cast("double").alias("_dur_sum"),
        F.lit(0).cast("long").alias("_dur_n"),
        F.col("created_at").alias("_last"),
    )
    recent = per_session.select("customer_id", F.lit(1).alias("_recent"), "_dur_sum", "_dur_n", "_last")
    agg = recent.unionByName(older).groupBy("customer_id").agg(
        F.sum("_recent").cast("long").alias("num_logins_30d"),
        F.sum("_dur_sum").alias("_dur_sum"),
        F.sum("_dur_n").alias("_dur_n"),
        F.max("_last").alias("last_activity_at"),
    )
    return agg.select(
        "customer_id",
        "num_logins_30d",
        F.when(F.col("_dur_n") > 0, F.col("_dur_sum") / F.col("_dur_n")).alias("avg_session_duration_mins"),
        "last_activity_at",
        F.datediff(F.lit(as_of.date()), F.to_date("last_activity_at")).cast("int").alias("days_since_last_activity"),
    )


def transaction_rollup(transactions: DataFrame, as_of: _dt.datetime, days: int = 90) -> DataFrame:
    """Distinct recent transactions and their exact total per customer."""
    window = (F.col("created_at") >= _days_before(as_of, days)) & (F.col("created_at") <= ts_literal(as_of))
    per_txn = (
        transactions.filter(window)
        .groupBy("customer_id", "transaction_id")
        .agg(F.first("amount", ignorenulls=True).alias("_amount"))
    )
    return per_txn.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_transactions_90d"),
        F.sum(F.col("_amount").cast("decimal(18,2)")).cast("double").alias("total_spend_90d"),
    )


def nps_rollup(responses: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Mean survey score per customer (copies of a response count once)."""
    per_response = (
        responses.filter(F.col("responded_at") <= ts_literal(as_of))
        .groupBy("customer_id", "response_id")
        .agg(F.first("score", ignorenulls=True).alias("_score"))
    )
    return per_response.groupBy("customer_id").agg(F.avg("_score").alias("nps_score"))


def churn_label(churned_at, as_of: _dt.datetime):
    """1 when the account closed on or before ``as_of``, else 0."""
    return F.when(churned_at <= ts_literal(as_of), F.lit(1)).otherwise(F.lit(0)).cast("int")


def customer_activity(wh: Warehouse, as_of: _dt.datetime) -> DataFrame:
    """Billing, support, engagement, spend and NPS figures of every customer_id, in one row each.

    A roll-up has one row per customer and leaves the others' columns NULL, so
    the maximum of a column is its value.  Billing versions are stacked as they
    are: the same aggregate picks the latest.
    """
    rolled_up = [
        support_rollup(wh.support_tickets, as_of),
        engagement_rollup(wh.login_sessions, as_of),
        transaction_rollup(wh.customer_transactions, as_of),
        nps_rollup(wh.nps_responses, as_of),
    ]
    figures = [c for part in rolled_up for c in part.columns if c != "customer_id"]
    billing = wh.billing.filter(F.col("updated_at") <= ts_literal(as_of))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rolled_up, billing)
    return stacked.groupBy("customer_id").agg(*_latest_charges(), *[F.max(c).alias(c) for c in figures])


def feature_base(wh: Warehouse, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """One row per customer with tenure, billing, support, engagement, spend, NPS and label.

    Child rows dated after ``as_of`` and rows of unknown customers are
    ignored; missing counts are 0, missing means and sums stay NULL.
    """
    customers = distinct_customers(wh.customers).select(
        "customer_id", *CATEGORY_COLUMNS, "num_products", "created_at", "churned_at"
    )
    joined = customers.join(customer_activity(wh, as_of), "customer_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "customer_id",
        *CATEGORY_COLUMNS,
        "num_products",
        months_between_calendar(F.col("created_at"), as_of).alias("tenure_months"),
        "monthly_charges",
        "total_charges",
        "contract_months_remaining",
        F.coalesce("num_support_calls", zero).alias("num_support_calls"),
        F.coalesce("support_escalations", zero).alias("support_escalations"),
        F.coalesce("num_logins_30d", zero).alias("num_logins_30d"),
        "avg_session_duration_mins",
        "last_activity_at",
        "days_since_last_activity",
        F.coalesce("num_transactions_90d", zero).alias("num_transactions_90d"),
        "total_spend_90d",
        "nps_score",
        churn_label(F.col("churned_at"), as_of).alias("churned"),
    )


def feature_base_literal(wh: Warehouse, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The legacy warehouse view's numbers, join fan-out included.

    The legacy view joins customers to all of billing, tickets, 30-day logins,
    90-day transactions and survey answers before grouping, so each count is
    multiplied by the row counts of the other joined tables (an unmatched side
    contributing one NULL row).  Nothing is cleaned or de-duplicated, the
    look-backs have no upper bound, and recency only sees 30-day logins.

    The fan-out is never materialised: each table is reduced to per-customer
    row counts and totals, and the multipliers are applied arithmetically,
    which gives the same numbers with linear work.
    """
    keys = ["customer_id", *CATEGORY_COLUMNS, "created_at", "churned_at"]
    customers = wh.customers.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    billing = wh.billing.groupBy(
        "customer_id", "monthly_charges", "total_charges", "contract_months_remaining"
    ).agg(F.count(F.lit(1)).alias("_b"))
    tickets = wh.support_tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_s_rows"),
        F.count("ticket_id").alias("_s_ids"),
        F.count(F.when(F.col("escalated"), F.lit(1))).alias("_s_esc"),
    )
    recent_logins = wh.login_sessions.filter(F.col("created_at") >= _days_before(as_of, 30))
    per_session = recent_logins.groupBy("customer_id", "session_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("session_duration_mins").alias("_dur_sum"),
        F.count("session_duration_mins").alias("_dur_n"),
        F.max("created_at").alias("_last"),
    )
    logins = per_session.groupBy("customer_id").agg(
        F.sum("_rows").alias("_l_rows"),
        F.count("session_id").alias("_l_sessions"),
        F.sum("_dur_sum").alias("_dur_sum"),
        F.sum("_dur_n").alias("_dur_n"),
        F.max("_last").alias("last_activity_at"),
    )
    txns = (
        wh.customer_transactions.filter(F.col("created_at") >= _days_before(as_of, 90))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_t_rows"),
            F.count("transaction_id").alias("_t_ids"),
            F.sum(F.col("amount").cast("decimal(18,2)")).alias("_t_sum"),
        )
    )
    nps = wh.nps_responses.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n_rows"), F.avg("score").alias("nps_score")
    )
    j = (
        customers.join(billing, "customer_id", "left")
        .join(tickets, "customer_id", "left")
        .join(logins, "customer_id", "left")
        .join(txns, "customer_id", "left")
        .join(nps, "customer_id", "left")
    )

    def at_least_one(c: str):
        return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)).cast("long")

    base = F.col("_c") * F.coalesce(F.col("_b"), F.lit(1))
    s, l_, t, n = at_least_one("_s_rows"), at_least_one("_l_rows"), at_least_one("_t_rows"), at_least_one("_n_rows")
    zero = F.lit(0).cast("long")
    spend_mult = (base * s * l_ * n).cast("decimal(20,0)")
    return j.select(
        "customer_id",
        *CATEGORY_COLUMNS,
        months_between_calendar(F.col("created_at"), as_of).alias("tenure_months"),
        "monthly_charges",
        "total_charges",
        "contract_months_remaining",
        (base * F.coalesce("_s_ids", zero) * l_ * t * n).cast("long").alias("num_support_calls"),
        (base * F.coalesce("_s_esc", zero) * l_ * t * n).cast("long").alias("support_escalations"),
        F.coalesce("_l_sessions", zero).cast("long").alias("num_logins_30d"),
        F.when(F.col("_dur_n") > 0, F.col("_dur_sum") / F.col("_dur_n")).alias("avg_session_duration_mins"),
        "last_activity_at",
        F.datediff(F.lit(as_of.date()), F.to_date("last_activity_at")).cast("int").alias("days_since_last_activity"),
        (base * F.coalesce("_t_ids", zero) * s * l_ * n).cast("long").alias("num_transactions_90d"),
        (F.col("_t_sum") * spend_mult).cast("double").alias("total_spend_90d"),
        "nps_score",
        churn_label(F.col("churned_at"), as_of).alias("churned"),
    )
