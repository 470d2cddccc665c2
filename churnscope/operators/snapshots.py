"""Customer features at several past dates, as they could be known then.

Every roll-up reads and shuffles its table once, whatever the number of dates: the
records of a customer are aggregated into one set of columns per date.  The dates
become rows only after the joins, when one row per customer is left.

A record counts for a date if it happened by then; a login record must also have
arrived by then.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.constants import CATEGORY_COLUMNS
from churnscope.functions.columns import date_literal, flag, months_between_calendar, ts_literal
from churnscope.operators.rollups import FEATURE_BASE_COLUMNS, distinct_customers
from churnscope.sources.warehouse import Warehouse

BILLING = ["monthly_charges", "total_charges", "contract_months_remaining"]
FORECAST_COLUMNS = ["snapshot_date", *FEATURE_BASE_COLUMNS[:-1], "churns_next_quarter"]


def _per_date(dates: list[_dt.datetime], columns: Callable[[Column, _dt.datetime], dict[str, Column]]) -> list[Column]:
    """The columns of every date, named ``<name>_<place of the date>``."""
    return [c.alias(f"{name}_{i}") for i, date in enumerate(dates) for name, c in columns(ts_literal(date), date).items()]


def _since(date: _dt.datetime, days: int) -> Column:
    return ts_literal(date - _dt.timedelta(days=days))


def billing_at(billing: DataFrame, dates: list[_dt.datetime]) -> DataFrame:
    """Each customer's billing version in force on each date."""
    dated = lambda by, c: F.when(F.col("updated_at") <= by, F.col(c))
    return billing.filter(F.col("updated_at") <= ts_literal(max(dates))).groupBy("customer_id").agg(
        *_per_date(dates, lambda by, _: {c: F.max_by(c, dated(by, "updated_at")) for c in BILLING})
    )


def support_at(tickets: DataFrame, dates: list[_dt.datetime]) -> DataFrame:
    """Distinct tickets and escalated tickets up to each date."""
    per_ticket = tickets.filter(F.col("created_at") <= ts_literal(max(dates))).groupBy("customer_id", "ticket_id").agg(
        F.min("created_at").alias("at"), F.max(F.coalesce("escalated", F.lit(False))).alias("escalated")
    )
    return per_ticket.groupBy("customer_id").agg(*_per_date(dates, lambda by, _: {
        "num_support_calls": F.count_if(F.col("at") <= by),
        "support_escalations": F.count_if((F.col("at") <= by) & F.col("escalated")),
    }))


def engagement_at(logins: DataFrame, dates: list[_dt.datetime], days: int = 30) -> DataFrame:
    """Recent sessions, their mean duration and the last activity, from the records that had arrived by each date.

    Records are reduced per session first, so that an account with very many of them
    is spread over tasks.
    """
    last = ts_literal(max(dates))
    records = (
        logins.filter((F.col("created_at") <= last) & (F.col("ingested_at") <= last))
        .repartition("customer_id", "session_id")
        .groupBy("customer_id", "session_id", "created_at")
        .agg(F.min("ingested_at").alias("arrived"), F.first("session_duration_mins", ignorenulls=True).alias("minutes"))
    )

    def session(by: Column, date: _dt.datetime) -> dict[str, Column]:
        known = (F.col("created_at") <= by) & (F.col("arrived") <= by)
        recent = known & (F.col("created_at") >= _since(date, days))
        return {
            "sessions": F.max(flag(recent)),
            "minutes": F.sum(F.when(recent, F.col("minutes"))),
            "timed": F.count(F.when(recent, F.col("minutes"))),
            "last_activity_at": F.max(F.when(known, F.col("created_at"))),
        }

    per_session = records.groupBy("customer_id", "session_id").agg(*_per_date(dates, session))
    totals = [
        total(f"{name}_{i}").alias(f"{name}_{i}")
        for i in range(len(dates))
        for name, total in {"sessions": F.sum, "minutes": F.sum, "timed": F.sum, "last_activity_at": F.max}.items()
    ]
    return per_session.groupBy("customer_id").agg(*totals)


def transactions_at(transactions: DataFrame, dates: list[_dt.datetime], days: int = 90) -> DataFrame:
    """Distinct recent transactions and their exact total before each date."""
    window = (F.col("created_at") >= _since(min(dates), days)) & (F.col("created_at") <= ts_literal(max(dates)))
    per_transaction = transactions.filter(window).groupBy("customer_id", "transaction_id").agg(
        F.min("created_at").alias("at"), F.first("amount", ignorenulls=True).cast("decimal(18,2)").alias("amount")
    )

    def recent(by: Column, date: _dt.datetime) -> dict[str, Column]:
        inside = (F.col("at") >= _since(date, days)) & (F.col("at") <= by)
        return {"num_transactions_90d": F.count_if(inside), "total_spend_90d": F.sum(F.when(inside, F.col("amount"))).cast("double")}

    return per_transaction.groupBy("customer_id").agg(*_per_date(dates, recent))


def nps_at(responses: DataFrame, dates: list[_dt.datetime]) -> DataFrame:
    """Mean survey score of the answers given by each date."""
    per_response = responses.filter(F.col("responded_at") <= ts_literal(max(dates))).groupBy("customer_id", "response_id").agg(
        F.min("responded_at").alias("at"), F.first("score", ignorenulls=True).alias("score")
    )
    return per_response.groupBy("customer_id").agg(*_per_date(dates, lambda by, _: {"nps_score": F.avg(F.when(F.col("at") <= by, F.col("score")))}))


def open_customer_history(wh: Warehouse, dates: list[_dt.datetime], horizon_months: int = 3) -> DataFrame:
    """One row per date and customer open then: the feature table's columns, and whether the account closed soon after.

    ``churns_next_quarter`` is 1 if it closed within ``horizon_months`` of the date.
    Nothing that happened or arrived after a date enters its features.
    """
    customers = distinct_customers(wh.customers).select("customer_id", *CATEGORY_COLUMNS, "num_products", "created_at", "churned_at")
    joined = (
        customers.filter(F.col("created_at") <= ts_literal(max(dates)))
        .join(billing_at(wh.billing, dates), "customer_id", "left")
        .join(support_at(wh.support_tickets, dates), "customer_id", "left")
        .join(engagement_at(wh.login_sessions, dates), "customer_id", "left")
        .join(transactions_at(wh.customer_transactions, dates), "customer_id", "left")
        .join(nps_at(wh.nps_responses, dates), "customer_id", "left")
    )

    def row(i: int, date: _dt.datetime) -> Column:
        at, seen = ts_literal(date), F.col(f"last_activity_at_{i}")
        count = lambda name: F.coalesce(F.col(f"{name}_{i}"), F.lit(0)).cast("long")
        timed = F.col(f"timed_{i}")
        own = {
            "snapshot_date": date_literal(date),
            "open": (F.col("created_at") <= at) & (F.col("churned_at").isNull() | (F.col("churned_at") > at)),
            "tenure_months": months_between_calendar(F.col("created_at"), date),
            **{name: F.col(f"{name}_{i}") for name in (*BILLING, "total_spend_90d", "nps_score", "last_activity_at")},
            **{name: count(name) for name in ("num_support_calls", "support_escalations", "num_transactions_90d")},
            "num_logins_30d": count("sessions"),
            "avg_session_duration_mins": F.when(timed > 0, F.col(f"minutes_{i}") / timed),
            "days_since_last_activity": F.datediff(date_literal(date), F.to_date(seen)),
            "churns_next_quarter": flag(F.col("churned_at") <= F.add_months(date_literal(date), horizon_months).cast("timestamp_ntz")),
        }
        return F.struct(*(c.alias(name) for name, c in own.items()))

    rows = joined.select("customer_id", *CATEGORY_COLUMNS, "num_products", F.explode(F.array(*(row(i, d) for i, d in enumerate(dates)))).alias("at"))
    return rows.filter("at.open").select("customer_id", *CATEGORY_COLUMNS, "num_products", "at.*").select(*FORECAST_COLUMNS)
