"""Streaming transformations of the activity tables.

Copies are removed by Spark's streaming de-duplication (state kept in the
checkpoint), and running totals are kept by streaming aggregations whose
partial aggregates combine map-side, so a hot account costs one partial row
per task and micro-batch.  Outputs are update-mode rows carrying full
totals per key, merged into keyed tables by ``sinks.KeyedUpsert``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.constants import CATEGORY_VALUES
from churnscope.functions.columns import canonical_category

ENGAGEMENT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("n_sessions", T.LongType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("avg_session_duration_mins", T.DoubleType()),
        T.StructField("first_activity_at", T.TimestampNTZType()),
        T.StructField("last_activity_at", T.TimestampNTZType()),
    ]
)


def engagement_rollup(logins: DataFrame) -> DataFrame:
    """Per-customer sessions, records, mean duration and activity span, as a running aggregate.

    Records count once per (session_id, created_at) and sessions once per
    session_id.  Both are remembered for good rather than within a watermark,
    so a copy, or a file older than those already read, may turn up at any time.
    """
    records = logins.dropDuplicates(["session_id", "created_at"]).select(
        "customer_id",
        F.lit(1).alias("_record"),
        F.lit(0).alias("_session"),
        "session_duration_mins",
        "created_at",
    )
    sessions = logins.dropDuplicates(["session_id"]).select(
        "customer_id",
        F.lit(0).alias("_record"),
        F.lit(1).alias("_session"),
        F.lit(None).cast("double").alias("session_duration_mins"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    agg = records.unionByName(sessions).groupBy("customer_id").agg(
        F.sum("_session").cast("long").alias("n_sessions"),
        F.sum("_record").cast("long").alias("n_records"),
        F.sum("session_duration_mins").alias("_dur"),
        F.count("session_duration_mins").alias("_dur_n"),
        F.min("created_at").alias("first_activity_at"),
        F.max("created_at").alias("last_activity_at"),
    )
    return agg.select(
        "customer_id",
        "n_sessions",
        "n_records",
        F.when(F.col("_dur_n") > 0, F.col("_dur") / F.col("_dur_n")).alias("avg_session_duration_mins"),
        "first_activity_at",
        "last_activity_at",
    )


TICKET_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("num_support_calls", T.LongType()),
        T.StructField("support_escalations", T.LongType()),
        T.StructField("last_ticket_at", T.TimestampNTZType()),
    ]
)


def ticket_counts(tickets: DataFrame) -> DataFrame:
    """Running ticket and escalation counts per customer; each ticket id counted once ever."""
    distinct = tickets.dropDuplicates(["ticket_id"])
    return distinct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_support_calls"),
        F.count_if(F.coalesce(F.col("escalated"), F.lit(False))).alias("support_escalations"),
        F.max("created_at").alias("last_ticket_at"),
    )


SPEND_SCHEMA = T.StructType(
    [
        T.StructField("txn_date", T.DateType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("n_transactions", T.LongType()),
        T.StructField("gross_amount", T.DecimalType(18, 2)),
        T.StructField("refunds", T.DecimalType(18, 2)),
    ]
)


def daily_spend(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Daily purchases and refunds per customer segment; each transaction id counted once ever.

    ``customers`` is a static table: one row per customer with its
    canonical segment, joined to every micro-batch.
    """
    segments = customers.select("customer_id", "customer_segment").distinct().select(
        "customer_id",
        canonical_category(F.col("customer_segment"), CATEGORY_VALUES["customer_segment"]).alias("customer_segment"),
    )
    distinct = transactions.dropDuplicates(["transaction_id"])
    joined = distinct.join(segments, "customer_id", "left")
    amount = F.col("amount").cast("decimal(18,2)")
    zero = F.lit(0).cast("decimal(18,2)")
    return joined.groupBy(F.to_date("created_at").alias("txn_date"), "customer_segment").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), zero).cast("decimal(18,2)").alias("gross_amount"),
        F.coalesce(F.sum(F.when(amount < 0, -amount)), zero).cast("decimal(18,2)").alias("refunds"),
    )


DAILY_ACTIVE_SCHEMA = T.StructType(
    [
        T.StructField("activity_date", T.DateType()),
        T.StructField("active_customers", T.LongType()),
        T.StructField("sessions", T.LongType()),
    ]
)


def counting_activity(logins: DataFrame, close_after: _dt.timedelta = _dt.timedelta(hours=48)) -> DataFrame:
    """Login rows that count for their UTC day: arrived at most ``close_after`` after the day ended."""
    day = F.to_date("created_at")
    close_at = F.date_add(day, 1).cast("timestamp_ntz") + F.lit(close_after)
    return logins.select(
        day.alias("activity_date"),
        "customer_id",
        "session_id",
        "ingested_at",
        close_at.alias("close_at"),
    ).filter(F.col("ingested_at") <= F.col("close_at"))


def daily_active_pairs(logins: DataFrame, close_after: _dt.timedelta = _dt.timedelta(hours=48)) -> DataFrame:
    """New distinct (day, customer) and (day, session) pairs among counting rows.

    Whether a row counts depends on its own arrival time alone, and seen pairs
    are remembered for good, so the order in which files are read is free.
    Rows are exploded to one pair per customer and one per session, so the
    state is spread by id and a hot account does not concentrate it.
    """
    customer = F.struct(F.lit("c").alias("kind"), F.col("customer_id").alias("id"))
    session = F.struct(F.lit("s").alias("kind"), F.col("session_id").cast("string").alias("id"))
    pairs = counting_activity(logins, close_after).select(
        "activity_date", "ingested_at", "close_at", F.explode(F.array(customer, session)).alias("p")
    )
    return pairs.select("activity_date", "ingested_at", "close_at", "p.kind", "p.id").dropDuplicates(
        ["activity_date", "kind", "id"]
    )


DAILY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("activity_date", T.DateType()),
        T.StructField("active_customers", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("close_at", T.TimestampNTZType()),
        T.StructField("closed_in_batch", T.LongType()),
        T.StructField("max_arrival", T.TimestampNTZType()),
    ]
)


def merge_daily_counts(current: DataFrame | None, batch_pairs: DataFrame, batch_id: int) -> DataFrame:
    """Add a micro-batch of new pairs to the per-day counts and close days whose time has passed.

    A day closes in the first batch after which some row arrived later than
    the day's close time; ``closed_in_batch`` records that batch.  Rows that
    arrived in time but are read after their day was closed open it again, so
    that it closes with the right counts.  The table has one row per day.
    """
    add = batch_pairs.groupBy("activity_date").agg(
        F.count_if(F.col("kind") == "c").alias("_c"),
        F.count_if(F.col("kind") == "s").alias("_s"),
        F.max("close_at").alias("_close"),
        F.max("ingested_at").alias("_arr"),
    )
    if current is None:
        current = batch_pairs.sparkSession.createDataFrame([], DAILY_STATE_SCHEMA)
    latest = F.greatest(current.agg(F.max("max_arrival")).scalar(), add.agg(F.max("_arr")).scalar())
    merged = current.join(add, "activity_date", "full").select(
        "activity_date",
        (F.coalesce("active_customers", F.lit(0)) + F.coalesce("_c", F.lit(0))).cast("long").alias("active_customers"),
        (F.coalesce("sessions", F.lit(0)) + F.coalesce("_s", F.lit(0))).cast("long").alias("sessions"),
        F.coalesce("close_at", "_close").alias("close_at"),
        F.when(F.col("_c").isNull(), F.col("closed_in_batch")).alias("closed_in_batch"),
        latest.alias("max_arrival"),
    )
    closes = F.when(F.col("max_arrival") > F.col("close_at"), F.lit(batch_id).cast("long"))
    return merged.withColumn("closed_in_batch", F.coalesce("closed_in_batch", closes))
