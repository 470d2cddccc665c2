"""Streaming jobs: run each stream until it has caught up, then return its result table.

Every job keeps its state in a checkpoint folder and its result in a keyed
table; calling a job again resumes from the checkpoint, processes only new
files, and leaves the result unchanged when nothing new arrived.  By default
both live under ``streams/<job>/<table folder>`` in the shared folder.  A
micro-batch takes at most ``files_per_batch`` files, which bounds the work
that a first run over a long history, or a restart, has to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.ml import models as M
from churnscope.operators import profiles as P
from churnscope.session import job_dir, location_key
from churnscope.sources.versioned import VersionedTable
from churnscope.sources.warehouse import read_table
from churnscope.streaming import rollups as R
from churnscope.streaming.sinks import KeyedUpsert, last_batch, read_batches, run_until_caught_up
from churnscope.streaming.sources import read_stream

FILES_PER_BATCH = 1000


def _base(spark: SparkSession, job: str, location: str, base: str | None) -> str:
    return base or f"{job_dir(spark, 'streams')}/{job}/{location_key(location)}"


def stream_engagement_rollup(
    spark: SparkSession, location: str, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Per-customer login totals kept current from the login stream."""
    root = _base(spark, "engagement", location, base)
    sink = KeyedUpsert(f"{root}/table", ["customer_id"], R.ENGAGEMENT_SCHEMA)
    stream = R.engagement_rollup(read_stream(spark, location, "login_sessions", files_per_batch))
    run_until_caught_up(stream, sink, f"{root}/checkpoint")
    return sink.read(spark)


def stream_ticket_counts(
    spark: SparkSession, location: str, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Running ticket and escalation counts per customer from the ticket stream."""
    root = _base(spark, "tickets", location, base)
    sink = KeyedUpsert(f"{root}/table", ["customer_id"], R.TICKET_SCHEMA)
    stream = R.ticket_counts(read_stream(spark, location, "support_tickets", files_per_batch))
    run_until_caught_up(stream, sink, f"{root}/checkpoint")
    return sink.read(spark)


def stream_daily_spend(
    spark: SparkSession, location: str, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Daily purchase and refund totals per segment from the transaction stream."""
    root = _base(spark, "daily_spend", location, base)
    sink = KeyedUpsert(f"{root}/table", ["txn_date", "customer_segment"], R.SPEND_SCHEMA)
    transactions = read_stream(spark, location, "customer_transactions", files_per_batch)
    stream = R.daily_spend(transactions, read_table(spark, location, "customers"))
    run_until_caught_up(stream, sink, f"{root}/checkpoint")
    return sink.read(spark)


class _DailyCounts:
    """foreachBatch sink keeping counts per day and writing each day out when it is closed.

    ``days`` holds the running counts, added to once per batch id; ``closed``
    receives the days that a batch closes.  A day is written again only if
    rows that arrived in time are read after it was closed; the later row holds.
    """

    SCHEMA = T.StructType(
        R.DAILY_ACTIVE_SCHEMA.fields + [T.StructField("batch_id", T.LongType()), T.StructField("at_end", T.IntegerType())]
    )

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        days = VersionedTable(batch.sparkSession, f"{self.path}/days")
        if batch_id > last_batch(days):
            days.commit(R.merge_daily_counts(days.read(R.DAILY_STATE_SCHEMA), batch, batch_id), {"batch_id": batch_id})
        self._write_out(days.read(R.DAILY_STATE_SCHEMA).filter(F.col("closed_in_batch") == batch_id), batch_id, 0)

    def _write_out(self, closed: DataFrame, batch_id: int, at_end: int) -> None:
        closed.select(*R.DAILY_ACTIVE_SCHEMA.names).coalesce(1).write.mode("append").parquet(
            f"{self.path}/closed/batch_id={batch_id}/at_end={at_end}"
        )

    def close_open_days(self, spark: SparkSession) -> None:
        """The input has ended: no day is waited for any longer."""
        days = VersionedTable(spark, f"{self.path}/days")
        current, last = days.read(R.DAILY_STATE_SCHEMA), last_batch(days)
        if current is None or current.filter(F.col("closed_in_batch").isNull()).isEmpty():
            return
        self._write_out(current.filter(F.col("closed_in_batch").isNull()), last, 1)
        days.commit(current.fillna(last, ["closed_in_batch"]), {"batch_id": last})

    def read(self, spark: SparkSession) -> DataFrame:
        rows, order = read_batches(spark, f"{self.path}/closed", self.SCHEMA), F.struct("batch_id", "at_end")
        return rows.groupBy("activity_date").agg(
            F.max_by("active_customers", order).alias("active_customers"), F.max_by("sessions", order).alias("sessions")
        )


def stream_daily_active_customers(
    spark: SparkSession,
    location: str,
    base: str | None = None,
    input_ended: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Daily active customers and sessions of every closed day; a day closes 48 hours after it ends.

    The end of the input closes the days still open.  A scheduled run that
    expects more files passes ``input_ended=False`` and leaves them open.
    """
    root = _base(spark, "daily_active", location, base)
    sink = _DailyCounts(f"{root}/table")
    pairs = R.daily_active_pairs(read_stream(spark, location, "login_sessions", files_per_batch))
    run_until_caught_up(pairs, sink, f"{root}/checkpoint", output_mode="append")
    if input_ended:
        sink.close_open_days(spark)
    return sink.read(spark).orderBy("activity_date")


class _ScoreBatches:
    """foreachBatch sink scoring new customers with a model loaded once per run."""

    def __init__(self, model: M.TrainedModel, path: str):
        self.model = model
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        clean = P.ingest_profiles(batch)
        engineered = P.engineer_features(clean, self.model.high_spender_threshold)
        scored = M.scores_with_tiers(self.model.score(engineered))
        scored.write.mode("append").parquet(f"{self.path}/batch_id={batch_id}")


def stream_score_profiles(
    spark: SparkSession,
    location: str,
    base: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score wide-table rows as they arrive with the saved boosted-tree model."""
    from churnscope.plans.models import DEFAULT_SEED, _model_path

    root = _base(spark, "scoring", location, base)
    model = M.load_model(spark, _model_path(spark, location, M.BOOSTED_TREES, model_dir, DEFAULT_SEED))
    stream = read_stream(spark, location, "customer_profiles", files_per_batch).dropDuplicates(["customer_id"])
    sink = _ScoreBatches(model, f"{root}/table")
    run_until_caught_up(stream, sink, f"{root}/checkpoint", output_mode="append")
    schema = T.StructType.fromDDL("customer_id string, churn_probability double, churn_risk_tier string")
    # a batch replayed after a stop has written its rows twice
    return read_batches(spark, f"{root}/table", schema).dropDuplicates(["customer_id"])
