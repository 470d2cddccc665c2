"""Streaming jobs: multi-batch arrival, copies across batches and restarts, against batch SQL."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnscope.plans import streams as S
from churnscope.plans import streams_sql as Q
from churnscope.sources.warehouse import read_table
from churnscope.streaming import rollups as R
from churnscope.streaming.sinks import KeyedUpsert, run_until_caught_up
from churnscope.streaming.sources import read_stream
from compare import assert_same_rows, rows_of_duck, rows_of_spark


def _split_by_arrival(spark, src, dst, table, order_col, parts=4, copies_from_first=25):
    """Write ``table`` as ``parts`` files in arrival order, with copies of early rows in a later file."""
    df = read_table(spark, src, table)
    bucketed = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col, *df.columns[:2])))
    early = bucketed.filter("_b = 1").limit(copies_from_first).withColumn("_b", F.lit(parts))
    allrows = bucketed.unionByName(early)
    folder = os.path.join(dst, f"{table}.parquet")
    for b in range(1, parts + 1):
        allrows.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def arrivals(spark, small_dir, tmp_path_factory):
    dst = str(tmp_path_factory.mktemp("arrivals"))
    for table, order_col in [
        ("login_sessions", "ingested_at"),
        ("support_tickets", "created_at"),
        ("customer_transactions", "created_at"),
    ]:
        _split_by_arrival(spark, small_dir, dst, table, order_col)
    read_table(spark, small_dir, "customers").write.parquet(os.path.join(dst, "customers.parquet"))
    con = duckdb.connect()
    for table in ["login_sessions", "support_tickets", "customer_transactions", "customers"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{dst}/{table}.parquet/*.parquet')")
    return dst, con


CASES = [
    ("login_sessions", R.engagement_rollup, R.ENGAGEMENT_SCHEMA, ["customer_id"], Q.STREAM_ENGAGEMENT_SQL),
    ("support_tickets", R.ticket_counts, R.TICKET_SCHEMA, ["customer_id"], Q.STREAM_TICKET_COUNTS_SQL),
]


@pytest.mark.parametrize("table,build,schema,keys,sql", CASES, ids=["engagement", "tickets"])
def test_batches_and_late_copies(spark, arrivals, tmp_path, table, build, schema, keys, sql):
    location, con = arrivals
    sink = KeyedUpsert(str(tmp_path / "table"), keys, schema)
    stream = build(read_stream(spark, location, table, max_files_per_trigger=1))
    run_until_caught_up(stream, sink, str(tmp_path / "checkpoint"))
    assert_same_rows(rows_of_spark(sink.read(spark)), rows_of_duck(con, sql))
    # a second run over the same files changes nothing
    run_until_caught_up(build(read_stream(spark, location, table, max_files_per_trigger=1)), sink, str(tmp_path / "checkpoint"))
    assert_same_rows(rows_of_spark(sink.read(spark)), rows_of_duck(con, sql))


def test_daily_spend_with_static_customers(spark, arrivals, tmp_path):
    location, con = arrivals
    got = S.stream_daily_spend(spark, location, base=str(tmp_path))
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, Q.STREAM_DAILY_SPEND_SQL))


def test_daily_active_closes_days_once(spark, arrivals, tmp_path):
    location, con = arrivals
    open_days = S.stream_daily_active_customers(spark, location, base=str(tmp_path), input_ended=False, files_per_batch=1)
    assert open_days.count() > 0
    got = S.stream_daily_active_customers(spark, location, base=str(tmp_path), files_per_batch=1)
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, Q.STREAM_DAILY_ACTIVE_SQL))
    assert open_days.count() < got.count()
    written = spark.read.parquet(str(tmp_path / "table" / "closed"))
    assert written.select("batch_id").distinct().count() > 1
    assert written.count() == got.count()  # no day is written out twice


def test_older_files_after_newer_ones(spark, small_dir, tmp_path):
    """A backfill that turns up after the stream has moved on is merged, not dropped."""
    location = str(tmp_path / "data")
    folder = os.path.join(location, "login_sessions.parquet")
    logins = read_table(spark, small_dir, "login_sessions")
    newer = F.col("ingested_at") >= F.lit("2024-10-01").cast("timestamp_ntz")
    logins.filter(newer).coalesce(1).write.parquet(folder)
    jobs = [(S.stream_engagement_rollup, Q.STREAM_ENGAGEMENT_SQL), (S.stream_daily_active_customers, Q.STREAM_DAILY_ACTIVE_SQL)]
    for job, _ in jobs:
        job(spark, location, base=str(tmp_path / job.__name__))
    logins.filter(~newer).coalesce(1).write.mode("append").parquet(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW login_sessions AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    for job, sql in jobs:
        assert_same_rows(rows_of_spark(job(spark, location, base=str(tmp_path / job.__name__))), rows_of_duck(con, sql))


def test_restart_after_new_files(spark, small_dir, tmp_path):
    """Stop after part of the input, add the rest, restart: same totals as one run."""
    location = str(tmp_path / "data")
    folder = os.path.join(location, "support_tickets.parquet")
    tickets = read_table(spark, small_dir, "support_tickets")
    first = tickets.filter(F.col("created_at") < F.lit("2024-01-01").cast("timestamp_ntz"))
    second = tickets.filter(F.col("created_at") >= F.lit("2024-01-01").cast("timestamp_ntz"))
    first.coalesce(1).write.parquet(folder)
    base = str(tmp_path / "job")
    S.stream_ticket_counts(spark, location, base=base)
    second.unionByName(first.limit(10)).coalesce(1).write.mode("append").parquet(folder)  # copies arrive again
    got = S.stream_ticket_counts(spark, location, base=base)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW support_tickets AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, Q.STREAM_TICKET_COUNTS_SQL))


def test_stream_scores_equal_batch_scores(spark, small_dir, tmp_path):
    from churnscope.plans import models as PM

    model_dir = str(tmp_path / "models")
    PM.train_boosted_trees(spark, small_dir, model_dir=model_dir)
    batch = PM.score_customers(spark, small_dir, model_dir=model_dir, score_log=str(tmp_path / "log"))
    streamed = S.stream_score_profiles(spark, small_dir, base=str(tmp_path / "stream"), model_dir=model_dir)
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(batch), rel=1e-12)


def test_compaction_keeps_newest_rows(spark, arrivals, tmp_path):
    location, con = arrivals
    sink = KeyedUpsert(str(tmp_path / "table"), ["customer_id"], R.TICKET_SCHEMA, compact_every=2)
    stream = R.ticket_counts(read_stream(spark, location, "support_tickets", max_files_per_trigger=1))
    run_until_caught_up(stream, sink, str(tmp_path / "checkpoint"))
    from churnscope.sources.versioned import VersionedTable

    snapshots = VersionedTable(spark, str(tmp_path / "table" / "snapshot")).history()
    assert [h["batch_id"] for h in snapshots] == [1, 3]
    assert_same_rows(rows_of_spark(sink.read(spark)), rows_of_duck(con, Q.STREAM_TICKET_COUNTS_SQL))
