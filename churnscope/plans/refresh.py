"""The feature table kept current from new files alone.

Between runs, a run keeps the rows that can still matter: logins of the last 30 days and
each customer's latest one before, purchases of the last 90 days, current billing,
and tickets and survey answers without their texts.  The next run adds the files that
have arrived since and builds the features from those rows, so it never reads the
history again.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.constants import AS_OF
from churnscope.functions.columns import ts_literal
from churnscope.operators import rollups
from churnscope.session import job_dir, location_key, run_concurrently
from churnscope.sources.schemas import TABLES
from churnscope.sources.versioned import VersionedTable
from churnscope.sources.warehouse import Warehouse, read_table, source_files

COLUMNS = {
    "billing": ["customer_id", "updated_at", "monthly_charges", "total_charges", "contract_months_remaining"],
    "support_tickets": ["customer_id", "created_at", "ticket_id", "escalated"],
    "login_sessions": ["customer_id", "created_at", "session_id", "session_duration_mins"],
    "customer_transactions": ["customer_id", "created_at", "transaction_id", "amount"],
    "nps_responses": ["customer_id", "responded_at", "response_id", "score"],
}
WINDOW_DAYS = {"billing": 0, "login_sessions": 30, "customer_transactions": 90}


def still_needed(name: str, rows: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The rows of a table that can change a feature at ``as_of`` or later, copies removed."""
    if name not in WINDOW_DAYS:
        return rows.distinct()
    at = COLUMNS[name][1]
    recent = F.col(at) >= ts_literal(as_of - _dt.timedelta(days=WINDOW_DAYS[name]))
    kept = rows.filter(recent).distinct()
    if name == "customer_transactions":
        return kept
    latest = rows.filter(~recent).groupBy("customer_id").agg(F.max_by(F.struct(*rows.columns), at).alias("row"))
    return kept.union(latest.select("row.*"))


def _unread_files(files: DataFrame, known: DataFrame) -> dict[str, list[str]] | None:
    """Paths per table of the files that are not ``known``; None if a known one has changed or is gone."""
    if not known.join(files, files.columns, "left_anti").isEmpty():
        return None
    unread: dict[str, list[str]] = {name: [] for name in COLUMNS}
    for row in files.join(known, files.columns, "left_anti").collect():
        unread[row.table].append(row.path)
    return unread


def refresh_feature_table(spark: SparkSession, table_path: str, location: str, as_of: _dt.datetime) -> DataFrame:
    """One scheduled run: take in what has arrived, then bring every customer's features to ``as_of``.

    Customers that left the source are dropped.  A run becomes visible, with its as-of
    time and the rows kept for the next one, by a single commit record: one that stops
    before leaves the previous run in force, and a repeated run gives the same table.
    All files are read on the first run, when an earlier file has changed, and when
    ``as_of`` lies before that of the last run.
    """
    table = VersionedTable(spark, table_path)
    last = table.current_info()
    files = source_files(spark, location, list(COLUMNS))
    unread = None
    if last.get("rows") and last["as_of"] <= as_of.isoformat():
        unread = _unread_files(files, spark.read.parquet(f"{last['rows']}/files"))

    def arrived(name: str) -> DataFrame:
        if unread is None:
            return read_table(spark, location, name).select(COLUMNS[name])
        rows = spark.read.parquet(f"{last['rows']}/{name}")
        if unread[name]:
            rows = rows.union(spark.read.schema(TABLES[name]).parquet(*unread[name]).select(COLUMNS[name]))
        return rows

    kept = f"{table_path}/rows/{uuid.uuid4().hex}"
    writes = {name: lambda name=name: still_needed(name, arrived(name), as_of).write.parquet(f"{kept}/{name}") for name in COLUMNS}
    run_concurrently({**writes, "files": lambda: files.write.parquet(f"{kept}/files")})
    rows = {name: spark.read.parquet(f"{kept}/{name}") for name in COLUMNS}
    features = rollups.feature_base(Warehouse(customers=read_table(spark, location, "customers"), **rows), as_of)
    n_read = None if unread is None else sum(map(len, unread.values()))
    return table.commit(features, {"as_of": as_of.isoformat(), "rows": kept, "new_files": n_read})


def refresh_feature_base_incremental(
    spark: SparkSession, location: str, as_of: _dt.datetime = AS_OF, table: str | None = None
) -> DataFrame:
    """Run the scheduled feature refresh once at ``as_of`` against the maintained table."""
    return refresh_feature_table(spark, table or f"{job_dir(spark, 'feature_table')}/{location_key(location)}", location, as_of)
