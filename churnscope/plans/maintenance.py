"""Table maintenance jobs: validation with quarantine, current billing, segment loads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.constants import AS_OF, CATEGORY_COLUMNS, CATEGORY_VALUES
from churnscope.functions.columns import canonical_category, ts_literal
from churnscope.session import job_dir, location_key, run_concurrently
from churnscope.sources.schemas import BILLING, CUSTOMER_SEGMENTS
from churnscope.sources.versioned import VersionedTable
from churnscope.sources.warehouse import read_table


# ---------------------------------------------------------------- validation

_DATE_COLUMN = {
    "billing": "updated_at",
    "support_tickets": "created_at",
    "login_sessions": "created_at",
    "customer_transactions": "created_at",
    "nps_responses": "responded_at",
    "churn_predictions": "scored_at",
}


def _checks(table: str) -> dict[str, Column]:
    """Row-level checks of one table (besides exact copies and orphans)."""
    c = F.col
    checks: dict[str, Column] = {}
    if table in _DATE_COLUMN:
        checks["after_as_of"] = c(_DATE_COLUMN[table]) > ts_literal(AS_OF)
    if table == "billing":
        checks["null_measure"] = c("monthly_charges").isNull() | c("total_charges").isNull()
        checks["out_of_range"] = c("monthly_charges") < 0
    elif table == "customer_transactions":
        checks["null_measure"] = c("amount").isNull()
    elif table == "login_sessions":
        checks["null_measure"] = c("session_duration_mins").isNull()
        checks["out_of_range"] = c("session_duration_mins") < 0
    elif table == "nps_responses":
        checks["null_measure"] = c("score").isNull()
        checks["out_of_range"] = (c("score") < 0) | (c("score") > 10)
    elif table == "churn_predictions":
        checks["null_measure"] = c("churn_probability").isNull()
        checks["out_of_range"] = (c("churn_probability") < 0) | (c("churn_probability") > 1)
    elif table == "customers":
        bad = [
            c(col).isNotNull() & canonical_category(c(col), CATEGORY_VALUES[col]).isNull() for col in CATEGORY_COLUMNS
        ]
        any_bad = bad[0]
        for b in bad[1:]:
            any_bad = any_bad | b
        checks["bad_category"] = any_bad
        checks["churn_before_signup"] = c("churned_at") < c("created_at")
    return checks


CHECK_ORDER = ["exact_copy", "orphan_customer", "after_as_of", "null_measure", "out_of_range", "bad_category",
               "churn_before_signup"]
VALIDATED_TABLES = ["customers", "billing", "support_tickets", "login_sessions", "customer_transactions",
                    "nps_responses", "churn_predictions"]


def _check_names(table: str) -> list[str]:
    names = set(_checks(table))
    if table != "customers":
        names.add("orphan_customer")
    return [n for n in CHECK_ORDER if n in names and n != "exact_copy"]


def flag_rows(df: DataFrame, table: str, known_ids: DataFrame | None) -> DataFrame:
    """Distinct rows of ``table`` with their copy count and the checks they fail.

    Exact copies are found by grouping on every column; the other checks
    run once per distinct row.  Orphans are found with a join against the
    distinct customer ids.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    checks = _checks(table)
    if known_ids is not None:
        distinct = distinct.join(known_ids.withColumn("_known", F.lit(True)), "customer_id", "left")
        checks["orphan_customer"] = F.col("_known").isNull()
    names = _check_names(table)
    failed = F.filter(
        F.array(*[F.when(F.coalesce(checks[n], F.lit(False)), F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )
    return distinct.withColumn("failed_checks", failed).select(*cols, "_copies", "failed_checks")


def check_counts(flagged: DataFrame, table: str) -> DataFrame:
    """One row per check of ``table``: rows failing it (surplus copies for exact_copy)."""
    names = _check_names(table)
    counts = flagged.agg(
        F.sum(F.col("_copies") - 1).cast("long").alias("exact_copy"),
        *[F.count_if(F.array_contains("failed_checks", n)).alias(n) for n in names],
    )
    return counts.unpivot([], ["exact_copy", *names], "check", "failing_rows").select(
        F.lit(table).alias("table_name"), "check", F.coalesce(F.col("failing_rows").cast("long"), F.lit(0)).alias("failing_rows")
    )


def validate_warehouse_tables(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Count problems per table and check; quarantine failing rows, keep clean tables.

    Under ``out`` (default: a fresh job folder) each table gets
    ``quarantine/<table>`` (failing distinct rows with their failed checks
    and copy count) and ``clean/<table>`` (distinct rows that pass every
    check).  Returns one row per (table_name, check).
    """
    base = out or job_dir(spark, "validation", unique=True)
    # stored, so that both sides of the orphan joins are plain shuffles: Spark then
    # splits the partition of an account that holds a large share of a table
    read_table(spark, location, "customers").select("customer_id").distinct().write.parquet(f"{base}/_known_ids")
    known = spark.read.parquet(f"{base}/_known_ids")

    def validate(table: str) -> DataFrame:
        df = read_table(spark, location, table)
        flagged = flag_rows(df, table, None if table == "customers" else known)
        flagged.write.parquet(f"{base}/_flagged/{table}")
        stored = spark.read.parquet(f"{base}/_flagged/{table}")
        stored.filter(F.size("failed_checks") > 0).write.parquet(f"{base}/quarantine/{table}")
        stored.filter(F.size("failed_checks") == 0).drop("_copies", "failed_checks").write.parquet(
            f"{base}/clean/{table}"
        )
        return check_counts(stored, table)

    # the tables are independent: their jobs run side by side
    done = run_concurrently({t: (lambda t=t: validate(t)) for t in VALIDATED_TABLES})
    results = [done[t] for t in VALIDATED_TABLES]
    summary = results[0]
    for r in results[1:]:
        summary = summary.unionByName(r)
    summary.coalesce(1).write.parquet(f"{base}/summary")
    return spark.read.parquet(f"{base}/summary")


# ---------------------------------------------------------------- current billing

def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value among current and batch rows.

    Order- and repeat-independent: merging batches in any order, or one
    batch twice, gives the same rows.  ``max_by`` combines map-side, so a
    hot key costs one partial row per task.
    """
    rows = batch.select(*columns) if current is None else current.select(*columns).unionByName(batch.select(*columns))
    others = [c for c in columns if c != key]
    # rows equal in key and order are copies; fixed-width buffers keep this a hash aggregate
    return rows.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in others])


def upsert_billing_batches(spark: SparkSession, table_path: str, batches: list[DataFrame]) -> DataFrame:
    """Merge billing batches into the current-billing table, one committed version per batch."""
    table = VersionedTable(spark, table_path)
    columns = [f.name for f in BILLING.fields]
    result = table.read(BILLING)
    for i, batch in enumerate(batches):
        merged = merge_latest(table.read(BILLING), batch, "customer_id", "updated_at", columns)
        result = table.commit(merged, {"batch": i})
    return result if result is not None else spark.createDataFrame([], BILLING)


def upsert_billing_current(
    spark: SparkSession, location: str, batch_paths: list[str] | None = None, table: str | None = None
) -> DataFrame:
    """Merge the billing change feed into a table with each account's latest version.

    ``batch_paths`` are feed files (default: the billing table under
    ``location`` as one batch); the table lives at ``table`` (default: a
    folder for ``location`` under the shared folder).
    """
    paths = batch_paths or [f"{location.rstrip('/')}/billing.parquet"]
    batches = [spark.read.schema(BILLING).parquet(p) for p in paths]
    path = table or f"{job_dir(spark, 'billing_current')}/{location_key(location)}"
    return upsert_billing_batches(spark, path, batches)


# ---------------------------------------------------------------- segment loads

def load_customer_segments_into(
    spark: SparkSession, table_path: str, batch: DataFrame, load_time: _dt.datetime, seed_table: DataFrame | None = None
) -> DataFrame:
    """Upsert segment assignments keyed by customer_id and stamp them with ``load_time``.

    The table is created (empty, or from ``seed_table``) when absent.  A
    batch with a NULL or repeated customer_id is rejected whole and the
    table is left as it was.
    """
    table = VersionedTable(spark, table_path)
    current = ensure_segment_table(spark, table_path, seed_table)
    check = batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("customer_id").alias("ids"),
        F.count_if(F.col("customer_id").isNull()).alias("nulls"),
    ).first()
    if check["nulls"] or check["n"] != check["ids"]:
        raise ValueError("segment batch rejected: customer_id must be unique and not NULL")
    stamped = batch.select(
        "customer_id",
        F.col("segment_id").cast("int"),
        F.col("segment_label").cast("string"),
        F.col("retention_tactic").cast("string"),
        ts_literal(load_time).alias("scored_at"),
    )
    kept = current.join(stamped.select("customer_id"), "customer_id", "left_anti")
    return table.commit(kept.unionByName(stamped), {"load_time": load_time.isoformat()})


def load_customer_segments(
    spark: SparkSession, location: str, table: str | None = None, load_time: _dt.datetime | None = None
) -> DataFrame:
    """Cluster the customers and load the named assignments into the segment table.

    The table starts as a copy of ``customer_segments`` under ``location``;
    the batch is the output of the segmentation job.
    """
    from churnscope.plans.profiles import profiles_table
    from churnscope.operators.profiles import engineer_features, high_spender_threshold
    from churnscope.ml.segments import segment_customers

    clean = profiles_table(spark, location)
    engineered = engineer_features(clean, high_spender_threshold(clean))
    assignments, _ = segment_customers(engineered)
    path = table or f"{job_dir(spark, 'segments')}/{location_key(location)}"
    stamp = load_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return load_customer_segments_into(spark, path, assignments, stamp, read_table(spark, location, "customer_segments"))


def ensure_segment_table(spark: SparkSession, table_path: str, seed_table: DataFrame | None = None) -> DataFrame:
    """Create the segment table when absent (empty, or from ``seed_table``) and return it."""
    table = VersionedTable(spark, table_path)
    current = table.read(CUSTOMER_SEGMENTS)
    if current is not None:
        return current
    initial = seed_table if seed_table is not None else spark.createDataFrame([], CUSTOMER_SEGMENTS)
    return table.commit(initial.select(*[f.name for f in CUSTOMER_SEGMENTS.fields]), {"created": True})
