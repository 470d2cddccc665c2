"""Writers for tables, dashboard reports and JSON records.

None of them replaces anything: a path that exists is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a scan of the result.

    Reading the written files back cuts the lineage: later steps start from
    the stored table instead of recomputing the plan.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a dashboard report as CSV with a header row.

    Small reports (one row per group) are written as a single file;
    ``single_file=False`` keeps Spark's partitioned output for large lists.
    """
    out = df.coalesce(1) if single_file else df
    out.write.option("header", True).csv(path)


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a one-row result as a single JSON document."""
    df.coalesce(1).write.json(path)


def publish_report(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write a report as CSV and return it.

    A single-file report is an aggregate of a handful of rows per group; it
    is cached so the write and the caller's own use compute it once.  Large
    lists (``single_file=False``) are written in parallel and not cached.
    """
    if not single_file:
        write_report(df, path, single_file)
        return df
    cached = df.cache()
    write_report(cached, path, single_file)
    return cached
