"""Streaming scans of the warehouse tables.

A table is read with Spark's file stream source: every file that lands in
the table's folder is picked up once, and the source's own log in the
checkpoint makes a restarted query skip files it already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.sources.schemas import TABLES
from churnscope.sources.warehouse import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_path(spark: SparkSession, location: str, name: str) -> str:
    """Path for the file stream source: the table folder, or a pattern matching a one-file table."""
    path = table_path(location, name)
    if _is_directory(spark, path):
        return path
    # the stream source watches folders; a pattern lets it watch a single file
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as an unbounded stream with its declared schema."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, location, name))
