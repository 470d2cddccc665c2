"""Scans of the warehouse tables with declared schemas.

A table ``name`` under ``location`` is the Parquet file or folder
``{location}/{name}.parquet``.  Reads are lazy: filters and column choices
of the jobs are pushed into the Parquet scan by the optimizer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.sources.schemas import TABLES


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def source_files(spark: SparkSession, location: str, names: list[str]) -> DataFrame:
    """The tables' present files: table, path, length and modification time.  Files are listed, not read."""
    def listed(name: str) -> DataFrame:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(location, name))
        return files.select(F.lit(name).alias("table"), "path", "length", "modificationTime")

    return reduce(DataFrame.union, map(listed, names))


def tables_stamp(spark: SparkSession, location: str, names: list[str]) -> str:
    """Identity of the tables' present files."""
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    n, total = source_files(spark, location, names).agg(F.count(F.lit(1)), F.sum(file)).first()
    return f"{n}:{total}"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(location, name))


@dataclass(frozen=True)
class Warehouse:
    """The raw warehouse tables of one snapshot, as lazy DataFrames."""

    customers: DataFrame
    billing: DataFrame
    support_tickets: DataFrame
    login_sessions: DataFrame
    customer_transactions: DataFrame
    nps_responses: DataFrame


def read_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Scan the six warehouse tables that feed the feature table."""
    return Warehouse(
        customers=read_table(spark, location, "customers"),
        billing=read_table(spark, location, "billing"),
        support_tickets=read_table(spark, location, "support_tickets"),
        login_sessions=read_table(spark, location, "login_sessions"),
        customer_transactions=read_table(spark, location, "customer_transactions"),
        nps_responses=read_table(spark, location, "nps_responses"),
    )
