"""Reader of the wide per-customer extract (Parquet or CSV, one or many batch files)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.sources.schemas import CUSTOMER_PROFILES


def _read_one(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(CUSTOMER_PROFILES).parquet(path)
    if fmt == "csv":
        # Header names decide which text column is which; every column is
        # then cast to its declared type, so nothing is inferred and batch
        # files may order their columns differently.
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        present = set(raw.columns)
        return raw.select(
            *[
                (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in CUSTOMER_PROFILES.fields
            ]
        )
    raise ValueError(f"unsupported format: {fmt}")


def read_profiles(spark: SparkSession, paths: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read one or more batch files of the wide table, appended by column name.

    Copies between or inside batches are kept; ``ingest_profiles`` removes them.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    frames = [_read_one(spark, p, fmt) for p in paths]
    return reduce(lambda a, b: a.unionByName(b), frames)
