"""Stable placement of rows on shards by jump consistent hashing.

A shard follows from a row's key and the number of shards alone: no ring or
placement table is kept.  When shards are appended, a row either stays or
moves to one of the new shards, so growing from n to n + 1 shards moves about
one row in n + 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.texts import read_table

SHARDS = 8
BLOCKS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key; all keys jump together until each has passed the last shard."""
    state = keys.astype(np.uint64)
    place = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target = ((place[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        inside = target < shards
        moving = moving[inside]
        place[moving] = target[inside]
    return place


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to shards - 1 of a key of any type; a null key is a key of its own."""

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return place(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int, tie: list[str]) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot``, the row's place in its shard.

    Slots are gapless from 0.  No task numbers a whole shard: rows are numbered
    inside blocks of a shard, and a block starts where the earlier ones end.
    The block sizes are a table of at most ``shards * BLOCKS`` rows.  Rows with
    a null key spread over blocks by the ``tie`` columns, which also order rows
    of equal key; rows equal in all of them may swap slots.
    """
    block = F.pmod(F.when(F.col(key).isNull(), F.xxhash64(*tie)).otherwise(F.xxhash64(key)), F.lit(BLOCKS))
    placed = rows.withColumns(
        {"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1), "_block": block}
    )
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("shard", "_block").orderBy(key, *tie)
    return (
        placed.withColumn("_row", F.row_number().over(inside))
        .join(F.broadcast(starts), ["shard", "_block"])
        .withColumn("slot", (F.col("_start") + F.col("_row") - 1).cast("long"))
        .drop("_block", "_row", "_start")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document on one of eight shards by its id, with its size, checksum and place in the shard.

    A null text has size 1 and the checksum of the empty text.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    digests = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
    )
    placed = assign_shards(digests, "doc_id", SHARDS, ["text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
