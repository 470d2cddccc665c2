"""Micro-batch sinks that keep streaming results in keyed tables exactly once.

Spark replays the last micro-batch after a restart with the same batch id.
Sinks therefore either write full totals tagged with the batch id (a replay
adds the same rows again, and a read takes one per key) or store the batch id
with their commit and skip a batch already committed, so totals are never
added twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources.versioned import VersionedTable


def last_batch(table: VersionedTable) -> int:
    last = table.greatest("batch_id")
    return -1 if last is None else last


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows that micro-batches wrote below ``path``; none before the first one."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class KeyedUpsert:
    """foreachBatch sink keeping the newest row per key, for update-mode aggregates.

    Each micro-batch appends its rows to a change log, one folder per batch id.
    Every ``compact_every`` batches the log is folded into a versioned
    snapshot.  A read takes, per key, the row of the latest batch from the
    snapshot and the log after it, so a micro-batch costs a write of its own
    rows rather than a rewrite of the table.
    """

    def __init__(self, path: str, keys: list[str], schema: T.StructType, compact_every: int = 20):
        self.path = path
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[f.name for f in self.schema.fields])
        rows.write.mode("append").parquet(f"{self.path}/changes/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            spark = batch.sparkSession
            snapshot = VersionedTable(spark, f"{self.path}/snapshot")
            if batch_id > last_batch(snapshot):
                snapshot.commit(self._merged(spark, batch_id), {"batch_id": batch_id})

    def _merged(self, spark: SparkSession, upto: int | None) -> DataFrame:
        snapshot = VersionedTable(spark, f"{self.path}/snapshot")
        base_batch = last_batch(snapshot)
        current = snapshot.read(self.schema)
        schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        rows = read_batches(spark, f"{self.path}/changes", schema).filter(F.col("batch_id") > base_batch)
        if upto is not None:
            rows = rows.filter(F.col("batch_id") <= upto)
        if current is not None:
            rows = rows.unionByName(current.withColumn("batch_id", F.lit(base_batch).cast("long")))
        # column by column: fixed-width buffers keep this a hash aggregate.  max_by
        # keeps NULL values, and a key has one row per batch
        names = [f.name for f in self.schema.fields]
        latest = rows.groupBy(*self.keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in names if c not in self.keys])
        return latest.select(*names)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._merged(spark, None)


def run_until_caught_up(stream: DataFrame, sink: Callable, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, then stop; the checkpoint allows a later restart."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
