"""Global ranks, deciles and top-k without funnelling rows into one task.

A window ``ORDER BY`` without ``PARTITION BY`` (as behind ``ntile``) moves
every row into a single partition.  Here rows are range-partitioned on the
sort key instead: Spark samples the key to place partition boundaries, each
partition is sorted locally, and a row's rank is the number of rows in
earlier partitions (a table with one row per partition and group, tiny and
bounded by the partition count) plus its position inside its own partition.
Ties on the score are broken by a unique key, so equal scores still spread
over partitions.  The range-partitioned rows are checkpointed once, so the
counts and the ranked rows are read from the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import ensure_checkpoint_dir

_PID_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def _num_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(int(conf), 1)


def global_rank(
    df: DataFrame,
    order: list[Column],
    group_cols: list[str] | None = None,
    rank_col: str = "rank",
    count_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based rank per group following ``order`` (which must be a total order).

    ``count_col`` optionally adds the number of rows of the row's group.
    """
    group_cols = list(group_cols or [])
    n = num_partitions or _num_partitions(df)
    group_exprs = [F.col(c) for c in group_cols]
    ordered = df.repartitionByRange(n, *group_exprs, *order).sortWithinPartitions(*group_exprs, *order)
    keyed = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {"_pid": F.shiftright(F.col("_mid"), _PID_SHIFT)}
    ).withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), _PID_SHIFT))
    # The partition counts and the rows must come from one evaluation: input
    # read back from a shuffle has no fixed order, so a second evaluation could
    # sample other range boundaries.  A reliable checkpoint in the shared
    # folder pins the partitions, and survives the loss of an executor.
    ensure_checkpoint_dir(df.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    # one row per (group, partition): rows of the group in that partition and
    # the position of its first row there
    stats = keyed.groupBy(*group_cols, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    by_group = Window.partitionBy(*group_exprs) if group_cols else Window.partitionBy()
    stats = stats.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if count_col:
        stats = stats.withColumn(count_col, F.sum("_n").over(by_group))
    keep = [*group_cols, "_pid", "_before", "_first"] + ([count_col] if count_col else [])
    ranked = keyed.join(F.broadcast(stats.select(*keep)), [*group_cols, "_pid"])
    ranked = ranked.withColumn(rank_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long"))
    return ranked.drop("_mid", "_pid", "_pos", "_before", "_first")


def decile_of_rank(rank: Column, total: Column, buckets: int = 10) -> Column:
    """NTILE bucket of a 1-based rank among ``total`` rows.

    With ``q, m = divmod(total, buckets)`` the first ``m`` buckets hold
    ``q + 1`` rows and the rest ``q``.
    """
    q = F.floor(total / buckets).cast("long")
    m = (total - q * buckets).cast("long")
    big = m * (q + 1)
    head = F.floor((rank - 1) / (q + 1)) + 1
    tail = m + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= big, head).otherwise(tail).cast("int")


def score_order(score: str = "churn_probability", key: str = "customer_id") -> list[Column]:
    """Riskiest first, then by id: the tie rule of every ranked report."""
    return [F.col(score).desc(), F.col(key).asc()]
