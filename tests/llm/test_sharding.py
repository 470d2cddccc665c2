import numpy as np
from pyspark.sql import functions as F

from churnscope.llm import sharding


def one_by_one(key, shards):
    """Jump consistent hash of a single key in plain integers."""
    place, target = -1, 0
    while target < shards:
        place = target
        key = (key * 2862933555777941757 + 1) % 2**64
        target = int((place + 1) * (2.0**31 / ((key >> 33) + 1)))
    return place


def test_jump_hash_matches_the_scalar_form():
    keys = np.random.default_rng(1).integers(0, 2**64, 500, dtype=np.uint64)
    for shards in (1, 2, 8, 9, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [one_by_one(int(k), shards) for k in keys]


def test_slots_are_gapless_and_growth_moves_rows_only_to_the_new_shard(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("k"), F.col("id").alias("tie"))
    placed = sharding.assign_shards(rows, "k", 5, ["tie"]).toPandas()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    moved = placed[placed.shard != placed.grown_shard]
    assert len(moved) and set(moved.grown_shard) == {5}
    assert placed[placed.k.isna()].shard.nunique() == 1


def test_empty_table(spark):
    assert sharding.assign_shards(spark.range(0), "id", 4, ["id"]).count() == 0
