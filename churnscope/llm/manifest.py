"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Every row is a leaf.  The leaves of a group, in order, form a binary hash tree;
the roots of the groups, in order of the groups, form the tree above them.  Nodes
are kept by content: a record maps a node's digest to its descendants over the next
``LEVELS`` levels, so parts that two versions of a dataset share have equal records.

Proofs come from above.  Requests start at the root, look up the record of their
digest and go down by the binary digits of a leaf's place, collecting the children
that they pass by.  All leaves under a record travel as one request until their
paths part, and each path is turned round at the end to lead from leaf to root.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from churnscope.llm.texts import read_table
from churnscope.operators.ranking import global_rank
from churnscope.session import ensure_checkpoint_dir

LEVELS = 10  # of the tree in one record
DIGEST = 64  # characters
TAMPERED = 7  # one row in so many is altered to try the proofs


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and its text; null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels_over(nodes: list[str], steps: int) -> list[list[str]]:
    """The level of ``nodes`` and the ``steps`` levels above it, highest first; a node without a partner is hashed alone."""
    levels = [nodes]
    for _ in range(steps):
        pairs = ("".join(levels[0][i : i + 2]) for i in range(0, len(levels[0]), 2))
        levels.insert(0, [sha256(p.encode()).hexdigest() for p in pairs])
    return levels


def passed_by(levels: list[list[str]]) -> list[list[str]]:
    """For each node of the lowest level, the children not taken on the way down to it.

    An entry starts with ``<`` if that child stands before the one taken, with ``>`` if
    after it, and is empty where there was no other.
    """
    paths: list[list[str]] = [[]]
    for level in levels[1:]:
        other = ["<" + level[i - 1] if i % 2 else ">" + level[i + 1] if i + 1 < len(level) else "" for i in range(len(level))]
        paths = [paths[i // 2] + [passed] for i, passed in enumerate(other)]
    return paths


def unpack(below: bytes | None, width: int) -> list[list[str]]:
    """Levels of a record, lowest of ``width`` nodes, with an empty level for the record's own node on top."""
    text, levels = (below or b"").decode(), []
    while text:
        levels.insert(0, [text[i : i + DIGEST] for i in range(len(text) - width * DIGEST, len(text), DIGEST)])
        text, width = text[: -width * DIGEST], (width + 1) // 2
    return [[], *levels]


def grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Records and tops of the trees over ``leaves`` (tree, place from 0, count of the tree's leaves, digest).

    Records are (digest, width, below).  Tops are (tree, digest, rounds), where ``rounds``
    is the number of records between a top and its leaves; its maximum is returned as well.
    """

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        count = table["count"][0].as_py()
        steps = min(LEVELS, (count - 1).bit_length())
        levels = levels_over(table["digest"].to_pylist(), steps)
        return pa.table({
            "tree": table["tree"].slice(0, 1),
            "place": pa.array([table["place"][0].as_py() >> LEVELS]),
            "count": pa.array([-(-count >> LEVELS)]),
            "digest": levels[0],
            "width": pa.array([len(table)]),
            "below": pa.array(["".join(map("".join, levels[1:])).encode()]),
        })

    nodes = leaves.select("tree", "place", "count", "digest")
    largest = nodes.agg(F.max("count")).first()[0] or 0
    tops, records, rounds = [nodes.where("count = 1").select("tree", "digest", F.lit(0).alias("rounds"))], [], 0
    while largest > 1:
        packed = nodes.where("count > 1").groupBy("tree", F.shiftright("place", LEVELS)).applyInArrow(
            pack, "tree string, place long, count long, digest string, width long, below binary"
        ).checkpoint()
        largest, rounds = -(-largest >> LEVELS), rounds + 1
        nodes = packed.drop("width", "below")
        tops.append(nodes.where("count = 1").select("tree", "digest", F.lit(rounds).alias("rounds")))
        records.append(packed.select("digest", "width", "below"))
    every = nodes.sparkSession.createDataFrame([], "digest string, width long, below binary")
    for part in records:
        every = every.union(part)
    found = tops[0]
    for part in tops[1:]:
        found = found.union(part)
    return every.dropDuplicates(["digest"]), found, rounds


def descend(requests: DataFrame, records: DataFrame, rounds: int, stop: int) -> DataFrame:
    """Take requests (tree, place, digest, path, rounds) down until ``stop`` records remain below each."""

    def split(batches):
        for batch in batches:
            for row in batch.to_pylist():
                levels = unpack(row["below"], row["width"])
                paths = [row["path"] + path for path in passed_by(levels)]
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([row["tree"]] * len(paths), pa.string()),
                    "place": pa.array([(row["place"] << LEVELS) + i for i in range(len(paths))], pa.int64()),
                    "digest": pa.array(levels[-1], pa.string()),
                    "path": pa.array(paths, pa.list_(pa.string())),
                    "rounds": pa.array([row["rounds"] - 1] * len(paths), pa.int32()),
                })

    for left in range(rounds, stop, -1):
        here = requests.where(F.col("rounds") == left).join(records, "digest").mapInArrow(split, requests.schema)
        requests = requests.where(F.col("rounds") < left).union(here)
    return requests


def prove_rows(rows: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` and ``path`` to rows that carry their ``digest``.

    Groups are ordered by their text, null first; rows of a group by ``order``, then
    digest.  ``path`` holds the digests that lead from the row to the root, see
    ``passed_by``; ``follow`` recomputes a root from it.  A table of one row is its own root.
    Repeated rows are leaves of their own.  Columns of ``rows`` named like the new ones are
    replaced; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # texts are read and hashed once; from here on, only digests move
    tagged = rows.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(digest).alias("digest")).checkpoint()
    ranked = global_rank(tagged, [*(F.col("row")[c].asc_nulls_first() for c in order), F.col("digest").asc()], ["tree"], "place", "count")
    leaves = ranked.withColumn("place", F.col("place") - 1).checkpoint()

    records, tops, rounds = grow(leaves)
    tops = global_rank(tops, [F.col("tree").asc()], rank_col="place").withColumn("place", F.col("place") - 1).checkpoint()
    count = tops.count()
    upper, root, above = grow(tops.select(F.lit("").alias("tree"), "place", F.lit(count).cast("long").alias("count"), "digest"))
    start = root.select("tree", F.lit(0).cast("long").alias("place"), "digest", F.array().cast("array<string>").alias("path"), "rounds")
    to_groups = descend(start, upper, above, 0).select("place", "path")
    requests = tops.join(to_groups, "place").select("tree", F.lit(0).cast("long").alias("place"), "digest", "path", "rounds")
    blocks = descend(requests, records, rounds, 1).join(records, "digest", "left").select("tree", "place", "path", "width", "below")
    subroots = tops.toDF("group", *(c if c != "digest" else "subroot" for c in tops.columns[1:])).select("group", "subroot")
    blocks = blocks.join(subroots, F.col("tree") == F.col("group"))
    top = root.first()

    def prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        above = block.to_pylist()[0]
        paths = [(above["path"] + path)[::-1] for path in passed_by(unpack(above["below"], len(leaves)))]
        return pa.table({"row": leaves["row"], "subroot": [above["subroot"]] * len(leaves), "path": pa.array(paths, pa.list_(pa.string()))})

    schema = StructType([leaves.schema["row"]]).add("subroot", "string").add("path", ArrayType(StringType()))
    blocked = leaves.select("row", "place", F.col("tree").alias("of"), F.shiftright("place", LEVELS).alias("block")).groupBy("of", "block")
    proved = blocked.cogroup(blocks.groupBy("group", "place")).applyInArrow(prove, schema)
    return proved.select("row.*", "subroot", F.lit(top and top.digest).cast("string").alias("root"), "path")


def follow(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""

    def step(node: Column, passed: Column) -> Column:
        other = F.substring(passed, 2, DIGEST)
        return F.sha2(F.when(passed.startswith("<"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(path, leaf, step)


def manifest_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the root of the table, grouped by language, after altering one in seven.

    Altered documents have their character count raised by one, so their proof must
    fail; a document without a count cannot be altered and stays valid.
    """
    documents = read_table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    chosen = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED == 0) & F.col("n_chars").isNotNull()
    altered = row_digest(*(F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields))
    leaf = row_digest(*map(F.col, fields))
    rows = documents.select("doc_id", "lang", leaf.alias("leaf"), F.when(chosen, altered).alias("altered"))
    folded = follow(F.coalesce("altered", "leaf"), F.col("path"))
    digests = F.transform("path", lambda passed: F.substring(passed, 2, DIGEST))
    return prove_rows(rows, "lang", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.concat_ws("", digests), 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
