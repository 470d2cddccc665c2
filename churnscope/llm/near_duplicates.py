"""Near-duplicate texts: a Jaccard join on word shingles with a MinHash LSH forest.

Every distinct text gets a MinHash signature per tree.  The signatures of a tree,
sorted, are a prefix trie written out: neighbours share the longest prefixes.
How short a shared prefix may be follows from the recall asked for: it is
shortened from the full signature until enough pairs at the similarity
threshold would share one in some tree.  Each text is paired with its nearest
neighbours in every tree, so the number of candidates is in proportion to the
number of texts however large a group of copies is.  Candidates are compared on their
whole shingle sets and tied into circles at a lower similarity: one that any two
texts with a common near-duplicate have.  Texts of different circles that share a
prefix with too many others to be neighbours are compared on sketches, see
``ties_in_runs``.  Inside a circle every link is found,
whether or not the forest proposed it, and without listing pairs: see
``links_in_circles``.  Links tie texts into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.texts import SpanHashes, mix, pieces, read_table, release_storage, word_spans
from churnscope.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
CIRCLE = 0.6  # least similarity of two texts that are both near to a third
TREES = 10
DEPTH = 6
RECALL = 0.9999
NEIGHBOURS = 2  # before a text in each tree
SKETCH = 256  # hash functions of a sketch, which keeps one byte of each least value
ALIKE = 0.7  # share of equal bytes that ties two texts; at a similarity of 0.8 all but 1 in 10,000 pairs have it
APART = 9  # sets x and y have a similarity of 0.8 or more exactly if 9 * |x ^ y| <= |x| + |y|
BLOCK = 256  # texts on each side of one comparison of blocks
COLUMNS = 4096  # shingles compared at once


def shortest_prefix(trees: int = TREES, depth: int = DEPTH, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Longest prefix that lets the forest find the wanted share of pairs at the threshold."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of consecutive texts, by piece, and where each text's begin.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    for _, end, data, offsets in pieces(texts):
        starts, ends, words = word_spans(data, offsets)
        spans = SpanHashes(SpanHashes(data)(starts, ends))
        count = np.diff(words)
        begin = np.arange(len(starts))
        row = np.repeat(np.arange(len(count)), count)
        last = np.minimum(begin + SHINGLE_WORDS, words[1:][row])
        kept = (last - begin == SHINGLE_WORDS) | (begin == words[:-1][row])
        hashes, row = spans(begin[kept], last[kept]), row[kept]
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])][: len(row)]
        yield hashes[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def least_values(hashes: np.ndarray, starts: np.ndarray, functions: range) -> np.ndarray:
    """Text by hash function: the least value over a text's shingles (which are not empty)."""
    out = np.empty((len(functions), len(starts) - 1), ">u4")
    for row, k in zip(out, functions):
        factor, shift = mix(np.array([2 * k + 1, 2 * k + 2], np.uint64)) | np.uint64(1)
        values = ((hashes * factor + shift) >> np.uint64(32)).astype(np.uint32)
        row[:] = np.minimum.reduceat(values, starts[:-1])
    return out.T


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Text by tree by depth."""
    return least_values(hashes, starts, range(TREES * DEPTH)).reshape(-1, TREES, DEPTH)


def forest_rows(texts: DataFrame) -> DataFrame:
    """(tree, signature, node) for every tree and text (node, text); texts without words have no rows."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for hashes, starts in shingle_sets(batch.column("text")):
                rows = np.flatnonzero(np.diff(starts))
                nodes = batch.column("node").take(pa.array(first + rows))
                first += len(starts) - 1
                if len(rows):
                    signed = np.ascontiguousarray(signatures(hashes, np.r_[starts[rows], len(hashes)]))
                    yield pa.RecordBatch.from_arrays([nodes, pa.array([s.tobytes() for s in signed], pa.binary())], ["node", "signatures"])

    size = 4 * DEPTH
    distinct = texts.mapInArrow(sign, "node string, signatures binary").groupBy("node").agg(F.first("signatures").alias("signatures")).checkpoint()
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    return distinct.select("node", "signatures", tree).select(
        "tree", F.expr(f"substring(signatures, tree * {size} + 1, {size})").alias("signature"), "node"
    )


def neighbour_pairs(forest: DataFrame, shared: int) -> DataFrame:
    """Pairs (a, b) of nodes that stand close in some sorted tree and share a prefix of ``shared`` values.

    The trees are sorted by range partitions, which may part a group of any size.
    Each partition also hands over its first and last few rows, and the pairs
    across partitions are made from those.
    """

    def pair(rows: list[tuple]) -> list[tuple[str, str]]:
        found = []
        for gap in range(1, NEIGHBOURS + 1):
            found += [(x[2], y[2]) for x, y in zip(rows, rows[gap:]) if x[0] == y[0] and x[1][: 4 * shared] == y[1][: 4 * shared]]
        return found

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["a", "b", "part", "tree", "signature", "place"])

        part, held, place = TaskContext.get().partitionId(), [], 0
        for batch in batches:
            rows = held + list(zip(*(c.to_pylist() for c in batch.columns)))
            seen = set(pair(held))
            yield out([(min(p), max(p), None, None, None, None) for p in set(pair(rows)) - seen])
            if place < NEIGHBOURS:
                yield out([(r[2], None, part, r[0], r[1], place + i) for i, r in enumerate(rows[len(held) :][: NEIGHBOURS - place])])
            place += len(batch)
            held = rows[-NEIGHBOURS:]
        # the last rows, unless they were handed over as first ones
        yield out([(r[2], None, part, r[0], r[1], place - len(held) + i) for i, r in enumerate(held) if place - len(held) + i >= NEIGHBOURS])

    ordered = forest.repartitionByRange("tree", "signature", "node").sortWithinPartitions("tree", "signature", "node")
    found = ordered.mapInArrow(link, "a string, b string, part int, tree int, signature binary, place int").checkpoint()
    ends = found.where("part is not null").orderBy("part", "place").collect()  # a few rows of each partition
    across = {
        (min(x.a, y.a), max(x.a, y.a))
        for gap in range(1, NEIGHBOURS + 1)
        for x, y in zip(ends, ends[gap:])
        if x.part != y.part and x.tree == y.tree and x.signature[: 4 * shared] == y.signature[: 4 * shared]
    }
    pairs = found.where("part is null").select("a", "b")
    return pairs.union(forest.sparkSession.createDataFrame(sorted(across), "a string, b string")).distinct()


def whole_sets(texts: DataFrame, members: DataFrame) -> DataFrame:
    """(node, shingles) of the texts whose node is in ``members``, once each.

    Half of each hash is kept: enough to tie circles, whose links are found on whole hashes.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [hashes[a:b].astype(np.uint32).tobytes() for hashes, starts in shingle_sets(batch.column("text")) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])

    return texts.join(members, "node", "left_semi").mapInArrow(collect, "node string, shingles binary").dropDuplicates(["node"])


def verified_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs whose shingle sets have a Jaccard similarity of at least ``CIRCLE``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                alike.append(common >= CIRCLE * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    sets = whole_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    with_both = with_a.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    return with_both.mapInArrow(compare, "a string, b string")


def link_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every linked node: the least node of all that links lead to.

    Each round a node takes the least group among its neighbours, then the group
    of that group, so the number of rounds grows with the logarithm of a chain's
    length.  Every round is kept in the checkpoint folder.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    groups = both.groupBy("a").agg(F.least("a", F.min("b")).alias("group")).withColumnRenamed("a", "node").checkpoint()
    while True:
        near = both.join(groups.select(F.col("node").alias("b"), "group"), "b").groupBy("a").agg(F.min("group").alias("near"))
        step = groups.join(near.withColumnRenamed("a", "node"), "node").select("node", "group", F.least("group", "near").alias("next"))
        jump = step.select(F.col("node").alias("next"), F.col("next").alias("far"))
        after = step.join(jump, "next").select("node", F.least("next", "far").alias("next"), "group").checkpoint()
        changed = after.where("next <> group").limit(1).count()
        groups = after.select("node", F.col("next").alias("group"))
        release_storage(links.sparkSession)
        if not changed:
            return groups


def sketches(texts: DataFrame, members: DataFrame) -> DataFrame:
    """(node, sketch) of the texts whose node is in ``members``, once each; they all have words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = range(TREES * DEPTH, TREES * DEPTH + SKETCH)
        for batch in batches:
            found = [v.astype(np.uint8).tobytes() for hashes, starts in shingle_sets(batch.column("text")) for v in least_values(hashes, starts, functions)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "sketch"])

    return texts.join(members, "node", "left_semi").dropDuplicates(["node"]).mapInArrow(sketch, "node string, sketch binary")


def tie(table: pa.Table) -> pa.Table:
    """Pairs that tie together what is alike, but of different circles, in two blocks of a run."""
    sides = [table.filter(table["asks"]), table.filter(pc.invert(table["asks"]))]
    x, y = (np.frombuffer(b"".join(side["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH) for side in sides)
    group, node = ([np.array(side[name].to_pylist(), "U32") for side in sides] for name in ("group", "node"))
    equal = np.array([(y == row).sum(1) for row in x]).reshape(len(x), len(y))
    leads = joined((equal >= ALIKE * SKETCH) & (group[0][:, None] != group[1]))
    tied = leads < len(x)
    return pa.table([pa.array(np.concatenate(node)[tied], pa.string()), pa.array(node[0][leads[tied]], pa.string())], ["a", "b"])


def ties_in_runs(texts: DataFrame, forest: DataFrame, circles: DataFrame, shared: int) -> DataFrame:
    """Pairs (a, b) that tie circles, or texts without one, whose texts are alike and share a prefix of ``shared`` values.

    Where more rows share a prefix than are neighbours of each other, unrelated
    texts can stand between two near ones.  In such a run every text is compared
    with every text outside the run's largest circle, in blocks.  A tie too many
    does no harm, since links are found on whole shingle sets.
    """
    runs = forest.select(F.xxhash64("tree", F.substring("signature", 1, 4 * shared)).alias("run"), "node")
    crowded = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > NEIGHBOURS + 1)
    rows = runs.join(crowded, "run").join(circles, "node", "left").select("run", "n", "node", F.coalesce("group", "node").alias("group")).checkpoint()
    largest = rows.groupBy("run", "n", "group").agg(F.count(F.lit(1)).alias("own")).groupBy("run", "n").agg(F.max(F.struct("own", "group")).alias("most"))
    mixed = largest.where("most.own < n").select(
        "run", F.col("most.group").alias("most"), F.ceil((F.col("n") - F.col("most.own")) / BLOCK).alias("asking"), F.ceil(F.col("n") / BLOCK).alias("asked")
    )
    rows = rows.join(mixed, "run").drop("n").checkpoint()
    rows = rows.join(sketches(texts, rows.select("node").distinct()), "node")

    def side(asks: bool, own: str, other: str) -> DataFrame:
        there = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        place = F.pmod(F.xxhash64("node"), F.col(own)).alias(own)
        return (rows.where("group <> most") if asks else rows).select("run", "node", "group", "sketch", F.lit(asks).alias("asks"), place, there)

    both = side(True, "asking", "asked").unionByName(side(False, "asked", "asking"))
    return both.groupBy("run", "asking", "asked").applyInArrow(tie, "a string, b string").distinct()


def differences(texts: DataFrame, circles: DataFrame) -> DataFrame:
    """Every text of a circle by what parts it from the circle's first text: (group, node, size, apart, slack).

    ``apart`` holds the shingles that only one of the two has.  ``slack`` is the
    size of the text's set less ``APART`` times that of ``apart``.
    """

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(texts: pa.Array) -> Iterator[np.ndarray]:
            return (hashes[a:b] for hashes, starts in shingle_sets(texts) for a, b in zip(starts, starts[1:]))

        for batch in batches:
            sizes, apart = [], []
            for x, first in zip(sets(batch.column("text")), sets(batch.column("first"))):
                sizes.append(len(x))
                apart.append(np.setxor1d(x, first, assume_unique=True).tobytes())
            columns = [batch.column("group"), batch.column("node"), pa.array(sizes, pa.int64()), pa.array(apart, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["group", "node", "size", "apart"])

    # texts move, not their shingles, which are larger and do not compress
    members = texts.join(circles, "node").dropDuplicates(["node"])
    first = members.where("node = group").select("group", F.col("text").alias("first"))
    rows = members.join(first, "group").mapInArrow(differ, "group string, node string, size long, apart binary")
    return rows.withColumn("slack", (F.col("size") - APART * F.length("apart") / 8).cast("long"))


def overlaps(x: list[bytes], y: list[bytes]) -> np.ndarray:
    """Number of shingles that each set of ``x`` has in common with each set of ``y``."""
    values = [np.frombuffer(b"".join(sets), np.uint64) for sets in (x, y)]
    shared = np.intersect1d(*values)
    sides = []
    for sets, hashes in zip((x, y), values):
        place = np.searchsorted(shared, hashes)
        known = np.r_[shared, 0].astype(np.uint64)[place] == hashes
        known &= place < len(shared)
        sides.append((len(sets), np.repeat(np.arange(len(sets)), [len(s) // 8 for s in sets])[known], place[known]))
    common = np.zeros((len(x), len(y)), np.float32)
    for begin in range(0, len(shared), COLUMNS):
        has = []
        for count, rows, place in sides:
            here = (place >= begin) & (place < begin + COLUMNS)
            has.append(np.zeros((count, COLUMNS), np.float32))
            has[-1][rows[here], place[here] - begin] = 1
        common += has[0] @ has[1].T
    return common.astype(np.int64)


def joined(near: np.ndarray) -> np.ndarray:
    """The least row that each row, then each column, is joined to by a chain of true cells; without one, the count of rows."""
    rows, none = np.arange(len(near)), len(near)
    while True:
        columns = np.where(near, rows[:, None], none).min(0, initial=none)
        after = np.minimum(rows, np.where(near, columns, none).min(1, initial=none))
        if (after == rows).all():
            return np.r_[np.where(near.any(1), rows, none), columns]
        rows = after


def tally(table: pa.Table) -> pa.Table:
    """Links between two blocks of a circle that the slacks leave open: their number per text, and a text they lead to."""
    sides = [table.filter(table["asks"]), table.filter(pc.invert(table["asks"]))]
    sets = [side["apart"].to_pylist() for side in sides]
    size, slack = ([side[name].to_numpy() for side in sides] for name in ("size", "slack"))
    node = [np.array(side["node"].to_pylist(), "U32") for side in sides]
    only = [np.array([len(s) // 8 for s in side], np.int64) for side in sets]
    earlier = (slack[0][:, None] < slack[1]) | ((slack[0][:, None] == slack[1]) & (node[0][:, None] < node[1]))
    apart = only[0][:, None] + only[1] - 2 * overlaps(*sets)
    near = earlier & (slack[0][:, None] + slack[1] < 0) & (APART * apart <= size[0][:, None] + size[1])
    leads = joined(near)
    linked = leads < len(near)
    found = [np.concatenate(node)[linked], node[0][leads[linked]], np.r_[near.sum(1), near.sum(0)][linked].astype(np.int64)]
    return pa.table([pa.array(found[0], pa.string()), pa.array(found[1], pa.string()), pa.array(found[2])], ["node", "near", "n"])


def links_in_circles(texts: DataFrame, circles: DataFrame) -> DataFrame:
    """(node, near, n): texts with n links each to others of their circle, and a text that these links lead to.

    A text can have several rows; their links add up.  Two texts differ by no
    more than both differ from the circle's first text.  So where their slacks
    add up to zero or more, they are near, and a running total over the slacks of
    a circle counts all such links at once; they all lead to the text of greatest
    slack.  The other pairs have a text of negative slack; they are compared on
    their differences, in blocks, which yield counts and no pairs.
    """
    rows = differences(texts, circles).checkpoint()
    slacks = rows.groupBy("group", "slack").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("near"))
    marks = slacks.select("group", (-F.col("slack")).alias("place"), "n", "near", F.lit(None).cast("long").alias("slack")).union(
        slacks.select("group", F.col("slack").alias("place"), F.lit(0).cast("long"), F.lit(None).cast("string"), "slack")
    )
    total = F.sum("n").over(Window.partitionBy("group").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    greatest = F.min(F.when(F.col("slack").isNull(), F.struct("place", "near"))).over(Window.partitionBy("group"))["near"]
    reached = marks.select("group", "slack", total.alias("reached"), greatest.alias("near")).where("slack is not null")
    itself = F.when(F.col("slack") >= 0, 1).otherwise(0)
    sure = rows.select("group", "node", "slack").join(reached, ["group", "slack"]).select("node", "near", (F.col("reached") - itself).alias("n"))

    blocks = rows.groupBy("group").agg(
        F.min("slack").alias("least"),
        F.ceil(F.count_if(F.col("slack") < 0) / BLOCK).alias("asking"),
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("asked"),
    )
    # a text whose slack makes up for the least one of its circle has no open pairs
    open_rows = rows.join(blocks.where("asking > 0"), "group").where("slack + least < 0")

    def side(asks: bool, own: str, other: str) -> DataFrame:
        there = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        place = F.pmod(F.xxhash64("node"), F.col(own)).alias(own)
        own_rows = open_rows.where("slack < 0") if asks else open_rows
        return own_rows.select("group", "node", "size", "apart", "slack", F.lit(asks).alias("asks"), place, there)

    both = side(True, "asking", "asked").unionByName(side(False, "asked", "asking"))
    checked = both.groupBy("group", "asking", "asked").applyInArrow(tally, "node string, near string, n long")
    return sure.where("n > 0").union(checked)


def text_node(text: str = "text") -> Column:
    """Identity of a text; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def text_groups(texts: DataFrame) -> DataFrame:
    """(node, group, n_links) of every text that is near another one."""
    ensure_checkpoint_dir(texts.sparkSession)
    forest, shared = forest_rows(texts), shortest_prefix()
    circles = link_groups(verified_pairs(texts, neighbour_pairs(forest, shared)))
    ties = ties_in_runs(texts, forest, circles, shared).checkpoint()
    if not ties.isEmpty():
        circles = link_groups(circles.select(F.col("node").alias("a"), F.col("group").alias("b")).union(ties))
    release_storage(texts.sparkSession)
    links = links_in_circles(texts, circles).checkpoint()
    counts = links.groupBy("node").agg(F.sum("n").alias("n_links"))
    return link_groups(links.select(F.col("node").alias("a"), F.col("near").alias("b"))).join(counts, "node")


def text_classes(rows: DataFrame, key: str) -> DataFrame:
    """One row per distinct text: node, class_id, group_id leader (the node that stands for its group) and n_links."""
    texts = rows.select(F.col(key).alias("_key"), text_node().alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    groups = text_groups(texts.select("node", "text"))
    classes = texts.groupBy("node").agg(F.min("_key").alias("class_id")).join(groups, "node", "left")
    classes = classes.withColumn("group", F.coalesce("group", "node"))
    least = classes.groupBy("group").agg(F.min("class_id").alias("group_id"), F.min(F.struct("class_id", "node")).alias("leader"))
    return classes.join(least, "group").select(
        "node", "class_id", "group_id", F.col("leader.node").alias("leader"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def near_duplicate_groups(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per row of (key, text): the class of equal texts, the group of near-duplicates, and the links of its text.

    ``class_id`` and ``group_id`` are the least keys in the class and in the group.
    ``n_links`` is the number of other texts in the group that its text is near to.
    A null text counts as empty, and texts without words are near nothing but
    their equals.
    """
    classes = text_classes(rows, key).drop("leader")
    return rows.select(key, text_node().alias("node")).join(classes, "node").select(key, "class_id", "group_id", "n_links")


def keep_one_per_group(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """The row of least key of each near-duplicate group, with all its columns; of repeated rows one stays."""
    kept = text_classes(rows, key).where("node = leader").select(F.col("node").alias("_leader"), F.col("class_id").alias("_class"))
    tagged = rows.withColumn("_node", text_node())
    joined = tagged.join(kept, (F.col("_node") == F.col("_leader")) & F.col(key).eqNullSafe(F.col("_class")), "left_semi")
    return joined.dropDuplicates(["_node", key]).drop("_node")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class, near-duplicate group and links of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
