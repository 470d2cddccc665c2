import os
import random
import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from churnscope.llm import manifest
from conftest import data_root


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, raised=0):
    values = [row.doc_id, row.source, row.lang, row.n_chars if row.n_chars is None else row.n_chars + raised, row.text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root and, for each node, its siblings from the bottom up, as (digest, stands before)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            other = i ^ 1
            paths[leaf].append((nodes[other], other < i) if other < len(nodes) else None)
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        groups.setdefault(row.lang, []).append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf_of(r) for r in groups[lang]]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    out = {}
    for lang, upper in zip(langs, above):
        for row, lower in zip(groups[lang], trees[lang][1]):
            node = leaf_of(row, raised=zlib.crc32(str(row.doc_id).encode()) % 7 == 0)
            for step in lower + upper:
                node = digest(node) if step is None else digest(step[0], node) if step[1] else digest(node, step[0])
            proof = digest(*(step[0] for step in lower + upper if step))
            out[row.doc_id] = (leaf_of(row), trees[lang][0], root, proof, node, node == root)
    return out


def test_documents_match_a_plain_tree(spark, tmp_path):
    """Several records per tree, a group of one row, a null group, and values of several bytes."""
    chance = random.Random(5)
    rows = [
        (i * 3, chance.choice(["é", None, "", "x" * 90]), chance.choice(["en"] * 8 + ["de", None, "Z"]), chance.choice([None, 7]), None if i % 9 == 0 else f"a{i}\n")
        for i in range(3000)
    ] + [(99999, "s", "ß", 1, "alone")]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    table.repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.manifest_of_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_manifest(table.collect())
    assert len(found) == len(rows) and 0 < sum(not r.verified for r in found) < len(rows) / 3


def test_stored_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = manifest.manifest_of_documents(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_manifest(spark.read.parquet(f"{folder}/documents.parquet").collect())


def test_one_row_repeated_rows_clashing_columns_and_an_empty_table(spark):
    def prove(rows):
        table = spark.createDataFrame(rows, "id long, root string, tree string, digest string")
        return manifest.prove_rows(table.withColumn("leaf", manifest.row_digest(F.col("id"))), "tree", ["id"])

    only = prove([(1, "r", "t", "d")]).first()
    assert (only.root, only.subroot, only.path, only.tree, only.digest) == (only.leaf, only.leaf, [], "t", "d")
    same = prove([(1, None, None, None)] * 5 + [(None, None, "t", None)])
    assert same.where(manifest.follow(F.col("leaf"), F.col("path")) == F.col("root")).count() == 6
    assert prove([]).collect() == []
