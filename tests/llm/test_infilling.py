import os
import re
from hashlib import sha256

import numpy as np

from churnscope.llm import infilling
from conftest import data_root


def plain_infilling(doc_id, text):
    """The expected row, from slices of a list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    groups = sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(groups[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    form, counts = "spm" if h[3] % 100 < 50 else "psm", (len(prefix), len(middle))
    output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    if not text or re.search("<[PSM]>", text):
        form, counts, output = "plain", (None, None), text
    digests = (sha256(t.encode()).hexdigest() for t in (output, text))
    return (doc_id, len(lines), form, *counts, *digests)


def test_odd_texts_match_plain_slices(spark, tmp_path):
    texts = [None, "", "\n", "\n\n\n", "one", "a\nb", "a\nb\n", "é\r\nß\n😀", "has <S> inside\nx", "<\nP>\n<", "x" * 3000 + "\n" + "y\n" * 900 + "é" * 5000, "a\n" * 70000]
    rows = [(i, texts[i % len(texts)]) for i in range(240)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(r) for r in infilling.infilling_of_documents(spark, str(tmp_path)).collect()}
    assert found == {plain_infilling(*row) for row in rows}


def test_stored_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = {tuple(r) for r in infilling.infilling_of_documents(spark, folder).collect()}
    assert found == {plain_infilling(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_rank_index_is_exact_whatever_the_gaps():
    chance = np.random.default_rng(3)
    lists = [np.cumsum(chance.choice([1, 80, 100_000], size)) for size in (1, 2, 3, 1000, 5000)]
    index = infilling.RankIndex(np.concatenate(lists), np.cumsum([0, *map(len, lists)]))
    ranks = np.arange(sum(map(len, lists)))
    assert (index(ranks) == np.concatenate(lists)).all()
    assert index.segments.shape[1] < len(ranks)
    even = infilling.RankIndex(np.arange(10_000) * 40, np.array([0, 10_000]))
    assert even.segments.shape[1] == 1


def test_share_of_rearranged_texts_clashing_columns_and_an_empty_table(spark):
    rows = spark.createDataFrame([(i, "a\nb\n", 5, "old") for i in range(1000)] + [(None, "a\n", 1, "old")], "doc_id long, text string, n int, form string")
    done = infilling.fill_in_middle(rows, rate=30)
    assert 200 < done.where("form <> 'plain'").count() < 400
    assert done.where("form = 'old' or n not in (1, 2)").count() == 0
    assert infilling.fill_in_middle(rows.limit(0)).collect() == []
