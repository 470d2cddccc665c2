"""Both repeat removals against brute force on small rows."""

import hashlib
import random
from collections import Counter

import pytest

from churnscope.llm import byte_repeats, repeats, word_repeats

SCHEMA = "doc_id long, text string"


def made_up_rows():
    """Random words with a shared passage, exact and near copies, a periodic text and odd rows."""
    draw = random.Random(5)
    words = ["w%d" % i for i in range(40)] + ["ñandú", "日本"]

    def text(n):
        return " ".join(draw.choice(words) for _ in range(n))

    passage = text(45)
    rows = [(i, f"{text(draw.randint(0, 60))}\n{passage if i % 3 else ''} {text(20)}") for i in range(30)]
    rows += [(100 + i, rows[4][1]) for i in range(3)]
    rows += [(200 + i, rows[5][1].replace("w7", "x", i)) for i in range(6)]
    return rows + [(300, "a b " * 200), (301, None), (302, ""), (303, "short"), (304, "short"), (305, " \t\n ")]


def expected_words(rows, length):
    seen = Counter()
    split = {i: (t or "").split() for i, t in rows}
    for w in split.values():
        seen.update(tuple(w[k : k + length]) for k in range(len(w) - length + 1))
    out = {}
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - length + 1) if seen[tuple(w[k : k + length])] > 1 for j in range(length)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def expected_bytes(rows, length):
    first, out = {}, {}
    for i, t in sorted(rows):
        b = (t or "").encode()
        for k in range(len(b) - length + 1):
            first.setdefault(b[k : k + length], i)
    for i, t in rows:
        b = (t or "").encode()
        gone = {k + j for k in range(len(b) - length + 1) if first[b[k : k + length]] < i for j in range(length)}
        runs = sum(k - 1 not in gone for k in gone)
        out[i] = (len(b), len(gone), runs, hashlib.sha256(bytes(x for k, x in enumerate(b) if k not in gone)).hexdigest())
    return out


@pytest.mark.parametrize(("common", "block"), [(50_000, 8 << 20), (3, 2000)])
def test_removals_match_brute_force(spark, tmp_path, monkeypatch, common, block):
    monkeypatch.setattr(repeats, "COMMON", common)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = word_repeats.documents_without_repeats(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected_words(rows, word_repeats.LENGTH)
    found = byte_repeats.documents_without_earlier_bytes(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected_bytes(rows, byte_repeats.LENGTH)


def test_cutting_keeps_clean_texts_and_other_columns(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, f"one  two\n{passage}", "a"), (2, f"{passage} three", "b"), (3, "left\nas  is", "c"), (4, passage, "d"), (5, None, "e")]
    cut = word_repeats.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, node string"))
    assert sorted(map(tuple, cut.collect())) == [(1, "one two", "a"), (2, "three", "b"), (3, "left\nas  is", "c"), (5, None, "e")]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert word_repeats.remove_repeated_passages(none).count() == 0
    assert byte_repeats.remove_earlier_bytes(none).count() == 0


def test_large_shards_are_indexed_in_parts(spark, monkeypatch):
    # made-up letters: each pair of documents shares 40 of them, too few for a repeat but enough for an equal anchor
    monkeypatch.setattr(repeats, "INDEX_BYTES", 500, raising=False)
    draw = random.Random(6)

    def letters(n):
        return "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))

    rows = [(2 * i + side, letters(30) + shared + letters(30)) for i in range(100) for shared in [letters(40)] for side in (0, 1)]

    def judge(data, starts, ends, words, first, often):
        assert len(data) < 1500, "one index holds the segments of many anchors"
        return byte_repeats.earliest_documents(data, starts, ends, words, first, often)

    kind = repeats.Windows(byte_repeats.LENGTH, byte_repeats.GRAM, byte_repeats.byte_tokens, judge, lambda first, often: first)
    frame = spark.createDataFrame(rows, SCHEMA)
    found = repeats.remove_repeats(frame, "doc_id", kind, byte_repeats.keep_rest, "n_bytes long, n_removed long, n_spans long, kept binary")
    assert [r.n_removed for r in found.collect()] == [0] * 200
