"""Edited copies of benchmark items against an alignment of every item with every whole text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from churnscope.llm import decontaminate

EDITS = {
    "every sixth word replaced": lambda words, new: [new() if i % 6 == 5 else w for i, w in enumerate(words)],
    "every sixth word missing": lambda words, new: [w for i, w in enumerate(words) if i % 6 != 5],
    "a word added after every second": lambda words, new: [x for i, w in enumerate(words) for x in ([w, new()] if i % 2 else [w])],
    "many words added in the middle": lambda words, new: words[:9] + [new() for _ in range(len(words) // 2 - 1)] + words[9:],
}


def made_up_words(draw: random.Random, count: int) -> list[str]:
    return ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(count)]


@pytest.mark.parametrize("edit", EDITS)
def test_evenly_edited_copies_are_found(spark, edit):
    draw = random.Random(3)
    items = [made_up_words(draw, size) for size in (16, 30, 59)]
    rows = [(10 + i, " ".join(words)) for i, words in enumerate(items)]  # exact copies elsewhere
    for i, words in enumerate(items):
        changed = EDITS[edit](words, lambda: made_up_words(draw, 1)[0])
        rows.append((i, " ".join(made_up_words(draw, 50 + 17 * i) + changed + made_up_words(draw, 40))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {(i, i) for i in range(3)} | {(10 + i, i) for i in range(3)}


def test_scores_equal_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(decontaminate, "SEED_HITS", 500)
    draw = random.Random(5)
    common = made_up_words(draw, 12)  # few words, so that texts and items share many triples
    items = [[draw.choice(common) if draw.random() < 0.4 else made_up_words(draw, 1)[0] for _ in range(draw.randint(9, 40))] for _ in range(12)]
    texts = []
    for _ in range(300):
        words = []
        rate = draw.uniform(0, 0.4)
        for word in draw.choice(items):
            kind = draw.random() / rate if rate else 9
            words += [] if kind < 0.2 else [draw.choice(common)] if kind < 0.4 else [word, draw.choice(common)] if kind < 1 else [word]
        texts.append(" ".join(draw.choices(common, k=draw.randint(0, 90)) + words + draw.choices(common, k=draw.randint(0, 90))))
    row, item, score = decontaminate.Seeds([(i, " ".join(w)) for i, w in enumerate(items)]).find(pa.array(texts))
    found = {(r, i): s for r, i, s in zip(row.tolist(), item.tolist(), score.tolist())}
    wanted = {}
    _, hashes, words = next(decontaminate.word_hashes(pa.array(texts + [" ".join(w) for w in items])))
    parts = np.split(hashes, words[1:-1])
    for r, text in enumerate(parts[: len(texts)]):
        for i, own in enumerate(parts[len(texts) :]):
            best = decontaminate.align(own, text[None, :])[0] / len(own)
            if best >= decontaminate.LEAKED:
                wanted[r, i] = best
    assert 100 < len(wanted) and found == pytest.approx(wanted)
