"""Links inside groups of near-duplicates, counted in blocks, against all pairs."""

import random

import numpy as np
import pytest

from churnscope.llm import near_duplicates


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_every_link_of_a_group_is_counted(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "COLUMNS", 50)
    draw = random.Random(4)
    texts = []
    for group, edits in enumerate([0, 2, 5, 8]):
        base = [f"w{group}x{draw.randrange(10_000)}" for _ in range(200)]
        for _ in range(30):
            words = list(base)
            for _ in range(draw.randint(0, edits)):
                words[draw.randrange(200)] = f"e{draw.randrange(10**9)}"
            texts.append(" ".join(words[: 200 - draw.randint(0, edits)]))
    sets = {text: shingles(text) for text in set(texts)}
    near = {x: sum(x != y and 5 * len(a & b) >= 4 * len(a | b) for y, b in sets.items()) for x, a in sets.items()}
    rows = spark.createDataFrame(list(enumerate(texts)) + [(900, None), (901, ""), (902, " ")], "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert len(set(near.values())) > 10  # groups hold linked and unlinked pairs
    assert [found[i] for i in range(len(texts))] == [near[text] for text in texts]
    assert found[900] == found[901] == found[902] == 0


@pytest.mark.parametrize("columns", [1, 3, 100])
def test_overlaps_of_sets(monkeypatch, columns):
    monkeypatch.setattr(near_duplicates, "COLUMNS", columns)
    sides = [[{1, 2, 3}, set(), {2**64 - 1, 7}], [{3, 2, 9}, {2**64 - 1}, set(), {7, 2**64 - 1}]]
    packed = [[np.array(sorted(s), np.uint64).tobytes() for s in side] for side in sides]
    assert near_duplicates.overlaps(*packed).tolist() == [[len(x & y) for y in sides[1]] for x in sides[0]]
    assert near_duplicates.overlaps([], packed[1]).shape == (0, 4)


def test_near_texts_are_found_among_many_that_share_passages(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "DEPTH", 2)  # as with very many texts, unrelated ones have equal signatures
    draw = random.Random(9)
    passage = [f"p{k}" for k in range(150)]
    texts = []
    for i in range(200):  # any two are alike by a little less than 0.6
        words = passage + [f"w{i}x{k}" for k in range(50)]
        near = list(words)
        for place in draw.sample(range(5, 185, 6), 4):
            near[place] = f"e{draw.randrange(10**9)}"
        texts += [" ".join(words), " ".join(near)]
    sets = [shingles(text) for text in texts]
    pairs = [i for i in range(0, 400, 2) if 5 * len(sets[i] & sets[i + 1]) >= 4 * len(sets[i] | sets[i + 1])]
    assert len(pairs) > 150
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [i for i in pairs if found[i].group_id != found[i + 1].group_id or not found[i].n_links] == []
