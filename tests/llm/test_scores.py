"""Toxicity and quality scores.  The insults are made up for the test."""

import numpy as np
import pyarrow as pa
import pytest

from churnscope.llm import quality, toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_automaton_accepts_words_within_one_edit():
    lexicon = {"grumblox": 5.0, "snarfle": 3.0, "blip": 2.0, "vexo*": 4.0}
    scorer = toxicity.Scorer(lexicon)
    words = ["grumblox", "grumbloxx", "grmblox", "krumblox", "grumbl", "snarfle", "snarffle", "blip", "blop", "vexo", "vexorious", "vexxo", "other", "a"]
    found = scorer.features(pa.array(words), scorer.classes())[:, 0]
    for word, value in zip(words, found):
        expected = 0.0
        for term, weight in lexicon.items():
            if term.endswith("*"):
                expected = max(expected, weight * word.startswith(term[:-1]))
            elif word == term:
                expected = max(expected, weight)
            elif len(term) >= toxicity.FUZZY_LENGTH and distance(word, term) == 1:
                expected = max(expected, weight * toxicity.FUZZY_WEIGHT)
        assert value == pytest.approx(expected), word


def test_quotation_counts_less_and_texts_do_not_run_together():
    scorer = toxicity.Scorer({"grumblox": 5.0})
    texts = pa.array(['he said "you grumblox" to him', "you GRUMBLOX", None, "", "grum", "blox"])
    found = scorer.features(texts, scorer.classes())[:, 0]
    assert found.tolist() == pytest.approx([5 * toxicity.QUOTED_WEIGHT, 5, 0, 0, 0, 0])


def test_toxicity_is_learned_from_labels_and_filters(spark):
    draw = np.random.default_rng(3)

    def text(bad):
        return " ".join(draw.choice(["tree", "house", "river", "cloud"], 30)) + (" you grumblox" if bad else "")

    rows = [(i, text(i % 4 == 0)) for i in range(600)] + [(1000, None), (1001, ""), (1002, "such a grumblux and grumblox")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(scored[i].predicted == (i % 4 == 0) for i in range(600))
    assert scored[1000].predicted == scored[1001].predicted == 0 and scored[1002].predicted == 1
    assert toxicity.drop_toxic(docs, model).count() == 452
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, unlabelled).where("predicted = 0").count() == len(rows)


def test_additive_model_learns_single_figures_and_pairs():
    draw = np.random.default_rng(0)
    x = draw.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # no single figure tells
    model = quality.fit_additive(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert quality.fit_additive(np.zeros((0, 3)), np.zeros(0)).score(x[:2]).tolist() == [0.5, 0.5]


def test_surface_figures_of_odd_texts():
    found = quality.surface_figures(pa.array([None, "", "a a a b", "THE END!!"]))
    names = quality.FIGURES.index
    assert not found[:2].any()
    assert found[2, names("repeats")] == 0.5 and found[2, names("distinct")] == 0.5
    assert found[3, names("upper")] == pytest.approx(6 / 9) and found[3, names("marks")] == pytest.approx(2 / 9)
