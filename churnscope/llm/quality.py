"""Text quality scores from a generalised additive model with pairwise interactions.

Each document has a dozen surface figures: length, letter case, symbols,
repetition and word shapes.  The model is a sum of lookup tables, one per figure
and one per chosen pair of figures, so each score can be read off and explained.
Training visits the figures in turns and adds a shallow tree's step to the
figure's table each time; then the pairs that explain most of what is left get
tables of their own in the same way.  Scoring is binning and additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.texts import SpanHashes, label_fold, pieces, read_table, word_spans

FIT_ROWS = 20_000  # most labelled documents that the model is fitted on
BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 150
RATE = 0.1
LEAST_ROWS = 5  # in a leaf
THRESHOLD = 0.7
FIGURES = [
    "length", "words", "word_length", "upper", "digits", "symbols", "symbol_runs", "bars", "marks",
    "lines", "repeats", "distinct", "sentence",
]

_UPPER, _DIGIT, _SYMBOL, _MARK, _BAR, _LINE, _STOP = (np.zeros(256, np.uint8) for _ in range(7))
_UPPER[65:91] = 1
_DIGIT[48:58] = 1
_SYMBOL[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
_MARK[[33, 63]] = 1
_BAR[124] = 1
_LINE[10] = 1
_STOP[46] = 1


def surface_figures(texts: pa.Array) -> np.ndarray:
    """One row of ``FIGURES`` per text; null and empty texts have zeros."""
    out = np.zeros((len(texts), len(FIGURES)))
    for first, end, data, offsets in pieces(texts):
        def total(mask: np.ndarray, bounds: np.ndarray = offsets) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(mask, dtype=np.int64)][bounds])

        size = np.maximum(np.diff(offsets), 1)
        starts, stops, words = word_spans(data, offsets)
        n_words = np.maximum(np.diff(words), 1)
        hashes = SpanHashes(data)(starts, stops)
        again = np.r_[False, hashes[1:] == hashes[:-1]]
        again[words[words < len(again)]] = False
        rows = np.repeat(np.arange(end - first), np.diff(words))
        order = np.lexsort((hashes, rows))
        new = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])][: len(order)]
        symbol = _SYMBOL[data]
        runs = np.r_[0, symbol[1:] & (data[1:] == data[:-1])][: len(data)]
        out[first:end] = np.c_[
            np.log1p(np.diff(offsets)), np.log1p(np.diff(words)), total(stops - starts, words) / n_words,
            total(_UPPER[data]) / size, total(_DIGIT[data]) / size, total(symbol) / size, total(runs) / size,
            total(_BAR[data]) / size, total(_MARK[data]) / size, total(_LINE[data]) / size,
            total(again, words) / n_words, np.bincount(rows[order][new], minlength=end - first) / n_words,
            np.diff(words) / (total(_STOP[data]) + 1),
        ]
    return out


def _tree_step(slope: np.ndarray, weight: np.ndarray, count: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Newton steps of a small tree over ordered bins: repeatedly split where it helps most."""
    sums = [np.r_[0, np.cumsum(x)] for x in (slope, weight, count)]

    def gain(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray:
        return (sums[0][b] - sums[0][a]) ** 2 / (sums[1][b] - sums[1][a] + 1.0)

    cuts = [0, len(slope)]
    for _ in range(leaves - 1):
        best, where = 1e-9, None
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            at = at[(sums[2][at] - sums[2][a] >= LEAST_ROWS) & (sums[2][b] - sums[2][at] >= LEAST_ROWS)]
            if len(at):
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                if gains.max() > best:
                    best, where = gains.max(), int(at[gains.argmax()])
        if where is None:
            break
        cuts = sorted([*cuts, where])
    step = np.zeros(len(slope))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (sums[0][b] - sums[0][a]) / (sums[1][b] - sums[1][a] + 1.0)
    return step


def _cross_step(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Best split of a two-way table into four quarters, and its gain."""
    s, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, weight))
    i, j = np.arange(1, slope.shape[0])[:, None], np.arange(1, slope.shape[1])[None, :]
    quarters = []
    for x in (s, w):
        top, left = x[i, -1], x[-1, j]
        quarters.append([x[i, j], top - x[i, j], left - x[i, j], x[-1, -1] - top - left + x[i, j]])
    gains = sum(a**2 / (b + 1.0) for a, b in zip(*quarters))
    a, b = np.unravel_index(gains.argmax(), gains.shape)
    value = [quarters[0][q][a, b] / (quarters[1][q][a, b] + 1.0) for q in range(4)]
    step = np.empty(slope.shape)
    step[: a + 1, : b + 1], step[: a + 1, b + 1 :], step[a + 1 :, : b + 1], step[a + 1 :, b + 1 :] = value
    return step, float(gains[a, b])


@dataclass
class AdditiveModel:
    """Lookup tables over binned figures; their sum is the log odds of good quality."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, figures: np.ndarray) -> np.ndarray:
        total = np.full(len(figures), self.base)
        for f, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, figures[:, f], side="right")]
        coarse = [np.searchsorted(e, figures[:, f], side="right") for f, e in enumerate(self.pair_edges)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(figures: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost one figure after the other, then the most telling pairs."""
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    base = float(np.log(share / (1 - share)))

    def edges_of(bins: int) -> list[np.ndarray]:
        if not len(figures):
            return [np.zeros(0)] * figures.shape[1]
        return [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], method="higher")) for x in figures.T]

    edges, pair_edges = edges_of(BINS), edges_of(PAIR_BINS)
    bins = [np.searchsorted(e, x, side="right") for e, x in zip(edges, figures.T)]
    coarse = [np.searchsorted(e, x, side="right") for e, x in zip(pair_edges, figures.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(labels), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for table, places in zip(tables, bins):
            slope, weight = slopes()
            sums = [np.bincount(places, x, minlength=len(table)) for x in (slope, weight, np.ones(len(labels)))]
            step = RATE * _tree_step(*sums)
            table += step
            total += step[places]

    def crossed(a: int, b: int) -> tuple[np.ndarray, float]:
        shape = len(pair_edges[a]) + 1, len(pair_edges[b]) + 1
        if min(shape) < 2:
            return np.zeros(shape), 0.0
        places = coarse[a] * shape[1] + coarse[b]
        return _cross_step(*(np.bincount(places, x, minlength=shape[0] * shape[1]).reshape(shape) for x in slopes()))

    gains = {(a, b): crossed(a, b)[1] for a, b in combinations(range(len(tables)), 2)}
    pairs = {p: np.zeros((len(pair_edges[p[0]]) + 1, len(pair_edges[p[1]]) + 1)) for p in sorted(gains, key=lambda p: (-gains[p], p))[:PAIRS]}
    for _ in range(ROUNDS // 3):
        for (a, b), table in pairs.items():
            step = RATE * crossed(a, b)[0]
            table += step
            total += step[coarse[a], coarse[b]]
    return AdditiveModel(base, edges, tables, pair_edges, pairs)


def with_figures(rows: DataFrame) -> DataFrame:
    """Rows (other columns, text) with the text replaced by its surface figures."""
    names = [c for c in rows.columns if c != "text"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = surface_figures(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), *(pa.array(x) for x in np.ascontiguousarray(figures.T))], [*names, *FIGURES]
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(add, ", ".join([*fields, *(f"`{c}` double" for c in FIGURES)]))


def fit_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> AdditiveModel:
    """Fit on at most ``FIT_ROWS`` labelled documents outside fold 2, picked by a hash of their key."""
    known = labels.where("quality is not null").where(label_fold(F.col(key)) != 2).select(key, "quality")
    sample = known.orderBy(F.xxhash64(key), key).limit(FIT_ROWS)
    fitted = with_figures(documents.select(key, "text").join(F.broadcast(sample), key)).toPandas().sort_values(key)
    return fit_additive(fitted[FIGURES].to_numpy(float), fitted["quality"].to_numpy(float))


def score_quality(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """Replace ``text`` by ``score`` (0 to 1, higher is better) and ``predicted``."""
    names = [c for c in rows.columns if c != "text"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(surface_figures(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                [*names, "score", "predicted"],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(add, ", ".join([*fields, "score double", "predicted int"]))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; fold 2 never trains the model."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_quality(documents.select("doc_id", "text"), fit_quality(documents, labels))
    return scored.select("doc_id", (label_fold(F.col("doc_id")) == 2).alias("held_out"), "score", "predicted")
