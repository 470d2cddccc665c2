"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and word beginnings that
many inflected forms share, which toxic documents use far more often than clean
ones.  A trie of the lexicon is intersected with Levenshtein automata of
distance one into a single table-driven automaton, and all words of a batch
walk it side by side, one character at a time.  Every hit is weighted by its
context: a term between quotation marks a few words apart counts as quotation
rather than abuse.  Two figures per document, its strongest hit and the sum of
all hits, go through a logistic curve fitted on labelled documents that the
lexicon has not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.texts import label_fold, pieces, read_table
from churnscope.session import ensure_checkpoint_dir

STEM_LENGTHS = (4, 5, 6, 7, 8)  # a term ending in * stands for every word that begins so
MIN_SHARE = 0.01  # of the toxic texts that a term must occur in
MIN_TEXTS = 4  # that it must occur in at least
MIN_ODDS = 10.0
MAX_TERMS = 1000  # the most telling ones; they bound the automaton
FUZZY_LENGTH = 5  # shorter terms have to be spelled right
FUZZY_WEIGHT = 0.4
QUOTED_WEIGHT = 0.3
CONTEXT_WORDS = 5
LEXICON_ROWS = 60_000  # most labelled documents that the lexicon is learned from
CURVE_ROWS = 20_000  # most labelled documents that the logistic curve is fitted on
THRESHOLD = 0.3
QUOTES = '"“”„«»‹›'

_WORD = regex.compile(r"\p{L}+")


def document_terms(text: str) -> set[str]:
    """Lower-case words of a text, and their beginnings as stems."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:n] + "*" for n in STEM_LENGTHS for w in words if len(w) > n}


def term_counts(texts: DataFrame, wanted: frozenset[str] | None = None, most: int = 500_000) -> DataFrame:
    """Number of documents holding each term (of ``wanted``, if given); counts leave a task when it holds ``most`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(seen: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["term", "n"])

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                terms = document_terms(text or "")
                seen.update(terms if wanted is None else terms & wanted)
                if len(seen) > most:
                    yield out(seen)
                    seen = Counter()
        yield out(seen)

    return texts.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms and weights from rows (text, toxic).

    A term must occur in ``MIN_SHARE`` of the toxic texts, so the candidates are few
    however large the corpus is.  A longer stem or a word is left out
    when a shorter stem is as telling.
    """
    toxic, clean = labelled.where("toxic = 1"), labelled.where("toxic = 0")
    sizes = labelled.groupBy("toxic").count().collect()
    n_toxic = sum(r["count"] for r in sizes if r["toxic"] == 1)
    n_clean = sum(r["count"] for r in sizes if r["toxic"] == 0)
    least = max(MIN_TEXTS, int(MIN_SHARE * n_toxic))
    found = {r["term"]: r["n"] for r in term_counts(toxic).where(F.col("n") >= least).collect()}
    if not found:
        return {}
    elsewhere = {r["term"]: r["n"] for r in term_counts(clean, frozenset(found)).collect()}
    odds = {t: (n / n_toxic) / ((elsewhere.get(t, 0) + 0.5) / (n_clean + 1)) for t, n in found.items()}
    lexicon: dict[str, float] = {}
    for term in sorted((t for t in odds if odds[t] >= MIN_ODDS), key=lambda t: (len(t.rstrip("*")), not t.endswith("*"), t)):
        word = term.rstrip("*")
        covered = [odds[word[:n] + "*"] for n in STEM_LENGTHS if word[:n] + "*" in lexicon and word[:n] + "*" != term]
        # a stem with a single form is that word, which may then be misspelled too
        forms = term.endswith("*") and any(found.get(w, 0) >= 0.9 * found[term] for w in found if w[-1] != "*" and w.startswith(word))
        if not forms and not any(o >= 0.5 * odds[term] for o in covered):
            lexicon[term] = float(np.log(odds[term]))
    best = sorted(lexicon, key=lambda t: (-found[t] * lexicon[t], t))
    return {t: lexicon[t] for t in islice(best, MAX_TERMS)}


@dataclass
class Automaton:
    """Transition table over character classes; ``value`` is a state's weight if the word ends there."""

    letters: dict[str, int]
    steps: np.ndarray
    value: np.ndarray


def build_automaton(lexicon: dict[str, float]) -> Automaton:
    """Intersect the lexicon's trie with Levenshtein automata and make the result deterministic.

    A partial match is a pair (trie node, edits spent).  Short terms and stems
    start with their one edit spent.  State 0 is the dead end; class 0 ends a
    word and class 1 is any letter that the lexicon lacks.
    """
    letters = {c: i + 2 for i, c in enumerate(sorted({c for t in lexicon for c in t.rstrip("*")}))}
    children: list[dict[int, int]] = [{}, {}]
    ends: dict[int, float] = {}
    stems: dict[int, float] = {}
    misspelt: set[int] = set()  # nodes reached by terms that allow an edit
    for term, weight in lexicon.items():
        word, stem = term.rstrip("*"), term.endswith("*")
        node = 0 if len(word) >= FUZZY_LENGTH and not stem else 1
        for c in word:
            if letters[c] not in children[node]:
                children[node][letters[c]] = len(children)
                children.append({})
            node = children[node][letters[c]]
            if not stem and len(word) >= FUZZY_LENGTH:
                misspelt.add(node)
        target = stems if stem else ends
        target[node] = max(weight, target.get(node, 0.0))

    def closed(pairs: set[tuple[int, int]]) -> frozenset:
        """With letters left out of the word; a pair that another one beats is dropped."""
        pairs = pairs | {(child, 1) for node, spent in pairs if not spent for child in children[node].values()}
        return frozenset(p for p in pairs if not p[1] or (p[0], 0) not in pairs)

    states: dict[frozenset, int] = {frozenset(): 0}
    todo = [closed({(0, 0), (1, 1)})]
    states[todo[0]] = 1
    steps: dict[int, list[int]] = {0: [0] * (len(letters) + 2)}
    value = {0: 0.0}
    for pairs in todo:  # grows while new states turn up
        number = states[pairs]
        begun = max((stems[n] for n, _ in pairs if n in stems), default=0.0)
        value[number] = max([begun] + [ends[n] * (FUZZY_WEIGHT if spent and n in misspelt else 1.0) for n, spent in pairs if n in ends])
        row = [0]
        for c in range(1, len(letters) + 2):
            after = set()
            for node, spent in pairs:
                if c in children[node]:
                    after.add((children[node][c], spent))
                if not spent:
                    after.add((node, 1))
                    after.update((child, 1) for child in children[node].values())
                if node in stems:
                    after.add((node, spent))
            target = closed(after)
            if target not in states:
                states[target] = len(states)
                todo.append(target)
            row.append(states[target])
        steps[number] = row
    order = range(len(states))
    return Automaton(letters, np.array([steps[i] for i in order], np.int32), np.array([value[i] for i in order], np.float32))


class Scorer:
    """Hit features of texts: the strongest hit and the sum of all hits, each weighted by its context."""

    def __init__(self, lexicon: dict[str, float]):
        self.automaton = build_automaton(lexicon)
        self.quotes = np.array([ord(c) for c in QUOTES], np.uint32)
        self.alphabet = np.packbits(letters())  # worked out once and sent to the tasks

    def classes(self) -> np.ndarray:
        """Character class of every code point: 0 outside words."""
        table = np.unpackbits(self.alphabet).astype(np.uint8 if len(self.automaton.letters) < 254 else np.uint16)
        for c, number in self.automaton.letters.items():
            table[ord(c)] = number
        return table

    def features(self, texts: pa.Array, classes: np.ndarray) -> np.ndarray:
        """One row (strongest hit, log of 1 + sum of hits) per text."""
        out = np.zeros((len(texts), 2))
        for first, end, data, offsets in pieces(pc.utf8_lower(texts)):
            points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
            # a text's first code point: code points begin where a byte is no continuation
            begins = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
            kinds = np.r_[classes[points], 0]
            inside = kinds[:-1] > 0
            starts = inside.copy()
            starts[1:] &= ~inside[:-1]
            edges = begins[begins < len(points)]
            starts[edges] |= inside[edges]
            starts = np.flatnonzero(starts)
            stops = np.r_[starts[1:], len(points)]
            weights = self.walk(kinds, starts, begins)
            hits = np.flatnonzero(weights)
            if not len(hits):
                continue
            rows = np.searchsorted(begins, starts[hits], side="right") - 1
            low, high = begins[rows], begins[rows + 1]
            marks = np.r_[0, np.cumsum(np.isin(points, self.quotes))]
            before = np.maximum(starts[np.maximum(hits - CONTEXT_WORDS, 0)], low)
            after = np.minimum(stops[np.minimum(hits + CONTEXT_WORDS, len(stops) - 1)], high)
            quoted = (marks[starts[hits]] > marks[before]) & (marks[after] > marks[starts[hits]])
            worth = weights[hits] * np.where(quoted, QUOTED_WEIGHT, 1.0)
            np.maximum.at(out[first:end, 0], rows, worth)
            np.add.at(out[first:end, 1], rows, worth)
        out[:, 1] = np.log1p(out[:, 1])
        return out

    def walk(self, kinds: np.ndarray, starts: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Weight of the term that each word spells; words leave the walk at their end or when no term is left."""
        steps, value = self.automaton.steps, self.automaton.value
        weights = np.zeros(len(starts), np.float32)
        # a word also ends where the next text begins
        limit = begins[np.searchsorted(begins, starts, side="right")]
        words, at = np.arange(len(starts)), starts.copy()
        state = np.ones(len(starts), np.int32)
        while len(words):
            kind = np.where(at < limit[words], kinds[np.minimum(at, len(kinds) - 1)], 0)
            done = kind == 0
            weights[words[done]] = value[state[done]]
            state = steps[state, kind]
            go = (state > 0) & ~done
            words, at, state = words[go], at[go] + 1, state[go]
        return weights


def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    found = np.zeros(0x110000, bool)
    for first in range(0, len(found), 0x800):  # a few at a time; surrogates fill one such range
        if first != 0xD800:
            points = pa.array(list(map(chr, range(first, first + 0x800))))
            found[first : first + 0x800] = pc.utf8_is_alpha(points).to_numpy(zero_copy_only=False)
    return found


def fit_curve(features: np.ndarray, labels: np.ndarray, rounds: int = 100, ridge: float = 1.0) -> np.ndarray:
    """Ridge logistic regression by Newton steps, halved until they help; the last coefficient is the constant."""
    x = np.c_[features, np.ones(len(features))]

    def loss(beta: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(labels > 0, -1, 1) * (x @ beta)).sum() + ridge / 2 * (beta @ beta))

    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        slope = x.T @ (p - labels) + ridge * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(curve, slope)
        while np.abs(step).max() > 1e-9 and loss(beta - step) > loss(beta):
            step /= 2
        beta -= step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def with_features(rows: DataFrame, scorer: Scorer) -> DataFrame:
    """Append the two hit features to rows that have a column ``text``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = scorer.classes()
        for batch in batches:
            found = scorer.features(batch.column("text"), classes)
            kept = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found[:, 0]), pa.array(found[:, 1])], [*names, "_strongest", "_total"])

    names = [c for c in rows.columns if c != "text"]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(add, ", ".join([*fields, "_strongest double", "_total double"]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> tuple[Scorer, np.ndarray]:
    """Learn the lexicon and the logistic curve.

    At most ``LEXICON_ROWS`` labelled documents of folds 0 and 1 give the
    lexicon, and at most ``CURVE_ROWS`` of fold 3 the curve, picked by a hash of
    their key; fold 2 is held out.  Without a label of each kind every score is
    the share of toxic labels.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    fold = label_fold(F.col(key))
    known = labels.where("toxic is not null").select(key, "toxic")

    def sample(folds: Column, most: int) -> DataFrame:
        picked = known.where(folds).orderBy(F.xxhash64(key), key).limit(most)
        return documents.select(key, "text").join(F.broadcast(picked), key).select("text", "toxic")

    # a text counts once however many copies it has; the sample is stored, as it is read several times
    texts = sample(fold < 2, LEXICON_ROWS).groupBy("text").agg(F.max("toxic").alias("toxic")).checkpoint()
    scorer = Scorer(learn_lexicon(texts))
    fitted = with_features(sample(fold == 3, CURVE_ROWS), scorer).toPandas()
    if fitted["toxic"].nunique() == 2:
        return scorer, fit_curve(fitted[["_strongest", "_total"]].to_numpy(), fitted["toxic"].to_numpy(float))
    share = float(np.clip(fitted["toxic"].mean() if len(fitted) else 0.0, 1e-6, 1 - 1e-6))
    return scorer, np.array([0.0, 0.0, np.log(share / (1 - share))])


def score_toxicity(rows: DataFrame, model: tuple[Scorer, np.ndarray]) -> DataFrame:
    """Replace ``text`` by ``score`` (0 to 1) and ``predicted``.

    Null and empty texts have no hits and score like any clean text.
    """
    scorer, beta = model
    logit = F.col("_strongest") * float(beta[0]) + F.col("_total") * float(beta[1]) + float(beta[2])
    return (
        with_features(rows, scorer)
        .withColumn("score", 1 / (1 + F.exp(-logit)))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
        .drop("_strongest", "_total")
    )


def drop_toxic(rows: DataFrame, model: tuple[Scorer, np.ndarray]) -> DataFrame:
    """Rows, as they are, whose ``text`` scores below the threshold."""
    scorer, beta = model

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = scorer.classes()
        for batch in batches:
            logit = scorer.features(batch.column("text"), classes) @ beta[:2] + beta[2]
            yield batch.filter(pa.array(logit < np.log(THRESHOLD / (1 - THRESHOLD))))

    return rows.mapInArrow(keep, rows.schema)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; fold 2 never trains the model."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_toxicity(documents.select("doc_id", "text"), fit_toxicity(documents, labels))
    return scored.select("doc_id", (label_fold(F.col("doc_id")) == 2).alias("held_out"), "score", "predicted")
