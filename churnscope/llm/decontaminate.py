"""Find benchmark items that leaked into a corpus, edited copies included.

Seeds are all word triples of the items.  They are looked up in every document,
also with one added word inside.  An edit breaks at most three triples, so a copy
that is good enough to count keeps a known share of its item's triples, however
its edits are spread.  Passages with fewer are ruled out without loss, which
spares common phrases.  The others are aligned with the item word by word
(Smith-Waterman), which forgives replaced, added and missing words.  The score is
the alignment's share of a perfect match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from churnscope.llm.texts import SpanHashes, mix, pieces, powers, read_table, word_spans

SEED_WORDS = 3
PENALTY = 1.0  # for a replaced, added or missing word; a match counts 1
LEAKED = 0.5
ITEM_BYTES = 64 << 20  # item text held by the tasks at a time
SEED_HITS = 2_000_000  # pairs of a place in a text and a place in an item looked at together

_GAPS = np.ones(256, bool)
_GAPS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, first word of each row) by piece; case and punctuation don't count."""
    for first, _, data, offsets in pieces(pc.utf8_lower(texts)):
        starts, ends, words = word_spans(data, offsets, _GAPS)
        yield first, SpanHashes(data)(starts, ends), words


def triples(words: np.ndarray) -> list[np.ndarray]:
    """Hash of the triple at each word: of three words in a row, then of the same with a word added before the third or the second."""
    tokens = mix(words + np.uint64(1))
    weights = powers(SEED_WORDS)
    places = [(0, 1, 2), (0, 1, 3), (0, 2, 3)]
    return [mix(sum(tokens[p : max(len(tokens) - at[-1], 0) + p] * w for p, w in zip(at, weights))) for at in places]


class Seeds:
    """Benchmark items as word sequences, with their triples to look up."""

    def __init__(self, items: list[tuple]):
        self.ids = [i for i, _ in items]
        self.words: list[np.ndarray] = []
        for _, hashes, words in word_hashes(pa.array([t for _, t in items], pa.string())):
            self.words += np.split(hashes, words[1:-1]) if len(words) > 1 else []
        sizes = np.array([len(w) for w in self.words], int)
        lost = sizes - np.ceil(LEAKED * sizes).astype(int)  # what a copy's edits may take from a perfect score
        # a replaced or missing word costs two and breaks up to three triples; an added one, or one beyond the ends, costs one and breaks one
        self.least = np.maximum(sizes - SEED_WORDS + 1 - 3 * lost // 2, 1)
        self.reach = np.maximum(sizes + lost, 1)  # words that a copy can span
        grams = [triples(w)[0] for w in self.words]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        self.place = np.concatenate([np.zeros(0, int), *(np.arange(len(g)) for g in grams)])
        grams = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(grams, kind="stable")
        self.item, self.place = self.item[order], self.place[order]
        self.keys, self.begin, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << 22, bool)
        self.filter[(self.keys >> np.uint64(42)).astype(int)] = True

    def hits(self, hashes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions, in order, where a triple of some item begins, and its number among the keys."""
        found = [(np.zeros(0, int), np.zeros(0, int))]
        for added, grams in enumerate(triples(hashes)):
            at = np.flatnonzero(self.filter[(grams >> np.uint64(42)).astype(int)])
            key = np.minimum(np.searchsorted(self.keys, grams[at]), max(len(self.keys) - 1, 0))
            same = self.keys[key] == grams[at] if len(self.keys) else np.zeros(len(at), bool)
            at, key = at[same], key[same]
            inside = at + SEED_WORDS + (added > 0) <= words[np.searchsorted(words, at, side="right")]
            found.append((at[inside], key[inside]))
        at, key = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(at, kind="stable")
        return at[order], key[order]

    def passages(self, at: np.ndarray, key: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, row, first word) of the passages, twice an item's reach long, that hold enough of its triples.

        They begin at every multiple of the reach, so each copy lies within one.
        """
        count = self.count[key]
        seed = np.arange(count.sum()) + np.repeat(self.begin[key] - np.cumsum(count) + count, count)
        item, place = self.item[seed], self.place[seed]
        row = np.repeat(np.searchsorted(words, at, side="right") - 1, count)
        part = (np.repeat(at, count) - words[row]) // self.reach[item]
        parts = part.max(initial=0) + 2
        code = (item * len(words) + row) * parts + part + 1
        order = np.lexsort((place, code))
        code, place = code[order], place[order]
        new = np.r_[True, (code[1:] != code[:-1]) | (place[1:] != place[:-1])][: len(code)]
        code, often = np.unique(code[new], return_counts=True)
        # a passage has two parts: the one where it begins and the next
        code, same = np.unique(np.r_[code, code - 1], return_inverse=True)
        item, row = np.divmod(code // parts, len(words))
        part = code % parts - 1
        enough = (part >= 0) & (np.bincount(same, np.r_[often, often], len(code)) >= self.least[item])
        item, row, part = item[enough], row[enough], part[enough]
        return item, row, words[row] + part * self.reach[item]

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, item, score) of every item found in every text with a score of at least ``LEAKED``."""
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for first, hashes, words in word_hashes(texts):
            at, key = self.hits(hashes, words)
            # whole rows at a time
            total = np.r_[0, np.cumsum(self.count[key])][np.searchsorted(at, words)]
            cuts = np.searchsorted(at, words[1:][np.flatnonzero(np.diff(total // SEED_HITS))])
            for some, keys in zip(np.split(at, cuts), np.split(key, cuts)):
                item, row, begin = self.passages(some, keys, words)
                edges = np.flatnonzero(np.diff(item)) + 1
                for mine in np.split(np.arange(len(item)), edges) if len(item) else []:
                    number = item[mine[0]]
                    size, length = len(self.words[number]), 2 * self.reach[number]
                    for part in np.array_split(mine, len(mine) * length // 1_000_000 + 1):
                        places = begin[part][:, None] + np.arange(length)
                        inside = (places >= words[row[part]][:, None]) & (places < words[row[part] + 1][:, None])
                        passage = np.where(inside, hashes[np.clip(places, 0, len(hashes) - 1)], np.uint64(0))
                        score = align(self.words[number], passage) / size
                        good = score >= LEAKED
                        found.append((first + row[part[good]], np.full(good.sum(), number), score[good]))
        row, item, score = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((-score, item, row))
        row, item, score = row[order], item[order], score[order]
        best = np.r_[True, (row[1:] != row[:-1]) | (item[1:] != item[:-1])][: len(row)]
        return row[best], item[best], score[best]


def align(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of an item with each passage (one per row)."""
    steps = PENALTY * np.arange(passages.shape[1] + 1)
    above = np.zeros((len(passages), passages.shape[1] + 1))
    best = np.zeros(len(passages))
    for word in item:
        row = np.maximum(above - PENALTY, 0)
        np.maximum(row[:, 1:], above[:, :-1] + np.where(passages == word, 1.0, -PENALTY), out=row[:, 1:])
        above = np.maximum.accumulate(row + steps, axis=1) - steps  # words of the passage left out
        np.maximum(best, above.max(1), out=best)
    return best


def seed_blocks(items: DataFrame, key: str) -> Iterator[Seeds]:
    """Items in blocks of at most about ``ITEM_BYTES``."""
    items = items.where("text is not null").select(key, "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield Seeds([tuple(r) for r in chosen.orderBy(key, "text").collect()])


def find_leaks(rows: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """One row (key, item key, score) for each item found in each text.

    Items of fewer than three words are too short to tell and are never found; up
    to eight words, a copy must keep one triple.  Null and empty texts hold nothing.
    """
    kinds = f"`{key}` {rows.schema[key].dataType.simpleString()}, `{item_key}` {items.schema[item_key].dataType.simpleString()}, score double"
    out = rows.sparkSession.createDataFrame([], kinds)
    id_type = to_arrow_type(items.schema[item_key].dataType)
    for seeds in seed_blocks(items, item_key):

        def search(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, item, score = seeds.find(batch.column("text"))
                ids = pa.array([seeds.ids[i] for i in item], id_type)
                yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(row)), ids, pa.array(score)], [key, item_key, "score"])

        out = out.unionByName(rows.select(key, "text").mapInArrow(search, kinds))
    return out


def drop_leaks(rows: DataFrame, items: DataFrame, item_key: str = "item_id") -> DataFrame:
    """Rows whose text holds none of the items."""
    for seeds in seed_blocks(items, item_key):

        def keep(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[seeds.find(batch.column("text"))[0]] = False
                yield batch.filter(pa.array(clean))

        rows = rows.mapInArrow(keep, rows.schema)
    return rows


def leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
