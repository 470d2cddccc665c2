"""Remove passages that occur more than once in a corpus.

Each shard of candidate segments gets an FM-index: the Burrows-Wheeler transform
of its words in a wavelet matrix of packed bits.  All passages are then searched
backwards side by side, word by word from their ends, for as long as the matches
found so far occur at least twice; those that reach the full length are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.repeats import LAST, Windows, gather, remove_repeats, suffix_rows
from churnscope.llm.texts import SpanHashes, read_table, word_spans

LENGTH = 35
GRAM = 8


class BitRank:
    """Packed bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        full = np.zeros(len(bits) // 64 * 64 + 64, bool)
        full[: len(bits)] = bits
        self.words = np.packbits(full, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Backward search over symbol segments; 0 stands for a segment's start in the transform."""

    def __init__(self, symbols: np.ndarray, words: np.ndarray):
        owner = np.repeat(np.arange(len(words) - 1), np.diff(words))
        place = np.arange(len(symbols))
        self.bits = max(int(symbols.max(initial=1)).bit_length(), 1)
        self.rows = suffix_rows(symbols, words[1:][owner] - place, self.bits, int(np.diff(words).max(initial=1)))
        transform = np.zeros(len(symbols), np.int64)
        transform[self.rows] = np.where(place == words[:-1][owner], 0, np.r_[0, symbols[:-1]][: len(symbols)])
        self.until = np.cumsum(np.bincount(symbols, minlength=(1 << self.bits)))  # end of each symbol's rows
        # a symbol's first rows are those at segments' ends, which extend no row
        lasts = np.bincount(symbols[words[1:] - 1], minlength=1 << self.bits)
        self.begin = np.r_[0, self.until[:-1]] + lasts
        self.levels, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (transform >> level & 1).astype(bool)
            self.levels.append(BitRank(bit))
            self.zeros.append(len(bit) - int(bit.sum()))
            transform = np.r_[transform[~bit], transform[bit]]
        self.origin = self.descend(np.arange(1 << self.bits), np.zeros(1 << self.bits, np.int64))

    def descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level, rank, zeros in zip(reversed(range(self.bits)), self.levels, self.zeros):
            ones = rank.ones(place)
            place = np.where(symbol >> level & 1, zeros + ones, place - ones)
        return place

    def rows_of(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that start with ``symbol``."""
        return np.r_[0, self.until][symbol], self.until[symbol]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that start with ``symbol`` and go on like those of rows low to high."""
        shift = self.begin[symbol] - self.origin[symbol]
        return shift + self.descend(symbol, low), shift + self.descend(symbol, high)


def repeated_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, first: np.ndarray, often: np.ndarray
) -> np.ndarray:
    """Below any document number where the window starting at a word occurs twice, else above all."""
    symbols = np.unique(SpanHashes(data)(starts, ends), return_inverse=True)[1] + 1
    index = FMIndex(symbols, words)
    owner = np.repeat(np.arange(len(words) - 1), np.diff(words))
    before = np.zeros(len(symbols) + 1, np.int64)
    before[index.rows + 1] = often[owner]
    before = np.cumsum(before)  # occurrences of the suffixes above a row
    at = np.flatnonzero(np.arange(len(symbols)) - words[:-1][owner] >= LENGTH - 1)  # last words of windows
    low, high = index.rows_of(symbols[at])
    for back in range(1, LENGTH):
        low, high = index.extend(symbols[at - back], low, high)
        alive = before[high] - before[low] > 1
        at, low, high = at[alive], low[alive], high[alive]
    limit = np.full(len(symbols), LAST)
    limit[at - LENGTH + 1] = -LAST
    return limit


def keep_rest(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, covered: np.ndarray, copies: np.ndarray) -> list:
    """n_words, n_removed and the words that stay, joined by spaces."""
    row = np.repeat(np.arange(len(words) - 1), np.diff(words))
    covered = covered | ((copies > 1) & (np.diff(words) >= LENGTH))[row]
    kept = np.flatnonzero(~covered)
    last = np.r_[row[kept][1:] != row[kept][:-1], True][: len(kept)]
    sizes = ends[kept] - starts[kept] + ~last
    out = gather(np.r_[data, np.uint8(32)], starts[kept], sizes)
    stops = np.cumsum(sizes)
    out[stops[~last] - 1] = 32
    offsets = np.r_[0, stops][np.searchsorted(kept, words)]
    texts = pa.Array.from_buffers(pa.large_string(), len(words) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])
    return [np.diff(words), np.diff(np.r_[0, np.cumsum(covered)][words]), texts.cast(pa.string())]


def remove_repeated_passages(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """(node, n_words, n_removed, kept) per distinct text; ``node`` is its MD5.

    A word goes if any window of ``LENGTH`` words around it also starts elsewhere,
    in the same document or another; exact copies are repeats of each other.  Null
    texts count as empty.
    """
    kind = Windows(LENGTH, GRAM, word_spans, repeated_windows, lambda first, often: np.where(often > 1, -LAST, LAST))
    return remove_repeats(rows, key, kind, keep_rest, "n_words long, n_removed long, kept string").drop("first_id", "copies")


def cut_repeated_passages(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows with repeated passages cut from ``text``; texts without any stay as they are.

    Rows whose whole text repeats have nothing left and go.
    """
    cut = remove_repeated_passages(rows.select(key, "text"), key).where("n_removed > 0").select(F.col("node").alias("_node"), F.col("kept").alias("_kept"))
    joined = rows.join(cut, F.md5(F.coalesce("text", F.lit(""))) == F.col("_node"), "left").where("_kept is null or _kept <> ''")
    return joined.withColumn("text", F.coalesce("_kept", "text")).select(*(f"`{c}`" for c in rows.columns))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words repeat elsewhere, and the digest of what is left."""
    rows = read_table(spark, folder, "documents").select("doc_id", "text")
    texts = remove_repeated_passages(rows).select("node", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    return rows.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("node")).join(texts, "node").drop("node")
