"""Remove byte strings that an earlier document already has.

In a shard of candidate segments, the Burrows-Wheeler transform of all segments
is expanded breadth first: groups of suffixes that share ``n`` bytes, extended
backwards by one byte each, give the groups that share ``n + 1``.  Common
prefixes thus come out by increasing length, and the expansion stops at the
length that counts as a repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.repeats import LAST, Windows, remove_repeats, suffix_order
from churnscope.llm.texts import read_table

LENGTH = 50
GRAM = 20


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.arange(len(data))
    return starts, starts + 1, offsets


def prefix_groups(data: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Number of each suffix's group: suffixes of a group share their first ``length`` bytes.

    Sorting the suffixes already groups them by a shorter prefix; the expansion starts there.
    """
    present = np.bincount(data, minlength=256) > 0
    symbols = np.cumsum(present)[data]
    order, rank, shared = suffix_order(symbols, left, int(present.sum()).bit_length(), length)
    if not shared:
        rank, shared = symbols, 1
    rows = np.empty(len(order), np.int32)
    rows[order] = np.arange(len(order), dtype=np.int32)
    rank, rest = rank[order], left[order]
    new = np.r_[True, (rank[1:] != rank[:-1]) | (rest[1:] < shared)][: len(rows)]
    # the row that each row extends by a byte to the left; past a segment's end there is none
    open_rows = np.flatnonzero(~new)
    a, b = (np.where(rest[r] > 1, rows[np.minimum(order[r] + 1, len(rows) - 1)], -1) for r in (open_rows, open_rows - 1))
    for _ in range(shared, length):
        group = np.cumsum(new, dtype=np.int32)
        parted = (a < 0) | (b < 0) | (group[a] != group[b])
        new[open_rows[parted]] = True
        open_rows, a, b = open_rows[~parted], a[~parted], b[~parted]
    return np.cumsum(new)[rows] - 1


def earliest_documents(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, first: np.ndarray, often: np.ndarray
) -> np.ndarray:
    """Least document that has the window starting at each byte."""
    owner = np.repeat(np.arange(len(words) - 1), np.diff(words))
    left = words[1:][owner] - starts
    group = prefix_groups(data, left, LENGTH)
    least = np.full(len(data) + 1, LAST)
    whole = left >= LENGTH
    np.minimum.at(least, group[whole], first[owner[whole]])
    return np.where(whole, least[group], LAST)


def keep_rest(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, covered: np.ndarray, copies: np.ndarray) -> list:
    """n_bytes, n_removed, n_spans and the bytes that stay."""
    total = np.r_[0, np.cumsum(covered)]
    begins = covered & ~np.r_[False, covered[:-1]][: len(covered)]
    begins[words[words < len(covered)]] |= covered[words[words < len(covered)]]
    removed = np.diff(total[words])
    offsets = words - total[words]
    kept = pa.Array.from_buffers(pa.large_binary(), len(removed), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[~covered])])
    return [np.diff(words), removed, np.diff(np.r_[0, np.cumsum(begins)][words]), kept.cast(pa.binary())]


def remove_earlier_bytes(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """(node, first_id, n_bytes, n_removed, n_spans, kept) per distinct text, as seen from its first document.

    ``node`` is the text's MD5.  Later documents with the same text lose all of it
    if it has at least ``LENGTH`` bytes.  Null texts count as empty; null keys come
    after all others; documents of equal key are not earlier than each other.
    """
    kind = Windows(LENGTH, GRAM, byte_tokens, earliest_documents, lambda first, often: first, bytewise=True)
    return remove_repeats(rows, key, kind, keep_rest, "n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_earlier_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it repeats earlier documents, and the digest of what is left."""
    rows = read_table(spark, folder, "documents").select("doc_id", "text")
    texts = remove_earlier_bytes(rows).select("node", "first_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    again = (F.coalesce("doc_id", F.lit(LAST)) > F.col("first_id")) & (F.col("n_bytes") >= LENGTH)
    return (
        rows.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("node"))
        .join(texts, "node")
        .select(
            "doc_id", "n_bytes",
            F.when(again, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
            F.when(again, F.lit(1)).otherwise(F.col("n_spans")).cast("long").alias("n_spans"),
            F.when(again, F.sha2(F.lit(b""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
        )
    )
