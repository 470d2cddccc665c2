"""Locality-preserving document fingerprints: similar texts have similar digests.

Hashed byte triplets of a text are counted in buckets.  The digest keeps, for
each bucket, only the quartile of its count among all buckets (two bits), and
the text's length on a logarithmic scale.  Two digests are compared bucket by
bucket; the difference is bounded, so likeness runs from 0 to 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.texts import pieces, read_table

BUCKETS = 128
BLOCK_ROWS = 20_000
MOST_BLOCKS = 10_000  # block starts held by every task
LENGTH_STEPS = 8  # length codes per doubling
LENGTH_WEIGHT = 2


def bucket_digests(texts: pa.Array) -> np.ndarray:
    """One digest per text: ``BUCKETS`` / 4 bytes of quartile codes, then one byte for the length.

    Null and empty texts have a digest of zeros, as no bucket is above any other.
    """
    out = np.zeros((len(texts), BUCKETS // 4 + 1), np.uint8)
    for first, end, data, offsets in pieces(texts):
        counts = np.zeros((end - first) * BUCKETS, np.int64)
        if len(data) > 2:
            rows = np.repeat(np.arange(end - first, dtype=np.int32), np.diff(offsets))
            inside = rows[:-2] == rows[2:]
            wide = data.astype(np.uint32)
            key = (wide[:-2] * 0x9E3779B1 + wide[1:-1] * 0x85EBCA6B + wide[2:] * 0xC2B2AE35).astype(np.uint32)
            key ^= key >> 15
            key *= np.uint32(0x2C1B3C6D)
            bucket = (key >> 24).astype(np.int32) % BUCKETS + rows[:-2] * BUCKETS
            counts = np.bincount(bucket[inside], minlength=len(counts))
        counts = counts.reshape(-1, BUCKETS)
        marks = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
        codes = (counts[:, :, None] > marks[:, None, :]).sum(2).astype(np.uint8).reshape(-1, BUCKETS // 4, 4)
        out[first:end, :-1] = (codes << np.array([6, 4, 2, 0], np.uint8)).sum(2)
        out[first:end, -1] = np.minimum(np.log2(np.diff(offsets) + 1) * LENGTH_STEPS, 255)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, 0 for digests as far apart as those of unrelated data or farther."""
    shifts = np.array([6, 4, 2, 0], np.uint8)
    apart = np.abs(((a[:, :-1, None] >> shifts) & 3).astype(int) - ((b[:, :-1, None] >> shifts) & 3)).sum((1, 2))
    length = np.minimum(np.abs(a[:, -1].astype(int) - b[:, -1]), 2 * LENGTH_STEPS) * LENGTH_WEIGHT
    # codes drawn at random are 1.25 apart on average
    return np.clip(1 - (apart + length) / (1.25 * BUCKETS), 0, 1)


def swap_tail(text: str, following: str) -> str:
    """The text with its last half (rounded down) replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def in_order(rows: DataFrame, key: str) -> DataFrame:
    """Rows (key, text) in blocks of consecutive keys, each closed by the first row of the next block.

    The closing row is marked ``_guard``; the last block is closed by the very
    first row.  Null keys come first.  Block starts are keys of the table, at most
    ``MOST_BLOCKS``; only these leave the table, and each text moves once.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    count, least = rows.agg(F.count(F.lit(1)), F.min(place)).first()
    n = int(min(MOST_BLOCKS, count // BLOCK_ROWS + 1))
    marks = rows.agg(F.percentile_approx(place, [i / n for i in range(n)], 10 * n)).first()[0] if count else []
    starts = np.array(sorted({*marks, least} - {None}), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("_place").to_numpy()
            block = np.searchsorted(starts, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int32)), pa.array(np.zeros(len(at), bool)), *batch.columns], names)
            firsts = np.flatnonzero(starts[block] == at)
            if len(firsts):
                before = ((block[firsts] - 1) % len(starts)).astype(np.int32)
                guards = batch.take(pa.array(firsts))
                yield pa.RecordBatch.from_arrays([pa.array(before), pa.array(np.ones(len(firsts), bool)), *guards.columns], names)

    names = ["_block", "_guard", "_place", key, "text"]
    dealt = rows.select(place.alias("_place"), key, "text").mapInArrow(
        deal, f"_block int, _guard boolean, _place long, `{key}` {rows.schema[key].dataType.simpleString()}, text string"
    )
    return dealt.repartition("_block").sortWithinPartitions("_block", "_guard", "_place", "text")


def fingerprint_with_edits(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Fingerprint each text, the text with its tail swapped for its successor's start, and compare.

    The successor is the next row by key, ties by text; the last row's is the
    first.  A single row is its own successor.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, whose successor is still to come
        for batch in batches:
            batch = batch if held is None else pa.concat_batches([held, batch])
            held = batch.slice(len(batch) - 1)
            guard = batch.column("_guard").to_numpy(zero_copy_only=False)
            texts = [t or "" for t in batch.column("text").to_pylist()]
            edited = pa.array([swap_tail(*two) for two in zip(texts, texts[1:])], pa.string())
            own, other = bucket_digests(batch.column("text")), bucket_digests(edited)
            keep = np.flatnonzero(~guard[:-1])
            near = [likeness(own[keep], x[keep]) for x in (other, own[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).take(pa.array(keep)),
                    pa.array([len(texts[i]) for i in keep], pa.int64()),
                    pa.array([hashlib.sha256(edited[i].as_py().encode()).hexdigest() for i in keep], pa.string()),
                    pa.array([own[i].tobytes().hex() for i in keep], pa.string()),
                    pa.array([other[i].tobytes().hex() for i in keep], pa.string()),
                    *map(pa.array, near),
                ],
                [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    return in_order(rows, key).mapInArrow(
        compare,
        f"`{key}` {rows.schema[key].dataType.simpleString()}, n_chars long, edited_sha256 string, "
        "fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and show how the fingerprint answers to an edit and to another document."""
    return fingerprint_with_edits(read_table(spark, folder, "documents").select("doc_id", "text"))
