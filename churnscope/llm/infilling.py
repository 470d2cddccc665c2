"""Fill-in-the-middle examples: texts cut at line ends and put in another order.

A model learns to fill gaps from texts whose middle comes last.  Both cuts fall on
line ends drawn at random from all of a text.  Where a given line ends is answered by
a learned index: straight segments over all line ends, each fitted as long as its
error stays small.  A cut is predicted from its segment, then corrected by the stored
difference, so it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnscope.llm.texts import pieces, read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
RATE = 100  # per cent of the texts that are rearranged
SUFFIX_FIRST = 50  # per cent of those that start with the suffix
ERROR = 127  # largest difference between a predicted and a true place, in bytes


def line_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive texts: the start of each, then the end of each of its lines; and the first entry of each text.

    A line ends after its line feed; the last one may end with the text.
    """
    ends = np.flatnonzero(data == 10) + 1
    ends = np.union1d(ends, offsets[1:][np.diff(offsets) > 0])
    before = np.searchsorted(ends, offsets, side="right")
    return np.insert(ends, before[:-1], offsets[:-1]), before + np.arange(len(offsets))


class RankIndex:
    """Places in ascending lists by rank, from straight segments and small corrections.

    ``first`` holds the first rank of each list and the end of the last.  A segment
    runs from one place to another; it is halved until all places between lie within
    ``ERROR`` of the line.
    """

    def __init__(self, places: np.ndarray, first: np.ndarray):
        self.corrections = np.zeros(len(places), np.int8)
        start, end, done = first[:-1], first[1:] - 1, []
        while len(start):
            size = end - start + 1
            begin = np.cumsum(size) - size
            ranks = np.arange(size.sum()) + np.repeat(start - begin, size)
            base, rise, run = places[start], places[end] - places[start], np.maximum(end - start, 1)
            off = places[ranks] - self.predict(ranks, *(np.repeat(x, size) for x in (start, base, rise, run)))
            fits = np.maximum.reduceat(np.abs(off), begin) <= ERROR
            inside = np.repeat(fits, size)
            self.corrections[ranks[inside]] = off[inside]
            done.append(np.stack([start, base, rise, run])[:, fits])
            start, end = start[~fits], end[~fits]
            middle = (start + end) // 2
            start, end = np.r_[start, middle], np.r_[middle, end]
        segments = np.concatenate(done or [np.zeros((4, 0), np.int64)], axis=1)
        self.segments = segments[:, np.argsort(segments[0])]

    @staticmethod
    def predict(ranks, start, base, rise, run):
        return base + (ranks - start) * rise // run

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.segments[0], ranks, side="right") - 1
        return self.predict(ranks, *self.segments[:, segment]) + self.corrections[ranks]


def draws(key: object, seed: int) -> list[int]:
    """Four random numbers that a row's key and the seed decide; a null key counts as empty text."""
    digest = sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def characters(text: np.ndarray) -> int:
    """Code points of UTF-8 bytes."""
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def fill_in_middle(
    rows: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """Rearrange each ``text`` and add ``n`` (lines), ``form``, ``prefix_chars`` and ``middle_chars``.

    Form ``psm`` puts prefix, suffix, middle in this order, each behind its marker; ``spm``
    starts with the suffix.  A text is left ``plain``, without counts, if it is null (it
    becomes empty), empty, holds a marker, or is not drawn for rearranging.  Columns of
    ``rows`` named like the new ones are replaced.  ``restored`` turns the result back.
    """
    added = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long"}
    rows = rows.drop(*added)
    schema = StructType(list(rows.schema))
    for name, kind in added.items():
        schema = schema.add(name, kind)
    p, s, m = (marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(text)):
                part = batch.slice(begin, end - begin)
                places, first = line_ends(data, offsets)
                lines = np.diff(first) - 1
                drawn = np.array([draws(k, seed) for k in part.column(key).to_pylist()])
                cuts = np.sort(drawn[:, :2] % (lines + 1)[:, None], axis=1) + first[:-1, None]
                cuts = RankIndex(places, first)(cuts.ravel()).reshape(-1, 2)
                texts, form, counts = [], [], []
                for i, (one, two) in enumerate(cuts):
                    whole = data[offsets[i] : offsets[i + 1]].tobytes()
                    if not whole or p in whole or s in whole or m in whole or drawn[i, 2] % 100 >= rate:
                        texts.append(whole)
                        form.append("plain")
                        counts.append((None, None))
                        continue
                    prefix, middle, suffix = data[offsets[i] : one], data[one:two], data[two : offsets[i + 1]]
                    form.append("spm" if drawn[i, 3] % 100 < suffix_first else "psm")
                    head = [p, prefix, s, suffix] if form[-1] == "psm" else [s, suffix, p, prefix]
                    texts.append(b"".join([*head, m, middle]))
                    counts.append((characters(prefix), characters(middle)))
                new = {
                    text: pa.array(texts, pa.binary()).cast(pa.string()), "n": pa.array(lines, pa.int64()), "form": pa.array(form, pa.string()),
                    "prefix_chars": pa.array([c[0] for c in counts], pa.int64()), "middle_chars": pa.array([c[1] for c in counts], pa.int64()),
                }
                yield pa.RecordBatch.from_arrays([new[c] if c in new else part.column(c) for c in schema.names], schema.names)

    return rows.mapInArrow(rearrange, schema)


def restored(text: Column, form: Column) -> Column:
    """The text that was rearranged."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # nothing stands before the first marker
    suffix_first = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", text).when(form == "spm", suffix_first).otherwise(F.concat(parts[1], parts[3], parts[2]))


def infilling_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document, and show that the original can be rebuilt."""
    done = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
