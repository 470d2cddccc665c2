"""Text columns as NumPy arrays: the shared ground of the text operators.

Operators run as ``mapInArrow`` or grouped Arrow functions.  These helpers
view a string column as one byte array with offsets, cut into pieces of a few
megabytes, so that temporary arrays stay small whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 21
_ODD = 0x9E3779B97F4A7C15


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def release_storage(spark: SparkSession) -> None:
    """Delete the shuffle files and checkpoints of frames that are out of use.

    Spark does so when the JVM collects the frames, which a job of many small steps
    may put off until its disks are full.
    """
    spark.sparkContext._jvm.System.gc()


def label_fold(doc_id: Column) -> Column:
    """Fold 0 to 3 of a document; fold 2 is held out from every fit."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4))


def byte_view(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and its row offsets; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array | pa.ChunkedArray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows holding about ``size`` bytes; a longer text is one piece."""
    data, offsets = byte_view(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def powers(count: int, base: int = _ODD) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class SpanHashes:
    """Hashes of any span of a token sequence from one prefix sum.

    The hash of tokens a..b is the sum of token * base**position over the span,
    moved back to position 0; equal spans have equal hashes wherever they stand.
    """

    def __init__(self, tokens: np.ndarray):
        n = len(tokens)
        self.back = powers(n + 1, pow(_ODD, -1, 1 << 64))
        self.sums = np.zeros(n + 1, np.uint64)
        mixed = mix(np.arange(1, 257))[tokens] if tokens.dtype == np.uint8 else mix(tokens.astype(np.uint64) + np.uint64(1))
        np.cumsum(mixed * powers(n), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every window of ``length`` tokens."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[: len(self.back) - length])


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (a run without ``gaps``) and the first word of each row.

    A word never crosses rows; the third array has one entry more than rows.
    """
    inside = ~gaps[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)
