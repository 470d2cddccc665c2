"""Passages that repeat across a corpus: the distributed frame of both substring de-duplications.

Every window of ``length`` tokens has an anchor: its token sequence of ``gram``
tokens with the least hash.  Equal windows have equal anchors, so:

1. texts, with exact copies folded, are dealt into blocks of a few megabytes;
2. anchors are counted over the whole corpus, which rules out most text;
3. around anchors that occur again, the text is cut into segments and segments of
   equal anchor meet in one shard, where an index finds the repeated windows;
4. their places go back to the blocks, which remove what they cover.

An anchor of a very common passage would gather segments from everywhere.  Its
windows are dealt one by one instead, by their own content, and equal ones are
folded in their block before they move.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.texts import SpanHashes, byte_view, pieces

BLOCK_BYTES = 8 << 20
INDEX_BYTES = 1 << 20  # of segments in one index; those of one anchor stay together
COMMON = 50_000  # occurrences from which an anchor's windows are dealt one by one
LAST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat.

    ``tokens`` gives the start and end byte of every token of a piece and the first
    token of each row.  ``judge`` gets distinct segments (bytes, token starts, token
    ends, first token of each segment) with their first document and their number of
    occurrences; it returns, for every token, the least document number that lets a
    window starting there count as a repeat: any document above it has one.
    ``alone`` gives that number for segments that no other segment resembles, from
    their first document and their number of occurrences.  With ``bytewise`` every
    byte is a token.
    """

    length: int
    gram: int
    tokens: Callable
    judge: Callable
    alone: Callable
    bytewise: bool = False

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> SpanHashes:
        """Hashes of spans of tokens."""
        return SpanHashes(data if self.bytewise else SpanHashes(data)(starts, ends))


def anchor_runs(hashes: SpanHashes, words: np.ndarray, kind: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: first window, number of windows, anchor hash."""
    grams = hashes.windows(kind.gram)
    width = kind.length - kind.gram + 1
    if len(grams) < width:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    # the place in the low bits makes the leftmost of equal grams the least
    least = (grams & ~np.uint64(0xFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchor = (least & np.uint64(0xFFFFFFF)).astype(np.int64)
    row_end = np.repeat(words[1:], np.diff(words))[: len(anchor)]
    whole = np.flatnonzero(np.arange(len(anchor)) + kind.length <= row_end)
    new = np.r_[True, (np.diff(whole) > 1) | (anchor[whole[1:]] != anchor[whole[:-1]])][: len(whole)]
    first = np.flatnonzero(new)
    return whole[first], np.diff(np.r_[first, len(whole)]), grams[anchor[whole[first]]]


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given spans of an array, one after the other."""
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def packed(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """All numbers of a column of packed arrays."""
    return np.frombuffer(byte_view(table.column(name))[0].tobytes(), kind)


def owners(table: pa.Table, name: str, width: int) -> np.ndarray:
    """Row of each number of a packed column."""
    return np.repeat(np.arange(len(table)), np.diff(byte_view(table.column(name))[1]) // width)


def unpack_texts(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Distinct texts of a block in a fixed order, the least document number of each and its number of copies."""
    table = table.sort_by([("node", "ascending"), ("first_id", "ascending")]).combine_chunks()
    nodes = table.column("node").to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]][: len(nodes)])
    copies = np.add.reduceat(table.column("copies").to_numpy(), first) if len(first) else np.zeros(0, int)
    return table.take(pa.array(first)), table.column("first_id").to_numpy()[first], copies


def text_blocks(rows: DataFrame, key: str) -> tuple[DataFrame, int]:
    """(block, node, text, first_id, copies) with copies folded as far as a batch goes, and the number of blocks."""
    blocks = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy(zero_copy_only=False)
            _, first, place = np.unique(nodes.astype("S32"), return_index=True, return_inverse=True)
            least = np.full(len(first), LAST)
            np.minimum.at(least, place, batch.column("first_id").to_numpy())
            kept = batch.take(pa.array(first))
            yield pa.RecordBatch.from_arrays(
                [kept.column("block"), kept.column("node"), kept.column("text"), pa.array(least), pa.array(np.bincount(place, minlength=len(first)))],
                ["block", "node", "text", "first_id", "copies"],
            )

    node = F.md5(F.coalesce("text", F.lit("")))
    plain = rows.select(
        F.pmod(F.xxhash64(node), F.lit(blocks)).cast("int").alias("block"), node.alias("node"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("first_id"),
    )
    return plain.mapInArrow(fold, "block int, node string, text string, first_id long, copies long"), blocks


def repeated_spans(texts: DataFrame, blocks: int, kind: Windows) -> DataFrame:
    """(block, starts, ends): packed token spans covered by repeated windows; tokens are numbered through a block."""

    def count_anchors(key: tuple, table: pa.Table) -> pa.Table:
        keys = [np.zeros(0, np.uint64)]
        for _, _, data, offsets in pieces(unpack_texts(table)[0].column("text")):
            starts, ends, words = kind.tokens(data, offsets)
            keys.append(anchor_runs(kind.hashes(data, starts, ends), words, kind)[2])
        keys = np.concatenate(keys)
        bucket = ((keys >> np.uint64(32)) % np.uint64(blocks)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        parts = np.split(order.astype(np.uint32), cuts) if len(order) else []
        return pa.table({
            "bucket": pa.array([bucket[p[0]] for p in parts], pa.int32()),
            "block": pa.array([key[0].as_py()] * len(parts), pa.int32()),
            "anchors": pa.array([keys[p].astype(np.uint32).tobytes() for p in parts], pa.binary()),
            "runs": pa.array([p.tobytes() for p in parts], pa.binary()),
        })

    def find_again(table: pa.Table) -> pa.Table:
        anchors, runs = packed(table, "anchors", np.uint32), packed(table, "runs", np.uint32)
        block = table.column("block").to_numpy()[owners(table, "runs", 4)]
        _, place, often = np.unique(anchors, return_inverse=True, return_counts=True)
        often = often[place]
        group = block.astype(np.int64) * 2 + (often >= COMMON)
        order = np.argsort(group, kind="stable")
        order = order[often[order] > 1]
        parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []
        return pa.table({
            "block": pa.array([block[p[0]] for p in parts], pa.int32()),
            "common": pa.array([bool(group[p[0]] & 1) for p in parts], pa.bool_()),
            "runs": pa.array([runs[p].tobytes() for p in parts], pa.binary()),
        })

    def cut_segments(key: tuple, table: pa.Table, again: pa.Table) -> pa.Table:
        runs = packed(again, "runs", np.uint32)
        common = again.column("common").to_numpy()[owners(again, "runs", 4)]
        order = np.argsort(runs)
        runs, common = runs[order], common[order]
        chosen, ids, _ = unpack_texts(table)
        out: list[tuple] = []
        passed = token = 0
        for row, end, data, offsets in pieces(chosen.column("text")):
            starts, ends, words = kind.tokens(data, offsets)
            hashes = kind.hashes(data, starts, ends)
            first, count, anchor = anchor_runs(hashes, words, kind)
            mine = slice(*np.searchsorted(runs, [passed, passed + len(first)]))
            pick, single = runs[mine].astype(np.int64) - passed, common[mine]
            alone = pick[single]
            spread = gather(np.arange(len(starts)), first[alone], count[alone])
            begin = np.r_[first[pick[~single]], spread]
            size = np.r_[count[pick[~single]], np.ones(len(spread), int)] + kind.length - 1
            content = hashes(begin, begin + size)
            mark = np.r_[anchor[pick[~single]], content[len(pick) - len(alone) :]]
            shard = (mark >> np.uint64(20)) % np.uint64(blocks)
            document = ids[row:end][np.searchsorted(words, begin, side="right") - 1]
            order = np.lexsort((content, shard))
            for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []:
                new = np.r_[True, content[part[1:]] != content[part[:-1]]]
                text = part[new]
                low, high = starts[begin[text]], ends[begin[text] + size[text] - 1]
                out.append((
                    int(shard[part[0]]), key[0].as_py(), mark[text].astype(np.uint32).tobytes(), gather(data, low, high - low).tobytes(), (high - low).astype(np.uint32).tobytes(),
                    np.diff(np.r_[np.flatnonzero(new), len(part)]).astype(np.uint32).tobytes(),
                    (token + begin[part]).astype(np.uint32).tobytes(), document[part].tobytes(),
                ))
            passed += len(first)
            token += len(starts)
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 6]
        names = ["shard", "block", "anchors", "data", "sizes", "often", "places", "documents"]
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, list(zip(*out)) or [()] * 8, kinds)})

    def judge_shard(table: pa.Table) -> pa.Table:
        data = packed(table, "data", np.uint8)
        offsets = np.r_[0, np.cumsum(packed(table, "sizes", np.uint32), dtype=np.int64)]
        _, first, same = np.unique(SpanHashes(data)(offsets[:-1], offsets[1:]), return_index=True, return_inverse=True)
        segment = np.repeat(same, packed(table, "often", np.uint32))
        places, documents = packed(table, "places", np.uint32).astype(np.int64), packed(table, "documents", np.int64)
        block = table.column("block").to_numpy()[owners(table, "places", 4)]
        sizes = np.diff(offsets)[first]
        data, offsets = gather(data, offsets[first], sizes), np.r_[0, np.cumsum(sizes)]
        starts, ends, words = kind.tokens(data, offsets)
        earliest, often = np.full(len(first), LAST), np.bincount(segment, minlength=len(first))
        np.minimum.at(earliest, segment, documents)
        limit = np.repeat(kind.alone(earliest, often), np.diff(words))
        # only segments that share an anchor but differ need the index; anchors share it up to a size that sorts fast
        _, group, members = np.unique(packed(table, "anchors", np.uint32)[first], return_inverse=True, return_counts=True)
        differ = np.flatnonzero(members[group] > 1)
        differ = differ[np.argsort(group[differ], kind="stable")]
        filled = np.cumsum(np.bincount(group[differ], sizes[differ], len(members)))[group[differ]] // INDEX_BYTES
        for part in np.split(differ, np.flatnonzero(np.diff(filled)) + 1) if len(differ) else []:
            some, edges = gather(data, offsets[part], sizes[part]), np.r_[0, np.cumsum(sizes[part])]
            limit[gather(np.arange(len(limit)), words[part], np.diff(words)[part])] = kind.judge(
                some, *kind.tokens(some, edges), earliest[part], often[part]
            )
        # every window of every occurrence, as (occurrence, window)
        windows = np.diff(words) - kind.length + 1
        spans = []
        for part in np.array_split(np.arange(len(segment)), windows[segment].sum() // 4_000_000 + 1):
            count = windows[segment[part]]
            hit = gather(limit, words[segment[part]], count) < np.repeat(documents[part], count)
            owner = np.repeat(part, count)
            inside = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count)
            change = np.r_[True, (hit[1:] != hit[:-1]) | (owner[1:] != owner[:-1])][: len(hit)]
            begin = np.flatnonzero(change)
            stop = np.r_[begin[1:], len(hit)]
            begin, stop = begin[hit[begin]], stop[hit[begin]]
            at = places[owner[begin]] + inside[begin]
            spans.append(np.c_[block[owner[begin]], at, at + stop - begin + kind.length - 1])
        spans = np.concatenate(spans)
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        parts = np.split(spans, np.flatnonzero(np.diff(spans[:, 0])) + 1) if len(spans) else []
        return pa.table({
            "block": pa.array([p[0, 0] for p in parts], pa.int32()),
            "starts": pa.array([p[:, 1].astype(np.uint32).tobytes() for p in parts], pa.binary()),
            "ends": pa.array([p[:, 2].astype(np.uint32).tobytes() for p in parts], pa.binary()),
        })

    anchors = texts.groupBy("block").applyInArrow(count_anchors, "bucket int, block int, anchors binary, runs binary")
    again = anchors.groupBy("bucket").applyInArrow(find_again, "block int, common boolean, runs binary")
    segments = texts.groupBy("block").cogroup(again.groupBy("block")).applyInArrow(
        cut_segments, "shard int, block int, anchors binary, data binary, sizes binary, often binary, places binary, documents binary"
    )
    return segments.groupBy("shard").applyInArrow(judge_shard, "block int, starts binary, ends binary")


def remove_repeats(rows: DataFrame, key: str, kind: Windows, finish: Callable, kinds: str) -> DataFrame:
    """Per distinct text: node, first_id, copies and what ``finish`` makes of the text and its covered tokens.

    ``finish`` gets the bytes, token starts and ends, first token of each row, the
    mask of covered tokens and the number of copies of each text; it returns arrays
    for the columns ``kinds``.
    """
    texts, blocks = text_blocks(rows, key)
    names = [c.split()[0] for c in kinds.split(", ")]

    def cover(table: pa.Table, spans: pa.Table) -> pa.Table:
        chosen, ids, copies = unpack_texts(table)
        low, high = packed(spans, "starts", np.uint32), packed(spans, "ends", np.uint32)
        order = np.argsort(low)
        low, high = low[order].astype(np.int64), high[order].astype(np.int64)
        out, token = [], 0
        for row, end, data, offsets in pieces(chosen.column("text")):
            starts, ends, words = kind.tokens(data, offsets)
            mine = slice(*np.searchsorted(low, [token, token + len(starts)]))
            edges = np.bincount(low[mine] - token, minlength=len(starts) + 1) - np.bincount(high[mine] - token, minlength=len(starts) + 1)
            covered = np.cumsum(edges)[:-1] > 0
            out.append(pa.table([pa.array(c) for c in finish(data, starts, ends, words, covered, copies[row:end])], names))
            token += len(starts)
        found = pa.concat_tables(out) if out else pa.table({n: [] for n in names})
        return pa.table([chosen.column("node"), pa.array(ids), pa.array(copies), *found.columns], ["node", "first_id", "copies", *names])

    return texts.groupBy("block").cogroup(repeated_spans(texts, blocks, kind).groupBy("block")).applyInArrow(
        cover, f"node string, first_id long, copies long, {kinds}"
    )


def suffix_order(symbols: np.ndarray, left: np.ndarray, bits: int, longest: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Suffixes sorted by their first ``longest`` symbols at least; ``left`` counts the symbols up to the end of a segment.

    Ranks of short prefixes are joined into ranks of prefixes twice as long.
    Suffixes equal up to their segments' ends keep the order of the segments.
    Also returns the ranks before the last step and the length of their prefixes (0: no step was needed).
    """
    span, known = 63 // bits, 0
    key = np.zeros(len(symbols), np.uint64)
    for i in range(span):
        key <<= np.uint64(bits)
        rest = max(len(key) - i, 0)
        key[:rest] |= np.where(left[:rest] > i, symbols[i:], 0).astype(np.uint64)
    order = np.argsort(key, kind="stable" if span >= longest else None)
    rank = np.zeros(len(key), np.int64)
    width = np.uint64(len(key).bit_length())
    while span < longest:
        key = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.r_[False, key[1:] != key[:-1]][: len(key)])
        after = np.zeros(len(key), np.int64)
        rest = max(len(key) - span, 0)
        after[:rest] = np.where(left[:rest] > span, rank[span:] + 1, 0)
        key = (rank.astype(np.uint64) << width) | after.astype(np.uint64)
        if 3 * width <= 64:  # sorting the places along with the keys is much faster than an indirect sort
            order = (np.sort((key << width) | np.arange(len(key), dtype=np.uint64)) & ((np.uint64(1) << width) - np.uint64(1))).astype(np.int64)
        else:
            order = np.argsort(key, kind="stable")
        known, span = span, 2 * span
    return order, rank, known


def suffix_rows(symbols: np.ndarray, left: np.ndarray, bits: int, longest: int) -> np.ndarray:
    """Row of every suffix in sorted order."""
    order = suffix_order(symbols, left, bits, longest)[0]
    rows = np.empty(len(order), np.int64)
    rows[order] = np.arange(len(order))
    return rows
