"""SentencePiece encoding and decoding with a given vocabulary, many words at a time.

Text is cut where no piece can reach across: before a space mark that follows
another character, and around characters outside the vocabulary.  Distinct words
of equal length then advance together through a Viterbi search, one character at
a time.  For every word and every length, the hash of the last characters is
looked up among the sorted piece keys, and the best way to end a piece here is
kept as a backpointer.  A very long word is cut into stretches that advance
together as well; each starts some characters early and counts from where it
agrees with the one before.

In a unigram vocabulary the best way has the highest total score.  In a
byte-pair vocabulary pieces have no scores to add: a way is right if merging by
rank would leave the boundary between its last two pieces alone, which holds for
exactly one way.  Both give the ids of the SentencePiece library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnscope.llm.texts import SpanHashes, pieces, read_table

MARK = 0x2581  # stands for a space
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
KNOWN_WORDS = 1_000_000  # words that a task remembers
STRETCH = 1024  # characters of a long word that advance as one row
LEAD = 256  # characters before a stretch in which its pieces fall in line
MODEL_FILE = "piece_bpe_32k.model"


def _scramble(keys: np.ndarray) -> np.ndarray:
    keys = keys ^ (keys >> np.uint64(31))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29))


class PieceTable:
    """Pieces of a vocabulary as arrays: keys to look them up, ranks and scores, and the last merge of each."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        library = SentencePieceProcessor(model_proto=model)
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only vocabularies that leave the text as it is are supported")
        self.unigram = spec.trainer_spec.model_type == spec.trainer_spec.UNIGRAM
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        self.unknown = library.unk_id()
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.bytes = np.full(256, self.unknown, np.int32)
        for i in range(size):
            if library.is_byte(i):
                self.bytes[int(names[i][3:-1], 16)] = i
        self.scores = np.array([library.get_score(i) for i in range(size)])
        order = {s: r + 1 for r, s in enumerate(sorted({-self.scores[i] for i in plain if len(names[i]) > 1}))}
        self.ranks = np.array([order.get(-self.scores[i], 0) if len(names[i]) > 1 else 0 for i in range(size)], np.int64)
        self.lengths = np.array([len(n) for n in names])
        self.longest = max((len(names[i]) for i in plain), default=1)
        self.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(self.longest + 1, _BASE)])
        self.raw = np.zeros(size, np.uint64)
        for i in plain:
            letters = np.array([ord(c) + 1 for c in names[i]], np.uint64)
            self.raw[i] = (letters * self.powers[len(letters) - 1 :: -1][: len(letters)]).sum()
        self.known = np.zeros(0x110000, bool)  # characters that are pieces
        self.known[[ord(names[i]) for i in plain if len(names[i]) == 1]] = True
        self.halves = np.full((size, 2), -1, np.int32)
        if not self.unigram:
            plain = self._merges(names, plain)
        keys = _scramble(self.raw[plain])
        at = np.argsort(keys)
        self.keys, self.ids = keys[at], np.array(plain, np.int32)[at]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        texts = [bytes([int(n[3:-1], 16)]) if library.is_byte(i) else b"" if library.is_control(i) else n.replace(chr(MARK), " ").encode() for i, n in enumerate(names)]
        texts[self.unknown] = " ⁇ ".encode()
        self.text_ends = np.r_[0, np.cumsum([len(t) for t in texts])]
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)

    def _merges(self, names: list[str], plain: list[int]) -> list[int]:
        """Find the last merge of each piece; pieces that merging never makes are left out."""
        number = {names[i]: i for i in plain}
        made = []
        for i in plain:
            parts = list(names[i])
            last = (-1, -1)
            while len(parts) > 1:
                best = min(((self.ranks[number[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in number), default=None)
                if best is None:
                    break
                k = best[1]
                last = number.get(parts[k], -1), number.get(parts[k + 1], -1)
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 1:
                self.halves[i] = last
                made.append(i)
        return made

    def find(self, raw: np.ndarray) -> np.ndarray:
        """Piece of each hash, or -1."""
        keys = _scramble(raw)
        out = np.full(keys.shape, -1, np.int32)
        maybe = np.nonzero(self.filter[(keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        wanted = keys[maybe]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == wanted, self.ids[at], -1)
        return out

    def stays_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging by rank keeps the boundary between two pieces.

        The merges that made the two pieces are undone, latest first.  If at some
        point the pieces at the boundary could merge earlier than the merge undone
        last, the boundary would be gone.
        """
        apart = np.ones(len(left), bool)
        rows = np.flatnonzero(left >= 0)
        a, b = left[rows], right[rows]
        limit = np.full(len(rows), np.iinfo(np.int64).max)
        while len(rows):
            joined = self.find(self.raw[a] * self.powers[np.minimum(self.lengths[b], self.longest)] + self.raw[b])
            gone = (joined >= 0) & (self.ranks[joined] < limit)
            apart[rows[gone]] = False
            undo_left = self.ranks[a] > self.ranks[b]
            going = ~gone & (np.where(undo_left, self.halves[a, 0], self.halves[b, 0]) >= 0)
            rows, a, b, undo_left = rows[going], a[going], b[going], undo_left[going]
            # of merges of equal rank the left one comes first
            limit = np.where(undo_left, self.ranks[a], self.ranks[b] + 1)
            a, b = np.where(undo_left, self.halves[a, 1], a), np.where(undo_left, b, self.halves[b, 0])
        return apart

    def advance(self, words: np.ndarray, known: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Best score up to each character of equally long words, and the last piece there (character by word).

        ``known`` has both for the first characters, where a word goes on from earlier text.
        """
        count, length = words.shape
        sums = np.zeros((length + 1, count), np.uint64)
        best = np.zeros((length + 1, count))
        last = np.full((length + 1, count), -1, np.int32)
        first = 1
        if known:
            first = len(known[0])
            best[:first], last[:first] = known
        for end in range(1, length + 1):
            sums[end] = sums[end - 1] * _BASE + words[:, end - 1] + np.uint64(1)
            if end < first:
                continue
            sizes = np.arange(min(end, self.longest), 0, -1)  # of equal scores the longest last piece wins
            found = self.find(sums[end] - sums[end - sizes] * self.powers[sizes][:, None])
            value = np.full(found.shape, -np.inf)
            size, word = np.nonzero((found >= 0) & np.isfinite(best[end - sizes]))
            before = end - sizes[size]
            if self.unigram:
                value[size, word] = best[before, word] + self.scores[found[size, word]]
            else:
                fits = self.stays_apart(last[before, word], found[size, word])
                value[size[fits], word[fits]] = 0.0
            pick = value.argmax(0)
            best[end], last[end] = value[pick, np.arange(count)], found[pick, np.arange(count)]
        return best, last

    def segment(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of equally long words (one row of characters each), all in one array, and their number by word."""
        count, length = words.shape
        last = self.advance(words)[1]
        back = []
        rows, at = np.arange(count), np.full(count, length)
        while len(rows):
            piece = last[at, rows]
            back.append((rows, piece))
            at = at - self.lengths[piece]
            rows, at = rows[at > 0], at[at > 0]
        rows, found = (np.concatenate(x) for x in zip(*back[::-1]))
        return found[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=count)

    def segment_long(self, word: np.ndarray) -> np.ndarray:
        """Pieces of one long word.

        The last piece at a character depends only on the ``longest`` characters
        before it.  So a stretch that agrees there with the one before it is right
        from then on; any other is walked again from what is known, once where a
        pattern repeats.
        """
        width, walked = LEAD + STRETCH, {}
        last = np.full(len(word) + 1, -1, np.int32)
        best = np.zeros(len(word) + 1)
        starts = np.arange(0, max(len(word) - LEAD, 1), STRETCH)
        for group in np.array_split(starts, len(starts) // 400 + 1):
            texts = np.zeros((len(group), width), np.uint64)
            for row, start in zip(texts, group):
                row[: len(word) - start] = word[start : start + width]
            scores, ends = self.advance(texts)
            for column, start in enumerate(group):
                size = min(width, len(word) - start)
                own, score = ends[: size + 1, column], scores[: size + 1, column]
                if start == 0:
                    last[: size + 1], best[: size + 1] = own, score
                    continue
                line = np.arange(LEAD - self.longest, LEAD + 1)
                ahead = best[start + line] - score[line]
                if (own[line] != last[start + line]).any() or np.ptp(ahead) > 1e-6:
                    begin, end = start + line[0], start + size
                    text, known = word[None, begin:end], (best[start + line] - best[begin], last[start + line])
                    key = b"".join(x.tobytes() for x in (text, *known))
                    if key not in walked:
                        walked[key] = self.advance(text, (known[0][:, None], known[1][:, None]))
                    best[begin : end + 1] = best[begin] + walked[key][0][:, 0]
                    last[begin : end + 1] = walked[key][1][:, 0]
                else:
                    last[start + LEAD : start + size + 1] = own[LEAD:]
                    best[start + LEAD : start + size + 1] = score[LEAD:] + ahead[-1]
        found, at = [], len(word)
        while at:
            found.append(last[at])
            at -= self.lengths[last[at]]
        return np.array(found[::-1], np.int32)


class Encoder:
    """Encodes texts batch by batch and remembers the words it has seen."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def learn(self, keys: np.ndarray, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Segment new distinct words and add them to the known ones."""
        new_keys, new_tokens, new_counts = [self.keys], [self.tokens], [self.counts]
        by_length = np.argsort(lengths, kind="stable")
        for group in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
            length = lengths[group[0]]
            if length > 2 * (LEAD + STRETCH):
                for word in group:
                    found = self.table.segment_long(points[starts[word] : starts[word] + length])
                    new_keys.append(keys[word : word + 1])
                    new_tokens.append(found)
                    new_counts.append(np.array([len(found)]))
                continue
            for part in np.array_split(group, len(group) * length // 400_000 + 1):
                words = points[starts[part][:, None] + np.arange(length)]
                found, counts = self.single(words[:, 0]) if length == 1 else self.table.segment(words)
                new_keys.append(keys[part])
                new_tokens.append(found)
                new_counts.append(counts)
        keys, counts, self.tokens = np.concatenate(new_keys), np.concatenate(new_counts), np.concatenate(new_tokens)
        at = np.r_[self.starts, len(self.tokens) - counts[len(self.keys) :].sum() + np.cumsum(counts[len(self.keys) :]) - counts[len(self.keys) :]]
        order = np.argsort(keys)
        self.keys, self.starts, self.counts = keys[order], at[order], counts[order]

    def single(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one character, spelled in bytes where the vocabulary lacks them."""
        known = self.table.find(characters.astype(np.uint64) + np.uint64(1))
        found = [[i] if i >= 0 else self.table.bytes[np.frombuffer(chr(c).encode(), np.uint8)].tolist() for i, c in zip(known.tolist(), characters.tolist())]
        return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin; null texts have none."""
        tokens, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in pieces(texts):
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
            begins = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
            if self.table.prefix:
                filled = begins[:-1][np.diff(begins) > 0]
                points = np.insert(points, filled, MARK)
                begins = begins + np.r_[0, np.cumsum(np.diff(begins) > 0)]
            if not len(points):
                sizes.append(np.zeros(len(offsets) - 1, np.int64))
                continue
            points = np.where(points == 32, MARK, points).astype(np.uint64)
            mark, known = points == MARK, self.table.known[points.astype(np.int64)]
            cut = ~known
            cut[1:] |= (mark[1:] & ~mark[:-1]) | ~known[:-1]
            cut[begins[begins < len(points)]] = True
            starts = np.flatnonzero(cut)
            lengths = np.diff(np.r_[starts, len(points)])
            keys = SpanHashes(points)(starts, starts + lengths)
            distinct, first, place = np.unique(keys, return_index=True, return_inverse=True)
            at = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
            new = self.keys[at] != distinct if len(self.keys) else np.ones(len(distinct), bool)
            if len(self.keys) + new.sum() > KNOWN_WORDS:
                self.forget()
                new[:] = True
            if new.any():
                self.learn(distinct[new], points, starts[first[new]], lengths[first[new]])
            at = np.searchsorted(self.keys, distinct)[place]
            counts = self.counts[at]
            ends = np.cumsum(counts)
            tokens.append(self.tokens[np.repeat(self.starts[at] - ends + counts, counts) + np.arange(ends[-1])])
            sizes.append(np.diff(np.r_[0, ends][np.searchsorted(starts, begins)]))
        return np.concatenate(tokens), np.cumsum(np.concatenate(sizes))


def decode(table: PieceTable, tokens: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Texts of id sequences; ``starts`` has one entry more than sequences."""
    begin, size = table.text_ends[tokens], np.diff(table.text_ends)[tokens]
    if table.prefix:  # the mark before the text is not part of it
        first = starts[:-1][np.diff(starts) > 0]
        lead = (size[first] > 0) & (table.text_bytes[np.minimum(begin[first], len(table.text_bytes) - 1)] == 32)
        begin[first] += lead
        size[first] -= lead
    ends = np.cumsum(size)
    data = table.text_bytes[np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
    offsets = np.r_[0, ends][starts].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def encode_texts(rows: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``: whether decoding gives the text back.

    Null and empty texts have no tokens.  Only texts that hold the space mark
    itself (U+2581) decode to something else, a space in its place.
    """
    table = PieceTable(model)
    names = [c for c in rows.columns if c not in ("token_ids", "n_tokens", "round_trip")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(table)
        for whole in batches:
            for first, end, _, _ in pieces(whole.column(text), 8 << 20):
                batch = whole.slice(first, end - first)
                tokens, starts = encoder.encode(batch.column(text))
                same = decode(table, tokens, starts).equals(batch.column(text).fill_null("").cast(pa.large_string()))
                back = None if same else decode(table, tokens, starts).to_pylist()
                told = [True] * len(batch) if same else [a == (b or "") for a, b in zip(back, batch.column(text).to_pylist())]
                ids = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(tokens))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n) for n in names), ids, pa.array(np.diff(starts)), pa.array(told)],
                    [*names, "token_ids", "n_tokens", "round_trip"],
                )

    fields = [f"`{n}` {rows.schema[n].dataType.simpleString()}" for n in names]
    return rows.select(*(f"`{n}`" for n in names)).mapInArrow(
        add, ", ".join([*fields, "token_ids array<int>", "n_tokens long", "round_trip boolean"])
    )


def read_model(path: str | None = None) -> bytes:
    """A vocabulary file's content; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and check that decoding restores it."""
    rows = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(rows, read_model()).drop("text")
