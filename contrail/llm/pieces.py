"""Encode text into the pieces of a SentencePiece byte-pair model, and decode it, by matching over a suffix array.

Per batch, the distinct chunks of text (a run of spaces with what follows it; no piece reaches
over the end of one) are joined into one text, whose suffixes are sorted by their first bytes.
Every piece of the vocabulary is binary-searched there, which gives all places where it occurs.
These occurrences are edges from one position to another.  Sorted by where they end, they are
relaxed in that order: at each position exactly one edge continues the pieces chosen before it
in the way that merging pairs by rank would, and that one is kept.

Whether two pieces may stand side by side is found by undoing their merges, latest first, and
looking for a better-ranked merge across the border; results are kept in a table of fixed size.
The pieces are those of the model's own library, on every text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from contrail.llm.sources import read_table
from contrail.llm.words import joined_ranges, slices, span_hashes, text_bytes

#: Text whose distinct chunks are found together, in bytes.
CHUNK_BYTES = 1 << 23
#: Distinct text that one suffix array holds, in bytes.
INDEX_BYTES = 1 << 18
_SPACE = "▁"
_NEVER = 1 << 40


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, tokens, round_trip) for every document: its piece ids, and whether decoding them gives the text back.

    `docs` has `doc_id` and `text`; other columns are ignored.  A null or empty text has no pieces.  Only texts that hold the
    model's own mark for a space (U+2581) don't come back: they decode to a space.  `model` is the content of a model file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encode(batches, vocabulary(shared.value)), "doc_id long, n_tokens int, tokens array<int>, round_trip boolean")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from `doc_id` and `tokens`; null tokens are an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    return encoded.select("doc_id", "tokens").mapInArrow(
        lambda batches: _decode(batches, vocabulary(shared.value)), "doc_id long, text string")


def read_model(folder: str | None = None) -> bytes:
    """The public 32k model in a folder of vocabulary files, TOKENIZER_DIR unless named."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of every document."""
    return encode_pieces(read_table(spark, source_dir, "documents"), read_model())


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Vocabulary:
    """A model's pieces as arrays: bytes, merge ranks, how each was merged, and which pairs merge."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.vocab_size()
        self.prefix = processor.id_to_piece(processor.encode("a")[0]).startswith(_SPACE)
        text = [processor.id_to_piece(i).replace(_SPACE, " ") for i in range(size)]
        self.byte_id = np.zeros(256, np.int64)
        usable = np.zeros(size, bool)
        content: list[bytes] = []
        for i, piece in enumerate(text):
            if processor.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                content.append(bytes([int(piece[3:5], 16)]))
            else:
                usable[i] = not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))
                content.append(piece.encode() if usable[i] else b"")
            if usable[i] and " " in piece.lstrip(" "):
                raise ValueError("pieces that reach over the start of a word are not supported")
        ids = {text[i]: i for i in np.flatnonzero(usable)}
        by_score = sorted(ids.values(), key=lambda i: (-processor.get_score(i), i))
        self.rank = np.full(size, -1, np.int64)  # single characters are there from the start
        for rank, i in enumerate(by_score):
            if len(text[i]) > 1:
                self.rank[i] = rank
        merges = {}
        for i in ids.values():
            for cut in range(1, len(text[i])):
                a, b = ids.get(text[i][:cut]), ids.get(text[i][cut:])
                if a is not None and b is not None:
                    merges[a, b] = i
        self.left, self.right = np.arange(size), np.arange(size)
        for i in ids.values():
            parts = [ids.get(c) for c in text[i]]
            while len(parts) > 1:
                best = min((self.rank[merges[p]], at) for at, p in enumerate(zip(parts, parts[1:])) if p in merges) if any(
                    p in merges for p in zip(parts, parts[1:])) else None
                if best is None:
                    usable[i] = False  # merging never gets to this piece
                    break
                at = best[1]
                last = parts[at], parts[at + 1]
                parts[at:at + 2] = [merges[last]]
            else:
                if len(text[i]) > 1:
                    self.left[i], self.right[i] = last
        pairs = sorted((a * size + b, int(self.rank[c])) for (a, b), c in merges.items())
        self.pair, self.pair_rank = (np.array(x, np.int64) for x in zip(*pairs))
        self.size = size
        self.start = np.cumsum([0, *map(len, content)])
        self.bytes = np.frombuffer(b"".join(content), np.uint8)
        self.ids = np.flatnonzero(usable)
        self.length = np.diff(self.start).astype(np.int32)
        # First and last key of eight bytes that begin with a piece, and the rest of longer pieces.
        own = [content[i] for i in self.ids]
        self.low = np.array([int.from_bytes(x[:8].ljust(8, b"\0"), "big") for x in own], np.uint64)
        self.high = np.array([int.from_bytes(x[:8].ljust(8, b"\xff"), "big") for x in own], np.uint64)
        self.known_pair = np.full(1 << 22, -1, np.int64)
        self.known_fits = np.zeros(1 << 22, bool)

    def fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the pieces a and b side by side; a is -1 at the start of a chunk."""
        pair = a.astype(np.int64) * self.size + b
        slot = (pair * 0x9E3779B1 >> 9) & (len(self.known_pair) - 1)
        fits = self.known_fits[slot]
        new = np.flatnonzero((self.known_pair[slot] != pair) & (a >= 0))
        if len(new):
            fits[new] = self._fit(a[new], b[new])
            self.known_pair[slot[new]] = pair[new]
            kept = new[self.known_pair[slot[new]] == pair[new]]  # of several pairs with one slot, one is
            self.known_fits[slot[kept]] = fits[kept]
        fits[a < 0] = True
        return fits

    def _fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        fits = np.ones(len(a), bool)
        at, limit = np.arange(len(a)), np.full(len(a), _NEVER)
        while len(at):
            key = a.astype(np.int64) * self.size + b
            place = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            merged_before = (self.pair[place] == key) & (self.pair_rank[place] < limit)
            fits[at[merged_before]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            first = rank_a > rank_b  # the later merge is undone; of equal ones the right one came later
            limit = np.where(first, rank_a, rank_b + 1)
            go_on = ~merged_before & (np.maximum(rank_a, rank_b) >= 0)
            a, b = np.where(first, self.right[a], a)[go_on], np.where(first, b, self.left[b])[go_on]
            at, limit = at[go_on], limit[go_on]
        return fits

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces begin in the text, and which."""
        padded = np.concatenate([text, np.zeros(32, np.uint8)]).astype(np.uint64)
        for width in (1, 2, 4):  # keys of 2, 4, 8 bytes from each position on
            padded[:-width] = (padded[:-width] << np.uint64(8 * width)) | padded[width:]
        key = padded[:len(text)]
        suffixes = np.argsort(key)
        ordered = key[suffixes]
        first = np.searchsorted(ordered, self.low, "left")
        count = np.searchsorted(ordered, self.high, "right") - first
        suffixes = suffixes.astype(np.int32)
        at = suffixes[joined_ranges(first, count)]
        piece = np.repeat(self.ids, count)
        long = np.flatnonzero(self.length[piece] > 8)
        if len(long):  # compare what follows the first eight bytes
            rest = self.length[piece[long]] - 8
            spread = np.repeat(np.arange(len(long)), rest)
            place = joined_ranges(np.zeros(len(long), np.int64), rest) + 8
            where = at[long][spread] + place
            same = (where < len(text)) & (text[np.minimum(where, len(text) - 1)] == self.bytes[self.start[piece[long]][spread] + place])
            keep = np.ones(len(at), bool)
            keep[long[np.bincount(spread[~same], minlength=len(long)) > 0]] = False
            at, piece = at[keep], piece[keep]
        return at, piece

    def encode(self, text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all chunks, one chunk after the other, and how many each has; chunk i begins at start[i] and ends with a zero byte."""
        end = np.append(start[1:], len(text)) - 1
        at, piece = self.occurrences(text)
        # Characters that are no piece become their bytes.
        begins = (text & 0xC0) != 0x80
        begins[end] = False
        width = np.array([1] * 192 + [2] * 32 + [3] * 16 + [4] * 16)[text]
        begins[at[self.length[piece] == width[at]]] = False
        unknown = np.flatnonzero(begins)
        unknown = joined_ranges(unknown, width[unknown])
        at, piece = np.concatenate([at, unknown]), np.concatenate([piece, self.byte_id[text[unknown]]])

        at, piece = at.astype(np.int32), piece.astype(np.int32)
        into = np.arange(len(text), dtype=np.int32) - np.repeat(start, end + 1 - start).astype(np.int32)
        step = into[at] + self.length[piece]  # where the edge ends in its chunk
        order = np.argsort(step.astype(np.uint16) if len(step) and step.max() < 1 << 16 else step, kind="stable")
        at, piece, step = at[order], piece[order], step[order]
        to = at + self.length[piece]
        chosen = np.full(len(text) + 1, -1, np.int32)
        before, count = np.zeros(len(text) + 1, np.int32), np.zeros(len(text) + 1, np.int32)
        cuts = np.append(np.flatnonzero(np.diff(step, prepend=0)), len(step))
        for a, b in zip(cuts, cuts[1:]):
            right = self.fit(chosen[at[a:b]], piece[a:b])
            t = to[a:b][right]
            chosen[t], before[t], count[t] = piece[a:b][right], at[a:b][right], count[at[a:b][right]] + 1
            # A chunk's zero byte keeps the end of one and the start of the next apart.
        total = count[end]
        out = np.zeros(int(total.sum()), np.int32)
        base, here = np.cumsum(total) - total, end
        while len(here):
            go_on = count[here] > 0
            here, base = here[go_on], base[go_on]
            out[base + count[here] - 1] = chosen[here]
            here = before[here]
        return out, total

    def decode(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts whose tokens begin at `first` (with the end), and where each text begins (with the end)."""
        length = self.length[tokens]
        begins = np.concatenate([[0], np.cumsum(length)])[first]
        data = self.bytes[joined_ranges(self.start[tokens], length)]
        if self.prefix:  # every text was given a space in front
            some = begins[:-1][np.diff(begins) > 0]
            some = some[data[some] == 32]
            keep = np.ones(len(data), bool)
            keep[some] = False
            begins = begins - np.searchsorted(some, begins)
            data = data[keep]
        return data, begins


def _encode(batches: Iterator[pa.RecordBatch], pieces: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        given = batch["text"].fill_null("").cast(pa.large_string())
        texts = pc.replace_substring(given, _SPACE, " ")
        if pieces.prefix:
            blank, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
            texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(blank, texts, none))
        data, offsets = text_bytes(texts)
        original, bounds = text_bytes(given)
        for lo, hi in slices(offsets, CHUNK_BYTES):
            own, at = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
            space = own == 32
            begins = space.copy()
            begins[1:] &= ~space[:-1]
            begins[at[:-1][np.diff(at) > 0]] = True
            start = np.flatnonzero(begins)
            tokens, count = _encode_chunks(own, start, pieces)
            first = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(start, at)]
            back, back_at = pieces.decode(tokens, first)
            source, source_at = original[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo]
            same = np.diff(back_at) == np.diff(source_at)
            if same.all():
                differ = np.searchsorted(source_at, np.flatnonzero(back != source), "right") - 1
                same[differ] = False
            else:
                same = np.array([np.array_equal(back[a:b], source[c:d]) for a, b, c, d in zip(back_at, back_at[1:], source_at, source_at[1:])])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(lo, hi - lo).cast(pa.int64()), pa.array(np.diff(first).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(tokens)), pa.array(same)],
                ["doc_id", "n_tokens", "tokens", "round_trip"])


def _encode_chunks(data: np.ndarray, start: np.ndarray, pieces: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all chunks in order, and how many each has; each distinct chunk is encoded once."""
    if not len(start):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    end = np.append(start[1:], len(data))
    hashes = np.concatenate([
        span_hashes(data[start[a]:end[b - 1]], start[a:b] - start[a], end[a:b] - start[a])
        for a, b in slices(np.append(start, len(data)))])
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    length = end[one] - start[one]
    found, counts = [], []
    for a, b in slices(np.concatenate([[0], np.cumsum(length + 1)]), INDEX_BYTES):
        text = np.zeros(int(length[a:b].sum()) + b - a, np.uint8)
        begin = np.cumsum(length[a:b] + 1) - length[a:b] - 1
        text[joined_ranges(begin, length[a:b])] = data[joined_ranges(start[one[a:b]], length[a:b])]
        tokens, count = pieces.encode(text, begin)
        found.append(tokens)
        counts.append(count)
    tokens, count = np.concatenate(found), np.concatenate(counts)
    first = np.cumsum(count) - count
    return tokens[joined_ranges(first[which], count[which])], count[which]


def _decode(batches: Iterator[pa.RecordBatch], pieces: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["tokens"]
        count = pc.list_value_length(tokens).fill_null(0).to_numpy(zero_copy_only=False)
        data, at = pieces.decode(tokens.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(count)]))
        text = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()),
                                          pa.array([x.as_py().decode(errors="replace") for x in text], pa.string())], ["doc_id", "text"])
