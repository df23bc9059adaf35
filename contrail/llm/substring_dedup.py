"""Remove repeated passages: words inside a run of `length` words that also starts earlier in the corpus.

Seed and extend over winnowed anchors:

1. An anchor is the smallest hash among the short word sequences that fit into a window of
   `length` words.  Equal windows have equal anchors, so a window whose anchor occurs only once in
   the corpus is unique.  Anchors are counted over all documents; this leaves the few places worth looking at.
2. At those places the anchor is extended both ways to every window of `length` words around it.  Documents are
   joined on anchor and extension: of equal windows the first in the corpus stays, and all others are repeats.
   Comparing extensions at the threshold length instead of following each pair of occurrences
   word by word keeps a passage with a million copies linear.
3. Overlapping repeated windows unite to maximal repeats, whose words go.

Each task settles repeats among its own documents and passes on only its first occurrence of a
window, so a hot passage moves one value per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.frequencies import Frequencies, count_frequencies, gathered
from contrail.llm.sources import read_table
from contrail.llm.words import Words, read_words
from contrail.session import shared_dir

#: Words of a repeat at least, and of the sequences that anchors are chosen from.
LENGTH = 20
SEED = 8
#: Anchors that occur 2**SPREAD_FROM times or more are settled in several parts, twice as many for twice as frequent ones.
SPREAD_FROM = 8
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, removed, text) for every document: its text without repeated passages, its words joined by one space.

    `docs` has a unique `doc_id` and `text`; other columns are ignored.  Null texts are empty.  `removed` lists the maximal repeats
    as (first word, word after the last).  A repeat starts earlier in a smaller doc_id, or earlier in the same document.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select("doc_id", "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = spark.sparkContext.broadcast(count_frequencies(docs, lambda batch: _anchors(batch, length, seed), parts))
    repeats = (docs.mapInArrow(lambda batches: _extend(batches, known.value, length, seed, parts),
                               "part int, anchors binary, windows binary, documents binary, starts binary")
               .groupBy("part").applyInArrow(_settle, "doc_id long, starts binary")
               .groupBy("doc_id").agg(F.collect_list("starts").alias("starts"))
               .withColumnRenamed("doc_id", "_id").checkpoint(eager=True))
    return (docs.join(repeats, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "starts")
            .mapInArrow(lambda batches: _cut(batches, length), "doc_id long, n_words long, removed array<struct<start: int, end: int>>, text string"))


def passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words each document has and loses, and the digest of what is left."""
    found = remove_repeats(read_table(spark, source_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", lost.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """The least or greatest of every `width` consecutive values, by doubling."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = choose(values[:len(values) - step], values[step:])
        span += step
    return values


def _places(found: Words, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of every window, its anchor, and all seeds with whether some window has them as anchor."""
    windows, at = found.windows(length)
    seeds, seed_at = found.windows(seed)
    by_word = np.full(len(found.hash) + length, _NONE)
    by_word[seed_at] = seeds >> np.uint64(8)
    width = length - seed + 1
    anchor = np.full(len(by_word), np.uint64(0))
    anchor[at] = _sliding(by_word, width, np.minimum)[at] if len(at) else 0
    # A seed is an anchor if one of the windows that hold it has no smaller seed.
    most = _sliding(np.concatenate([np.zeros(width - 1, np.uint64), anchor]), width, np.maximum)
    return windows, at, anchor[at], by_word, most[:len(by_word)] == by_word


def _anchors(batch: pa.RecordBatch, length: int, seed: int) -> Iterator[np.ndarray]:
    for _, _, found in read_words(batch["text"]):
        if len(found.hash) >= length:
            _, _, _, seeds, chosen = _places(found, length, seed)
            yield seeds[chosen & (seeds != _NONE)]


def _extend(batches: Iterator[pa.RecordBatch], known: Frequencies, length: int, seed: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Windows around repeated anchors: the first of equal ones by part, and the starts of all others."""
    def windows() -> Iterator[np.ndarray]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for lo, _, found in read_words(batch["text"]):
                if len(found.hash) >= length:
                    hashes, at, anchor, _, _ = _places(found, length, seed)
                    use = np.flatnonzero(known.classes(anchor))
                    text = np.searchsorted(found.first, at[use], "right") - 1
                    yield np.stack([anchor[use], hashes[use], ids[lo + text].astype(np.int64).view(np.uint64),
                                    (at[use] - found.first[text]).astype(np.uint64)], axis=1)

    for rows in gathered(windows()):
        first, later = _first(rows[:, 0], rows[:, 1], rows[:, 2].view(np.int64), rows[:, 3])
        part = _part(first[0], first[1], known.classes(first[0]), parts)
        by = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[by], np.arange(parts + 1, dtype=np.uint64))
        sent = [[x[by[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])] for x in (*first[:3], first[3].astype(np.uint32))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([*range(parts), int(part[0] if len(part) else 0)], pa.int32()),
             *(pa.array([*x, y], pa.binary()) for x, y in zip(sent, (None, None, later[0].tobytes(), later[1].astype(np.uint32).tobytes())))],
            ["part", "anchors", "windows", "documents", "starts"])


def _part(anchors: np.ndarray, windows: np.ndarray, classes: np.ndarray, parts: int) -> np.ndarray:
    """Which part settles each window: that of its anchor, or for a frequent anchor, which very many windows may have, one of several."""
    spread = np.uint64(1) << np.clip(classes.astype(np.int64) - SPREAD_FROM, 0, 32).astype(np.uint64)
    return (anchors + windows % spread) % np.uint64(parts)


def _first(anchors: np.ndarray, windows: np.ndarray, documents: np.ndarray, starts: np.ndarray):
    """(The first of all equal windows), and (document, start) of the others."""
    by = np.lexsort((starts, documents, windows, anchors))
    anchors, windows, documents, starts = anchors[by], windows[by], documents[by], starts[by]
    new = np.ones(len(by), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (windows[1:] != windows[:-1])
    return (anchors[new], windows[new], documents[new], starts[new]), (documents[~new], starts[~new])


def _settle(rows: pa.Table) -> pa.Table:
    """(doc_id, starts): the repeated windows of each document, from those that tasks passed on and those they settled."""
    sent, settled = [], [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
    for a, w, d, s in zip(*(rows[c].to_pylist() for c in ("anchors", "windows", "documents", "starts"))):
        documents, starts = np.frombuffer(d, np.int64), np.frombuffer(s, np.uint32)
        if a is None:
            settled.append((documents, starts))
        else:
            sent.append((np.frombuffer(a, np.uint64), np.frombuffer(w, np.uint64), documents, starts))
    if sent:
        settled.append(_first(*(np.concatenate(x) for x in zip(*sent)))[1])
    documents, starts = (np.concatenate(x) for x in zip(*settled))
    by = np.lexsort((starts, documents))
    documents, starts = documents[by], starts[by]
    cuts = np.append(np.flatnonzero(np.diff(documents, prepend=documents[:1] - 1)), len(documents))
    return pa.table({"doc_id": documents[cuts[:-1]], "starts": pa.array([starts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        counts, removed, texts = np.zeros(len(batch), np.int64), [], []
        repeated = batch["starts"].to_pylist()
        for lo, hi, found in read_words(batch["text"]):
            counts[lo:hi] = np.diff(found.first)
            data = found.data.tobytes()
            for i in range(hi - lo):
                a, b = found.first[i], found.first[i + 1]
                change = np.zeros(b - a + 1, np.int64)
                for starts in repeated[lo + i] or ():
                    at = np.frombuffer(starts, np.uint32)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                removed.append([{"start": int(x), "end": int(y)} for x, y in edges])
                keep = np.arange(a, b)[~gone]
                texts.append(b" ".join([data[x:y] for x, y in zip(found.start[keep].tolist(), found.end[keep].tolist())]).decode())
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(counts), pa.array(removed, spans), pa.array(texts, pa.string())],
                                         ["doc_id", "n_words", "removed", "text"])
