"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item is contained when a document has at least a given percentage of its distinct k-word
shingles.  A short item and a long document share next to nothing by Jaccard similarity, which
is what MinHash measures, so items are partitioned by size, and each size class is searched
with stretches of a document that are about as long as its items: stretches of twice the class
size, each beginning half-way through the one before.  An item in a document lies whole in one
such stretch, and is at least a sixth of it by Jaccard similarity; of 96 independent minima, one
at least is then equal but for one case in thirty million.  Candidates are verified by counting the
item's shingles in the whole document.

The search reads each document once and shuffles nothing.  Items go to the tasks in blocks of
bounded size; a benchmark larger than a block takes one pass over the documents per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.sources import read_table
from contrail.llm.words import PUNCTUATION, mix, read_words

#: Independent minima per stretch.
MINIMA = 96
#: Text of the items that go to the tasks at once, in characters.
BLOCK_CHARS = 20_000_000
_FACTORS = (mix(np.arange(MINIMA, dtype=np.uint64), 11) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_NONE = np.uint32(0xFFFFFFFF)


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, n_shared, n_item): items of which a document has `percent` or more of the shingles.

    `docs` has `doc_id` and `text`, `items` has `item_id` and `text`; other columns are ignored.  Words are runs of
    letters and digits, with A-Z read as a-z.  Items of fewer than `words` words, blank or null
    have no shingle and are found nowhere.  Equal items are each found, and
    an item without an id is found under a null one.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(own, words))
        part = docs.select("doc_id", "text").mapInArrow(
            lambda batches, index=index: _search(batches, index.value, words, percent),
            "doc_id long, item_id long, n_shared long, n_item long")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that contain no item."""
    found = contained_items(docs, items, words, percent).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contained_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


class ItemIndex:
    """Items' shingles, and for each size class the items by each of their minima."""

    def __init__(self, items: pa.Table, words: int):
        self.sets: list[np.ndarray] = []
        self.ids: list[int | None] = []
        for batch in items.to_batches():
            for lo, _, found in read_words(batch["text"], lower=True, separators=PUNCTUATION):
                hashes, at = found.windows(words)
                bounds = np.searchsorted(at, found.first)
                for i in np.flatnonzero(np.diff(bounds)):
                    self.sets.append(np.unique(hashes[bounds[i]:bounds[i + 1]]))
                    self.ids.append(batch["item_id"][lo + int(i)].as_py())
        size = np.array([len(x) for x in self.sets], np.int64)
        self.classes = {}
        for power in np.unique(np.ceil(np.log2(size)).astype(int)) if len(size) else ():
            own = np.flatnonzero(np.ceil(np.log2(size)).astype(int) == power)
            minima = np.stack([(_short(self.sets[i])[:, None] * _FACTORS).min(axis=0) for i in own])
            by = np.argsort(minima, axis=0, kind="stable")
            seen = np.zeros((MINIMA, 1 << 16), bool)
            seen[np.arange(MINIMA), minima & np.uint32(0xFFFF)] = True
            self.classes[int(power)] = (np.take_along_axis(minima, by, axis=0), own[by], seen)


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex, words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple[int, int, int, int]] = []
        if index.classes:
            for lo, _, found in read_words(batch["text"], lower=True, separators=PUNCTUATION):
                hashes, at = found.windows(words)
                bounds = np.searchsorted(at, found.first)
                last, own = -1, None
                for doc, item in _candidates(hashes, bounds, index):
                    if doc != last:
                        last, own = doc, np.unique(hashes[bounds[doc]:bounds[doc + 1]])
                    want = index.sets[item]
                    shared = int((own[np.minimum(np.searchsorted(own, want), len(own) - 1)] == want).sum())
                    if 100 * shared >= percent * len(want):
                        rows.append((lo + doc, item, shared, len(want)))
        at_row, item, n_shared, n_item = np.array(rows, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()).take(pa.array(at_row)), pa.array(index.ids, pa.int64()).take(pa.array(item)),
                                          pa.array(n_shared), pa.array(n_item)], ["doc_id", "item_id", "n_shared", "n_item"])


def _candidates(hashes: np.ndarray, bounds: np.ndarray, index: ItemIndex) -> list[tuple[int, int]]:
    """Sorted (text, item) pairs that share a minimum in some stretch of the text."""
    counts = np.diff(bounds)
    least = min(index.classes)
    blocks = (counts + (1 << least) - 1) >> least  # of the smallest class's size
    total = int(blocks.sum())
    if not total:
        return []
    doc = np.repeat(np.arange(len(counts)), blocks)
    place = np.arange(total) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = np.repeat(bounds[:-1], blocks) + (place << least)
    short = _short(hashes)
    base = np.stack([np.minimum.reduceat(short * factor, starts) for factor in _FACTORS])
    found = set()
    span, minima = 1, base  # minima over `span` blocks from each on, within the text
    for power in range(least, max(index.classes) + 1):
        wider = minima.copy()
        same = np.flatnonzero(doc[:-span] == doc[span:]) if span < total else np.zeros(0, np.int64)
        wider[:, same] = np.minimum(minima[:, same], minima[:, same + span])
        span, minima = 2 * span, wider
        if power not in index.classes:
            continue
        values, items, seen = index.classes[power]
        begins = np.flatnonzero(place % (span // 2) == 0)
        own = minima[:, begins]
        for i in range(MINIMA):
            for b in np.flatnonzero(seen[i][own[i] & np.uint32(0xFFFF)]):
                a, z = np.searchsorted(values[:, i], own[i, b], "left"), np.searchsorted(values[:, i], own[i, b], "right")
                found.update((int(doc[begins[b]]), int(x)) for x in items[a:z, i])
    return sorted(found)
