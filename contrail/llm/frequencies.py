"""How often hashed values occur in a corpus, in tables of bounded size that every task can hold.

One bit per hash tells whether a value occurs more than once, and the most frequent values are
kept by name.  A bit that two values share makes a single one look repeated, never the other way
round; the more values a table of full size has to tell apart, the more often that happens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Values that occur FREQUENT_FROM times or more and have a class of their own, at most (nine bytes each).
FREQUENT_VALUES = 1_000_000
FREQUENT_FROM = 8
#: Size of the table of repeated values at most, as a power of two bits (28: 32 MB).
SHARED_BITS = 28
#: Values that a task gathers before it passes them on.
_FLUSH = 4_000_000


class Frequencies:
    """A class of frequency for every value."""

    def __init__(self, shift: int, rows: pa.Table):
        """`rows` holds, per range of values, its frequent ones with their classes and its bits for shared ones."""
        self.shift = np.uint64(shift)
        self.frequent = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in rows["frequent"].to_pylist())])
        self.frequent_class = np.concatenate([np.zeros(0, np.uint8), *(np.frombuffer(x, np.uint8) for x in rows["classes"].to_pylist())])
        self.shared = np.concatenate([np.zeros(0, np.uint8), *(np.frombuffer(x, np.uint8) for x in rows["shared"].to_pylist())])
        self.bit_shift = np.uint64(56 - (8 * max(1, len(self.shared))).bit_length() + 1)

    def classes(self, values: np.ndarray) -> np.ndarray:
        """0: occurs once; 1: more often; above: the number of binary digits of how often."""
        if not len(self.shared):
            return np.zeros(len(values), np.uint64)
        bit = values >> self.bit_shift
        found = (self.shared[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
        if len(self.frequent):
            several = np.flatnonzero(found)
            cut = values[several] >> self.shift
            place = np.minimum(np.searchsorted(self.frequent, cut), len(self.frequent) - 1)
            found[several] = np.where(self.frequent[place] == cut, self.frequent_class[place], 1)
        return found.astype(np.uint64)


def count_frequencies(docs: DataFrame, values: Callable[[pa.RecordBatch], Iterator[np.ndarray]], parts: int) -> Frequencies:
    """Count how often each value occurs; `values` gives the 56-bit values of a batch in arrays.

    Values are told apart by their first 32 bits after those that name one of `parts` ranges.
    """
    digits = max(3, (parts - 1).bit_length())
    shift = 24 - digits
    bits = max(3, min(SHARED_BITS - digits, 22))  # of a range

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sorted values of many documents, by range, each as the step from the one before."""
        for all_ids in gathered(x for batch in batches for x in values(batch)):
            ids = np.sort(all_ids) >> np.uint64(shift)
            cuts = np.searchsorted(ids, np.arange((1 << digits) + 1, dtype=np.uint64) << np.uint64(32))
            steps = [np.diff(ids[a:b].astype(np.uint32), prepend=np.uint32(0)).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << digits, dtype=np.int32)), pa.array(steps, pa.binary())],
                                             ["part", "steps"])

    def count(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        ids = np.sort(np.concatenate([np.cumsum(np.frombuffer(x.as_py(), np.uint32), dtype=np.uint32) for x in rows["steps"]]))
        first = np.flatnonzero(np.diff(ids, prepend=ids[:1] + np.uint32(1)))
        times = np.diff(first, append=len(ids))
        flags = np.zeros(1 << bits, bool)
        flags[ids[first[times > 1]] >> np.uint32(32 - bits)] = True
        many = np.flatnonzero(times >= FREQUENT_FROM)
        many = np.sort(many[np.argsort(-times[many], kind="stable")][:FREQUENT_VALUES >> digits])
        names = ids[first[many]].astype(np.uint64) | np.uint64(key[0].as_py() << 32)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "frequent": [names.tobytes()],
                         "classes": [np.frexp(times[many])[1].astype(np.uint8).tobytes()],
                         "shared": [np.packbits(flags, bitorder="little").tobytes()]})

    counted = (docs.mapInArrow(deal, "part int, steps binary").groupBy("part")
               .applyInArrow(count, "part int, frequent binary, classes binary, shared binary"))
    return Frequencies(shift, counted.toArrow().sort_by("part"))


def gathered(arrays: Iterator[np.ndarray], length: int = _FLUSH) -> Iterator[np.ndarray]:
    """The arrays joined into ones of about `length` rows."""
    held, size = [], 0
    for x in arrays:
        held.append(x)
        size += len(x)
        if size >= length:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)
