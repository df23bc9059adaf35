"""Vectors as whole numbers, and the exact means of groups of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = "member int, n long, sums array<long>"


def whole_vectors(embeddings: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, label, x) of the vectors with `width` components, all finite: x holds floor(scale * component).

    Other vectors, null ones among them, are left out.  Of `embeddings`, `vec_id`, `embedding` and `label` are read.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") == width) & finite)
    return kept.select("vec_id", "label", F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("x"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The arrays of a column, each of `width` numbers, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


class Sums:
    """How many vectors each group has, and their componentwise sums, over all batches of a task."""

    def __init__(self, groups: int, width: int):
        self.n, self.sums = np.zeros(groups, np.int64), np.zeros((groups, width), np.int64)

    def add(self, group: np.ndarray, x: np.ndarray) -> None:
        if len(x):
            by = np.argsort(group, kind="stable")
            first = np.flatnonzero(np.diff(group[by], prepend=-1))
            own = group[by[first]]
            self.sums[own] += np.add.reduceat(x[by], first, axis=0, dtype=np.int64)
            self.n[own] += np.diff(first, append=len(by))

    def rows(self) -> Iterator[pa.RecordBatch]:
        """One row for each group that has vectors, shaped as SUMS."""
        own = np.flatnonzero(self.n)
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(self.n[own]), pa.array(list(self.sums[own]), pa.list_(pa.int64()))],
                                         ["member", "n", "sums"])


def moved(groups: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Every row of `groups` replaced by floor(sum / count) of its vectors; one without vectors stays.

    `sums` holds the tasks' SUMS.  They are added up per component, so no task gathers more rows than there are tasks, and
    the Spark driver receives as many numbers as `groups` has.
    """
    totals = (sums.select("member", "n", F.posexplode("sums").alias("place", "part")).groupBy("member", "place")
              .agg(F.sum("n").alias("n"), F.sum("part").alias("total")).toArrow())
    member, place, n, total = (totals[c].to_numpy() for c in ("member", "place", "n", "total"))
    groups = groups.copy()
    groups[member, place] = total // n
    return groups
