"""Compress vectors to one code per part: each part of a vector is replaced by the nearest entry of that part's codebook.

Codebooks are trained over all vectors in rounds: every part goes to its nearest entry, then entries move to the
means of their parts.  Most distances need not be computed again in later rounds.  Entries are held in groups, and each vector
part keeps, per group, a lower bound on how far away the group's other entries are, with a stamp: the round that the bound is from.
The codebooks of all rounds are kept too.  An entry may have come nearer by how far it now is from where it
stood in the bound's round.  This is the norm of the sum of its moves, and less than the sum of their norms
whenever it turned on its way.  Only groups that may hold a nearer entry after that are searched.

All numbers are whole; bounds are rounded down and moves up, so the search misses nothing, not even a tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.sources import read_table
from contrail.llm.vectors import SUMS, Sums, matrix, moved, whole_vectors
from contrail.operators.lookups import bounded_broadcast
from contrail.session import scratch_table, shared_dir

PARTS = 4
#: Entries that share a bound.
GROUP = 16
#: Largest magnitude of a whole component, for which distances of parts are exact in floating point.
LARGEST = 1 << 22

_STATE = "vec_id long, label int, x array<int>, codes array<int>, errors array<long>, bounds array<int>, stamps array<int>"


def compress(embeddings: DataFrame, width: int = 64, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, label, codes, error) for every vector with `width` finite components, and the codebooks by part, entry and place).

    A component counts as floor(scale * component).  The codebooks start as the parts of the vectors with the smallest ids; with
    fewer vectors than `entries` they are shorter.  `codes` holds the nearest entry of each part (of equally near
    ones the first), `error` the sum of the squared distances.  Entries that no part is nearest to stay where they are.  Vectors that
    are null, of another width or not finite are left out; rows with the same id count separately.  An error is raised if
    a whole component exceeds 2**22.
    """
    shared_dir(embeddings.sparkSession)
    kept = whole_vectors(embeddings, width, scale)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).select("x").collect()
    books = [np.array([r.x for r in first], np.int64).reshape(-1, PARTS, width // PARTS).swapaxes(0, 1)]
    groups = -(-books[0].shape[1] // GROUP)
    # Bounds of nothing: the first round searches every group.
    rows = kept.select("*", *(F.array_repeat(F.lit(0), n).alias(c) for c, n in (("codes", PARTS), ("bounds", PARTS * groups), ("stamps", PARTS * groups))))
    with ExitStack() as held:
        for _ in range(rounds):
            with held.pop_all():  # the round before is needed until this one is written
                rows = held.enter_context(scratch_table(_assigned(rows, books), "vector-codes"))
            sums = rows.select("x", "codes").mapInArrow(lambda batches, shape=books[0].shape: _sums(batches, shape), SUMS)
            books.append(moved(books[-1].reshape(-1, width // PARTS), sums).reshape(books[0].shape))
        error = F.aggregate("errors", F.lit(0).cast("long"), lambda a, e: a + e)
        coded = _assigned(rows, books).select("vec_id", "label", "codes", error.alias("error")).checkpoint(eager=True)
    return coded, books[-1]


def vector_compression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code and error of every vector of `embeddings`, the error of all with its label, and the digest of the codebooks."""
    coded, books = compress(read_table(spark, source_dir, "embeddings"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return (coded.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def _assigned(rows: DataFrame, books: list[np.ndarray]) -> DataFrame:
    books = list(books)  # as they are now
    return rows.mapInArrow(lambda batches: _assign(batches, books), _STATE)


def _assign(batches: Iterator[pa.RecordBatch], books: Sequence[np.ndarray]) -> Iterator[pa.RecordBatch]:
    parts, entries, width = books[0].shape
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        x = matrix(batch["x"], parts * width)
        if np.abs(x).max() > LARGEST:
            raise ValueError(f"a component exceeds {LARGEST}, too large for exact distances; choose a smaller scale")
        codes = matrix(batch["codes"], parts).copy()
        bounds, stamps = (matrix(batch[c], parts * -(-entries // GROUP)).reshape(n, parts, -1).copy() for c in ("bounds", "stamps"))
        errors = np.zeros((n, parts), np.int64)
        for p in range(parts):
            own = x[:, p * width:(p + 1) * width].astype(np.float64)
            codes[:, p], errors[:, p] = nearest_entries(own, codes[:, p], bounds[:, p], stamps[:, p], [b[p] for b in books])
        lists = [pa.array(list(a.reshape(n, -1)), pa.list_(t)) for a, t in ((codes, pa.int32()), (errors, pa.int64()), (bounds, pa.int32()), (stamps, pa.int32()))]
        yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["x"], *lists], ["vec_id", "label", "x", "codes", "errors", "bounds", "stamps"])


def nearest_entries(x: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray,
                    history: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of the newest codebook in `history` for each row of `x`, and its squared distance.

    `codes` names an entry for each row.  For every row and group of entries, `bounds` says how far away the group's entries other than
    that one were at least in the round of `stamps`.  Both are brought up to date for the entries returned.
    """
    now, book = len(history) - 1, history[-1].astype(np.float64)
    starts = np.arange(0, len(book), GROUP)
    moves = np.stack([np.ceil(np.sqrt(((book - old) ** 2).sum(axis=1))) for old in history])
    nearer = np.maximum.reduceat(moves, starts, axis=1).astype(np.int64)
    least = bounds - nearer[stamps, np.arange(len(starts))]
    before, best = codes, codes.copy()
    away = ((x - book[codes]) ** 2).sum(axis=1)
    own_away = away.copy()
    search = (least <= 0) | (least.astype(np.float64) ** 2 <= away[:, None])

    first, second = (np.full(search.shape, np.inf) for _ in range(2))  # the two least squared distances in each group searched
    leader = np.zeros(search.shape, np.int64)
    for g, start in enumerate(starts):
        rows = np.flatnonzero(search[:, g])
        group = book[start:start + GROUP]
        found = (x[rows] ** 2).sum(axis=1)[:, None] - 2 * (x[rows] @ group.T) + (group ** 2).sum(axis=1)
        at = np.arange(len(rows))
        place = found.argmin(axis=1)
        leader[rows, g], first[rows, g] = start + place, found[at, place]
        found[at, place] = np.inf
        second[rows, g] = found.min(axis=1)
        better = (first[rows, g] < away[rows]) | ((first[rows, g] == away[rows]) & (leader[rows, g] < best[rows]))
        best[rows[better]], away[rows[better]] = leader[rows[better], g], first[rows[better], g]

    others = np.where(leader == best[:, None], second, first)
    far = np.iinfo(np.int32).max  # of a group that has no other entry
    bounds[search] = np.minimum(np.sqrt(others[search]), far).astype(np.int32)
    stamps[search] = now
    # The entry left behind is now one of the others of its group, which may not have been searched.
    left = np.flatnonzero(best != before)
    group = before[left] // GROUP
    left, group = left[~search[left, group]], group[~search[left, group]]
    bounds[left, group] = np.minimum(least[left, group], np.sqrt(own_away[left]).astype(np.int64))
    stamps[left, group] = now
    return best, away.astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    parts, entries, width = shape
    sums = Sums(parts * entries, width)
    for batch in batches:
        codes = matrix(batch["codes"], parts) + np.arange(parts) * entries
        sums.add(codes.ravel(), matrix(batch["x"], parts * width).reshape(-1, width))
    yield from sums.rows()
