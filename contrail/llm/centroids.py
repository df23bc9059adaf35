"""Cluster vectors around centroids, exactly, with one machine word for each bit plane.

Components are whole numbers.  Bit i of all 64 components of a vector makes one 64-bit word, its plane i, so
ten or so words hold the vector.  The dot product of two vectors is the sum, over all pairs of their planes, of the number of
bits that both planes have, times the weight of the pair: a power of two, negative where one of them is a sign.  Distances
follow from dot products without rounding, so ties are ties and the result doesn't depend on how Spark deals out the rows.

Vectors are packed once.  Each round then reads the planes, and a task passes on one sum per centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.sources import read_table
from contrail.llm.vectors import SUMS, Sums, matrix, moved, whole_vectors
from contrail.session import scratch_table, shared_dir

#: Components of a vector: as many as a machine word has bits.
WIDTH = 64
#: Vectors whose distances from all centroids are computed together.
BLOCK = 2048
#: Largest magnitude of a whole component, for which squared distances fit into 64 bits.
LARGEST = 1 << 27


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: str = "2") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for every vector with 64 finite components; others are left out.

    A component counts as floor(scale * component).  The first centroids are the vectors with the smallest SHA-256 of
    `seed:vec_id`; with fewer vectors there are fewer centroids.  In every round each vector goes to its nearest
    centroid (of equally near ones the first), and each centroid with vectors moves to floor(sum / count) of them.  `distance` is
    the squared distance from the final centroid, an inertia its sum.  Rows with the same id count separately; one without an id
    becomes a centroid last.  An error is raised if a whole component exceeds 2**27.
    """
    shared_dir(embeddings.sparkSession)
    kept = whole_vectors(embeddings, WIDTH, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(-1, WIDTH)
    with scratch_table(kept.select("vec_id", "x").mapInArrow(_pack, "vec_id long, planes binary"), "bit-planes") as packed:
        for _ in range(rounds):
            centroids = moved(centroids, packed.mapInArrow(lambda batches, c=centroids: _sums(batches, c), SUMS))
        nearest = packed.mapInArrow(lambda batches: _nearest(batches, centroids), "vec_id long, cluster int, distance long").checkpoint(eager=True)
    spread = {r.cluster: r.d for r in nearest.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    own = embeddings.sparkSession.createDataFrame(
        [(c, d, sum(spread.values()), centroids[c].tolist()) for c, d in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return nearest.join(F.broadcast(own), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every vector of `embeddings`, with the digest of its centroid."""
    found = cluster_vectors(read_table(spark, source_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def planes_of(x: np.ndarray) -> np.ndarray:
    """Bit planes of vectors of 64 whole numbers, as rows: plane i of vector j is word [i, j], the last plane holds the signs."""
    most = int(max(x.max(initial=0), -1 - x.min(initial=0)))
    if most >= LARGEST:
        raise ValueError(f"a component of {most} is too large for exact distances; choose a smaller scale")
    planes = range(most.bit_length() + 1)
    return np.stack([np.packbits((x >> i & 1).astype(np.uint8), axis=-1, bitorder="little").view("<u8")[..., 0] for i in planes])


def numbers_of(planes: np.ndarray) -> np.ndarray:
    """The vectors that have these bit planes."""
    x = np.zeros((planes.shape[1], WIDTH), np.int64)
    for i, plane in enumerate(planes):
        bits = np.unpackbits(np.ascontiguousarray(plane).view(np.uint8), bitorder="little").reshape(x.shape).astype(np.int64)
        x += (-bits if i == len(planes) - 1 else bits) << i
    return x


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of vectors given by their planes; the axes after the first are matched as in any array operation."""
    # Pairs of planes of the same weight are counted together: at most 30 pairs of 64 bits, which 16 bits hold.
    weights = [np.int16(0)] * (len(a) + len(b) - 1)
    for i, p in enumerate(a):
        for j, q in enumerate(b):
            common = np.bitwise_count(p & q)
            signed = (i == len(a) - 1) != (j == len(b) - 1)
            weights[i + j] = weights[i + j] - common if signed else weights[i + j] + common
    return sum(w.astype(np.int64) << s for s, w in enumerate(weights))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            words = np.ascontiguousarray(planes_of(matrix(batch["x"], WIDTH)).T)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([w.tobytes() for w in words], pa.binary())], ["vec_id", "planes"])


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their planes) of a batch, some thousand vectors at a time; vectors have as many planes as their components need."""
    packed = batch["planes"].to_pylist()
    counts = np.array([len(p) // 8 for p in packed])
    for n in np.unique(counts):
        same = np.flatnonzero(counts == n)
        for rows in np.split(same, range(BLOCK, len(same), BLOCK)):
            yield rows, np.ascontiguousarray(np.frombuffer(b"".join(packed[r] for r in rows), "<u8").reshape(-1, n).T)


def _assign(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, and its squared distance."""
    others = planes_of(centroids)
    away = (centroids ** 2).sum(axis=1)[:, None] - 2 * dot_products(planes[:, None, :], others[:, :, None])
    nearest = away.argmin(axis=0)
    return nearest, away[nearest, np.arange(away.shape[1])] + dot_products(planes, planes)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    sums = Sums(*centroids.shape)
    for batch in batches:
        for _, planes in _blocks(batch):
            sums.add(_assign(planes, centroids)[0], numbers_of(planes))
    yield from sums.rows()


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster, distance = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.int64)
        for rows, planes in _blocks(batch):
            cluster[rows], distance[rows] = _assign(planes, centroids)
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])
