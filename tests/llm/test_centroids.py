"""Clustering on bit planes equals a plain loop over all distances."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from contrail.llm.centroids import cluster_vectors, dot_products, numbers_of, planes_of, vector_clusters

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, x string, n int"


def vectors(spark, rows, partitions=3):
    """An embeddings table with these ids, vectors and labels, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "y", "z", 1) for r in rows], SCHEMA).repartition(partitions)


def odd_rows(seed=3, n=120, width=64):
    """Made-up vectors: clusters, equal vectors, one far larger than the rest, and rows to leave out."""
    rnd = random.Random(seed)
    centres = [[rnd.uniform(-0.5, 0.5) for _ in range(width)] for _ in range(6)]
    rows = [(i, [float(np.float32(c + rnd.gauss(0, 0.05))) for c in centres[i % 6]], None if i % 9 == 0 else i % 4) for i in range(n)]
    rows += [(n + i, rows[5][1], 1) for i in range(5)]
    rows += [(n + 5, [0.0] * width, 2), (n + 6, [37.5] * width, 2), (5, rows[5][1], 1)]
    bad = [None, [], [1.0] * (width - 1), [None] + [0.1] * (width - 1), [math.nan] * width, [math.inf] + [0.0] * (width - 1)]
    return rows, [(1000 + i, v, i) for i, v in enumerate(bad)]


def plain_clusters(rows, clusters, rounds, scale):
    whole = [(i, [math.floor(v * scale) for v in x]) for i, x, _ in rows]
    by_hash = sorted(whole, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [x for _, x in by_hash[:clusters]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(x)[1] for _, x in whole]
        for k in range(len(centroids)):
            members = [x for (_, x), o in zip(whole, own) if o == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, nearest(x)[1], nearest(x)[0], centroids[nearest(x)[1]]) for i, x in whole)


@pytest.mark.parametrize("clusters, rounds", [(10, 3), (1, 1), (300, 2), (7, 0)])
def test_clusters_equal_a_plain_loop(spark, clusters, rounds):
    rows, bad = odd_rows()
    got = cluster_vectors(vectors(spark, rows + bad), clusters, rounds).collect()
    want = plain_clusters(rows, clusters, rounds, 256)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in got) == want
    assert {r.inertia for r in got} == {sum(w[2] for w in want)}
    for r in got:
        assert r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster)


def test_no_vectors(spark):
    assert cluster_vectors(vectors(spark, odd_rows()[1])).collect() == []
    assert cluster_vectors(vectors(spark, [])).collect() == []


def test_planes_give_exact_products():
    rng = np.random.default_rng(1)
    for largest in (1, 7, 1000, 1 << 26):
        a, b = rng.integers(-largest, largest, (50, 64)), rng.integers(-3, 3, (9, 64))
        assert (numbers_of(planes_of(a)) == a).all()
        assert (dot_products(planes_of(a)[:, None, :], planes_of(b)[:, :, None]) == b @ a.T).all()
    with pytest.raises(ValueError, match="smaller scale"):
        planes_of(np.full((1, 64), 1 << 27))


def test_query_returns_the_digest_of_the_centroid(spark, tmp_path):
    rows, bad = odd_rows()
    vectors(spark, rows + bad).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {(r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in vector_clusters(spark, str(tmp_path)).collect()}
    assert got == {(i, k, d, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, k, d, c in plain_clusters(rows, 40, 5, 256)}
