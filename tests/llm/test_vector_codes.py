"""Vector codes equal those of a plain search through all entries in every round."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from contrail.llm.vector_codes import compress, nearest_entries, vector_compression
from tests.llm.test_centroids import odd_rows, vectors


def plain_codes(rows, entries, rounds, scale):
    """Codes by id, errors, and the codebooks, from all distances in whole numbers."""
    whole = sorted((i, [math.floor(v * scale) for v in x]) for i, x, _ in rows)
    x = np.array([v for _, v in whole]).reshape(len(whole), 4, -1)
    books = x[:entries].copy()

    def nearest():
        away = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=1), away.min(axis=1)

    for _ in range(rounds):
        codes = nearest()[0]
        for part in range(4):
            for entry in set(codes[:, part]):
                books[entry, part] = x[codes[:, part] == entry, part].sum(axis=0) // (codes[:, part] == entry).sum()
    codes, errors = nearest()
    return [(i, c.tolist(), int(e.sum())) for (i, _), c, e in zip(whole, codes, errors)], books.swapaxes(0, 1)


@pytest.mark.parametrize("entries, rounds", [(256, 4), (40, 3), (1, 1), (17, 0)])
def test_codes_equal_a_full_search(spark, entries, rounds):
    rows, bad = odd_rows()
    coded, books = compress(vectors(spark, rows + bad), entries=entries, rounds=rounds)
    want, want_books = plain_codes(rows, entries, rounds, 1024)
    assert (books == want_books).all()
    assert sorted((r.vec_id, r.codes, r.error) for r in coded.collect()) == sorted(want)


def test_bounds_skip_entries_but_never_the_nearest():
    """Over several rounds of moving entries, groups are skipped, and the result still is that of a full search."""
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(0, 100, (3000, 8)) + 400 * rng.integers(-2, 3, (3000, 1)))
    history, codes = [x[:64].astype(np.int64)], np.zeros(3000, np.int64)
    bounds, stamps = np.zeros((3000, 4), np.int64), np.zeros((3000, 4), np.int64)
    for now in range(6):
        codes, away = nearest_entries(x, codes, bounds, stamps, history)
        full = ((x[:, None] - history[-1][None]) ** 2).sum(axis=2)
        assert (codes == full.argmin(axis=1)).all() and (away == full.min(axis=1)).all()
        step = np.where(rng.random((64, 1)) < 0.2, rng.integers(-60, 61, (64, 8)), 0)
        history.append(history[-1] + step)
    assert (stamps < 5).mean() > 0.1


def test_query_returns_codes_and_label_errors(spark, tmp_path):
    rows, bad = odd_rows(n=300)
    vectors(spark, rows + bad).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = plain_codes(rows, 256, 4, 1024)
    errors, labels = Counter(), {(i, tuple(x)): label for i, x, label in rows}
    by_id = {i: label for (i, _), label in labels.items() if i != 5}  # id 5 stands twice, with two labels
    got = vector_compression(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in got) == sorted((i, bytes(c).hex(), e) for i, c, e in want)
    five = next(e for i, _, e in want if i == 5)
    for i, _, e in want:
        if i != 5:
            errors[by_id[i]] += e
    errors[5 % 4] += five
    errors[1] += five
    assert all(r.label_error == errors[by_id[r.vec_id]] for r in got if r.vec_id != 5)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()}


def test_no_vectors(spark):
    coded, _ = compress(vectors(spark, odd_rows()[1]))
    assert coded.collect() == []
