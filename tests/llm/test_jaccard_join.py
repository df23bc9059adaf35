from __future__ import annotations

import numpy as np
import pytest

from contrail.llm import jaccard_join as J
from tests.llm.corpus import documents, near_copies, words


def brute_force(texts, k, percent):
    """Shingle counts and components from comparing every pair."""
    sets = []
    for t in texts:
        w = words(t, lower=True)
        sets.append({tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    place = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and place[i] != place[j]:
                lo, hi = sorted((place[i], place[j]))
                place = [lo if p == hi else p for p in place]
    return {i: (len(s), place[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("k,percent,tree", [(4, 85, None), (5, 80, None), (4, 85, 150)])
def test_groups_equal_all_pairs(spark, monkeypatch, k, percent, tree):
    if tree:  # so small that families are dealt over many tasks
        monkeypatch.setattr(J, "TREE_SHINGLES", tree)
    texts = near_copies()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in J.jaccard_groups(documents(spark, texts), k, percent).collect()}
    assert got == brute_force(texts, k, percent)


def test_linked_sets_have_a_part_in_common():
    rnd = np.random.default_rng(3)
    linked = 0
    for _ in range(4000):
        size, percent = int(rnd.integers(1, 200)), int(rnd.choice([50, 80, 85]))
        lost, more = rnd.integers(0, size * (100 - percent) // 100 + 2, 2)
        a, b = np.arange(size), np.arange(lost, size + more)
        both, either = len(np.intersect1d(a, b)), len(np.union1d(a, b))
        if both < either and 100 * both >= percent * either:
            often = rnd.choice([1, 1, 2, 5], size + more)
            often[np.setxor1d(a, b)] = rnd.integers(0, 2, either - both)  # of one document alone, or of others too
            shingles = rnd.integers(0, 1 << 56, size + more, dtype=np.uint64) | often.astype(np.uint64) << np.uint64(56)
            linked += 1
            assert len(np.intersect1d(*(J.part_keys(np.sort(shingles[x]), percent) for x in (a, b))))
    assert linked > 1000


def test_unrelated_texts_with_some_shingles_in_common_are_not_compared():
    rnd = np.random.default_rng(4)
    repeated = rnd.integers(0, 1 << 56, 40_000, dtype=np.uint64) | np.uint64(1 << 56)
    keys = [np.unique(J.part_keys(np.sort(rnd.choice(repeated, 300, replace=False)), 85)) for _ in range(300)]
    times = np.unique(np.concatenate(keys), return_counts=True)[1]
    assert (times > 1).sum() < 300 / 4  # each two sets have two shingles in common, but few have a part


def test_texts_of_large_families_are_read_once(spark, monkeypatch):
    read, ordered_sets = spark.sparkContext.accumulator(0), J._ordered_sets

    def counted(batches, *args):
        for batch in ordered_sets(batches, *args):
            read.add(len(batch))
            yield batch

    monkeypatch.setattr(J, "TREE_SHINGLES", 150)
    monkeypatch.setattr(J, "_ordered_sets", counted)
    texts = near_copies()
    J.jaccard_groups(documents(spark, texts), 4, 85).count()
    assert 0 < read.value <= len({" ".join(words(t, lower=True)) for t in texts})


def test_tree_join_connects_what_all_pairs_connect():
    rnd = np.random.default_rng(5)
    for _ in range(30):
        base = rnd.integers(0, 60, (4, 30))
        sets = []
        for _ in range(25):
            one = base[rnd.integers(4)].copy()
            one[rnd.integers(0, 30, rnd.integers(0, 6))] = rnd.integers(0, 60, 1)
            sets.append(np.unique(one).astype(np.uint64))
        got = list(range(25))
        for i, j in J.tree_join(sets, 75, np.arange(25)):
            assert 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))
            got = [got[i] if g == got[j] else g for g in got]
        want = list(range(25))
        for i in range(25):
            for j in range(i):
                if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j])):
                    want = [want[i] if g == want[j] else g for g in want]
        assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_one_document_per_group_stays_with_its_columns(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", None, "", "x"])
    kept = J.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_empty_table(spark):
    assert J.jaccard_groups(documents(spark, ["a"]).limit(0)).collect() == []
