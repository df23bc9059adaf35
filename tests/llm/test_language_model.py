from __future__ import annotations

import math
import random
import tempfile
from collections import Counter

import numpy as np
import pytest

from contrail.llm import language_model as M
from tests.llm.corpus import documents, near_copies, words


@pytest.mark.parametrize("block", [1 << 20, 500])
def test_scores_match_loops_over_tokens(spark, monkeypatch, block):
    monkeypatch.setattr(M, "PART_TOKENS", 2000)
    monkeypatch.setattr(M, "BLOCK_TOKENS", block)
    texts = near_copies(11)
    scores, train_tokens = M.score_texts(documents(spark, texts), ~(M.F.col("doc_id") % 5 == 1))
    got = {r.doc_id: r for r in scores.collect()}
    tokens = [[*words(t, lower=True), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 5 != 1 for w in own)
    n, v = sum(counts.values()), len(counts)
    assert train_tokens == n and sorted(got) == list(range(len(texts)))
    for i, own in enumerate(tokens):
        assert got[i].n_tokens == len(own) and got[i].n_known == sum(w in counts for w in own)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own), rel=1e-9)
    pairs = Counter(p for i, own in enumerate(tokens) if i % 5 != 1 for p in zip([None, *own], own))
    successors = Counter(u for u, _ in pairs)
    for i, own in enumerate(tokens):
        want = 0.0
        for u, w in zip([None, *own], own):
            single = (counts[w] + 0.5) / (n + 0.5 * (v + 1))
            saved = M.DISCOUNT * successors[u] / counts[u] if counts[u] else 1
            want += math.log10((max(pairs[u, w] - M.DISCOUNT, 0) / counts[u] if counts[u] else 0) + saved * single)
        assert got[i].score == pytest.approx(want, abs=0.01 * len(own))


def test_rare_words_keep_their_successors(spark):
    """More than half a million invented words occur twice; the successors of rarer ones still count."""
    texts = [" ".join(f"w{i % 540_000}" for i in range(k, k + 120_000)) for k in range(0, 1_080_000, 120_000)]
    texts.append(" ".join(f"w{i}" for i in range(598_000, 600_000)))
    texts += ["w599000 w599001 w599002 w599003", "w599003 w599001 w599000 w599002"]
    scores, _ = M.score_texts(documents(spark, texts), M.F.col("doc_id") < 10)
    known, mixed = (r.score for r in scores.where("doc_id >= 10").orderBy("doc_id").collect())
    assert known > mixed + 3 * 4  # three pairs of the training texts against none


def test_chances_after_a_word_add_up_to_one():
    words, pairs = np.array([5, 3, 2, 4, 0]), np.array([1, 0, 1, 3, 0])  # the last: words never seen
    pair, single = np.maximum(pairs - M.DISCOUNT, 0) / 5, (words + 0.5) / (14 + 0.5 * 5)
    assert M.chances(pair, np.full(5, 5), np.full(5, 3), single).sum() == pytest.approx(1)
    assert M.chances(np.zeros(5), np.zeros(5), np.zeros(5), single).sum() == pytest.approx(1)  # after a word never seen


def test_trie_returns_codes_near_the_chances():
    rnd = np.random.default_rng(1)
    span = 100_003
    pairs = np.unique(rnd.integers(0, 40, 500).astype(np.uint64) * np.uint64(span) + rnd.integers(0, span, 500).astype(np.uint64))
    chance, scale = 10 ** rnd.uniform(-5, 0, len(pairs)), M.chance_scale(100_000)
    with tempfile.TemporaryFile() as file:
        found = scale[M.PairTrie(file, pairs[::2], chance[::2], span, scale).look_up(pairs)]
    assert not found[1::2].any() and abs(np.log10(found[::2] / chance[::2])).max() < 0.02


def test_frequent_words_are_spread_over_the_parts():
    """One invented word stands before and after 20,000 others."""
    other = np.sort(np.random.default_rng(2).integers(1, (1 << 64) - 1, 20_000, dtype=np.uint64))
    words = np.concatenate([[M.END], other]).astype(np.uint64)
    tokens = np.column_stack([np.full(19_999, 1), np.arange(2, 20_001)]).reshape(-1)
    row = {"tokens": M._pack(np.append(tokens, 0).astype(np.uint32)), "documents": M._pack(np.array([5])),
           "training": M._pack(np.array([True]))}
    part = M.word_parts(words, 16)
    ranks = np.arange(len(words)) - np.searchsorted(part, part)
    _, _, pairs, _, cuts = M.Numbers(16, int(ranks.max()) + 1).of_pairs(M.Block(row), part, np.ones(len(words), np.int64), ranks.astype(np.uint64))
    assert all((np.diff(pairs[a:b].astype(np.int64)) > 0).all() for a, b in zip(cuts, cuts[1:]))
    assert cuts[-1] == 40_000 - 1 and np.diff(cuts).max() < 1.2 * cuts[-1] / 16


def test_elias_fano_finds_and_returns_numbers(monkeypatch):
    monkeypatch.setattr(M, "_BLOCK", 64)
    rnd = random.Random(0)
    for n, top in ((1, 0), (5, 10), (1000, 1 << 40), (5000, 6000), (300, 1 << 62)):
        values = np.array(sorted(rnd.randint(0, top) for _ in range(n)), np.uint64)
        with tempfile.TemporaryFile() as file:
            packed = M.EliasFano(file, values)
            assert (packed.get(np.arange(n)) == values).all()
            wanted = np.sort(np.concatenate([values, np.array([rnd.randint(0, top + 1) for _ in range(200)], np.uint64)]))
            place, equal = packed.successors(wanted)
            assert equal.tolist() == np.isin(wanted, values).tolist()
            got = np.append(values, np.uint64(1 << 63))[place]
            assert (got == np.append(values, np.uint64(1 << 63))[np.searchsorted(values, wanted)]).all()


def test_empty_table(spark):
    scores, tokens = M.score_texts(documents(spark, ["a"]).limit(0), M.F.lit(True))
    assert scores.collect() == [] and tokens == 0
