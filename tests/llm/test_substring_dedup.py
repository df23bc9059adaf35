from __future__ import annotations

import random

from contrail.llm import substring_dedup as D
from tests.llm.corpus import documents, near_copies, words


def expected(texts, length):
    """Text that is left, from remembering every window seen so far."""
    seen, left = set(), []
    for text in texts:
        own = words(text)
        gone = set()
        for i in range(len(own) - length + 1):
            window = tuple(own[i:i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        left.append((len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return left


def test_repeats_go_and_first_occurrences_stay(spark):
    rnd = random.Random(8)
    vocabulary = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 5))) for _ in range(200)]
    passages = [rnd.choices(vocabulary, k=n) for n in (19, 20, 21, 40, 90)]
    texts = near_copies(3)
    for _ in range(60):  # invented texts that share passages, some twice
        own = rnd.choices(vocabulary, k=rnd.randint(0, 60))
        for p in rnd.sample(passages, 2) * rnd.randint(1, 2):
            at = rnd.randint(0, len(own))
            own[at:at] = p[rnd.randint(0, 3):]
        texts.append("\n ".join(own))
    texts += ["a b " * 40, "a b c " * 9, "x " * 20, "x " * 21]
    docs = documents(spark, texts, partitions=7)
    for length, seed in ((20, 8), (5, 2)):
        got = {r.doc_id: r for r in D.remove_repeats(docs, length, seed).collect()}
        for i, (n, lost, text) in enumerate(expected(texts, length)):
            assert (got[i].n_words, sum(s.end - s.start for s in got[i].removed), got[i].text) == (n, lost, text), texts[i]


def test_empty_table(spark):
    assert D.remove_repeats(documents(spark, ["a"]).limit(0)).collect() == []


def test_a_phrase_in_very_many_texts_is_spread_over_the_parts():
    """All windows around one common anchor differ, and are dealt out evenly."""
    import numpy as np
    import pyarrow as pa

    phrase, rnd, parts = None, random.Random(1), 64
    for i in range(10_000):  # find a phrase whose hash is so small that it is the anchor of most windows that hold it
        words_ = [f"p{i}x{j}" for j in range(8)]
        found = next(D.read_words(pa.array([" ".join(words_)])))[2].windows(8)[0][0]
        if found < np.uint64(1 << 52):
            phrase = words_
            break
    texts = [" ".join([*(f"w{rnd.random()}" for _ in range(12)), *phrase, *(f"w{rnd.random()}" for _ in range(12))]) for _ in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000), pa.int64()), pa.array(texts)], ["doc_id", "text"])

    class All:
        def classes(self, values):  # the number of binary digits of how often each occurs
            return np.frexp(np.unique(values, return_counts=True)[1][np.unique(values, return_inverse=True)[1]])[1].astype(np.uint64)

    sizes = np.zeros(parts)
    for rows in D._extend(iter([batch]), All(), 20, 8, parts):
        for part, windows in zip(rows["part"].to_pylist()[:parts], rows["windows"].to_pylist()):
            sizes[part] += len(windows) // 8
    assert sizes.sum() == 2000 * 13 and sizes.max() < 2 * sizes.mean()
