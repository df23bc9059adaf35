from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from contrail.llm import quality as Q
from tests.llm.corpus import documents, words


def counts(text):
    """The numbers of the counting rules, from loops."""
    own, text = words(text), text or ""
    windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if words(x)]
    return (len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_counts_match_loops_and_odd_documents_go(spark):
    """Invented texts: plain ones, repeats of many shapes, one in capitals and one full of symbols."""
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choices("abcdeé", k=rnd.randint(2, 7))) for _ in range(800)]
    plain = [" ".join(rnd.choice(Q.COMMON_WORDS["en"]) if rnd.random() < 0.3 else rnd.choice(vocabulary) for _ in range(n)) + "."
             for n in [*range(45, 56), *[150] * 40]]
    odd = [None, "", " \n\t", "a", "a b", "a b c a b c a b", "x " * 300, "a a a a", "same line\nsame line \nsame line\n\n\n", "\x0b# \x0c|<b>",
           " ".join(rnd.choices("ab", k=200)), "ß🙂 " * 2]
    strange = [" ".join(rnd.choices(vocabulary, k=200)).upper(), " ".join(w + "$$##" for w in rnd.choices(vocabulary, k=200))]
    texts = plain + odd + strange
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in Q.quality_verdicts(docs).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        r, want = got[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed and i < len(plain)), text
    kept = Q.keep_good_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_texts_without_common_words_go(spark):
    """Invented texts in which a sixth of the words are common, as in prose, and lists of other words."""
    rnd = random.Random(8)
    vocabulary = ["".join(rnd.choices("abcde", k=rnd.randint(3, 7))) for _ in range(3000)]
    prose = [" ".join(rnd.choice(Q.COMMON_WORDS["en"]) if rnd.random() < 1 / 6 else rnd.choice(vocabulary) for _ in range(n))
             for n in [100, 120, 200, 1000] * 25]
    lists = [" ".join(rnd.choices(vocabulary, k=n)) for n in (100, 150, 400, 2000)]
    docs = documents(spark, prose + lists).withColumn("lang", F.lit("en"))
    assert {r.doc_id for r in Q.quality_verdicts(docs).where("kept").collect()} == set(range(len(prose)))
    only_lists = docs.where(F.col("doc_id") >= len(prose))  # nothing tells them from their language
    assert Q.quality_verdicts(only_lists).where("kept").count() == len(lists)


def test_distance_is_that_of_the_formula(spark):
    def distance(p, q):
        p = [x / sum(p) for x in p]
        half = sum(a * math.log2(2 * a / (a + b)) for a, b in zip(p, q) if a) + sum(b * math.log2(2 * b / (a + b)) for a, b in zip(p, q) if b)
        return math.sqrt(half / 2)

    q = [0.5, 0.25, 0.25, 0.0]
    for p in ([2, 1, 1, 0], [0, 0, 0, 3], [1, 5, 0, 2]):
        got = spark.range(1).select(Q.jensen_shannon(F.array(*map(F.lit, p)), F.array(*map(F.lit, q)))).first()[0]
        assert abs(got - distance(p, q)) < 1e-7


def test_empty_table(spark):
    assert Q.quality_verdicts(documents(spark, ["a"]).limit(0)).collect() == []
