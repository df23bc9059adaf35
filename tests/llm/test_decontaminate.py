from __future__ import annotations

import random
import re

from contrail.llm import decontaminate as D
from tests.llm.corpus import documents


def shingles(text):
    w = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def corpus():
    """Invented items of 1 to 200 words, planted whole, edited, in part and in another spelling in short and long texts."""
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("abcdeéß", k=rnd.randint(2, 6))) for _ in range(500)]
    items = [None, "", "a b c", "one two three four five"] + [" ".join(rnd.choices(vocabulary, k=n)) for n in (6, 9, 14, 20, 40, 41, 75, 200)]
    items.append(items[-1])
    texts: list[str | None] = [None, "", "a b c", "say: One two; three FOUR five"]
    for n in (5, 50, 400, 6000):
        for item in items[4:]:
            words = item.split()
            around = rnd.choices(vocabulary, k=n)
            for edit in (0, 1, len(words) // 3):
                own = list(words)
                for _ in range(edit):
                    own[rnd.randrange(len(own))] = "zz"
                at = rnd.randrange(n)
                texts.append(" ".join(around[:at] + own + around[at:]).replace("a", "A", 3).replace(" ", ",\n", 2))
    return texts, items


def test_finds_every_contained_item(spark, monkeypatch):
    texts, items = corpus()
    rows = spark.createDataFrame(list(enumerate(items)), "item_id int, text string").selectExpr("*", "1 AS doc_id")
    want = {(i, j) for i, t in enumerate(texts) for j, x in enumerate(items)
            if shingles(x) and 100 * len(shingles(x) & shingles(t)) >= 80 * len(shingles(x))}
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in D.contained_items(docs, rows).collect()} == want
    monkeypatch.setattr(D, "BLOCK_CHARS", 500)  # several passes
    assert sorted((r.doc_id, r.item_id) for r in D.contained_items(docs, rows).collect()) == sorted(want)
    clean = D.drop_contaminated(docs, rows)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {i for i, _ in want}


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b c d e f"]), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert D.contained_items(docs.limit(0), items).count() == 0
    assert D.contained_items(docs, items.limit(0)).count() == 0


def test_an_item_without_an_id_is_found(spark):
    items = spark.createDataFrame([(None, "one two three four five"), (7, "a b c d e")], "item_id long, text string")
    docs = documents(spark, ["x one two three four five", "a b c d e", "nothing of all that here"])
    assert {(r.doc_id, r.item_id) for r in D.contained_items(docs, items).collect()} == {(0, None), (1, 7)}
    assert [r.doc_id for r in D.drop_contaminated(docs, items).collect()] == [2]
