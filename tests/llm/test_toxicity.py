from __future__ import annotations

import random

from contrail.llm.toxicity import score_toxicity
from tests.llm.corpus import documents


def test_learns_sentences_from_document_labels(spark):
    """Invented texts; a document is labelled toxic when one of its sentences holds an invented insult."""
    rnd = random.Random(1)
    vocabulary = ["".join(rnd.choices("abcdeéß", k=rnd.randint(2, 6))) for _ in range(400)]
    texts, toxic = [None, "", "...", "Grobian!"], [0, 0, 0, 1]
    for i in range(600):
        sentences = [" ".join(rnd.choices(vocabulary, k=rnd.randint(3, 12))) for _ in range(rnd.randint(1, 12))]
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            at = rnd.randrange(len(sentences))
            sentences[at] += " " + rnd.choice(["GROBIAN", "lummox"]) + ", oh"
        texts.append(". ".join(sentences) + ".")
    docs = documents(spark, texts)
    labels = spark.createDataFrame([*enumerate(toxic), (None, 1), (9, None)], "doc_id long, toxic int").selectExpr("*", "'z' AS text")
    got = {r.doc_id: r for r in score_toxicity(docs, labels, "doc_id % 5 != 0").collect()}
    assert sorted(got) == list(range(len(texts)))
    held_out = [i for i in got if i % 5 == 0]
    right = sum((got[i].score >= 0.5) == bool(toxic[i]) for i in held_out)
    assert right >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in got.values())
    for i, r in got.items():
        for s in r.sentences:
            part = texts[i][s.start:s.end]
            assert "." not in part and part.strip() == part and s.score >= 0.5
            assert "grobian" in part.lower() or "lummox" in part


def test_no_labels_and_no_documents(spark):
    docs = documents(spark, ["a b.", None])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.score < 0.5 for r in score_toxicity(docs, labels, "true").collect())
    assert score_toxicity(docs.limit(0), labels, "true").collect() == []
