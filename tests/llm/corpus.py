"""Small made-up corpora for the tests of text operators."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return WORD.findall(text)


def near_copies(seed: int = 7) -> list[str | None]:
    """Invented texts: families of edited copies, exact copies, shared passages, very short, blank and null ones."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdeéß", k=rnd.randint(2, 6))) for _ in range(300)]
    passage = rnd.choices(vocabulary, k=30)
    texts: list[str | None] = [None, "", "  \n\t ", "One", "one", "one two", "One  two\n", "a b c d", "a b c d e"]
    for _ in range(12):
        base = rnd.choices(vocabulary, k=rnd.randint(20, 120))
        if rnd.random() < 0.5:
            base[10:10] = passage
        texts.append(" ".join(base))
        for _ in range(rnd.randint(0, 6)):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(" ".join(copy).replace("a", "A", rnd.randint(0, 2)))
    texts += [" ".join(passage), "same " * 5000, "same " * 4000]
    rnd.shuffle(texts)
    return texts


def documents(spark, texts: list[str | None], partitions: int = 3):
    """A documents table with these texts, ids from 0, and columns whose names operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 5}", None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    return df.selectExpr("*", "'x' AS node", "1 AS label", "'y' AS _kept", "2 AS words", "3 AS n_words", "4 AS root")
