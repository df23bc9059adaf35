"""Licence spans against built texts, and the automaton against a plain search."""

from __future__ import annotations

import random
import re

from contrail.llm.license_scan import STRETCH, SuffixAutomaton, Templates, document_licenses, find_licenses, license_texts
from tests.llm.corpus import documents

MIT = license_texts()["mit"]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def longest_shared(sequences, text):
    """(end, length, sequence, place) of all shared stretches that can't be made longer, by trying every pair of ends."""
    found = set()
    for s, sequence in enumerate(sequences):
        for at in range(1, len(sequence) + 1):
            for end in range(1, len(text) + 1):
                n = 0
                while n < min(at, end) and sequence[at - n - 1] == text[end - n - 1]:
                    n += 1
                if n >= STRETCH and (sequence[at:at + 1] != text[end:end + 1] or at == len(sequence)):
                    found.add((end, n, s, at))
    return found


def test_automaton_finds_all_shared_stretches():
    rnd = random.Random(4)
    for letters in (2, 3, 6):
        for _ in range(60):
            sequences = [[rnd.randrange(letters) for _ in range(rnd.randint(0, 14))] for _ in range(rnd.randint(1, 5))]
            text = [rnd.randrange(letters) for _ in range(30)]
            got = [(end, n, s, at) for end, n, places in SuffixAutomaton(sequences).stretches(text) for s, at in places]
            assert len(got) == len(set(got)) and set(got) == longest_shared(sequences, text)


def scan(spark, texts):
    return {r.doc_id: r for r in find_licenses(documents(spark, texts)).collect()}


def test_licences_are_found_whole_changed_and_repeated(spark):
    changed = MIT[2].replace("any person", "every single person").replace("merge, publish,", "merge,")
    texts = [
        "Some prose.\nReleased under the MIT License.",
        "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0.",
        f"int x;\n/* {changed} */",
        "permission is hereby granted to enter the building",
        license_texts()["lgpl"][1],
        " and then ".join([license_texts()["isc"][0].upper()] * 3),
        None, "", "...",
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    got = scan(spark, texts)
    assert [[s.label for s in got[i].spans] for i in range(10)] == [
        ["mit"], ["cc-by-nc", "cc-by"], ["mit"], [], ["lgpl"], ["isc"] * 3, [], [], [], ["gpl"]]
    assert [[p.label for p in got[i].named] for i in (0, 3, 9)] == [["mit"], [], ["gpl"]]
    whole = got[0].spans[0]
    assert (whole.start, whole.end, whole.covered, got[0].score) == (2, 7, 1.0, 1.0)
    assert 0.8 < got[2].score < 1 and got[3].score < 0.2 and got[6].score == 0
    assert [got[i].n_words for i in (6, 7, 8)] == [0, 0, 0]


def test_a_very_long_text_is_scanned_whole(spark):
    got = scan(spark, ["filler words here " * 200_000 + MIT[0], f"{MIT[0]} x " * 20_000])
    assert got[0].spans[0].start == 600_000
    assert len(got[1].spans) == len(got[1].named) == 20_000


def test_own_templates_and_none(spark):
    docs = documents(spark, ["all rights are reserved by us", "MIT License"])
    own = find_licenses(docs, {"closed": ["All rights are reserved by"]}, {"reserved": "r"}).collect()
    assert {r.doc_id: ([s.label for s in r.spans], [p.start for p in r.named]) for r in own} == {0: (["closed"], [3]), 1: ([], [])}
    assert all(r.spans == r.named == [] for r in find_licenses(docs, {}, {}).collect())
    assert Templates({}, {}).words.size == 0


def test_query_counts_the_phrases(spark, tmp_path):
    rnd = random.Random(2)
    parts = ["MIT", "license", "License,", "Apache", "general", "Public", "é", "mit-license", "\n", "the", "LICENSE", "mit license", *MIT[:1]]
    texts = [" ".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(200)] + [None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in document_licenses(spark, str(tmp_path)).collect():
        own = words(texts[r.doc_id])
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(own)) if tuple(own[i:i + len(phrase)]) == phrase]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
