from __future__ import annotations

import os
from collections import defaultdict

import pytest

from contrail.llm import token_counts as T
from tests.llm.corpus import documents

TEXTS = [None, "", "\n", "\n\n\n", "one line", "Two lines.\n  indented\n\n\nend\n", "ünï çödé 日本語 🙂\n🙂\n" * 3, "a" * 20000 + "\n" + " " * 5000,
         " x\n" * 4000, "a  \n \n b", "tab\tand\r\nreturn"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def expected(encoding, fields, rule):
    """Section rows found character by character."""
    text = "\n".join(f or "" for f in fields)
    sections, at = [], 0
    for number, field in enumerate(fields):
        lines, rest = [], (field or "") + ("\n" if number < len(fields) - 1 else "")
        while "\n" in rest:
            line, rest = rest.split("\n", 1)
            lines.append(line + "\n")
        if rest or not text:
            lines.append(rest)
        for i, line in enumerate(lines):
            sections.append([number, i, at, at + len(line), 0.0])
            at += len(line)
    owner = [j for j, s in enumerate(sections) for _ in range(s[3] - s[2])]
    of_byte = [c for c, x in enumerate(text) for _ in x.encode()]
    done = 0
    for token in encoding.encode_ordinary(text):
        n = len(encoding.decode_single_token_bytes(token))
        characters = sorted(set(of_byte[done:done + n]))
        done += n
        share = defaultdict(int)
        for c in characters:
            share[owner[c]] += 1
        if rule == "first":
            sections[owner[characters[0]]][4] += 1
        elif rule == "largest":
            sections[max(share, key=lambda j: (share[j], -j))][4] += 1
        else:
            for j, k in share.items():
                sections[j][4] += k / len(characters)
    return [tuple(s) for s in sections]


@pytest.mark.parametrize("rule", T.RULES)
def test_sections_match_a_walk_over_characters(spark, ranks, rule):
    encoding = T._encoding(ranks)[0]
    docs = documents(spark, TEXTS)
    for fields in (("text",), ("source", "text", "lang")):
        values = {r.doc_id: [r[f] for f in fields] for r in docs.collect()}
        got = defaultdict(list)
        for r in T.section_tokens(docs, ranks, fields, rule).collect():
            got[r.doc_id].append(tuple(r)[1:])
        assert sorted(got) == sorted(values)
        for i, own in values.items():
            want = expected(encoding, own, rule)
            assert [x[:4] for x in sorted(got[i])] == [x[:4] for x in want], (i, fields)
            assert [x[4] for x in sorted(got[i])] == pytest.approx([x[4] for x in want]), (i, fields)


def test_empty_table(spark, ranks):
    assert T.section_tokens(documents(spark, ["a"]).limit(0), ranks).collect() == []
