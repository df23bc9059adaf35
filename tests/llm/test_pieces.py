from __future__ import annotations

import random

import pytest
import sentencepiece

from contrail.llm import pieces as P
from tests.llm.corpus import documents

_rnd = random.Random(1)
TEXTS = [None, "", "a", " ", "   ", "  a  b\tc\n ﬁ  ", "日本語 🙂🙂 <s> <0x0A>", "a" * 70000, "-" * 500 + "=" * 77, "\x00 x\x00y",
         "hello world, this is tokenization.", "word " * 3000] + [
    "".join(_rnd.choices("abcdeth er ing  \n.éß日🙂=_-0", k=_rnd.randint(1, 200))) for _ in range(400)]


@pytest.fixture(scope="module")
def model():
    return P.read_model()


def test_pieces_are_the_librarys_and_decode_to_the_text(spark, model, monkeypatch):
    monkeypatch.setattr(P, "INDEX_BYTES", 3000)
    docs = documents(spark, TEXTS)
    encoded = P.encode_pieces(docs, model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = {r.doc_id: r for r in encoded.collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i].tokens == library.encode(text or ""), text
        assert rows[i].n_tokens == len(rows[i].tokens) and rows[i].round_trip
    assert {r.doc_id: r.text for r in P.decode_pieces(encoded, model).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_mark_for_a_space_comes_back_as_a_space(spark, model):
    encoded = P.encode_pieces(documents(spark, ["a▁b"]), model)
    assert not encoded.first().round_trip
    assert P.decode_pieces(encoded, model).first().text == "a b"


def test_empty_table(spark, model):
    assert P.encode_pieces(documents(spark, ["a"]).limit(0), model).collect() == []
