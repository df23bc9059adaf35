"""The corpus pipeline: each stage's decisions take effect, and clean documents come through."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SHAPE = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, root, tmp_path_factory):
    """The given documents, and made-up ones: a copy, a near copy, one with a benchmark item, a blank one and a null one."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(os.path.join(root, "sf0.001", "documents.parquet"))
    given = docs.collect()
    long = [r for r in given if r.lang == "en" and r.text and 150 < len(r.text.split()) < 600]
    rnd, clean = random.Random(2), [r.text for r in long]
    base, host = (" ".join(rnd.sample(" ".join(clean).split(), 300)) for _ in range(2))
    item = " ".join(rnd.sample(" ".join(clean).split(), 25))
    rows = [(9001, base), (9002, base), (9003, base + " end"), (9004, f"{host} {item} {host[:50]}"), (9005, " \n "), (9006, None)]
    added = spark.createDataFrame([(i, t, "en", f"made-{i}", len(t or "")) for i, t in rows], SHAPE)
    docs.select(*added.columns).unionByName(added).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (None, "x y z")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, tables):
    docs = corpus_pipeline.read_table(spark, tables, "documents")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns, name
        after.write.parquet(f"{tables}/{name}")
        docs = spark.read.parquet(f"{tables}/{name}")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert left["quality_rules"] == left["boilerplate"] and not {9005, 9006} & left["quality_rules"]
    assert {9001, 9002, 9003, 9004} & left["boilerplate"] == {9001, 9002, 9003, 9004}
    assert {9001, 9002, 9003, 9004} & left["near_duplicates"] == {9001, 9004}
    assert {9001, 9004} & left["decontamination"] == {9001}
    pieces = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == left["decontamination"]

