from __future__ import annotations

import random
from collections import defaultdict

from contrail.llm import line_dedup as L


def test_lines_of_many_sites_go(spark):
    """Invented pages of 40 sites; banner i is on i sites, so counts lie on both sides of the threshold."""
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        lines = [f"own line {i} {j} with some words of its own" for j in range(6)]
        lines += [f"banner {b}" for b in range(1, 40) if i % 40 < b]
        if i % 3 == 0:
            lines.append("")
        lines[2:2] = [" "]
        rnd.shuffle(lines)
        rows.append((i, "\n".join(lines), None if i % 40 == 39 else f"site{i % 40}", i))
    copy = "\n".join(f"line {j} of a document that many sites copy" for j in range(9))
    rows += [(400 + i, copy, f"site{i}", 0) for i in range(40)]
    rows += [(900, None, "site1", 0), (901, "", None, 0), (902, "banner 30", "site2", 0), (903, "  banner 30\t\nown and longer than that", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, removed_lines long").selectExpr("*", "1 AS line", "2 AS characters")
    sites = defaultdict(set)
    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            if line.strip() and site:
                sites[line.strip()].add(site)
    bad = {x for x, s in sites.items() if len(s) >= 12}
    got = {r.doc_id: r for r in L.remove_boilerplate(docs, min_sites=12).collect()}
    assert sorted(got) == sorted(r[0] for r in rows)
    cleaned = 0
    for i, text, site, _ in rows:
        lines = (text or "").split("\n")
        gone = [x for x in lines if x.strip() in bad]
        if gone and text != copy:
            cleaned += 1
            assert got[i].text == "\n".join(x for x in lines if x.strip() not in bad) and got[i].removed_lines == len(gone)
        else:  # nothing to remove, or a copy of a document
            assert got[i].text == text and got[i].removed_lines == 0
    assert cleaned > 300


def test_short_pages_lose_their_boilerplate_and_copies_stay(spark):
    """Invented pages of 20 sites with one line of their own in a frame of three lines; and an article that each site heads its own way."""
    frame = "All rights reserved by the owners of these pages", "Terms of use and privacy", "Write to us if anything is amiss"
    article = "\n".join(f"sentence {j} of an article that many sites print" for j in range(8))
    pages = [(i, "\n".join([f"own {i}", *frame, f"end {i}"]), f"site{i % 20}") for i in range(60)]
    prints = [(100 + i, f"printed by {i}\n{article}", f"site{i}") for i in range(20)]
    docs = spark.createDataFrame(pages + prints, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in L.remove_boilerplate(docs).collect()}
    assert got == {**{i: f"own {i}\nend {i}" for i, _, _ in pages}, **{i: text for i, text, _ in prints}}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert L.remove_boilerplate(docs).collect() == []
