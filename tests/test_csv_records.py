"""Records of CSV files whose values hold line breaks, read in splits of any size."""

from __future__ import annotations

import csv
import io
import random

import pytest

from contrail.config import FEED_FIELDS
from contrail.sources.csv_records import csv_records, text_lines
from contrail.sources.feed import read_feed_csv


@pytest.fixture(params=[40, 300, 1 << 20])
def split_bytes(spark, request):
    """Splits so small that values are cut, and splits that hold a whole file."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(request.param))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def records(spark, folder):
    rows = csv_records(text_lines(spark.read.text(str(folder), lineSep="\n"))).collect()
    return sorted((r.source_file, r.line_no, r.value) for r in rows)


def test_line_breaks_quotes_and_blank_lines(spark, tmp_path, split_bytes):
    (tmp_path / "a.csv").write_text('x,y\n\n1,"two\nlines"\n2,"a ""quoted"" word"\n3,"\n\n,"\n4,5" pipe\n5,"ends\n""here"""\n"6\n7","8\n9"\n')
    (tmp_path / "b.csv").write_text('x,y\r\n1,2\r\n3,4')
    assert records(spark, tmp_path) == [
        ("a.csv", 1, "x,y"), ("a.csv", 3, '1,"two\nlines"'), ("a.csv", 5, '2,"a ""quoted"" word"'), ("a.csv", 6, '3,"\n\n,"'), ("a.csv", 9, '4,5" pipe'),
        ("a.csv", 10, '5,"ends\n""here"""'), ("a.csv", 12, '"6\n7","8\n9"'), ("b.csv", 1, "x,y"), ("b.csv", 2, "1,2"), ("b.csv", 3, "3,4")]


def test_feed_values_survive_a_round_trip(spark, tmp_path, split_bytes):
    """Made-up values full of commas, quotes, line breaks and spaces come back as written, with the line they began on."""
    rnd = random.Random(6)
    want = []
    for name in ("a.csv", "b.csv", "c.csv"):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n")
        fields = list(FEED_FIELDS) if name != "b.csv" else ["remarks", *reversed(FEED_FIELDS)]
        writer.writerow(fields)
        for _ in range(40):
            row = {f: " " + "".join(rnd.choices(["a", "é", '"', ",", "\n", " ", "\r\n"] if rnd.random() < 0.2 else "ab", k=rnd.randint(0, 6))) for f in FEED_FIELDS}
            want.append((name, 1 + out.getvalue().count("\n"), *row.values()))
            writer.writerow([row.get(f, "x") for f in fields])
            out.write("\n" * rnd.randint(0, 1))
        (tmp_path / name).write_text(out.getvalue(), newline="")
    got = [tuple(r) for r in read_feed_csv(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(want)


def test_null_tokens_are_the_callers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(FEED_FIELDS) + "\n" + ",".join(["TBD", "-", "NA", " -", *"abcdefghijklm"]) + "\n")
    assert list(read_feed_csv(spark, str(tmp_path), ["TBD", "-"]).first())[2:6] == [None, None, "NA", " -"]
