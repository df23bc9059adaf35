"""Source readers: raw landing CSV files and the weather fetch with a stub transport."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.config import FEED_FIELDS
from contrail.schemas import FEED_TEXT_SCHEMA
from contrail.sources.feed import clean_feed, read_feed_csv, resolve_null_tokens
from contrail.sources.weather import REPLY_SCHEMA, fetch_replies, parse_replies


def test_cleaning_a_feed_line_is_short_enough_for_the_jvm_to_compile(spark, tmp_path, capsys):
    """The JVM never compiles methods of more than 8,000 bytes; it interprets them, which is many times slower."""
    spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_TEXT_SCHEMA]).write.parquet(f"{tmp_path}/feed")
    lines = clean_feed(resolve_null_tokens(spark.read.schema(FEED_TEXT_SCHEMA).parquet(f"{tmp_path}/feed")))
    lines.withColumn("load_unit", F.lit("csv-000001")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_each_reply_is_parsed_once(spark, tmp_path):
    spark.createDataFrame([], REPLY_SCHEMA).write.parquet(f"{tmp_path}/replies")
    readings = parse_replies(spark.read.schema(REPLY_SCHEMA).parquet(f"{tmp_path}/replies"))
    plan = readings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType") == 1


def test_csv_files_read_back_with_file_and_line(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    header = ",".join(FEED_FIELDS)
    # Feed files made up for the test: quoted commas, empty fields and a null token.
    files = {
        "ops_feed_20240101_000.csv": [
            '2024-01-31, AA1 ,AA,"Alpha, Air",Sri Lanka,CMB,DXB,08:00,12:30,15,270,0,28.5,0.0,12.0,10.0,Clear',
            "2024-02-29,AA2,AA,Alpha Airways,Sri Lanka,DXB,CMB,23:10,03:40,16.9,270,0,NA,,,,",
        ],
        "ops_feed_20240102_000.csv": [
            "2024-04-01,BB2,BB,Beta Air,Singapore,CMB,SIN,7:05,25:00,-3.9,abc,,25.0,3.2,20.0,6.0,Rain",
        ],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join([header, *lines]) + "\n")
    rows = read_feed_csv(spark, folder).orderBy("source_file", "line_no").collect()
    assert [(r["source_file"], r["line_no"]) for r in rows] == [
        ("ops_feed_20240101_000.csv", 2), ("ops_feed_20240101_000.csv", 3), ("ops_feed_20240102_000.csv", 2)]
    assert rows[0]["airline_name"] == "Alpha, Air" and rows[0]["flight_number"] == " AA1 "
    assert rows[1]["temperature"] is None and rows[1]["rainfall"] is None
    assert rows[2]["cancelled_flag"] is None and rows[2]["arrival_time"] == "25:00"


def test_each_csv_file_is_read_by_its_own_header(spark):
    """Other column orders, columns besides the feed's and blank lines; a missing column is an error."""
    folder = tempfile.mkdtemp(prefix="landing-")
    fields = list(FEED_FIELDS)
    values = {f: f"value of {f}" for f in fields}
    orders = {"a.csv": fields, "b.csv": ["note, internal", *reversed(fields), "extra"]}
    for name, order in orders.items():
        line = ",".join(values.get(f, '"x, y"') for f in order)
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join([",".join(f'"{f}"' for f in order), line, "", line]) + "\n")
    rows = read_feed_csv(spark, folder).orderBy("source_file", "line_no").collect()
    assert [(r["source_file"], r["line_no"]) for r in rows] == [("a.csv", 2), ("a.csv", 4), ("b.csv", 2), ("b.csv", 4)]
    assert all(r[f] == values[f] for r in rows for f in fields)
    with open(os.path.join(folder, "c.csv"), "w") as out:
        out.write(",".join(fields[1:]) + "\n" + ",".join(fields[1:]) + "\n")
    with pytest.raises(Exception, match=f"c.csv has no field {fields[0]}"):
        read_feed_csv(spark, folder).collect()


def test_fetch_uses_transport_per_station_and_keeps_failures(spark):
    stations = spark.createDataFrame([("CMB", 6.9271, 79.8612), ("LHR", 51.47, -0.4543), ("XXX", None, 1.0)],
                                     "airport_code string, lat double, lon double")

    def transport(url, timeout):
        # Replies made up for the test: one station answers, one fails with a server error.
        if "latitude=6.9271" in url:
            return 200, '{"current":{"temperature_2m":28.5,"precipitation":0.0,"weather_code":1,"wind_speed_10m":12.0}}'
        return 500, "<html>error</html>"

    replies = fetch_replies(stations, transport).cache()
    by_code = {r["airport_code"]: (r["status"], r["body"]) for r in replies.collect()}
    assert by_code["CMB"][0] == 200 and by_code["LHR"][0] == 500 and by_code["XXX"][0] == 0
    parsed = parse_replies(replies).collect()
    assert [(r["airport_code"], r["weather_condition"]) for r in parsed] == [("CMB", "Clear")]


def test_landing_table_round_trips_through_csv_files(spark, root):
    """Writing each landing file of the feed table as CSV and reading it back gives the same lines."""
    import csv

    import duckdb

    from contrail.sources.feed import read_feed

    source = os.path.join(root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="landing-")
    table = duckdb.sql(f"SELECT * FROM read_parquet('{source}/flight_csv.parquet') ORDER BY source_file, line_no")
    files = {}
    for row in table.fetchall():
        files.setdefault(row[0], []).append(row)
    for name, rows in files.items():
        with open(os.path.join(folder, name), "w", newline="") as out:
            writer = csv.writer(out)
            writer.writerow(FEED_FIELDS)
            for row in rows:
                writer.writerow(["" if v is None else v for v in row[2:]])
    got = sorted((tuple(r) for r in read_feed_csv(spark, folder).collect()), key=repr)
    want = sorted((tuple(r) for r in read_feed(spark, source).collect()), key=repr)
    assert got == want


def test_loading_csv_files_equals_loading_the_landing_table(spark, root):
    import csv

    import duckdb

    from contrail.plans.feed_load import run_feed_csv_load, run_feed_load
    from contrail.plans.warehouse import Warehouse
    from contrail.schemas import WAREHOUSE_TABLES
    from contrail.sources.feed import read_feed
    from contrail.streaming.feed_stream import FeedStream

    source = os.path.join(root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="landing-")
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{source}/flight_csv.parquet') ORDER BY source_file, line_no").fetchall()
    for name in sorted({r[0] for r in rows}):
        with open(os.path.join(folder, name), "w", newline="") as out:
            writer = csv.writer(out)
            writer.writerow(FEED_FIELDS)
            writer.writerows([["" if v is None else v for v in r[2:]] for r in rows if r[0] == name])
    from_files = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    streamed = FeedStream(spark, folder, Warehouse(spark, tempfile.mkdtemp(prefix="wh-")), tempfile.mkdtemp(prefix="ckpt-"),
                          file_format="csv")
    by_file = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    from_table = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    run_feed_csv_load(from_files, folder)
    run_feed_load(from_table, read_feed(spark, source))
    for name in WAREHOUSE_TABLES:
        a = sorted((tuple(r) for r in from_files.table(name).collect()), key=repr)
        b = sorted((tuple(r) for r in from_table.table(name).collect()), key=repr)
        assert a == b, name
    streamed.run()
    run_feed_load(by_file, read_feed(spark, source), per_file=True)
    assert sorted(map(repr, streamed.wh.table("fact_flight").collect())) == sorted(map(repr, by_file.table("fact_flight").collect()))
