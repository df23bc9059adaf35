"""Stopped and parallel loads lose nothing, and odd values are read as documented."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from contrail.functions.cleaning import cancel_flag, whole_minutes
from contrail.functions.weather import parse_current, plain_decimal_text
from contrail.plans import jobs
from contrail.plans.feed_load import run_feed_load
from contrail.plans.oltp_load import run_oltp_load
from contrail.session import scratch_path
from contrail.sources.feed import read_feed
from contrail.sources.tables import read_oltp
from contrail.streaming.feed_stream import FeedStream


def test_restart_after_another_load_leaves_no_orphans(spark, root):
    source = os.path.join(root, "sf0.001")
    wh = jobs.fresh_warehouse(spark)
    run_feed_load(wh, read_feed(spark, source), stop_before_facts=True)
    run_oltp_load(wh, read_oltp(spark, source))
    before = wh.table("fact_flight").count()
    run_feed_load(wh, read_feed(spark, source))
    facts, routes = wh.table("fact_flight"), wh.table("dim_route")
    assert facts.count() > before
    for child, key, parent, parent_key in [
            (facts, "airline_key", wh.table("dim_airline"), "airline_key"), (facts, "route_key", routes, "route_key"),
            (routes, "origin_airport_key", wh.table("dim_airport"), "airport_key"),
            (routes, "destination_airport_key", wh.table("dim_airport"), "airport_key")]:
        assert child.where(F.col(key).isNotNull()).join(parent.select(F.col(parent_key).alias("k")), F.col(key) == F.col("k"), "left_anti").count() == 0
    codes = wh.table("dim_airline").groupBy("airline_code").count().where("count > 1")
    assert codes.isEmpty()


def test_two_streams_keep_each_others_facts(spark, root):
    feed = spark.read.parquet(os.path.join(root, "sf0.001", "flight_csv.parquet"))
    half = F.crc32(F.col("flight_number").cast("binary")) % 2
    wh = jobs.fresh_warehouse(spark)
    counts = []
    for i in (0, 1):
        landing = scratch_path(spark, f"landing{i}")
        feed.where(half == i).coalesce(1).write.parquet(landing)
        # The two folders hold files of different names.
        spark.read.parquet(landing).withColumn("source_file", F.concat(F.lit(f"{i}-"), "source_file")).coalesce(1).write.parquet(landing + "-named")
        FeedStream(spark, landing + "-named", wh, scratch_path(spark, f"progress{i}")).run()
        counts.append(wh.table("fact_flight").count())
    numbers = wh.table("fact_flight").select((F.crc32(F.col("flight_number").cast("binary")) % 2).alias("h")).groupBy("h").count()
    assert 0 < counts[0] < counts[1] and numbers.count() == 2


def test_reports_refuse_an_incomplete_warehouse(spark, root, monkeypatch):
    source = os.path.join(root, "sf0.001")
    outcomes = [jobs.run_master_load.__globals__["SourceOutcome"]("csv", "failed", {}, "no such folder")]
    monkeypatch.setattr(jobs, "attempted_master_warehouse", lambda *_: (None, outcomes))
    with pytest.raises(RuntimeError, match="no such folder"):
        jobs.airline_performance(spark, source)


def test_report_runs_a_callers_statement(spark, root):
    got = jobs.sql_report(spark, os.path.join(root, "sf0.001"), "SELECT count(*) AS n, max(flight_key) AS k FROM fact_flight").first()
    assert got.n == got.k > 0


def test_odd_values(spark):
    rows = spark.createDataFrame([(x,) for x in ("15d", "7f", "12.5D", " 12.9 ", "-3", "1e2", "0d", "0.0", None)], "t string")
    got = rows.select(whole_minutes(F.col("t")), cancel_flag(F.col("t"))).collect()
    assert [r[0] for r in got] == [0, 0, 0, 12, -3, 100, 0, 0, 0]
    assert [r[1] for r in got] == [True, True, True, True, True, True, True, False, False]
    numbers = [1.2345678901234567e-4, -2.5e-10, 0.0, 48.8566, 1e-300, -180.0, 5e-324]
    texts = [r[0] for r in spark.createDataFrame([(x,) for x in numbers], "x double").select(plain_decimal_text(F.col("x"))).collect()]
    assert [float(t) for t in texts] == numbers and not any("e" in t.lower() for t in texts)
    bodies = ['{"current": {"temperature_2m": 1.5}}', '{"current": {"temperature_2m": 1.5}} junk', '{"current": {}}, {"current": {}}', None, "<html>", '{"a": 1}']
    parsed = spark.createDataFrame([(b,) for b in bodies], "b string").select(parse_current(F.col("b")).isNotNull()).collect()
    assert [r[0] for r in parsed] == [True, False, False, False, False, False]
