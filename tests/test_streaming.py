"""Stateful streams over built landing files that arrive in two batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from contrail.schemas import SOURCE_SCHEMAS
from contrail.sources.weather import REPLY_SCHEMA
from contrail.streaming.hourly_delays import HourlyDelayStream
from contrail.streaming.weather_stream import StationLatestStream


def land(spark, folder, batches, schema):
    """Write each batch as its own Parquet file, with file times in arrival order."""
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"batch-{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_600_000_000 + i, 1_600_000_000 + i))


def test_late_flight_records_update_their_hour(spark):
    t = dt.datetime
    first = [(1, "AA1", 1, 1, 2, t(2024, 1, 1, 8, 0), t(2024, 1, 1, 8, 10, 30), None, "DEPARTED"),
             (2, "AA2", 1, 1, 2, t(2024, 1, 1, 9, 15), None, None, "SCHEDULED"),
             (3, "AA3", 1, 1, 2, None, None, None, None)]
    late = [(4, "AA4", 1, 1, 2, t(2024, 1, 1, 8, 30), t(2024, 1, 1, 8, 29), None, "DEPARTED")]
    landing = tempfile.mkdtemp(prefix="flights-")
    land(spark, landing, [first, late], SOURCE_SCHEMAS["flights"])
    stream = HourlyDelayStream(spark, os.path.join(landing, "*"), tempfile.mkdtemp(prefix="hourly-"),
                               tempfile.mkdtemp(prefix="ckpt-"), files_per_batch=1)
    stream.run()
    got = {r["hour_start"]: (r["flights"], r["departed"], r["avg_delay_mins"]) for r in stream.table().collect()}
    assert got == {t(2024, 1, 1, 8): (2, 2, Decimal("4.50")), t(2024, 1, 1, 9): (1, 0, None)}


def test_many_small_flight_files_are_one_batch(spark):
    t = dt.datetime(2024, 1, 1, 8, 0)
    landing, checkpoint = tempfile.mkdtemp(prefix="flights-"), tempfile.mkdtemp(prefix="ckpt-")
    rows = [[(i, "AA1", 1, 1, 2, t, t, None, "DEPARTED")] for i in range(8)]
    land(spark, landing, rows, SOURCE_SCHEMAS["flights"])
    stream = HourlyDelayStream(spark, os.path.join(landing, "*"), tempfile.mkdtemp(prefix="hourly-"), checkpoint)
    stream.run()
    assert [r["flights"] for r in stream.table().collect()] == [8]
    assert [name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()] == ["0"]


def test_late_reply_never_replaces_a_newer_reading(spark):
    t = dt.datetime

    def body(time, temp):
        # Replies made up for the test.
        return f'{{"current":{{"time":"{time}","temperature_2m":{temp},"weather_code":0}}}}'

    first = [("CMB", t(2024, 1, 1, 10, 5), 200, body("2024-01-01T10:00", 30.0)),
             ("DXB", t(2024, 1, 1, 10, 5), 500, "<html>busy</html>")]
    late = [("CMB", t(2024, 1, 1, 12, 0), 200, body("2024-01-01T09:00", 25.0)),
            ("DXB", t(2024, 1, 1, 12, 0), 200, body("2024-01-01T11:45", 35.5))]
    landing = tempfile.mkdtemp(prefix="replies-")
    land(spark, landing, [first, late], REPLY_SCHEMA)
    stream = StationLatestStream(spark, os.path.join(landing, "*"), tempfile.mkdtemp(prefix="latest-"),
                                 tempfile.mkdtemp(prefix="ckpt-"), files_per_batch=1)
    stream.run()
    got = {r["airport_code"]: (r["observed_at"], r["temperature"]) for r in stream.table().collect()}
    assert got == {"CMB": (t(2024, 1, 1, 10, 0), Decimal("30.00")), "DXB": (t(2024, 1, 1, 11, 45), Decimal("35.50"))}
