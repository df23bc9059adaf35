"""Cleaning expressions on built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from contrail.functions import cleaning as C
from contrail.functions.metrics import exact_ratio
from contrail.functions.weather import parse_current, reading_columns, request_url


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_null_tokens(spark):
    values = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", " NA", "na", "x", None]
    got = one(spark, C.null_tokens(F.col("v")), values)
    assert got == [None] * 9 + [" NA", "na", "x", None]


def test_null_tokens_with_commas(spark):
    got = one(spark, C.null_tokens(F.col("v"), ["-", "no, none"]), ["-", "no, none", "no", "", "-,no", None])
    assert got == [None, None, "no", "", "-,no", None]


def test_null_tokens_are_found_without_a_pattern(spark):
    plan = spark.range(1).select(C.null_tokens(F.col("id").cast("string")))._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE" not in plan


def test_trim_unicode(spark):
    got = one(spark, C.trim_unicode(F.col("v")), [" AB1\t", " ab2 ", "　C 3 ", "", None])
    assert got == ["AB1", "ab2", "C 3", "", None]


def test_iso_dates(spark):
    got = one(spark, C.parse_iso_date(F.col("v")),
              ["2024-02-29", "2023-02-29", "2024-13-01", "2024/01/21", "23/04/2023", " 2024-01-01", "TBD", None])
    assert got == [dt.date(2024, 2, 29)] + [None] * 7


def test_times(spark):
    df = spark.createDataFrame([(t,) for t in ["08:05", "7:05", "23:10:30", "6:48 AM", "12:15 AM", "1:28 PM",
                                               "12:00 PM", "25:00", "noon", "12-30", "", None]], "t string")
    got = [r[0] for r in df.select(C.combine_date_time(F.lit(dt.date(2024, 4, 1)), C.null_tokens(F.col("t")))).collect()]
    day = dt.datetime(2024, 4, 1)
    assert got == [day.replace(hour=8, minute=5), day.replace(hour=7, minute=5),
                   day.replace(hour=23, minute=10, second=30), day.replace(hour=6, minute=48), day.replace(minute=15),
                   day.replace(hour=13, minute=28), day.replace(hour=12), None, None, None, day, day]
    assert one(spark, C.combine_date_time(F.lit(None).cast("date"), F.col("v")), ["08:00"]) == [None]


def test_whole_minutes(spark):
    got = one(spark, C.whole_minutes(F.col("v")), ["15", "16.9", "-3.9", "abc", "~15", " 7 ", None, "1e40"])
    assert got == [15, 16, -3, 0, 0, 7, 0, 0]


def test_cancel_flag(spark):
    values = ["0", "1", "true", "FALSE", "Y", "N", "yes", "no", " t ", "2", "0.0", "maybe", None]
    got = one(spark, C.cancel_flag(F.col("v")), values)
    assert got == [False, True, True, False, True, False, True, False, True, True, False, True, False]


def test_weather_decimals(spark):
    got = one(spark, C.decimal_2dp(F.col("v"), 5), ["2.675", "-2.675", "28.5", "999.994", "999.995", "abc", None])
    assert got == [Decimal("2.68"), Decimal("-2.68"), Decimal("28.50"), Decimal("999.99"), None, None, None]


def test_exact_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(23, 160), (-1, 8), (1, 3), (2, 3), (5, 0), (-5, 2)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"), 100)).collect()]
    assert got == [Decimal("14.38"), Decimal("-12.50"), Decimal("33.33"), Decimal("66.67"), None, Decimal("-250.00")]


def test_weather_reply_parsing(spark):
    # Replies made up for the test: a full one, absent and null fields, a cut-off body and HTML.
    bodies = [
        '{"current":{"time":"2024-01-01T10:00","temperature_2m":35.125,"weather_code":71,"wind_speed_10m":8}}',
        '{"current":{"temperature_2m":null,"precipitation":4.5,"weather_code":95,"wind_speed_10m":15.0}}',
        '{"current":{"temperature_2m":1',
        '<html>busy</html>',
        '{"current":5}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("c", parse_current(F.col("body")))
    rows = df.where(F.col("c").isNotNull()).select(*reading_columns(F.col("c"))).collect()
    assert [tuple(r) for r in rows] == [
        (Decimal("35.12"), Decimal("0.00"), Decimal("8.00"), Decimal("10.00"), "Clear"),
        (Decimal("0.00"), Decimal("4.50"), Decimal("15.00"), Decimal("10.00"), "Thunderstorm"),
    ]


def test_request_url(spark):
    df = spark.createDataFrame([(6.9271, 79.8612), (1e-05, -120.0), (None, 1.0)], "lat double, lon double")
    got = [r[0] for r in df.select(request_url(F.col("lat"), F.col("lon"))).collect()]
    assert got[0].startswith("https://api.open-meteo.com/v1/forecast?latitude=6.9271&longitude=79.8612&current=")
    assert "latitude=0.00001&longitude=-120&" in got[1]
    assert got[2] is None


def test_plain_decimal_text_is_the_shortest_round_trip(spark):
    from contrail.functions.weather import plain_decimal_text

    values = [0.1 + 0.2, 1e-7, 123456789.123, 1e22, -120.0, 51.4775, -0.4543, 2.5e-5, 6.02214076e23 / 1e20]

    def shortest(x):
        for digits in range(0, 18):
            text = f"{x:.{digits}f}"
            if float(text) == x:
                return text
        return repr(x)

    got = one(spark, plain_decimal_text(F.col("v")), values, "v double")
    assert got == [shortest(v) for v in values]
