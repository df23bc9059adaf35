"""The operational extract, corrections and reports on a few built flights, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from contrail.config import WMO_CONDITIONS
from contrail.operators.extract import oltp_flight_extract
from contrail.plans import reports
from contrail.plans.corrections import backfill_airports, refresh_facts
from contrail.plans.feed_load import MissingKeys, run_feed_load
from contrail.plans.flight_insights import departure_weather, reconcile_sources
from contrail.plans.oltp_load import run_oltp_load
from contrail.plans.warehouse import Warehouse
from contrail.schemas import FEED_TEXT_SCHEMA, SOURCE_SCHEMAS
from contrail.sources.feed import clean_feed, resolve_null_tokens
from contrail.sources.weather import code_conditions, fetch_once, from_recording, parse_replies


def at(day, hour, minute=0, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second)


# Made-up operational records.
ROWS = {
    "airlines": [(1, "AA", "Alpha", "X"), (2, "BB", "Beta", None), (3, "CC", None, "Z")],
    "airports": [(1, "CMB", "Colombo", "Colombo", "LK"), (2, "DXB", "Dubai", None, "AE"), (3, "CMB", "Other", "O", "O"), (4, "LHR", None, "London", "UK")],
    "flights": [
        (1, " AA1\t", 1, 1, 2, at(1, 8), at(1, 8, 10, 59), at(1, 12, 0, 0), "ARRIVED"),     # reports beat the times
        (2, "AA2", 1, 2, 1, at(1, 9), at(1, 8, 55, 30), None, "DEPARTED"),                  # early: -4, towards zero
        (3, "BB1", 2, 1, 2, at(2, 9), None, None, "cancelled"),                             # not the exact status, but a record
        (4, "BB2", 2, 1, 2, at(2, 9), None, None, "CANCELLED"),
        (5, "AA1", 1, 1, 2, at(2, 8), at(2, 8, 20), at(2, 8, 20), "ARRIVED"),               # the number again, next day
        (6, "XX1", 9, 1, 2, at(1, 8), None, None, "SCHEDULED"),                             # no such airline
        (7, "AA9", 1, 1, 99, at(1, 8), None, None, "SCHEDULED"),                            # no such airport
        (8, None, 2, 1, 2, at(3, 8), at(3, 8, 16), None, None),
        (9, "CC1", 3, 1, 2, at(3, 8), None, None, None),                                    # its airline has no name, so no key
    ],
    "flight_delays": [(1, 5, at(1, 9)), (1, 30, None), (1, None, at(1, 9)), (3, None, at(1, 9)), (77, 500, at(1, 9))],
    "flight_cancellations": [(10, 3, "WX", at(2, 1)), (12, 3, None, at(2, 2)), (13, 88, "WX", at(2, 2))],
    "bookings": [("R1", 1, "CONFIRMED", "Y", None), ("R1", 1, "CONFIRMED", "Y", None), ("R2", 1, "confirmed", "Y", None),
                 ("R3", 1, "Confirmed ", "Y", None), ("R4", 1, None, "Y", None), ("R5", 2, "PENDING", "Y", None), ("R6", 5, "CONFIRMED", "J", None)],
}


@pytest.fixture(scope="module")
def tables(spark):
    return {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in ROWS.items()}


@pytest.fixture(scope="module")
def loaded(spark, tables, tmp_path_factory):
    wh = Warehouse(spark, f"{tmp_path_factory.mktemp('wh')}/wh")
    return wh, run_oltp_load(wh, tables).counts


def test_extract(tables):
    got = {r.flight_id: r for r in oltp_flight_extract(tables).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 8, 9]
    assert {i: (r.delay_minutes, r.calculated_duration, r.passenger_count, r.cancellation_id) for i, r in got.items()} == {
        1: (30, 229, 3, None), 2: (-4, 0, 0, None), 3: (0, 0, 0, 12), 4: (0, 0, 0, None), 5: (20, 0, 1, None), 8: (16, 0, 0, None), 9: (0, 0, 0, None)}
    assert (got[1].flight_number, got[1].airline_code, got[1].origin_code, got[1].destination_code) == (" AA1\t", "AA", "CMB", "DXB")


def test_load_keeps_the_first_flight_of_a_number(loaded):
    wh, counts = loaded
    facts = {r.flight_number: r for r in wh.table("fact_flight").collect()}
    assert sorted(facts, key=str) == ["AA1", "AA2", "BB1", "BB2", None]
    assert (counts["rows_extracted"], counts["skipped_duplicate"], counts["rejected"], counts["rows_loaded"]) == (7, 1, 1, 5)
    assert {n: r.cancelled_flag for n, r in facts.items()} == {"AA1": False, "AA2": False, "BB1": True, "BB2": True, None: False}
    assert facts["AA1"].departure_time == at(1, 8, 10, 59) and facts["AA1"].weather_key is None and facts["AA1"].date_key == 20240101


def test_airline_performance(loaded):
    """Alpha: delays 30 and -4.  Beta: 0, 0 (both cancelled) and 16, so no flight is on time."""
    got = [tuple(r) for r in reports.airline_performance(loaded[0]).collect()]
    assert got == [("Beta", 3, 0, Decimal("5.33"), Decimal("0.00")), ("Alpha", 2, 3, Decimal("13.00"), Decimal("50.00"))]


def test_on_time_curve(loaded):
    got = {(r.airline_code, r.threshold_minutes): (r.flights, r.on_time_flights, r.on_time_rate_pct) for r in reports.airline_on_time_curve(loaded[0], [30, -5, 16]).collect()}
    assert got == {("AA", -5): (2, 0, 0), ("AA", 16): (2, 1, 50), ("AA", 30): (2, 2, 100),
                   ("BB", -5): (3, 0, 0), ("BB", 16): (3, 1, Decimal("33.33")), ("BB", 30): (3, 1, Decimal("33.33"))}


def test_late_records_refresh_facts_once(spark, tables, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    run_oltp_load(wh, {**tables, **{n: tables[n].limit(0) for n in ("flight_delays", "flight_cancellations", "bookings")}})
    before = {r.flight_key: r for r in wh.table("fact_flight").collect()}
    got = {r.flight_number: r for r in refresh_facts(wh, tables).collect()}
    assert {n: r.updated for n, r in got.items()} == {"AA1": True, "AA2": False, "BB1": True, "BB2": False, None: False}
    assert (got["AA1"].delay_minutes, got["AA1"].passenger_count, got["BB1"].cancelled_flag) == (30, 3, True)
    path = wh.path("fact_flight")
    assert not refresh_facts(wh, tables).where("updated").collect() and wh.path("fact_flight") == path
    for r in wh.table("fact_flight").collect():
        old = before.pop(r.flight_key)
        assert all(r[c] == old[c] for c in r.asDict() if c not in ("delay_minutes", "passenger_count", "cancelled_flag"))
    assert not before
    assert run_oltp_load(wh, tables).counts["rows_loaded"] == 0


def feed_line(number, day, delay="5", origin="CMB", airline="AA", file="a.csv", line=2, cancelled="0"):
    """A made-up feed line."""
    return (file, line, day, number, airline, "Alpha Air", "X", origin, "DXB", "08:00", "12:00", delay, "240", cancelled, None, None, None, None, None)


def feed(spark, *lines):
    return resolve_null_tokens(spark.createDataFrame(list(lines), FEED_TEXT_SCHEMA))


def test_placeholders_take_the_masters_attributes(spark, tables, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    run_feed_load(wh, feed(spark, feed_line("AA1", "2024-01-01"), feed_line("AA2", "2024-01-01", origin="LHR", line=3), feed_line("AA3", "2024-01-01", origin="cmb", line=4)))
    keys = {r.airport_code: r.airport_key for r in wh.table("dim_airport").collect()}
    got = {r.airport_code: r for r in backfill_airports(wh, tables["airports"]).collect()}
    assert {c: (r.airport_name, r.city, r.country, r.updated) for c, r in got.items()} == {
        "CMB": ("Colombo", "Colombo", "LK", True), "DXB": ("Dubai", None, "AE", True),
        "LHR": ("LHR Airport", "LHR", "Unknown", False), "cmb": ("cmb Airport", "cmb", "Unknown", False)}
    assert {c: r.airport_key for c, r in got.items()} == keys
    assert backfill_airports(wh, tables["airports"]).where("updated").isEmpty()


def test_a_strict_load_names_the_rows_at_fault(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    lines = feed(spark, feed_line("AA1", "2024-01-01"), feed_line("AA7", "TBD", line=3), feed_line("AA8", "2024-01-01", airline=None, line=4))
    with pytest.raises(MissingKeys, match="AA7.*no_date") as failed:
        run_feed_load(wh, lines, on_missing_key="fail")
    assert sorted((r.line_no, r.reason) for r in failed.value.rows.collect()) == [(3, "no_date"), (4, "no_airline")]
    assert (failed.value.counts["rejected"], failed.value.counts["rows_loaded"]) == (2, 0) and wh.table("dim_airline").isEmpty()


def test_sources_are_reconciled_by_number_and_date(spark, tables):
    lines = clean_feed(feed(spark, feed_line("AA1 ", "2024-01-01", "12", line=9), feed_line("AA1", "2024-01-01", "45", line=3), feed_line("BB1", "2024-01-02", origin="LHR", line=4),
                            feed_line("ZZ1", "2024-01-01", line=5), feed_line(None, "2024-01-01", line=6), feed_line("AA2", None, line=7)))
    got = {(r.flight_number, r.flight_date.day): tuple(r)[2:] for r in reconcile_sources(lines, tables).collect()}
    assert got == {("AA1", 1): (2, 1, 15, True, True), ("AA1", 2): (0, 1, None, None, None), ("AA2", 1): (0, 1, None, None, None), ("BB1", 2): (1, 1, 5, False, False),
                   ("BB2", 2): (0, 1, None, None, None), ("CC1", 3): (0, 1, None, None, None), ("ZZ1", 1): (1, 0, None, None, None)}


def reply(code, asked, seen=None, temperature=20, weather=0, status=200):
    """A made-up forecast reply."""
    body = {"current": {"time": seen, "temperature_2m": temperature, "weather_code": weather}}
    return code, asked, status, json.dumps(body)


def test_departure_weather(spark, tables):
    replies = spark.createDataFrame([
        reply("CMB", at(1, 9), "2024-01-01T07:00", 21), reply("CMB", at(1, 10), "2024-01-01T07:00", 22), reply("CMB", at(1, 7), "2024-01-01T08:01", 23),
        reply("cmb", at(1, 7), "2024-01-01T07:30"), reply("DXB", at(1, 7), "soon"), reply("DXB", at(1, 7), "2024-01-01T07:30", status=500)], SOURCE_SCHEMAS["weather_responses"])
    got = {r.flight_id: (r.observed_at, r.temperature) for r in departure_weather(tables, replies).collect()}
    assert got == {1: (at(1, 7), 22), 2: (None, None), **{i: (at(1, 8, 1), 23) for i in (3, 4, 5, 8, 9)}}


def test_replies_are_fetched_once(spark, tmp_path):
    stations = spark.createDataFrame([("CMB", 6.9, 79.8), ("DXB", 25.2, 55.3), ("LHR", None, 0.1), ("SIN", 1.3, 103.9)], SOURCE_SCHEMAS["weather_stations"])
    recording = spark.createDataFrame([("CMB", at(1, 1), 200, "old"), ("CMB", at(1, 2), 500, "a"), ("CMB", at(1, 2), 404, "b"), ("CMB", at(1, 2), 404, None),
                                       ("LHR", at(1, 1), 200, "never asked for"), ("dxb", at(1, 1), 200, "x")], SOURCE_SCHEMAS["weather_responses"])
    got = fetch_once(stations, from_recording(recording), f"{tmp_path}/replies")
    want = {"CMB": (at(1, 2), 404, None), "DXB": (None,) * 3, "LHR": (None,) * 3, "SIN": (None,) * 3}
    assert {r.airport_code: tuple(r)[1:] for r in got.collect()} == want

    def unreachable(requests):
        raise ConnectionError("asked again")

    assert fetch_once(stations, unreachable, f"{tmp_path}/replies").count() == 4


def test_callers_name_the_weather_codes(spark):
    codes = [71, 71.0, "71", 71.5, None, 3]
    replies = spark.createDataFrame([reply("A", at(1, 1), weather=c) for c in codes], SOURCE_SCHEMAS["weather_responses"])
    got = {r.weather_code: tuple(r)[1:] for r in code_conditions(replies, {71: "Snow"}, "Unknown").collect()}
    assert got == {71: (2, "Clear", "Snow"), 3: (1, "Cloudy", "Unknown"), None: (3, "Clear", "Unknown")}
    assert {r.weather_condition for r in parse_replies(replies.limit(1), {**WMO_CONDITIONS, 71: "Snow"}).collect()} == {"Snow"}


def test_creating_tables_twice_keeps_their_rows(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh").create()
    assert {r.row_count for r in wh.describe().collect()} == {0}
    run_feed_load(wh, feed(spark, feed_line("AA1", "2024-01-01")))
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in wh.create().describe().collect()}
    assert len(got) == 38
    assert got["dim_weather", "temperature"] == ("decimal(5,2)", None, False, None, 0)
    assert got["dim_route", "origin_airport_key"] == ("int", None, True, None, 1)
    assert got["dim_airport", "airport_name"] == ("string", 150, True, None, 2)
    assert got["fact_flight", "weather_key"] == ("int", None, False, None, 1)
    assert got["fact_flight", "delay_minutes"] == ("int", None, False, "0", 1) and got["fact_flight", "flight_key"] == ("bigint", None, True, None, 1)


def test_mart_is_replaced_not_doubled(loaded, tmp_path):
    for _ in range(2):
        mart = reports.export_flight_mart(loaded[0], f"{tmp_path}/mart")
    assert mart.count() == 5 and mart.where("flight_number = 'AA1'").first().origin_name == "Colombo"
