"""Merging members, withdrawing landing files and airline histories, on made-up feed lines."""

from __future__ import annotations

from contrail.plans.feed_load import run_feed_load
from contrail.plans.history import airline_versions, write_airline_history
from contrail.plans.upkeep import merge_members, withdraw_files
from contrail.plans.warehouse import Warehouse
from contrail.schemas import FEED_TEXT_SCHEMA
from contrail.sources.feed import resolve_null_tokens


def feed(spark, *lines):
    """Lines of (file, line, number, airline, its name, its country, origin)."""
    rows = [(file, line, "2024-01-01", number, airline, name, country, origin, "DXB", "08:00", "09:00", "1", "60", "0", None, None, None, None, None)
            for file, line, number, airline, name, country, origin in lines]
    return resolve_null_tokens(spark.createDataFrame(rows, FEED_TEXT_SCHEMA))


def test_members_that_differ_in_case_are_merged_once(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    run_feed_load(wh, feed(spark, ("a", 2, "1", "AA", "Alpha", "X", "CMB"), ("a", 3, "2", "aa", "alpha", "X", "cmb"), ("a", 4, "3", "BB", "Beta", "X", "LHR")))
    first = {(r.table_name, r.old_key): (r.kept_key, r.facts) for r in merge_members(wh).collect()}
    # Keys follow the codes in byte order: AA, BB, aa; CMB, DXB, LHR, cmb.
    assert first == {("dim_airline", 1): (1, 2), ("dim_airline", 2): (2, 1), ("dim_airline", 3): (1, 0),
                     ("dim_airport", 1): (1, 2), ("dim_airport", 2): (2, 3), ("dim_airport", 3): (3, 1), ("dim_airport", 4): (1, 0),
                     ("dim_route", 1): (1, 2), ("dim_route", 2): (2, 1), ("dim_route", 3): (1, 0)}
    assert [wh.table(t).count() for t in ("dim_airline", "dim_airport", "dim_route", "fact_flight")] == [2, 3, 2, 3]
    paths = [wh.path(t) for t in ("dim_airline", "dim_airport", "dim_route", "fact_flight")]
    again = merge_members(wh).collect()
    assert all(r.old_key == r.kept_key for r in again) and len(again) == 7
    assert paths == [wh.path(t) for t in ("dim_airline", "dim_airport", "dim_route", "fact_flight")]


def test_withdrawn_files_stay_out(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    lines = feed(spark, ("a", 2, "1", "AA", "Alpha", "X", "CMB"), ("a", 3, "2", "AA", "Alpha", "X", "CMB"), ("b", 2, "1", "AA", "Alpha", "X", "LHR"),
                 ("b", 3, "3", "AA", "Alpha", "X", "LHR"), ("c", 2, "2", None, "Alpha", "X", "LHR"))
    run_feed_load(wh, lines)
    files = spark.createDataFrame([("a",)], "unit string")
    got = sorted((r.flight_number, r.flight_key, r.source_file, r.reloaded) for r in withdraw_files(wh, lines, files).collect())
    assert got == [("1", 4, "b", True), ("3", 3, "b", False)]  # number 2 is left without an airline
    path = wh.path("fact_flight")
    assert not withdraw_files(wh, lines, files).where("reloaded").collect() and wh.path("fact_flight") == path
    assert run_feed_load(wh, lines).counts["rows_loaded"] == run_feed_load(wh, lines, per_file=True).counts["rows_loaded"] == 0
    assert wh.table("dim_airport").count() == 3


def test_airline_versions(spark, tmp_path):
    lines = feed(spark, ("a", 2, "1", "AA", "Old", "X", "CMB"), ("a", 3, "2", "AA", "Alpha", "X", "CMB"), ("b", 2, "3", "AA", "Alpha", None, "CMB"),
                 ("c", 2, "4", "AA", "New", None, "CMB"), ("d", 2, "5", "AA", None, "Z", "CMB"), ("e", 2, "6", "AA", "Alpha", "X", "CMB"), ("e", 3, "7", "BB", "Beta", None, "CMB"))
    want = {("AA", 1): ("Alpha", "X", "a", "c"), ("AA", 2): ("New", "X", "c", "e"), ("AA", 3): ("Alpha", "X", "e", None), ("BB", 1): ("Beta", None, "e", None)}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in airline_versions(lines).collect()} == want
    wh = Warehouse(spark, f"{tmp_path}/wh")
    run_feed_load(wh, lines)
    before = wh.table("dim_airline").collect()
    for _ in range(2):
        counts = {tuple(r)[:2]: r.facts for r in write_airline_history(wh, lines).collect()}
    assert counts == {("AA", 1): 3, ("AA", 2): 2, ("AA", 3): 1, ("BB", 1): 1} and wh.table("dim_airline").collect() == before
