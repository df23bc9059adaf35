"""Load behaviour on a small built feed: re-runs, restarts and per-file loads."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from contrail.plans.feed_load import run_feed_load
from contrail.plans.warehouse import Warehouse
from contrail.schemas import FEED_TEXT_SCHEMA, WAREHOUSE_TABLES
from contrail.sources.feed import resolve_null_tokens

# Feed lines made up for the test, with the feed's usual dirt: repeated and null flight numbers,
# a code first seen without a name, bad dates, missing airports, partly and fully missing weather.
LINES = [
    ("ops_feed_20240101_000.csv", 2, "2024-01-31", " AA1 ", "AA", "Alpha Air", "Sri Lanka", "CMB", "DXB", "08:00", "12:30", "15", "270", "0", "28.5", "0.0", "12.0", "10.0", "Clear"),
    ("ops_feed_20240101_000.csv", 3, "2024-02-29", "AA2", "AA", "Alpha Airways", "Sri Lanka", "DXB", "CMB", "23:10", "03:40", "16.9", "270", "0", "28.5", "0.0", "12.0", "10.0", "Clear"),
    ("ops_feed_20240101_000.csv", 4, "2024-02-29", "BB1", "BB", None, None, "SIN", "CMB", "", "", "", "", "1", "", "", "", "", ""),
    ("ops_feed_20240101_000.csv", 5, "2024-02-30", "CC1", "CC", "Gamma", "X", "SIN", "CMB", "10:00", "11:00", "5", "60", "N", "NA", "1.0", None, None, None),
    ("ops_feed_20240102_000.csv", 2, "2024-04-01", "AA1", "AA", "Alpha Air", "Sri Lanka", "CMB", "LHR", "09:00", "20:00", "99", "660", "0", "25.0", "3.2", "20.0", "6.0", "Rain"),
    ("ops_feed_20240102_000.csv", 3, "2024-04-01", "BB1", "BB", "Beta Air", "Singapore", "CMB", "SIN", "7:05", "25:00", "-3.9", "abc", None, "25.0", "3.2", "20.0", "6.0", "Rain"),
    ("ops_feed_20240102_000.csv", 4, "2024-04-02", "CC1", "CC", "Gamma", "X", None, "CMB", "10:00", "11:00", "5", "60", "no", None, None, None, None, None),
    ("ops_feed_20240102_000.csv", 5, "2024-04-02", None, "DD", "Delta", "Y", "CMB", "SIN", "6:48 AM", "1:28 PM", "N/A", "60", "yes", "2.675", "1", "1", "1", "rain"),
    ("ops_feed_20240103_000.csv", 2, "2024-04-03", "CC1", "CC", "Gamma", "X", "DOH", "CMB", "10:00", "11:00", "5", "60", "0", None, None, None, None, None),
    ("ops_feed_20240103_000.csv", 3, "2024-04-03", None, "DD", "Delta", "Y", "CMB", "SIN", "06:48", "13:28", "0", "60", "0", "2.675", "1", "1", "1", "rain"),
    ("ops_feed_20240103_000.csv", 4, "2024-04-03", "EE1", "ee", "Eps", None, "cmb", "DOH", "10:00", "11:00", "5", "60", "0", None, None, None, None, None),
]


@pytest.fixture()
def feed(spark):
    return resolve_null_tokens(spark.createDataFrame(LINES, FEED_TEXT_SCHEMA))


def new_wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def snapshot(wh):
    return {t: sorted((tuple(r) for r in wh.table(t).collect()), key=repr) for t in WAREHOUSE_TABLES}


def test_load_audit_adds_up_and_rerun_adds_nothing(spark, feed):
    wh = new_wh(spark)
    first = run_feed_load(wh, feed).counts
    assert first["rows_extracted"] == len(LINES)
    assert sum(first[k] for k in ("skipped_existing", "skipped_duplicate", "rejected", "rows_loaded")) == len(LINES)
    before = snapshot(wh)
    second = run_feed_load(wh, feed).counts
    assert second["rows_loaded"] == 0 and second["dimension_rows"] == 0
    assert sum(second[k] for k in ("skipped_existing", "skipped_duplicate", "rejected", "rows_loaded")) == len(LINES)
    assert snapshot(wh) == before


def test_new_members_of_a_single_run_are_found_without_sorting_all_lines(spark, feed, monkeypatch):
    plans, original = [], DataFrame.checkpoint

    def recording(self, *args, **kwargs):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return original(self, *args, **kwargs)

    monkeypatch.setattr(DataFrame, "checkpoint", recording)
    run_feed_load(new_wh(spark), feed)
    assert len(plans) > 5
    # The smallest of texts takes a sort, and every line of a run has the same load unit.
    assert not [text for text in plans if "min(load_unit" in text]


def test_first_line_wins_and_keys_follow_business_order(spark, feed):
    wh = new_wh(spark)
    run_feed_load(wh, feed)
    airlines = {r["airline_code"]: (r["airline_key"], r["airline_name"]) for r in wh.table("dim_airline").collect()}
    assert airlines["AA"][1] == "Alpha Air"
    assert airlines["BB"][1] == "Beta Air"
    assert [c for c, _ in sorted(airlines.items(), key=lambda kv: kv[1][0])] == sorted(airlines)
    facts = {r["flight_number"]: r for r in wh.table("fact_flight").collect()}
    assert facts["AA1"]["date_key"] == 20240131
    assert facts["AA2"]["arrival_time"] < facts["AA2"]["departure_time"]
    assert "CC1" not in facts
    assert facts[None]["delay_minutes"] == 0 and facts[None]["cancelled_flag"] is True
    keys = sorted((r["flight_key"], r["flight_number"] or "") for r in facts.values())
    assert [k for k, _ in keys] == list(range(1, len(keys) + 1))
    assert [n for _, n in keys] == sorted(n for _, n in keys)


def test_restart_after_dimensions_equals_one_run(spark, feed):
    whole, restarted = new_wh(spark), new_wh(spark)
    run_feed_load(whole, feed)
    run_feed_load(restarted, feed, stop_before_facts=True)
    run_feed_load(restarted, feed)
    assert snapshot(restarted) == snapshot(whole)


def test_per_file_load_equals_one_run_per_file(spark, feed):
    bulk, looped = new_wh(spark), new_wh(spark)
    run_feed_load(bulk, feed, per_file=True)
    for name in sorted(r[0] for r in feed.select("source_file").distinct().collect()):
        run_feed_load(looped, feed.where(F.col("source_file") == name))
    assert snapshot(bulk) == snapshot(looped)
    def lineage(wh):
        rows = wh.stored("fact_flight").select("flight_number", "source_file", "line_no", "flight_key").collect()
        return sorted((tuple(r) for r in rows), key=repr)

    assert lineage(bulk) == lineage(looped)
    # CC1 is rejected in its first two files (bad date, then no origin) and loads from the third.
    assert ("CC1", "ops_feed_20240103_000.csv", 2) in [t[:3] for t in lineage(bulk)]
    # Re-running per file skips every finished file.
    again = run_feed_load(bulk, feed, per_file=True).counts
    assert again["rows_extracted"] == 0


def test_flights_told_apart_by_number_and_date_load_once_a_day(spark, feed):
    by_day = ("flight_number", "date_key")
    for per_file in (False, True):
        wh = new_wh(spark)
        run_feed_load(wh, feed, per_file=per_file, identity=by_day)
        loaded = {(r["flight_number"], r["date_key"]) for r in wh.table("fact_flight").collect()}
        # Airline BB has no name, so no key, before the second file: by itself the first file can't load its flight.
        assert loaded == {(None, 20240402), (None, 20240403), ("AA1", 20240131), ("AA1", 20240401), ("AA2", 20240229),
                          ("BB1", 20240401), ("CC1", 20240403), ("EE1", 20240403)} | (set() if per_file else {("BB1", 20240229)})
        assert per_file or run_feed_load(wh, feed, identity=by_day).counts["rows_loaded"] == 0


def test_missing_keys_can_stop_a_load_before_any_write(spark, feed):
    wh = new_wh(spark)
    with pytest.raises(ValueError, match="nothing was written"):
        run_feed_load(wh, feed, on_missing_key="fail")
    assert all(wh.table(t).isEmpty() for t in WAREHOUSE_TABLES) and wh.log().isEmpty()
    run_feed_load(wh, feed.where("flight_number != 'CC1'"), on_missing_key="fail")
    assert not wh.table("fact_flight").isEmpty()


def test_partition_count_does_not_change_keys(spark, feed):
    a, b = new_wh(spark), new_wh(spark)
    run_feed_load(a, feed.repartition(1))
    run_feed_load(b, feed.repartition(7))
    assert snapshot(a) == snapshot(b)


def test_shuffle_joins_give_the_same_load(spark, feed, monkeypatch):
    """With no dimension small enough to broadcast, every lookup is a shuffle join; results must not change."""
    import contrail.operators.lookups as lookups

    broadcast = new_wh(spark)
    run_feed_load(broadcast, feed)
    monkeypatch.setattr(lookups, "BROADCAST_ROW_LIMIT", -1)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = new_wh(spark)
        run_feed_load(shuffled, feed)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert snapshot(shuffled) == snapshot(broadcast)
