"""Integrity checks find planted violations; a failing source does not stop the others."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from contrail.operators.quality import not_null_violations, orphan_violations, type_conformance, unique_violations
from contrail.plans.master import outcomes_frame, run_master_load
from contrail.plans.warehouse import Warehouse
from contrail.schemas import FEED_TEXT_SCHEMA, WAREHOUSE_SCHEMAS
from contrail.sources.feed import resolve_null_tokens


def built_tables(spark):
    rows = {
        "dim_date": [(20240101, dt.date(2024, 1, 1), 1, 1, 1, 2024, "January", "Monday"),
                     (20240101, None, 1, 1, 1, 2024, "January", "Monday")],
        "dim_airline": [(1, "AA", "Alpha", None), (2, "AA", None, None)],
        "dim_airport": [(1, "CMB", "CMB Airport", "CMB", "Unknown")],
        "dim_route": [(1, 1, 1), (2, 1, 9), (2, None, 1)],
        "dim_weather": [(1, None, None, None, None, "Clear")],
        "fact_flight": [(1, "AA1", 20240101, 1, 1, None, None, None, 0, 0, None, False),
                        (2, "AA2", 20240102, 3, 2, 7, None, None, 0, 0, None, False),
                        (3, "AA3", None, 1, 1, None, None, None, 0, 0, None, False)],
    }
    return {n: spark.createDataFrame(r, WAREHOUSE_SCHEMAS[n]) for n, r in rows.items()}


def test_checks_count_planted_violations(spark):
    tables = built_tables(spark)
    nulls = {(r[0], r[1]): r[2] for r in not_null_violations(spark, tables).collect()}
    assert nulls[("dim_date", "full_date")] == 1 and nulls[("dim_airline", "airline_name")] == 1
    assert nulls[("dim_route", "origin_airport_key")] == 1 and nulls[("fact_flight", "date_key")] == 1
    assert nulls[("fact_flight", "airline_key")] == 0
    repeated = {(r[0], r[1]): r[2] for r in unique_violations(spark, tables).collect()}
    assert repeated[("dim_date", "date_key")] == 1 and repeated[("dim_airline", "airline_code")] == 1
    assert repeated[("dim_route", "route_key")] == 1 and repeated[("fact_flight", "flight_key")] == 0
    orphans = {(r[0], r[1]): r[3] for r in orphan_violations(spark, tables).collect()}
    assert orphans == {("dim_route", "origin_airport_key"): 0, ("dim_route", "destination_airport_key"): 1,
                       ("fact_flight", "date_key"): 1, ("fact_flight", "airline_key"): 1,
                       ("fact_flight", "route_key"): 0, ("fact_flight", "weather_key"): 1}


def test_type_conformance_flags_long_text_and_overflow(spark):
    line = ["ops_feed_20240101_000.csv", 2, "2024-01-01", " " + "X" * 20 + " ", "AA", "N" * 101, None, "CMB",
            "DOHA-HAMAD", "08:00", "09:00", "1", "60", "0", "999.995", "9999.994", "abc", None, "Clear"]
    lines = resolve_null_tokens(spark.createDataFrame([tuple(line)], FEED_TEXT_SCHEMA))
    found = {(r["column_name"], r["problem"]) for r in type_conformance(lines).collect()}
    assert found == {("airline_name", "too_long"), ("temperature", "overflow")}


def test_failing_source_is_reported_and_the_next_runs(spark, root):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))

    def broken(_):
        raise ConnectionError("weather store unreachable")

    outcomes = run_master_load(spark, wh, os.path.join(root, "sf0.001"), loaders={"weather": broken})
    rows = {r["source"]: r for r in outcomes_frame(spark, outcomes).collect()}
    assert rows["csv"]["status"] == "ok" and rows["oltp"]["status"] == "ok"
    assert rows["weather"]["status"] == "failed" and rows["weather"]["rows_extracted"] == 0
    assert "unreachable" in outcomes[1].error
    for r in rows.values():
        assert r["rows_extracted"] == r["skipped_existing"] + r["skipped_duplicate"] + r["rejected"] + r["rows_loaded"]
