"""Runnable jobs: each takes a session and the folder of source tables and returns a DataFrame.

Jobs that need a loaded warehouse build it under the session's shared folder
(spark.checkpoint.dir), once per session and state of the source files, so
several reports over the same load reuse it.  Jobs that show a load's behaviour
(re-runs, restarts, per-file loads) always start from an empty warehouse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.config import FEED_ORDER
from contrail.functions.cleaning import trim_unicode
from contrail.operators import dimensions as D
from contrail.operators import extract as E
from contrail.operators import quality as Q
from contrail.operators.dedup import first_per_key
from contrail.plans import reports as R
from contrail.plans.corrections import backfill_airports
from contrail.plans.feed_load import feed_line_keys, run_feed_load
from contrail.plans.flight_insights import departure_weather, reconcile_sources
from contrail.plans.history import write_airline_history
from contrail.plans.master import outcomes_frame, run_master_load
from contrail.plans.oltp_load import run_oltp_load
from contrail.plans.upkeep import merge_members, withdraw_files
from contrail.plans.warehouse import UNIT, Warehouse
from contrail.plans.weather_load import run_weather_load
from contrail.schemas import OLTP_TABLES, SOURCE_TABLES, WAREHOUSE_TABLES
from contrail.session import path_state, scratch_path
from contrail.sources.feed import clean_feed, read_feed, with_feed_pos
from contrail.sources.tables import read_oltp, read_source, source_path
from contrail.sources.weather import code_conditions, fetch_once, from_recording, parse_replies, read_replies, request_urls

_loaded: dict[tuple, tuple] = {}


def _memo(spark: SparkSession, source_dir: str, kind: str, build):
    key = (spark.sparkContext.applicationId, source_dir, kind)
    state = [path_state(spark, source_path(source_dir, name)) for name in SOURCE_TABLES]
    if key not in _loaded or _loaded[key][0] != state:
        _loaded[key] = state, build()
    return _loaded[key][1]


def fresh_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    return Warehouse(spark, scratch_path(spark, name))


def csv_warehouse(spark: SparkSession, source_dir: str):
    """(warehouse, plan) after loading the feed into an empty warehouse."""
    def build():
        wh = fresh_warehouse(spark, "csv")
        return wh, run_feed_load(wh, read_feed(spark, source_dir))
    return _memo(spark, source_dir, "csv", build)


def oltp_warehouse(spark: SparkSession, source_dir: str):
    """(warehouse, plan) after loading the operational flights into an empty warehouse."""
    def build():
        wh = fresh_warehouse(spark, "oltp")
        return wh, run_oltp_load(wh, read_oltp(spark, source_dir))
    return _memo(spark, source_dir, "oltp", build)


def master_warehouse(spark: SparkSession, source_dir: str):
    """(warehouse, outcomes) after all three loads; raises the error of a source that failed."""
    wh, outcomes = attempted_master_warehouse(spark, source_dir)
    for outcome in outcomes:
        if outcome.status != "ok":
            raise RuntimeError(f"the {outcome.source} load failed, so the warehouse is incomplete: {outcome.error}")
    return wh, outcomes


def attempted_master_warehouse(spark: SparkSession, source_dir: str):
    """(warehouse, outcomes) after the feed, weather and operational loads, in that order, whether or not they succeeded."""
    def build():
        wh = fresh_warehouse(spark, "master")
        return wh, run_master_load(spark, wh, source_dir)
    return _memo(spark, source_dir, "master", build)


def daily_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse after all three loads, in which a number that flies daily has a fact for every date."""
    def build():
        wh = fresh_warehouse(spark, "daily")
        for outcome in run_master_load(spark, wh, source_dir, identity=("flight_number", "date_key")):
            if outcome.status != "ok":
                raise RuntimeError(f"the {outcome.source} load failed: {outcome.error}")
        return wh
    return _memo(spark, source_dir, "daily", build)


def _clean_lines(spark, source_dir):
    return clean_feed(read_feed(spark, source_dir))


def _with_codes(routes: DataFrame, airports: DataFrame) -> DataFrame:
    codes = airports.select("airport_key", "airport_code")
    o = codes.select(F.col("airport_key").alias("origin_airport_key"), F.col("airport_code").alias("origin_airport"))
    d = codes.select(F.col("airport_key").alias("destination_airport_key"),
                     F.col("airport_code").alias("destination_airport"))
    return routes.join(o, "origin_airport_key").join(d, "destination_airport_key").select(
        "route_key", "origin_airport_key", "destination_airport_key", "origin_airport", "destination_airport")


# ---- dimensions built by each source's load ----

def load_dim_date_csv(spark, source_dir):
    return csv_warehouse(spark, source_dir)[0].table("dim_date")


def load_dim_airline_csv(spark, source_dir):
    return csv_warehouse(spark, source_dir)[0].table("dim_airline")


def load_dim_airport_inferred(spark, source_dir):
    return csv_warehouse(spark, source_dir)[0].table("dim_airport")


def load_dim_route_csv(spark, source_dir):
    wh = csv_warehouse(spark, source_dir)[0]
    return _with_codes(wh.table("dim_route"), wh.table("dim_airport"))


def load_dim_weather_csv(spark, source_dir):
    return csv_warehouse(spark, source_dir)[0].table("dim_weather")


def load_dim_date_oltp(spark, source_dir):
    return oltp_warehouse(spark, source_dir)[0].table("dim_date")


def load_dim_airline_oltp(spark, source_dir):
    return oltp_warehouse(spark, source_dir)[0].table("dim_airline")


def load_dim_airport_master(spark, source_dir):
    return oltp_warehouse(spark, source_dir)[0].table("dim_airport")


def load_dim_route_oltp(spark, source_dir):
    wh = oltp_warehouse(spark, source_dir)[0]
    return _with_codes(wh.table("dim_route"), wh.table("dim_airport"))


def load_dim_weather_api(spark, source_dir):
    def build():
        wh = fresh_warehouse(spark, "weather")
        return wh, run_weather_load(wh, read_replies(spark, source_dir))
    return _memo(spark, source_dir, "weather", build)[0].table("dim_weather")


def assign_surrogate_keys(spark, source_dir, boundary: str = "ops_feed_20240101"):
    """Airport keys given in two batches split at a file name: old codes keep their batch-1 keys."""
    wh = fresh_warehouse(spark, "keys")
    lines = read_feed(spark, source_dir)
    batch = F.when(F.col("source_file") < F.lit(boundary), F.lit("batch-1")).otherwise(F.lit("batch-2"))
    codes = (lines.select(F.col("origin_airport").alias("airport_code"), batch.alias(UNIT))
             .unionByName(lines.select(F.col("destination_airport").alias("airport_code"), batch.alias(UNIT))))
    for unit in ("batch-1", "batch-2"):
        delta = D.airport_placeholder_delta(wh.table("dim_airport", [unit]), codes.where(F.col(UNIT) == unit))
        if delta.row_count:
            wh.write("dim_airport", delta)
    return wh.stored("dim_airport").select(
        "airport_code", "airport_key", F.regexp_extract(UNIT, r"(\d+)$", 1).cast("int").alias("batch"))


# ---- feed reading, cleaning and staging ----

def flight_csv_read(spark, source_dir):
    return with_feed_pos(read_feed(spark, source_dir))


def source_preview(spark, source_dir, rows: int = 3):
    """The first lines of the feed in feed order: a top-k, not a full numbering."""
    first = read_feed(spark, source_dir).orderBy(*FEED_ORDER).limit(rows)
    return first.select(F.row_number().over(Window.orderBy(*FEED_ORDER)).cast("long").alias("feed_pos"), *first.columns)


def flight_csv_clean(spark, source_dir):
    return _clean_lines(spark, source_dir)


def csv_flight_key_lookup(spark, source_dir):
    wh = csv_warehouse(spark, source_dir)[0]
    after = {n: D.as_loaded(wh.table(n)) for n in ("dim_date", "dim_airline", "dim_airport", "dim_route", "dim_weather")}
    lines = _clean_lines(spark, source_dir).withColumn(UNIT, F.lit(""))
    keyed = feed_line_keys(lines, after)
    return keyed.select("source_file", "line_no", "date_key", "airline_key", "origin_airport_key",
                        "destination_airport_key", "route_key", "weather_key")


def flight_number_dedup(spark, source_dir):
    lines = _clean_lines(spark, source_dir)
    return first_per_key(lines, ["flight_number"], FEED_ORDER, count_as="lines")


def _oltp_numbers(spark, source_dir):
    return E.oltp_flight_extract(read_oltp(spark, source_dir)).select(
        "flight_id", trim_unicode(F.col("flight_number")).alias("flight_number"))


def unseen_feed_flights(spark, source_dir):
    known = _oltp_numbers(spark, source_dir).select(F.col("flight_number").alias("_known")).distinct()
    lines = _clean_lines(spark, source_dir).select("source_file", "line_no", "flight_number")
    return lines.join(known, lines["flight_number"].eqNullSafe(known["_known"]), "left_anti")


def fact_union(spark, source_dir):
    feed = first_per_key(_clean_lines(spark, source_dir), ["flight_number"], FEED_ORDER)
    oltp = first_per_key(_oltp_numbers(spark, source_dir), ["flight_number"], ["flight_id"])
    feed_numbers = feed.select(F.col("flight_number").alias("_fn"))
    oltp_only = oltp.join(feed_numbers, oltp["flight_number"].eqNullSafe(feed_numbers["_fn"]), "left_anti")
    return (feed.select("flight_number", F.lit("csv").alias("source"), "source_file", "line_no",
                        F.lit(None).cast("long").alias("flight_id"))
            .unionByName(oltp_only.select("flight_number", F.lit("oltp").alias("source"),
                                          F.lit(None).cast("string").alias("source_file"),
                                          F.lit(None).cast("long").alias("line_no"), "flight_id")))


def load_audit(spark, source_dir):
    counts = csv_warehouse(spark, source_dir)[1].counts
    cols = ["rows_extracted", "skipped_existing", "skipped_duplicate", "rejected", "rows_loaded", "dimension_rows"]
    schema = T.StructType([T.StructField(c, T.LongType()) for c in cols])
    return spark.createDataFrame([tuple(int(counts.get(c, 0)) for c in cols)], schema)


def flight_csv_quarantine(spark, source_dir):
    wh = csv_warehouse(spark, source_dir)[0]
    return wh.stored("_quarantine").select("source_file", "line_no", "flight_number", "reason")


def warehouse_type_conformance(spark, source_dir):
    return Q.type_conformance(read_feed(spark, source_dir))


def airport_codes_seen(spark, source_dir):
    lines = read_feed(spark, source_dir)
    roles = (lines.select(F.col("origin_airport").alias("airport_code"), F.lit(True).alias("o"), F.lit(False).alias("d"))
             .unionByName(lines.select(F.col("destination_airport").alias("airport_code"), F.lit(False).alias("o"),
                                       F.lit(True).alias("d"))))
    return roles.where(F.col("airport_code").isNotNull()).groupBy("airport_code").agg(
        F.bool_or("o").alias("as_origin"), F.bool_or("d").alias("as_destination"))


def airline_name_conflicts(spark, source_dir):
    lines = read_feed(spark, source_dir).where(F.col("airline_code").isNotNull() & F.col("airline_name").isNotNull())
    names = lines.groupBy("airline_code").agg(F.count_distinct("airline_name").alias("names"))
    kept = first_per_key(lines, ["airline_code"], FEED_ORDER, ["airline_name"]).select(
        "airline_code", F.col("airline_name").alias("kept_name"))
    return names.where(F.col("names") >= 2).join(kept, "airline_code")


def placeholder_airports(spark, source_dir):
    placeholders = csv_warehouse(spark, source_dir)[0].table("dim_airport")
    airports = read_source(spark, source_dir, "airports").where(
        F.col("airport_code").isNotNull() & F.col("airport_name").isNotNull())
    master = first_per_key(airports, ["airport_code"], ["airport_id"], ["airport_name", "city", "country"])
    return placeholders.join(master.select("airport_code", F.col("airport_name").alias("master_name"),
                                           F.col("city").alias("master_city"), F.col("country").alias("master_country")),
                             "airport_code").select("airport_code", F.col("airport_name").alias("kept_name"),
                                                    "master_name", "master_city", "master_country")


def late_feed_lines(spark, source_dir, min_days: int = 1):
    lines = _clean_lines(spark, source_dir).select("source_file", "line_no", "flight_date")
    landing = F.try_to_date(F.regexp_extract("source_file", r"ops_feed_(\d{8})", 1), "yyyyMMdd")
    out = lines.where(F.col("flight_date").isNotNull()).withColumn("landing_date", landing)
    out = out.withColumn("days_late", F.datediff("landing_date", "flight_date").cast("int"))
    return out.where(F.col("days_late") > min_days)


# ---- source profiling ----

def source_profile(spark, source_dir):
    parts = []
    for name in SOURCE_TABLES:
        own = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet")).columns
        table = read_feed(spark, source_dir) if name == "flight_csv" else read_source(spark, source_dir, name)
        cols = [c for c in own if c in table.columns]
        agg = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                            for i, c in enumerate(cols)])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                     F.col("_rows").alias("row_count"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(cols)])).alias("p")).select("p.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def oltp_source_read(spark, source_dir):
    parts = [read_source(spark, source_dir, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in OLTP_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- weather ----

def weather_request_urls(spark, source_dir):
    return request_urls(read_source(spark, source_dir, "weather_stations"))


def weather_response_parse(spark, source_dir):
    return parse_replies(read_replies(spark, source_dir)).drop("observed_at")


def weather_api_load(spark, source_dir):
    """dim_weather after the feed load and then the reply load (the operational load adds no weather)."""
    wh = master_warehouse(spark, source_dir)[0]
    return wh.stored("dim_weather").select(
        *wh.table("dim_weather").columns,
        F.when(F.col(UNIT).startswith("weather"), F.lit("api")).otherwise(F.lit("csv")).alias("origin"))


def weather_fetch_recorded(spark, source_dir):
    """The reply of every station, fetched from the stored replies instead of the network."""
    stations = read_source(spark, source_dir, "weather_stations")
    return fetch_once(stations, from_recording(read_replies(spark, source_dir)), scratch_path(spark, "fetched"))


# Names of reported weather codes that tell snow and thunderstorms apart, by ranges of codes.
FULL_CONDITIONS = {code: name for name, codes in {
    "Clear": (0, 1), "Cloudy": (2, 3), "Foggy": (45, 48), "Rain": (*range(51, 68), *range(80, 83)),
    "Snow": (*range(71, 78), 85, 86), "Thunderstorm": (95, 96, 99)}.items() for code in codes}


def weather_code_recode(spark, source_dir):
    return code_conditions(read_replies(spark, source_dir), FULL_CONDITIONS, "Unknown")


def flight_departure_weather(spark, source_dir):
    return departure_weather(read_oltp(spark, source_dir), read_replies(spark, source_dir))


def feed_operations_reconciliation(spark, source_dir):
    return reconcile_sources(_clean_lines(spark, source_dir), read_oltp(spark, source_dir))


# ---- loads ----

def csv_flight_load(spark, source_dir):
    return csv_warehouse(spark, source_dir)[0].table("fact_flight")


def oltp_flight_extract(spark, source_dir):
    return E.oltp_flight_extract(read_oltp(spark, source_dir))


def oltp_flight_load(spark, source_dir):
    return oltp_warehouse(spark, source_dir)[0].table("fact_flight")


def master_load(spark, source_dir):
    return outcomes_frame(spark, attempted_master_warehouse(spark, source_dir)[1])


def strict_master_load(spark, source_dir):
    """The three loads, each all or nothing: a flight that lacks a key stops its source before the first write."""
    outcomes = run_master_load(spark, fresh_warehouse(spark, "strict"), source_dir, on_missing_key="fail")
    return outcomes_frame(spark, outcomes, ["rows_extracted", "rejected", "rows_loaded", "dimension_rows"])


def daily_flight_load(spark, source_dir):
    return R.loaded_flights(daily_warehouse(spark, source_dir))


def warehouse_create(spark, source_dir):
    """The tables' columns and rows after creating them, a feed load, and creating them again, which changes nothing."""
    wh = fresh_warehouse(spark, "created").create()
    run_feed_load(wh, read_feed(spark, source_dir))
    return wh.create().describe()


def airport_backfill(spark, source_dir):
    """dim_airport with real attributes for placeholders, corrected in a copy of the loaded warehouse."""
    wh = master_warehouse(spark, source_dir)[0].copy(scratch_path(spark, "backfill"))
    return backfill_airports(wh, read_source(spark, source_dir, "airports"))


def warehouse_member_merge(spark, source_dir):
    """Airlines and airports whose codes differ only in case made one, in a copy of the loaded warehouse."""
    return merge_members(master_warehouse(spark, source_dir)[0].copy(scratch_path(spark, "merge")))


def landing_file_withdrawal(spark, source_dir, prefix: str = "ops_feed_202301"):
    """The feed's facts after the landing files whose names begin with `prefix` were taken back out, in a copy of the loaded warehouse."""
    wh = csv_warehouse(spark, source_dir)[0].copy(scratch_path(spark, "withdrawal"))
    lines = read_feed(spark, source_dir)
    files = lines.where(F.col("source_file").startswith(prefix)).select(F.col("source_file").alias("unit"))
    return withdraw_files(wh, lines, files).select("flight_number", "flight_key", "source_file", "line_no", "date_key", "airline_key", "route_key", "reloaded")


def airline_name_history(spark, source_dir):
    return write_airline_history(csv_warehouse(spark, source_dir)[0], read_feed(spark, source_dir))


def _audit_frame(spark, counts):
    from contrail.schemas import AUDIT_SCHEMA
    return spark.createDataFrame([tuple(int(counts.get(f.name, 0)) for f in AUDIT_SCHEMA.fields)], AUDIT_SCHEMA)


def csv_load_rerun(spark, source_dir):
    wh = fresh_warehouse(spark, "csv-rerun")
    run_feed_load(wh, read_feed(spark, source_dir))
    return _audit_frame(spark, run_feed_load(wh, read_feed(spark, source_dir)).counts)


def oltp_load_rerun(spark, source_dir):
    wh = fresh_warehouse(spark, "oltp-rerun")
    run_oltp_load(wh, read_oltp(spark, source_dir))
    return _audit_frame(spark, run_oltp_load(wh, read_oltp(spark, source_dir)).counts)


def csv_load_restart(spark, source_dir):
    wh = fresh_warehouse(spark, "csv-restart")
    run_feed_load(wh, read_feed(spark, source_dir), stop_before_facts=True)
    run_feed_load(wh, read_feed(spark, source_dir))
    return wh.table("fact_flight")


def csv_load_by_file(spark, source_dir):
    wh = fresh_warehouse(spark, "csv-by-file")
    run_feed_load(wh, read_feed(spark, source_dir), per_file=True)
    return wh.stored("fact_flight").select("flight_number", "source_file", "line_no", "flight_key")


# ---- operational rollups ----

def max_delay_per_flight(spark, source_dir):
    return E.max_delay_per_flight(read_source(spark, source_dir, "flight_delays"))


def latest_cancellation_per_flight(spark, source_dir):
    return E.latest_cancellation_per_flight(read_source(spark, source_dir, "flight_cancellations"))


def confirmed_passengers_per_flight(spark, source_dir):
    return E.confirmed_passengers_per_flight(read_source(spark, source_dir, "flights"),
                                             read_source(spark, source_dir, "bookings"))


def flight_master_join(spark, source_dir):
    t = read_oltp(spark, source_dir)
    return E.flight_master_join(t["flights"], t["airlines"], t["airports"]).select(
        "flight_id", "airline_code", "airline_name", "origin_code", "origin_name", "destination_code",
        "destination_name")


def _status_cancelled():
    return F.coalesce(F.upper(trim_unicode(F.col("status"))) == "CANCELLED", F.lit(False))


def cancellation_reconciliation(spark, source_dir):
    flights = read_source(spark, source_dir, "flights").select("flight_id", "status")
    records = read_source(spark, source_dir, "flight_cancellations").select("flight_id").distinct() \
        .withColumn("has_record", F.lit(True))
    out = flights.join(records, "flight_id", "left").select(
        "flight_id", "status", _status_cancelled().alias("status_cancelled"),
        F.coalesce(F.col("has_record"), F.lit(False)).alias("has_record"))
    return out.where(F.col("status_cancelled") != F.col("has_record"))


def booking_status_mix(spark, source_dir):
    bookings = read_source(spark, source_dir, "bookings")
    return bookings.groupBy("booking_status").agg(
        F.count(F.lit(1)).alias("bookings"), F.count_distinct("booking_ref").alias("booking_refs"),
        F.count_distinct("flight_id").alias("flights"))


def cancellation_reasons(spark, source_dir):
    flights = read_source(spark, source_dir, "flights").select("flight_id", _status_cancelled().alias("_sc"))
    records = read_source(spark, source_dir, "flight_cancellations").join(flights, "flight_id")
    per_flight = records.groupBy("reason_code", "flight_id").agg(F.count(F.lit(1)).alias("_n"), F.first("_sc").alias("_sc"))
    return per_flight.groupBy("reason_code").agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).alias("flights"), F.count_if(F.col("_sc")).alias("status_cancelled"))


# ---- reports over the full load ----

def _report(fn):
    def job(spark, source_dir):
        return fn(master_warehouse(spark, source_dir)[0])
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


airline_performance = _report(R.airline_performance)
airport_departure_performance = _report(R.airport_departure_performance)
route_performance = _report(R.route_performance)
top_delayed_routes = _report(R.top_delayed_routes)
daily_punctuality = _report(R.daily_punctuality)
monthly_airline_trend = _report(R.monthly_airline_trend)
airline_monthly_rank = _report(R.airline_monthly_rank)
weather_delay_impact = _report(R.weather_delay_impact)
route_passenger_volume = _report(R.route_passenger_volume)
fact_lineage = _report(R.fact_lineage)


def airline_on_time_curve(spark, source_dir):
    return R.airline_on_time_curve(daily_warehouse(spark, source_dir))


def flight_mart_export(spark, source_dir):
    return R.export_flight_mart(master_warehouse(spark, source_dir)[0], scratch_path(spark, "flight-mart"))


def overnight_flights(spark, source_dir):
    return R.overnight_flights(csv_warehouse(spark, source_dir)[0])


def _tables(wh):
    return {n: wh.table(n) for n in WAREHOUSE_TABLES}


def warehouse_not_null_check(spark, source_dir):
    wh = master_warehouse(spark, source_dir)[0]
    return Q.not_null_violations(spark, _tables(wh))


def warehouse_unique_check(spark, source_dir):
    wh = master_warehouse(spark, source_dir)[0]
    return Q.unique_violations(spark, _tables(wh))


def warehouse_orphan_check(spark, source_dir):
    wh = master_warehouse(spark, source_dir)[0]
    return Q.orphan_violations(spark, _tables(wh))


# An example of a caller's statement: how many flights of each year were cancelled or have recorded weather.
FACTS_BY_YEAR = """
SELECT date_key DIV 10000 AS year, count(*) AS flights, count_if(cancelled_flag) AS cancelled, count(weather_key) AS with_weather
FROM fact_flight
GROUP BY ALL
"""


def sql_report(spark, source_dir, statement: str = FACTS_BY_YEAR):
    return R.sql_report(master_warehouse(spark, source_dir)[0], statement)


# ---- approximate measures, network analytics and the risk model ----

def airline_delay_quantiles(spark, source_dir):
    from contrail.plans.network import airline_delay_quantiles as quantiles
    return quantiles(master_warehouse(spark, source_dir)[0])


def distinct_flight_numbers_approx(spark, source_dir, rsd: float = 0.01):
    """Lines and a HyperLogLog++ estimate of distinct flight numbers per airline code."""
    lines = _clean_lines(spark, source_dir).where(F.col("airline_code").isNotNull())
    return lines.groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("flight_number", rsd).alias("approx_numbers"))


def route_network_components(spark, source_dir):
    from contrail.plans.network import route_network_components as components
    return components(master_warehouse(spark, source_dir)[0])


def hub_reachability_hops(spark, source_dir):
    from contrail.plans.network import hub_reachability_hops as hops
    return hops(master_warehouse(spark, source_dir)[0])


def airport_traffic_rank(spark, source_dir):
    from contrail.plans.network import airport_traffic_rank as rank
    return rank(master_warehouse(spark, source_dir)[0])


def delay_risk_model(spark, source_dir, train_year: int = 2023, score_year: int = 2024, model_path: str | None = None):
    """Fit on one year of departed operational flights, save the model, reload it and score the next year.

    The model is saved at `model_path`, where nothing may be yet, or else in the session's shared folder.
    """
    from contrail.operators import risk_model as M

    rows = M.features(E.oltp_flight_extract(read_oltp(spark, source_dir))).checkpoint(eager=True)
    model = _saved(M.fit(rows.where(F.col("year") == train_year)), model_path or scratch_path(spark, "delay-risk-model"))
    return M.score(model, rows.where(F.col("year") == score_year))


def passenger_forecast(spark, source_dir, train_year: int = 2023, score_year: int = 2024, model_path: str | None = None):
    """Learn from one year's flights how bookings two weeks ahead turn into passengers, and forecast the next year's.

    The model is saved at `model_path`, where nothing may be yet, or else in the session's shared folder.
    """
    from contrail.operators import passenger_model as M

    flights, bookings = (read_source(spark, source_dir, name) for name in ("flights", "bookings"))
    year = F.year("scheduled_departure")
    model = _saved(M.fit(flights.where(year == train_year), bookings), model_path or scratch_path(spark, "passenger-model"))
    return M.forecast(model, flights.where(year == score_year), bookings)


def _saved(model, path: str):
    """The model as later jobs will find it: written to `path` and read back."""
    from pyspark.ml import PipelineModel

    model.write().save(path)
    return PipelineModel.load(path)
