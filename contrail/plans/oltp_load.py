"""Loading the operational flights into the warehouse.

The extract is computed in Spark from the six tables.  Dates come from the
flights kept by the extract; airlines and airports from the masters, used or
not; routes from the extract's airport pairs.  Facts skip flight numbers
already loaded, then keep the smallest flight_id per number, then quarantine
candidates missing a date, airline or route key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.calendar import date_key
from contrail.functions.cleaning import trim_unicode
from contrail.operators import dimensions as D
from contrail.operators import facts as X
from contrail.operators.extract import is_cancelled, oltp_flight_extract
from contrail.operators.keys import assign_dense_keys, max_key, row_count
from contrail.plans.feed_load import LoadPlan, concurrently, warehouse_state, write_plan
from contrail.session import shared_dir
from contrail.plans.warehouse import UNIT, Warehouse

_PAYLOAD = ("scheduled_departure", "airline_code", "origin_code", "destination_code", "actual_departure",
            "actual_arrival", "flight_status", "delay_minutes", "calculated_duration", "passenger_count",
            "cancellation_id")


def oltp_dimension_deltas(state: dict, tables: dict, extract: DataFrame, unit: str) -> tuple[dict, dict]:
    """Date, airline and airport deltas (computed concurrently), then routes, which need airport keys."""
    after = {}
    airlines = tables["airlines"].withColumn(UNIT, F.lit(unit))
    airports = tables["airports"].withColumn(UNIT, F.lit(unit))
    deltas = concurrently({
        "dim_date": lambda: D.date_delta(
            state["dim_date"], extract.select(F.to_date("scheduled_departure").alias("full_date"), UNIT), one_unit=True
        ).checkpoint(eager=True),
        "dim_airline": lambda: D.airline_delta(state["dim_airline"], airlines, ["airline_id"]),
        "dim_airport": lambda: D.airport_master_delta(state["dim_airport"], airports),
    })
    for name in ("dim_date", "dim_airline", "dim_airport"):
        after[name] = D.with_units_after(state[name], deltas[name])
    deltas["dim_route"] = D.route_delta(state["dim_route"], after["dim_airport"],
                                        extract.select("origin_code", "destination_code", UNIT), one_unit=True)
    after["dim_route"] = D.with_units_after(state["dim_route"], deltas["dim_route"])
    return deltas, after


def _reason() -> F.Column:
    return (F.when(F.col("date_key").isNull(), F.lit("no_date"))
            .when(F.col("airline_key").isNull(), F.lit("no_airline"))
            .when(F.col("route_key").isNull(), F.lit("no_route")))


def plan_oltp_load(wh: Warehouse, tables: dict[str, DataFrame], unit: str, source: str = "oltp",
                   identity: Sequence[str] = X.FLIGHT_IDENTITY) -> LoadPlan:
    """Compute an operational load into `wh` as one unit; nothing is written."""
    shared_dir(wh.spark)
    state, dimension_unit = warehouse_state(wh, unit)
    extract = oltp_flight_extract(tables).withColumn(UNIT, F.lit(unit)).checkpoint(eager=True)
    extracted = extract.count()
    if extracted == 0:
        return LoadPlan(source, unit, {}, {}, None, None,
                        {"rows_extracted": 0, "skipped_existing": 0, "skipped_duplicate": 0, "rejected": 0,
                         "rows_loaded": 0, "dimension_rows": 0})
    deltas, after = oltp_dimension_deltas(state, tables, extract, unit)
    rows = extract.withColumn("flight_number", trim_unicode(F.col("flight_number"))).withColumn(
        "date_key", F.when(F.col("scheduled_departure").isNotNull(), date_key(F.to_date("scheduled_departure"))))
    candidates = X.first_candidates(rows, ["flight_id"], [*_PAYLOAD, "date_key"], identity)
    candidates = X.mark_known(candidates, state["fact_flight"], identity)
    keyed = X.attach_airline_key(candidates.where(~F.col("_known")), after["dim_airline"])
    keyed = X.attach_route_keys(keyed, after["dim_airport"], after["dim_route"], "origin_code", "destination_code")
    staged = X.tag_outcomes(keyed.withColumn("reason", _reason()), single_unit=True)
    staged = staged.unionByName(candidates.where(F.col("_known")).withColumn("outcome", F.lit("known")),
                                allowMissingColumns=True).checkpoint(eager=True)
    counts = X.outcome_counts(staged, extracted)
    start = max_key(state["fact_flight"], "flight_key")
    facts = assign_dense_keys(
        staged.where(F.col("outcome") == "loaded").select(
            "flight_number", "date_key", "airline_key", "route_key", F.lit(None).cast("int").alias("weather_key"),
            F.col("actual_departure").alias("departure_time"), F.col("actual_arrival").alias("arrival_time"),
            "delay_minutes", F.col("calculated_duration").alias("flight_duration_minutes"),
            F.col("passenger_count").cast("int").alias("passenger_count"), is_cancelled().alias("cancelled_flag"),
            F.lit("oltp").alias("source"), F.lit(None).cast("string").alias("source_file"),
            F.lit(None).cast("long").alias("line_no"), "flight_id", UNIT),
        "flight_key", [F.col(c).asc_nulls_first() for c in identity], start_after=start, key_type="long")
    counts["dimension_rows"] = sum(row_count(d) for d in deltas.values())
    return LoadPlan(source, unit, deltas, after, staged, facts, counts, dimension_unit)


def run_oltp_load(wh: Warehouse, tables: dict[str, DataFrame], source: str = "oltp",
                  identity: Sequence[str] = X.FLIGHT_IDENTITY, on_missing_key: str = "quarantine") -> LoadPlan:
    """Load the operational flights into `wh`; stops before any write when nothing is extracted."""
    plan = plan_oltp_load(wh, tables, wh.next_run(source), source, identity)
    if plan.counts["rows_extracted"] == 0:
        return plan
    write_plan(wh, plan, on_missing_key=on_missing_key)
    return plan
