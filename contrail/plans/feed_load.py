"""Loading the landing feed into the warehouse.

`plan_feed_load` computes everything a load will write (five dimension deltas,
the staged fact candidates with their outcome, the audit) against the
warehouse as it stands, checkpointing each piece; nothing is written.
`write_plan` then writes dimensions, quarantine and facts in that order.  The
same plan loads a whole feed as one unit, or each landing file as its own
unit in file-name order, exactly as if the files had been loaded one by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.config import FEED_ORDER, WEATHER_FIELDS
from contrail.functions.calendar import date_key
from contrail.operators import dimensions as D
from contrail.operators import facts as X
from contrail.operators.keys import assign_dense_keys, max_key, row_count
from contrail.plans.warehouse import UNIT, WITHDRAWN, Warehouse
from contrail.session import path_exists, scratch_table, shared_dir
from contrail.sources.feed import clean_feed, read_feed_csv

DIMENSIONS = ("dim_date", "dim_airline", "dim_airport", "dim_route", "dim_weather")
FACT_PAYLOAD = ("flight_date", "airline_code", "origin_airport", "destination_airport", "departure_time",
                 "arrival_time", "delay_minutes", "flight_duration_minutes", "cancelled_flag") + WEATHER_FIELDS


@dataclass
class LoadPlan:
    """A computed, not yet written load."""

    source: str
    batch: str
    deltas: dict[str, DataFrame]
    after: dict[str, DataFrame]
    staged: DataFrame | None
    facts: DataFrame | None
    counts: dict = field(default_factory=dict)
    dimension_unit: str | None = None  # under which its dimension rows are stored, the batch unless named
    files: DataFrame | None = None  # (unit) the landing files that it applies one by one

    @property
    def dimension_rows(self) -> int:
        return int(self.counts.get("dimension_rows", 0))

    def quarantine(self) -> DataFrame | None:
        if self.staged is None:
            return None
        return self.staged.where(F.col("outcome") == "rejected")


class MissingKeys(ValueError):
    """A load stopped before its first write, because some of its flights lack a date, airline or route."""

    def __init__(self, plan: LoadPlan, shown: int = 5):
        self.counts = {**plan.counts, "rows_loaded": 0, "dimension_rows": 0}
        self.rows = plan.quarantine().select(*[c for c in ("source_file", "line_no", "flight_id", "flight_number", "reason") if c in plan.staged.columns])
        first = "; ".join(", ".join(f"{k} {v}" for k, v in r.asDict().items() if v is not None) for r in self.rows.limit(shown).collect())
        super().__init__(f"{plan.counts['rejected']} flights of {plan.source} lack a key; nothing was written. The first: {first}")


def concurrently(tasks: dict) -> dict:
    """Run independent Spark actions from driver threads, so small jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def feed_dimension_deltas(state: dict[str, DataFrame], lines: DataFrame, one_unit: bool = False) -> tuple[dict, dict]:
    """Deltas of the five dimensions for cleaned feed lines (with load_unit), and each dimension after them.

    Date, airline, airport and weather deltas are independent and computed concurrently;
    routes follow, because they need the airport keys.
    """
    codes = lines.select(F.explode(F.array("origin_airport", "destination_airport")).alias("airport_code"), UNIT)
    deltas = concurrently({
        "dim_date": lambda: D.date_delta(
            state["dim_date"], lines.select(F.col("flight_date").alias("full_date"), UNIT), one_unit).checkpoint(eager=True),
        "dim_airline": lambda: D.airline_delta(
            state["dim_airline"],
            lines.select("airline_code", "airline_name", F.col("airline_country").alias("country"), *FEED_ORDER, UNIT),
            FEED_ORDER),
        "dim_airport": lambda: D.airport_placeholder_delta(state["dim_airport"], codes, one_unit),
        "dim_weather": lambda: D.weather_delta(state["dim_weather"], lines.select(*WEATHER_FIELDS, UNIT), one_unit=one_unit),
    })
    after = {name: D.with_units_after(state[name], deltas[name])
             for name in ("dim_date", "dim_airline", "dim_airport", "dim_weather")}
    pairs = lines.select(F.col("origin_airport").alias("origin_code"),
                         F.col("destination_airport").alias("destination_code"), UNIT)
    deltas["dim_route"] = D.route_delta(state["dim_route"], after["dim_airport"], pairs, one_unit)
    after["dim_route"] = D.with_units_after(state["dim_route"], deltas["dim_route"])
    return deltas, after


def feed_line_keys(rows: DataFrame, after: dict[str, DataFrame]) -> DataFrame:
    """Attach date, airline, airport, route and weather keys to cleaned feed rows (NULL where unresolved)."""
    keyed = rows.withColumn("date_key", F.when(F.col("flight_date").isNotNull(), date_key(F.col("flight_date"))))
    keyed = X.attach_airline_key(keyed, after["dim_airline"])
    keyed = X.attach_route_keys(keyed, after["dim_airport"], after["dim_route"], "origin_airport", "destination_airport")
    return X.attach_weather_key(keyed, after["dim_weather"])


def missing_key() -> F.Column:
    """Why a keyed feed line can't be a fact, NULL if it can."""
    return (F.when(F.col("flight_date").isNull(), F.lit("no_date"))
            .when(F.col("airline_key").isNull(), F.lit("no_airline"))
            .when(F.col("origin_airport").isNull() | F.col("destination_airport").isNull() | F.col("route_key").isNull(),
                  F.lit("no_route")))


def feed_facts(keyed: DataFrame) -> DataFrame:
    """Keyed feed lines in the shape of stored facts, still without a key of their own."""
    return keyed.select(
        "flight_number", "date_key", "airline_key", "route_key", "weather_key", "departure_time", "arrival_time",
        "delay_minutes", "flight_duration_minutes", F.lit(None).cast("int").alias("passenger_count"),
        "cancelled_flag", F.lit("csv").alias("source"), "source_file", "line_no",
        F.lit(None).cast("long").alias("flight_id"), UNIT)


def warehouse_state(wh: Warehouse, batch: str) -> tuple[dict[str, DataFrame], str]:
    """The warehouse tables as `batch` is planned on them, and the unit under which to store its new dimension rows.

    Facts of an earlier, stopped attempt at the batch are left out, to be replaced.  So are its dimension rows
    while nothing refers to them: the new attempt writes them again.  Once another load uses their keys
    they stay, and the attempt adds only what is missing, under a name of its own.
    """
    kept = _in_use(wh, batch)
    state = {name: wh.table(name, [] if kept else [batch]) for name in DIMENSIONS}
    state["fact_flight"] = wh.table("fact_flight", [batch])
    return state, f"{batch}-{uuid.uuid4().hex[:8]}" if kept else batch


def _in_use(wh: Warehouse, batch: str) -> bool:
    """Whether rows of other loads refer to dimension rows that a stopped attempt at `batch` wrote."""
    references = [("dim_airline", "airline_key", "fact_flight", "airline_key"), ("dim_route", "route_key", "fact_flight", "route_key"),
                  ("dim_weather", "weather_key", "fact_flight", "weather_key"),
                  ("dim_airport", "airport_key", "dim_route", "origin_airport_key"),
                  ("dim_airport", "airport_key", "dim_route", "destination_airport_key")]
    for parent, key, child, reference in references:
        if path_exists(wh.spark, f"{wh.path(parent)}/{UNIT}={batch}"):
            own = wh.stored(parent).where(F.col(UNIT) == batch).select(F.col(key).alias("_key"))
            if not wh.stored(child, [batch]).join(own, F.col(reference) == F.col("_key"), "left_semi").isEmpty():
                return True
    return False


def plan_feed_load(wh: Warehouse, lines: DataFrame, batch: str, source: str = "csv",
                   identity: Sequence[str] = X.FLIGHT_IDENTITY, files: DataFrame | None = None) -> LoadPlan:
    """Compute a feed load of cleaned `lines` (each tagged with its load_unit) into `wh`; nothing is written.

    `batch` names the write: the warehouse is read without any earlier rows of
    that batch, so re-planning an interrupted batch reproduces it exactly.  `files` names
    the load units when there are several.
    """
    shared_dir(wh.spark)
    state, dimension_unit = warehouse_state(wh, batch)
    extracted = lines.count()
    if extracted == 0:
        return LoadPlan(source, batch, {}, {}, None, None,
                        {"rows_extracted": 0, "skipped_existing": 0, "skipped_duplicate": 0, "rejected": 0,
                         "rows_loaded": 0, "dimension_rows": 0})
    deltas, after = feed_dimension_deltas(state, lines, one_unit=files is None)
    # Reduce to one candidate per flight and unit first, then drop flights already loaded:
    # the join moves distinct flights, not lines, so a hot number costs one row per task.
    dated = lines.withColumn("date_key", F.when(F.col("flight_date").isNotNull(), date_key(F.col("flight_date"))))
    candidates = X.first_candidates(dated, FEED_ORDER, FACT_PAYLOAD, identity)
    candidates = X.mark_known(candidates, state["fact_flight"], identity)
    fresh = candidates.where(~F.col("_known"))
    staged = X.tag_outcomes(feed_line_keys(fresh, after).withColumn("reason", missing_key()), files is None, identity)
    staged = staged.unionByName(candidates.where(F.col("_known")).withColumn("outcome", F.lit("known")),
                                allowMissingColumns=True).checkpoint(eager=True)
    counts = X.outcome_counts(staged, extracted)
    start = max_key(state["fact_flight"], "flight_key")
    facts = assign_dense_keys(
        feed_facts(staged.where(F.col("outcome") == "loaded")),
        "flight_key", [F.col(UNIT).asc(), *[F.col(c).asc_nulls_first() for c in identity]], start_after=start, key_type="long")
    counts["dimension_rows"] = sum(row_count(d) for d in deltas.values())
    return LoadPlan(source, batch, deltas, after, staged, facts, counts, dimension_unit, files)


def write_plan(wh: Warehouse, plan: LoadPlan, stop_before_facts: bool = False, on_missing_key: str = "quarantine") -> None:
    """Write a computed plan: dimensions (parents first), quarantine, then facts, then the log entry.

    Facts are stored under the plan's batch, which is what a re-planned batch replaces.  Flights without a
    date, airline or route go to the quarantine, or with on_missing_key="fail" raise an error before any write.
    """
    if on_missing_key not in ("quarantine", "fail"):
        raise ValueError(f"on_missing_key is 'quarantine' or 'fail', not {on_missing_key!r}")
    if on_missing_key == "fail" and plan.counts["rejected"]:
        raise MissingKeys(plan)

    def put(name, rows, unit=plan.batch):
        wh.write(name, rows.withColumn(UNIT, F.lit(unit)))

    def put_dim(name):
        delta = plan.deltas.get(name)
        if delta is not None and row_count(delta) > 0:
            put(name, delta, plan.dimension_unit or plan.batch)

    def put_rejected():
        rejected = plan.quarantine()
        if rejected is not None and not rejected.isEmpty():
            keep = [c for c in ("source_file", "line_no", "flight_id", "flight_number", "reason") if c in rejected.columns]
            put("_quarantine", rejected.select(*keep))

    # Parents first: the dimensions no other dimension refers to (and the quarantine, which
    # nothing refers to), together; then routes, which refer to airports; then facts.
    tasks = {name: (lambda n=name: put_dim(n)) for name in ("dim_date", "dim_airline", "dim_airport", "dim_weather")}
    concurrently({**tasks, "_quarantine": put_rejected})
    put_dim("dim_route")
    if stop_before_facts:
        return
    if plan.facts is not None and row_count(plan.facts) > 0:
        put("fact_flight", plan.facts)
    wh.record(plan.source, plan.batch, "ok", plan.counts, files=plan.files)


def run_feed_load(wh: Warehouse, raw_lines: DataFrame, per_file: bool = False,
                  stop_before_facts: bool = False, source: str = "csv", batch: str | None = None,
                  identity: Sequence[str] = X.FLIGHT_IDENTITY, on_missing_key: str = "quarantine") -> LoadPlan:
    """Load feed lines (null tokens resolved) into `wh`.

    With per_file, each landing file is its own load unit, applied in file-name
    order; files already loaded are skipped.  Otherwise the whole input is one run.
    `identity` names the fact columns that tell flights apart: a flight number loads once ever,
    with ("flight_number", "date_key") once a day.
    """
    lines = clean_feed(raw_lines)
    batch = batch or wh.next_run(source)
    if not wh.log().where(F.col("source") == WITHDRAWN).isEmpty():
        lines = lines.join(wh.finished_files(WITHDRAWN), F.col("source_file") == F.col("unit"), "left_anti")
    if per_file:
        done = wh.finished_files(source)
        lines = lines.join(done, lines["source_file"] == done["unit"], "left_anti").withColumn(UNIT, F.col("source_file"))
    else:
        lines = lines.withColumn(UNIT, F.lit(batch))
    # The source is read and cleaned once; each step of the load then reads the columns it needs.
    with scratch_table(lines, "feed-lines") as lines:
        files = lines.select(F.col(UNIT).alias("unit")).distinct() if per_file else None
        plan = plan_feed_load(wh, lines, batch, source, identity, files)
        if plan.counts["rows_extracted"]:
            write_plan(wh, plan, stop_before_facts, on_missing_key)
    return plan


def run_feed_csv_load(wh: Warehouse, paths: str | list[str], **options) -> LoadPlan:
    """Load raw landing CSV files straight into `wh`, with the options of `run_feed_load`."""
    return run_feed_load(wh, read_feed_csv(wh.spark, paths), **options)
