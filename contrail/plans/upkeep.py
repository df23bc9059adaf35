"""Upkeep of a loaded warehouse: merge members stored twice, and take faulty landing files back out.

Every table is replaced in one step, children before parents, so a stopped job leaves no row that names a missing one,
and running it again finishes the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.config import FEED_ORDER
from contrail.operators import dimensions as D
from contrail.operators.facts import first_candidates, mark_known
from contrail.operators.keys import assign_dense_keys, max_key, row_count
from contrail.operators.lookups import bounded_broadcast
from contrail.plans.feed_load import DIMENSIONS, FACT_PAYLOAD, feed_facts, feed_line_keys, missing_key
from contrail.plans.warehouse import UNIT, WITHDRAWN, Warehouse
from contrail.session import shared_dir
from contrail.sources.feed import clean_feed


def _kept(rows: DataFrame, key: str, *same: str) -> DataFrame:
    """(old, kept): for every key, the smallest key among the rows that are equal in `same`."""
    least = rows.groupBy(*same).agg(F.min(key).alias("kept"))
    return bounded_broadcast(rows.join(least, list(same)).select(F.col(key).alias("old"), "kept").checkpoint(eager=True))


def _renamed(rows: DataFrame, column: str, kept: DataFrame) -> DataFrame:
    """`rows` with the keys in `column` replaced by those kept."""
    return rows.join(kept, F.col(column) == F.col("old")).withColumn(column, F.col("kept")).drop("old", "kept")


def merge_members(wh: Warehouse) -> DataFrame:
    """Make one row of airlines, and of airports, whose codes differ only in case: the one with the smallest key.

    Routes and facts then name the rows that stay, and routes that became equal are one.  Returns (table_name, old_key, kept_key, facts) for
    every row that the three dimensions had, with the facts that now use it.
    """
    shared_dir(wh.spark)
    airlines = _kept(wh.table("dim_airline").select("airline_key", F.lower("airline_code").alias("code")), "airline_key", "code")
    airports = _kept(wh.table("dim_airport").select("airport_key", F.lower("airport_code").alias("code")), "airport_key", "code")
    ends = ["origin_airport_key", "destination_airport_key"]
    moved = _renamed(_renamed(wh.stored("dim_route"), ends[0], airports), ends[1], airports).checkpoint(eager=True)
    routes = _kept(moved, "route_key", *ends)
    merged = {"dim_airline": airlines, "dim_airport": airports, "dim_route": routes}
    changed = {name for name, kept in merged.items() if not kept.where("old != kept").isEmpty()}
    if changed & {"dim_airline", "dim_route"}:
        wh.replace("fact_flight", _renamed(_renamed(wh.stored("fact_flight"), "airline_key", airlines), "route_key", routes))
    if changed & {"dim_airport", "dim_route"}:
        wh.replace("dim_route", moved.join(routes.where("old = kept"), F.col("route_key") == F.col("old"), "left_semi"))
    for name, key in (("dim_airline", "airline_key"), ("dim_airport", "airport_key")):
        if name in changed:
            wh.replace(name, wh.stored(name).join(merged[name].where("old = kept"), F.col(key) == F.col("old"), "left_semi"))

    used = wh.table("fact_flight").groupBy("airline_key", "route_key").agg(F.count(F.lit(1)).alias("n")).join(bounded_broadcast(wh.table("dim_route")), "route_key")
    uses = {"dim_airline": F.array("airline_key"), "dim_airport": F.array_distinct(F.array(*ends)), "dim_route": F.array("route_key")}
    counts = used.select("n", F.explode(F.array(*[F.struct(F.lit(t).alias("table_name"), keys.alias("keys")) for t, keys in uses.items()])).alias("use"))
    counts = counts.select("n", "use.table_name", F.explode("use.keys").alias("old")).groupBy("table_name", "old").agg(F.sum("n").alias("facts"))
    rows = [kept.withColumn("table_name", F.lit(name)) for name, kept in merged.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).join(counts, ["table_name", "old"], "left").select(
        "table_name", F.col("old").alias("old_key"), F.col("kept").alias("kept_key"), F.coalesce("facts", F.lit(0)).cast("long").alias("facts"))


def withdraw_files(wh: Warehouse, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Remove the facts of the landing files named in `files` (column `unit`), and load what the others say about flights without a fact.

    `lines` are the feed lines, null tokens resolved.  Keys are looked up in the dimensions as they are; these don't change.  Later loads skip
    the files.  Returns the stored facts with `reloaded`: whether this call loaded them.
    """
    shared_dir(wh.spark)
    files = bounded_broadcast(files.select("unit").distinct())
    facts, batch = wh.stored("fact_flight"), wh.next_run(WITHDRAWN)
    staying = facts.join(files, F.col("source_file") == F.col("unit"), "left_anti").checkpoint(eager=True)
    left = clean_feed(lines).join(files, F.col("source_file") == F.col("unit"), "left_anti").withColumn(UNIT, F.lit(batch))
    free = mark_known(first_candidates(left, FEED_ORDER, FACT_PAYLOAD), staying).where(~F.col("_known"))
    keyed = feed_line_keys(free, {name: D.as_loaded(wh.table(name)) for name in DIMENSIONS}).where(missing_key().isNull())
    new = assign_dense_keys(feed_facts(keyed), "flight_key", ["flight_number"], start_after=max_key(facts, "flight_key"), key_type="long")
    if row_count(new) or row_count(staying) < row_count(facts):
        wh.replace("fact_flight", staying.unionByName(new))
        wh.record(WITHDRAWN, batch, "ok", {"rows_loaded": row_count(new)}, files=files)
    return wh.stored("fact_flight").withColumn("reloaded", F.col(UNIT) == batch)
