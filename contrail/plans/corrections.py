"""Corrections of stored warehouse rows: late measures of facts, and real attributes of placeholder airports.

Keys never change and no row comes or goes, so whatever refers to a row stays right.  A table with changed
rows is replaced in one step: a stopped correction leaves the old table, and one that finds nothing to change writes nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.config import PLACEHOLDER_COUNTRY, PLACEHOLDER_NAME_SUFFIX
from contrail.operators.dedup import first_per_key
from contrail.operators.extract import is_cancelled, oltp_flight_extract
from contrail.operators.lookups import bounded_broadcast
from contrail.plans.warehouse import Warehouse
from contrail.schemas import SURROGATE_KEYS
from contrail.session import shared_dir


def correct_rows(wh: Warehouse, name: str, values: DataFrame) -> DataFrame:
    """The table `name` after its rows took the `values` given for them, with `updated`: whether a row changed.

    `values` holds the table's surrogate key, unique, and some of its columns; rows that it doesn't name stay as they are.
    """
    shared_dir(wh.spark)
    key = SURROGATE_KEYS[name]
    stored = wh.stored(name)
    columns = [c for c in values.columns if c != key]
    new = values.select(key, *[F.col(c).cast(stored.schema[c].dataType).alias(f"_{c}") for c in columns])
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    changed = stored.select(key, *columns).join(new, key).where(differs).drop(*columns).withColumn("updated", F.lit(True)).checkpoint(eager=True)
    if not changed.isEmpty():
        rows = stored.join(bounded_broadcast(changed), key, "left")
        wh.replace(name, rows.withColumns({c: F.when(F.col("updated"), F.col(f"_{c}")).otherwise(F.col(c)) for c in columns}))
    table = wh.table(name)
    flags = bounded_broadcast(changed.select(key, "updated"))
    return table.join(flags, key, "left").select(*table.columns, F.coalesce("updated", F.lit(False)).alias("updated"))


def refresh_facts(wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """The facts after those of the operational source took the delay, passengers and cancellation that `tables` now give.

    A fact belongs to the operational flight that it was loaded from.  If that is gone, the fact stays as it is.
    """
    facts = wh.stored("fact_flight").where("flight_id IS NOT NULL").select("flight_key", "flight_id")
    flights = tables["flights"].join(facts.select("flight_id"), "flight_id", "left_semi")
    now = oltp_flight_extract({**tables, "flights": flights}).select(
        "flight_id", "delay_minutes", "passenger_count", is_cancelled().alias("cancelled_flag"))
    return correct_rows(wh, "fact_flight", facts.join(now, "flight_id").drop("flight_id"))


def backfill_airports(wh: Warehouse, airports: DataFrame) -> DataFrame:
    """dim_airport after its placeholders took name, city and country from the airport master, by exact code.

    Where the master has a code several times, the named row with the smallest id counts.
    """
    code = F.col("airport_code")
    placeholders = wh.table("dim_airport").where(
        (F.col("airport_name") == F.concat(code, F.lit(PLACEHOLDER_NAME_SUFFIX))) & (F.col("city") == code) & (F.col("country") == PLACEHOLDER_COUNTRY))
    named = first_per_key(airports.where("airport_code IS NOT NULL AND airport_name IS NOT NULL"), ["airport_code"], ["airport_id"],
                          ["airport_name", "city", "country"])
    return correct_rows(wh, "dim_airport", placeholders.select("airport_key", "airport_code").join(named, "airport_code")
                        .select("airport_key", "airport_name", "city", "country"))
