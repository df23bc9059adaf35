"""Fact staging: key lookups, keep-first per flight number, outcome tagging.

A flight is identified by its trimmed flight number alone (NULL is one
number), so a number loads once ever; a caller may name more fact columns, such as
`date_key`, to tell flights apart.  Within a load, each unit offers the
first row of every flight it carries; a flight loads from the earliest unit
whose candidate has every required key, later units then skip it as existing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.config import WEATHER_FIELDS
from contrail.operators.dedup import first_per_key
from contrail.operators.keys import row_count
from contrail.operators.lookups import bounded_broadcast
from contrail.plans.warehouse import UNIT

#: Fact columns that tell flights apart unless a load names others.
FLIGHT_IDENTITY = ("flight_number",)


def same_flight(rows: DataFrame, others: DataFrame, identity: Sequence[str], prefix: str) -> Column:
    """Whether a row of `rows` is the flight that `others` names in its prefixed columns; NULL equals NULL."""
    return reduce(and_, [rows[c].eqNullSafe(others[prefix + c]) for c in identity])


def mark_known(candidates: DataFrame, facts: DataFrame, identity: Sequence[str] = FLIGHT_IDENTITY) -> DataFrame:
    """Add `_known`: whether the candidate's flight is already a fact."""
    known = (facts.select(*[F.col(c).alias(f"_k_{c}") for c in identity]).distinct()
             .withColumn("_known", F.lit(True)).checkpoint(eager=True))
    joined = candidates.join(bounded_broadcast(known), same_flight(candidates, known, identity, "_k_"), "left")
    return joined.drop(*[f"_k_{c}" for c in identity]).withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))


def attach_airline_key(df: DataFrame, airlines_after: DataFrame) -> DataFrame:
    """airline_key of airline_code (exact), visible only once its introducing unit has loaded."""
    dim = bounded_broadcast(airlines_after.select(
        F.col("airline_code").alias("_al_code"), F.col("airline_key").alias("_al_key"), F.col("_avail").alias("_al_avail")),
        rows=row_count(airlines_after))
    joined = df.join(dim, df["airline_code"] == dim["_al_code"], "left")
    visible = F.col("_al_avail").isNull() | (F.col("_al_avail") <= F.col(UNIT))
    return joined.withColumn("airline_key", F.when(visible, F.col("_al_key"))).drop("_al_code", "_al_key", "_al_avail")


def attach_route_keys(df: DataFrame, airports_after: DataFrame, routes_after: DataFrame,
                      origin: str, destination: str) -> DataFrame:
    """origin/destination airport keys of two code columns, and the route_key of that pair."""
    codes = bounded_broadcast(airports_after.select("airport_code", "airport_key"), rows=row_count(airports_after))
    o = codes.select(F.col("airport_code").alias("_o_code"), F.col("airport_key").alias("origin_airport_key"))
    d = codes.select(F.col("airport_code").alias("_d_code"), F.col("airport_key").alias("destination_airport_key"))
    r = bounded_broadcast(routes_after.select(
        F.col("origin_airport_key").alias("_r_o"), F.col("destination_airport_key").alias("_r_d"), "route_key"),
        rows=row_count(routes_after))
    out = (df.join(o, df[origin] == o["_o_code"], "left")
             .join(d, df[destination] == d["_d_code"], "left"))
    out = out.join(r, (out["origin_airport_key"] == r["_r_o"]) & (out["destination_airport_key"] == r["_r_d"]), "left")
    return out.drop("_o_code", "_d_code", "_r_o", "_r_d")


def attach_weather_key(df: DataFrame, weather_after: DataFrame) -> DataFrame:
    """weather_key of the five-field reading, matched null-safely; NULL for an all-NULL reading."""
    fields = list(WEATHER_FIELDS)
    dim = bounded_broadcast(weather_after.select(*[F.col(f).alias(f"_w_{f}") for f in fields],
                                                 F.col("weather_key").alias("_w_key")), rows=row_count(weather_after))
    # Rows without any reading have no key by definition; they skip the join, so a flood
    # of such rows never becomes one hot join key.
    all_null = F.coalesce(*[F.col(f).cast("string") for f in fields]).isNull()
    blank, present = df.where(all_null), df.where(~all_null)
    cond = None
    for f in fields:
        term = present[f].eqNullSafe(dim[f"_w_{f}"])
        cond = term if cond is None else cond & term
    keyed = present.join(dim, cond, "left").drop(*[f"_w_{f}" for f in fields]).withColumnRenamed("_w_key", "weather_key")
    return keyed.unionByName(blank.withColumn("weather_key", F.lit(None).cast("int")))


def first_candidates(rows: DataFrame, order: Sequence[str], payload: Sequence[str],
                     identity: Sequence[str] = FLIGHT_IDENTITY) -> DataFrame:
    """The first row of every flight and load_unit in `order`, with `_lines`, the rows it stands for."""
    return first_per_key(rows, [*identity, UNIT], order, [*payload, "flight_number"], count_as="_lines")


def tag_outcomes(candidates: DataFrame, single_unit: bool = False, identity: Sequence[str] = FLIGHT_IDENTITY) -> DataFrame:
    """Mark each candidate loaded (earliest valid unit of its flight), rejected, or later (skipped as existing).

    Candidates carry `reason` (NULL when valid).  A rejected candidate is one
    whose unit comes before the flight's loading unit, or whose flight never loads.
    With a single unit every flight has one candidate, so validity decides alone.
    """
    if single_unit:
        return candidates.withColumn(
            "outcome", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")))
    loads = (candidates.where(F.col("reason").isNull())
             .groupBy(*[F.col(c).alias(f"_l_{c}") for c in identity]).agg(F.min(UNIT).alias("_load_unit")))
    joined = (candidates.join(loads, same_flight(candidates, loads, identity, "_l_"), "left")
              .drop(*[f"_l_{c}" for c in identity]))
    outcome = (F.when(F.col("_load_unit").isNotNull() & (F.col(UNIT) > F.col("_load_unit")), F.lit("later"))
               .when(F.col(UNIT) == F.col("_load_unit"), F.lit("loaded"))
               .otherwise(F.lit("rejected")))
    return joined.withColumn("outcome", outcome).drop("_load_unit")


def outcome_counts(staged: DataFrame, extracted: int) -> dict:
    """Audit counts of a load: every extracted row is existing, duplicate, rejected or loaded.

    Candidates of numbers already loaded (`known`) or loaded by an earlier unit (`later`)
    stand for existing rows; other candidates stand for themselves plus duplicates.
    """
    skipped = F.col("outcome").isin("later", "known")
    row = staged.agg(
        F.coalesce(F.sum(F.when(skipped, F.col("_lines"))), F.lit(0)).alias("later"),
        F.coalesce(F.sum(F.when(~skipped, F.col("_lines") - 1)), F.lit(0)).alias("dups"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.count_if(F.col("outcome") == "loaded").alias("loaded"),
    ).first()
    return {
        "rows_extracted": int(extracted),
        "skipped_existing": int(row["later"]),
        "skipped_duplicate": int(row["dups"]),
        "rejected": int(row["rejected"]),
        "rows_loaded": int(row["loaded"]),
    }
