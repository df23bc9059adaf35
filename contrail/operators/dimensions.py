"""Dimension maintenance: new members only, first-seen attributes, stable keys.

Every builder takes the dimension as it stands (`existing`) and candidate rows
that carry `load_unit`, the load that presents them.  A member is introduced
by the earliest unit that presents it; members already in the dimension keep
their row and key.  New keys continue above the current maximum, numbered by
(introducing unit, business key), which for a single load is plain business-key
order.  Builders return only the delta, with its keys and load unit.  With `one_unit`,
the caller says that all candidate rows carry the same load unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.config import PLACEHOLDER_COUNTRY, PLACEHOLDER_NAME_SUFFIX, WEATHER_FIELDS
from contrail.functions.calendar import calendar_columns
from contrail.operators.dedup import first_per_key
from contrail.operators.keys import assign_dense_keys, max_key, row_count
from contrail.operators.lookups import bounded_broadcast
from contrail.plans.warehouse import UNIT


def new_members(candidates: DataFrame, existing: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Candidates whose business key is not in the dimension (`<=>` when null_safe, else `=`)."""
    keys = list(keys)
    if not null_safe:
        return candidates.join(existing.select(*keys).distinct(), keys, "left_anti")
    right = existing.select(*[F.col(k).alias(f"_nm_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        term = candidates[k].eqNullSafe(right[f"_nm_{k}"])
        cond = term if cond is None else cond & term
    return candidates.join(right, cond, "left_anti")


def _introduced(rows: DataFrame, keys: Sequence[str], one_unit: bool) -> DataFrame:
    """Distinct `keys` with the earliest load unit that presents them; with `one_unit`, all rows carry the same.

    The smallest of texts is found by sorting all rows, so it is only looked for where units differ; repeats alone are dropped by hashing.
    """
    if one_unit:
        return rows.select(*keys, UNIT).distinct()
    return rows.groupBy(*keys).agg(F.min(UNIT).alias(UNIT))


def _keyed(delta: DataFrame, existing: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    start = max_key(existing, key)
    return assign_dense_keys(delta, key, [F.col(UNIT).asc_nulls_first(), *order], start_after=start)


def date_delta(existing: DataFrame, dates: DataFrame, one_unit: bool = False) -> DataFrame:
    """New dim_date rows for the non-null `full_date` values of `dates` (no calendar spine)."""
    firsts = _introduced(dates.where(F.col("full_date").isNotNull()), ["full_date"], one_unit)
    rows = firsts.select(*calendar_columns(F.col("full_date")), UNIT)
    return new_members(rows, existing, ["date_key"])


def airline_delta(existing: DataFrame, rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """New dim_airline rows: per non-null code, the first row in `order` that has a name.

    `rows` carries airline_code, airline_name, country, `order` columns and load_unit.
    """
    named = rows.where(F.col("airline_code").isNotNull() & F.col("airline_name").isNotNull())
    firsts = first_per_key(named, ["airline_code"], order, ["airline_name", "country", UNIT])
    delta = new_members(firsts.select("airline_code", "airline_name", "country", UNIT), existing, ["airline_code"])
    return _keyed(delta, existing, "airline_key", ["airline_code"])


def airport_placeholder_delta(existing: DataFrame, codes: DataFrame, one_unit: bool = False) -> DataFrame:
    """New placeholder dim_airport rows for non-null `airport_code` values seen in flights."""
    firsts = _introduced(codes.where(F.col("airport_code").isNotNull()), ["airport_code"], one_unit)
    delta = new_members(firsts, existing, ["airport_code"]).select(
        "airport_code",
        F.concat(F.col("airport_code"), F.lit(PLACEHOLDER_NAME_SUFFIX)).alias("airport_name"),
        F.col("airport_code").alias("city"),
        F.lit(PLACEHOLDER_COUNTRY).alias("country"),
        UNIT,
    )
    return _keyed(delta, existing, "airport_key", ["airport_code"])


def airport_master_delta(existing: DataFrame, airports: DataFrame) -> DataFrame:
    """New dim_airport rows from the airport master: per code, the named row with the smallest id."""
    named = airports.where(F.col("airport_code").isNotNull() & F.col("airport_name").isNotNull())
    firsts = first_per_key(named, ["airport_code"], ["airport_id"], ["airport_name", "city", "country", UNIT])
    delta = new_members(firsts.drop("airport_id"), existing, ["airport_code"])
    return _keyed(delta, existing, "airport_key", ["airport_code"])


def route_delta(existing: DataFrame, airports_after: DataFrame, pairs: DataFrame, one_unit: bool = False) -> DataFrame:
    """New directed dim_route rows for (origin_code, destination_code) pairs whose airports both have keys."""
    firsts = _introduced(pairs.where(F.col("origin_code").isNotNull() & F.col("destination_code").isNotNull()),
                         ["origin_code", "destination_code"], one_unit)
    codes = bounded_broadcast(airports_after.select("airport_code", "airport_key"), rows=row_count(airports_after))
    o = codes.select(F.col("airport_code").alias("origin_code"), F.col("airport_key").alias("origin_airport_key"))
    d = codes.select(F.col("airport_code").alias("destination_code"), F.col("airport_key").alias("destination_airport_key"))
    keyed = firsts.join(o, "origin_code").join(d, "destination_code")
    keyed = _introduced(keyed, ["origin_airport_key", "destination_airport_key"], one_unit)
    delta = new_members(keyed, existing, ["origin_airport_key", "destination_airport_key"])
    return _keyed(delta, existing, "route_key", ["origin_airport_key", "destination_airport_key"])


def weather_delta(existing: DataFrame, readings: DataFrame, null_safe: bool = True, one_unit: bool = False) -> DataFrame:
    """New dim_weather rows for distinct reading tuples; a tuple of five NULLs is not a reading."""
    fields = list(WEATHER_FIELDS)
    present = readings.dropna(how="all", subset=fields)
    firsts = _introduced(present, fields, one_unit)
    delta = new_members(firsts, existing, fields, null_safe=null_safe)
    return _keyed(delta, existing, "weather_key", [F.col(f).asc_nulls_first() for f in fields])


def with_units_after(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """The dimension after a load: old rows (available to every unit, `_avail` NULL) and the delta.

    The result records its row count, so lookups can decide on broadcasting without another job.
    """
    cols = [c for c in existing.columns]
    after = (existing.select(*cols, F.lit(None).cast("string").alias("_avail"))
             .unionByName(delta.select(*cols, F.col(UNIT).alias("_avail"))))
    after.row_count = row_count(existing) + row_count(delta)
    return after


def as_loaded(existing: DataFrame) -> DataFrame:
    """A dimension as it stands, shaped like `with_units_after` (every row available)."""
    after = existing.withColumn("_avail", F.lit(None).cast("string"))
    after.row_count = row_count(existing)
    return after
