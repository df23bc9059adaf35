"""Reports over the loaded warehouse.

Facts are the large side; dimensions are joined by key with a size-checked
broadcast, and every measure is a partial-then-final aggregate, so no report
moves fact rows more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import WEATHER_FIELDS
from contrail.functions.metrics import exact_ratio, mean_2dp, on_time, on_time_rate_pct
from contrail.operators.lookups import bounded_broadcast
from contrail.plans.versions import replace_table
from contrail.plans.warehouse import FACT_LINEAGE, Warehouse


def _facts(wh: Warehouse) -> DataFrame:
    return wh.table("fact_flight")


def _route_codes(wh: Warehouse) -> DataFrame:
    """route_key with its origin and destination airport codes."""
    airports = wh.table("dim_airport").select("airport_key", "airport_code")
    routes = wh.table("dim_route")
    o = airports.select(F.col("airport_key").alias("origin_airport_key"), F.col("airport_code").alias("origin_code"))
    d = airports.select(F.col("airport_key").alias("destination_airport_key"),
                        F.col("airport_code").alias("destination_code"))
    return routes.join(o, "origin_airport_key").join(d, "destination_airport_key").select(
        "route_key", "origin_code", "destination_code")


def _punctuality(delay="delay_minutes", cancelled="cancelled_flag"):
    return [mean_2dp(F.col(delay)).alias("avg_delay_mins"),
            on_time_rate_pct(F.col(delay), F.col(cancelled)).alias("on_time_rate_pct")]


def airline_performance(wh: Warehouse) -> DataFrame:
    """Flights, recorded passengers, mean delay and on-time rate per airline name, busiest first."""
    airlines = bounded_broadcast(wh.table("dim_airline").select("airline_key", "airline_name"))
    joined = _facts(wh).join(airlines, "airline_key")
    return (joined.groupBy("airline_name").agg(
        F.count("flight_key").alias("total_flights"),
        F.coalesce(F.sum(F.col("passenger_count").cast("long")), F.lit(0)).alias("recorded_passengers"),
        *_punctuality())
        .orderBy(F.desc("total_flights"), F.asc("airline_name")))


def airport_departure_performance(wh: Warehouse) -> DataFrame:
    """Punctuality per departure airport code."""
    joined = _facts(wh).join(bounded_broadcast(_route_codes(wh)), "route_key")
    return joined.groupBy(F.col("origin_code").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("cancelled_flag")).alias("cancelled"), *_punctuality())


def _route_aggregates(wh: Warehouse) -> DataFrame:
    joined = _facts(wh).join(bounded_broadcast(_route_codes(wh)), "route_key")
    flown = F.when(~F.col("cancelled_flag"), F.col("flight_duration_minutes"))
    return joined.groupBy("origin_code", "destination_code").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("cancelled_flag")).alias("cancelled"),
        mean_2dp(F.col("delay_minutes")).alias("avg_delay_mins"), mean_2dp(flown).alias("avg_duration_mins"),
        (F.sum(F.col("delay_minutes").cast("long")).cast("double") / F.count(F.col("delay_minutes"))).alias("_exact_delay"))


def route_performance(wh: Warehouse) -> DataFrame:
    """Flights, cancellations, mean delay and mean flown duration per directed route."""
    return _route_aggregates(wh).drop("_exact_delay")


def top_delayed_routes(wh: Warehouse, min_flights: int = 30, top: int = 10) -> DataFrame:
    """The routes with the highest exact mean delay among routes with at least `min_flights` facts."""
    eligible = _route_aggregates(wh).where(F.col("flights") >= min_flights)
    order = [F.desc("_exact_delay"), F.asc("origin_code"), F.asc("destination_code")]
    best = eligible.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "origin_code", "destination_code", "flights", "avg_delay_mins")


def daily_punctuality(wh: Warehouse) -> DataFrame:
    """On-time performance per flight date."""
    dates = bounded_broadcast(wh.table("dim_date").select("date_key", "full_date"))
    joined = _facts(wh).join(dates, "date_key")
    return joined.groupBy("full_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(on_time(F.col("delay_minutes"), F.col("cancelled_flag"))).alias("on_time_flights"),
        on_time_rate_pct(F.col("delay_minutes"), F.col("cancelled_flag")).alias("on_time_rate_pct"))


def monthly_airline_trend(wh: Warehouse) -> DataFrame:
    """Flights, passengers, mean delay and on-time rate per airline code and month."""
    dates = bounded_broadcast(wh.table("dim_date").select("date_key", "year", "month"))
    airlines = bounded_broadcast(wh.table("dim_airline").select("airline_key", "airline_code"))
    joined = _facts(wh).join(dates, "date_key").join(airlines, "airline_key")
    return joined.groupBy("airline_code", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum(F.col("passenger_count").cast("long")), F.lit(0)).alias("passengers"),
        *_punctuality())


def airline_monthly_rank(wh: Warehouse, min_flights: int = 20) -> DataFrame:
    """Rank airlines within each month by rounded on-time rate (ties share a rank)."""
    kept = monthly_airline_trend(wh).where(F.col("flights") >= min_flights)
    month = Window.partitionBy("year", "month").orderBy(F.desc("on_time_rate_pct"))
    return kept.select("year", "month", "airline_code", "flights", "on_time_rate_pct",
                       F.rank().over(month).cast("int").alias("rank"))


def weather_delay_impact(wh: Warehouse) -> DataFrame:
    """Delays and on-time rates per recorded weather condition (no weather is one group)."""
    weather = bounded_broadcast(wh.table("dim_weather").select("weather_key", "weather_condition"))
    joined = _facts(wh).join(weather, "weather_key", "left")
    return joined.groupBy("weather_condition").agg(F.count(F.lit(1)).alias("flights"), *_punctuality())


def route_passenger_volume(wh: Warehouse) -> DataFrame:
    """Recorded passengers and flights per directed route and month."""
    dates = bounded_broadcast(wh.table("dim_date").select("date_key", "year", "month"))
    joined = _facts(wh).join(bounded_broadcast(_route_codes(wh)), "route_key").join(dates, "date_key")
    return joined.groupBy("origin_code", "destination_code", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.col("passenger_count")).alias("flights_with_count"),
        F.coalesce(F.sum(F.col("passenger_count").cast("long")), F.lit(0)).alias("passengers"))


def airline_on_time_curve(wh: Warehouse, thresholds: Sequence[int] = (0, 15, 30, 60)) -> DataFrame:
    """On-time rate per airline code and delay that still counts as on time.

    Facts are counted once, by airline and the smallest threshold that they keep; running sums over these few counts give every rate.
    """
    limits = sorted(set(thresholds))
    place = F.when(F.col("cancelled_flag"), None)
    for i, limit in enumerate(limits):
        place = place.when(F.col("delay_minutes") <= limit, i)
    airlines = bounded_broadcast(wh.table("dim_airline").select("airline_key", "airline_code"))
    counts = _facts(wh).join(airlines, "airline_key").groupBy("airline_code", place.cast("int").alias("place")).agg(F.count(F.lit(1)).alias("n"))
    every = counts.groupBy("airline_code").agg(F.sum("n").alias("flights")).select("*", F.posexplode(F.array(*map(F.lit, limits))).alias("place", "threshold_minutes"))
    up_to = Window.partitionBy("airline_code").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    curve = every.join(counts, ["airline_code", "place"], "left").withColumn("on_time_flights", F.coalesce(F.sum("n").over(up_to), F.lit(0)))
    return curve.select("airline_code", "threshold_minutes", "flights", "on_time_flights",
                        exact_ratio(F.col("on_time_flights"), F.col("flights"), 100).alias("on_time_rate_pct"))


def loaded_flights(wh: Warehouse) -> DataFrame:
    """Every fact with its source, date, airline and airports by name instead of by key."""
    dates = bounded_broadcast(wh.table("dim_date").select("date_key", F.col("full_date").alias("flight_date")))
    airlines = bounded_broadcast(wh.table("dim_airline").select("airline_key", "airline_code"))
    facts = wh.stored("fact_flight").join(dates, "date_key").join(airlines, "airline_key").join(bounded_broadcast(_route_codes(wh)), "route_key")
    return facts.select("flight_number", "flight_date", "source", "airline_code", "origin_code", "destination_code", "departure_time",
                        "arrival_time", "delay_minutes", "flight_duration_minutes", "passenger_count", "cancelled_flag")


def fact_lineage(wh: Warehouse) -> DataFrame:
    """Every fact with the landing file and line, or the operational flight, that it was loaded from."""
    return wh.stored("fact_flight").select("flight_key", "flight_number", *FACT_LINEAGE.fieldNames())


def flight_mart(wh: Warehouse) -> DataFrame:
    """Every fact with the attributes of its date, airline, route, airports and weather in one wide row."""
    def named(table: str, key: str, **columns: str) -> DataFrame:
        return wh.table(table).select(F.col(key), *[F.col(c).alias(name) for name, c in columns.items()])

    airports = {end: named("dim_airport", "airport_key", **{f"{end}_code": "airport_code", f"{end}_name": "airport_name", f"{end}_country": "country"})
                .withColumnRenamed("airport_key", f"{end}_airport_key") for end in ("origin", "destination")}
    routes = wh.table("dim_route").join(airports["origin"], "origin_airport_key").join(airports["destination"], "destination_airport_key")
    return (_facts(wh).join(bounded_broadcast(named("dim_date", "date_key", full_date="full_date")), "date_key")
            .join(bounded_broadcast(named("dim_airline", "airline_key", airline_code="airline_code", airline_name="airline_name", airline_country="country")), "airline_key")
            .join(bounded_broadcast(routes), "route_key").join(bounded_broadcast(wh.table("dim_weather")), "weather_key", "left")
            .select("flight_key", "flight_number", "full_date", "airline_code", "airline_name", "airline_country",
                    "origin_code", "origin_name", "origin_country", "destination_code", "destination_name", "destination_country",
                    *WEATHER_FIELDS, "departure_time", "arrival_time", "delay_minutes", "flight_duration_minutes", "passenger_count", "cancelled_flag"))


def export_flight_mart(wh: Warehouse, path: str) -> DataFrame:
    """Write the flight mart at `path`, divided by year and month, in place of an earlier one; returns the table as written."""
    mart = flight_mart(wh)
    written = replace_table(mart.select("*", F.year("full_date").alias("year"), F.month("full_date").alias("month")), path, ["year", "month"])
    return wh.spark.read.schema(mart.schema).parquet(written).select(*mart.columns)


def overnight_flights(wh: Warehouse) -> DataFrame:
    """Facts whose arrival is before departure (both on the flight date), with the arrival moved a day on."""
    facts = _facts(wh)
    return facts.where(F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull()
                       & (F.col("arrival_time") < F.col("departure_time"))).select(
        "flight_number", "departure_time", "arrival_time",
        (F.col("arrival_time") + F.expr("INTERVAL 1 DAY")).alias("next_day_arrival"))


def sql_report(wh: Warehouse, statement: str) -> DataFrame:
    """Run a caller's SQL statement over the six warehouse tables, registered as temporary views."""
    wh.register()
    return wh.spark.sql(statement)
