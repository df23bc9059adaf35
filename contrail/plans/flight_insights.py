"""What the sources say about the same flights: weather at departure, and where feed and operations disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.config import FEED_ORDER
from contrail.functions.cleaning import trim_unicode
from contrail.operators.asof import join_latest
from contrail.operators.dedup import first_per_key
from contrail.operators.extract import flights_with_delay, is_cancelled, latest_cancellation_per_flight
from contrail.sources.weather import newest_reading, parse_replies

_READING = ("observed_at", "temperature", "rainfall", "wind_speed", "weather_condition")


def departure_weather(tables: dict[str, DataFrame], replies: DataFrame) -> DataFrame:
    """Every operational flight with the weather last observed at its origin before the scheduled departure, however old."""
    flights = flights_with_delay(tables).select("flight_id", "origin_code", "scheduled_departure", "delay_minutes")
    readings = newest_reading(parse_replies(replies), ["airport_code", "observed_at"])
    joined = join_latest(flights, readings.withColumnRenamed("airport_code", "origin_code"), "origin_code", "scheduled_departure", "observed_at")
    return joined.select(*flights.columns, *[F.col("latest")[c].alias(c) for c in _READING])


def reconcile_sources(lines: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per flight number and date that the cleaned feed `lines` or the operational tables have.

    Each side is first reduced to one row per flight, its first one, and the number of its rows.  Measures that compare both
    are NULL where one side has none.
    """
    flight = ["flight_number", "flight_date"]
    feed = first_per_key(lines.dropna(subset=flight), flight, FEED_ORDER, ["delay_minutes", "origin_airport", "destination_airport", "cancelled_flag"], "feed_lines")
    cancelled = latest_cancellation_per_flight(tables["flight_cancellations"]).select("flight_id", "cancellation_id")
    operated = (flights_with_delay(tables).join(cancelled, "flight_id", "left")
                .select("flight_id", trim_unicode(F.col("flight_number")).alias("flight_number"), F.to_date("scheduled_departure").alias("flight_date"),
                        F.col("delay_minutes").alias("delay"), "origin_code", "destination_code", is_cancelled().alias("cancelled")).dropna(subset=flight))
    operations = first_per_key(operated, flight, ["flight_id"], ["delay", "origin_code", "destination_code", "cancelled"], "operational_flights")
    same_route = F.col("origin_airport").eqNullSafe(F.col("origin_code")) & F.col("destination_airport").eqNullSafe(F.col("destination_code"))
    both = F.col("feed_lines").isNotNull() & F.col("operational_flights").isNotNull()
    return feed.join(operations, flight, "full_outer").select(
        *flight, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("feed_lines", "operational_flights")],
        (F.col("delay_minutes").cast("long") - F.col("delay")).alias("delay_gap"),
        F.when(both, same_route).alias("same_route"), F.when(both, F.col("cancelled_flag") == F.col("cancelled")).alias("same_cancelled"))
