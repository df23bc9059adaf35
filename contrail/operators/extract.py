"""The operational flight extract: one row per flight with codes, times and measures.

Delay reports, cancellation records and bookings are reduced to one row per
flight *before* they meet the flights, so a flight with many reports or
bookings never fans out, and a charter holding a tenth of all bookings is
pre-aggregated in every task instead of landing whole in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.config import CANCELLED_STATUS, CONFIRMED_STATUS
from contrail.operators.lookups import bounded_broadcast


def max_delay_per_flight(delays: DataFrame) -> DataFrame:
    """Largest non-null recorded delay per flight (never a sum), and the number of reports."""
    return delays.groupBy("flight_id").agg(
        F.max("delay_minutes").alias("delay_minutes"), F.count(F.lit(1)).alias("reports"))


def latest_cancellation_per_flight(cancellations: DataFrame) -> DataFrame:
    """Largest cancellation id per flight, and the number of records."""
    return cancellations.groupBy("flight_id").agg(
        F.max("cancellation_id").alias("cancellation_id"), F.count(F.lit(1)).alias("records"))


def confirmed_bookings(bookings: DataFrame) -> DataFrame:
    """Confirmed seats per flight: status equal to CONFIRMED ignoring case (spaces count)."""
    return (bookings.where(F.upper(F.col("booking_status")) == CONFIRMED_STATUS)
            .groupBy("flight_id").agg(F.count(F.lit(1)).alias("passenger_count")))


def confirmed_passengers_per_flight(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every flight with its confirmed seat count, 0 when none."""
    counts = confirmed_bookings(bookings)
    return (flights.select("flight_id").join(counts, "flight_id", "left")
            .select("flight_id", F.coalesce(F.col("passenger_count"), F.lit(0)).cast("long").alias("passenger_count")))


def flight_master_join(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with their airline and both airports; flights with an unknown one drop out."""
    al = bounded_broadcast(airlines.select("airline_id", "airline_code", "airline_name"))
    ap = bounded_broadcast(airports.select("airport_id", "airport_code", "airport_name"))
    o = ap.select(F.col("airport_id").alias("departure_airport_id"), F.col("airport_code").alias("origin_code"),
                  F.col("airport_name").alias("origin_name"))
    d = ap.select(F.col("airport_id").alias("arrival_airport_id"), F.col("airport_code").alias("destination_code"),
                  F.col("airport_name").alias("destination_name"))
    return flights.join(al, "airline_id").join(o, "departure_airport_id").join(d, "arrival_airport_id")


def minutes_between(start, end):
    """Whole minutes from start to end, truncated toward zero; NULL when either is NULL."""
    return F.timestamp_diff("MINUTE", start, end).cast("int")


def is_cancelled():
    """Whether an extracted flight's status says cancelled, exactly so, or a cancellation record exists."""
    return F.col("flight_status").eqNullSafe(F.lit(CANCELLED_STATUS)) | F.col("cancellation_id").isNotNull()


def flights_with_delay(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per flight whose airline and airports exist, with its effective delay.

    This is the largest recorded delay, else the minutes from scheduled to actual departure, else 0.
    """
    joined = flight_master_join(tables["flights"], tables["airlines"], tables["airports"])
    delays = max_delay_per_flight(tables["flight_delays"]).select("flight_id", F.col("delay_minutes").alias("_recorded"))
    return joined.join(delays, "flight_id", "left").select(
        "flight_id", "flight_number", "airline_code", "origin_code", "destination_code",
        "scheduled_departure", "actual_departure", "actual_arrival", F.col("status").alias("flight_status"),
        F.coalesce(F.col("_recorded"), minutes_between(F.col("scheduled_departure"), F.col("actual_departure")),
                   F.lit(0)).cast("int").alias("delay_minutes"))


def oltp_flight_extract(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per flight whose airline and airports exist, with effective delay, duration and passengers."""
    cancels = latest_cancellation_per_flight(tables["flight_cancellations"]).select("flight_id", "cancellation_id")
    seats = confirmed_bookings(tables["bookings"])
    out = flights_with_delay(tables)
    return out.join(cancels, "flight_id", "left").join(seats, "flight_id", "left").select(
        *out.columns,
        F.coalesce(minutes_between(F.col("actual_departure"), F.col("actual_arrival")), F.lit(0)).cast("int")
        .alias("calculated_duration"),
        F.coalesce(F.col("passenger_count"), F.lit(0)).cast("long").alias("passenger_count"),
        "cancellation_id",
    )
