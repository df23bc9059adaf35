"""Declared schemas of the sources and of the six warehouse tables."""

from pyspark.sql import types as T

from contrail.config import FEED_FIELDS

FEED_TEXT_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False), T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(f, T.StringType()) for f in FEED_FIELDS]
)

# The raw CSV header binds these fields by name; every value is read as text.

SOURCE_SCHEMAS = {
    "flight_csv": FEED_TEXT_SCHEMA,
    "airlines": T.StructType([
        T.StructField("airline_id", T.LongType()),
        T.StructField("airline_code", T.StringType()),
        T.StructField("airline_name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    "airports": T.StructType([
        T.StructField("airport_id", T.LongType()),
        T.StructField("airport_code", T.StringType()),
        T.StructField("airport_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    "flights": T.StructType([
        T.StructField("flight_id", T.LongType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("airline_id", T.LongType()),
        T.StructField("departure_airport_id", T.LongType()),
        T.StructField("arrival_airport_id", T.LongType()),
        T.StructField("scheduled_departure", T.TimestampNTZType()),
        T.StructField("actual_departure", T.TimestampNTZType()),
        T.StructField("actual_arrival", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]),
    "flight_delays": T.StructType([
        T.StructField("flight_id", T.LongType()),
        T.StructField("delay_minutes", T.IntegerType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]),
    "flight_cancellations": T.StructType([
        T.StructField("cancellation_id", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("reason_code", T.StringType()),
        T.StructField("cancelled_at", T.TimestampNTZType()),
    ]),
    "bookings": T.StructType([
        T.StructField("booking_ref", T.StringType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("booking_status", T.StringType()),
        T.StructField("cabin_class", T.StringType()),
        T.StructField("booked_at", T.TimestampNTZType()),
    ]),
    "weather_stations": T.StructType([
        T.StructField("airport_code", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "weather_responses": T.StructType([
        T.StructField("airport_code", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
}

OLTP_TABLES = ("airlines", "airports", "flights", "flight_delays", "flight_cancellations", "bookings")
# All nine source tables in profiling order.
SOURCE_TABLES = ("flight_csv",) + OLTP_TABLES + ("weather_stations", "weather_responses")

TEMPERATURE_TYPE = T.DecimalType(5, 2)
MEASURE_TYPE = T.DecimalType(6, 2)

WAREHOUSE_SCHEMAS = {
    "dim_date": T.StructType([
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day_name", T.StringType()),
    ]),
    "dim_airline": T.StructType([
        T.StructField("airline_key", T.IntegerType()),
        T.StructField("airline_code", T.StringType()),
        T.StructField("airline_name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    "dim_airport": T.StructType([
        T.StructField("airport_key", T.IntegerType()),
        T.StructField("airport_code", T.StringType()),
        T.StructField("airport_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    "dim_route": T.StructType([
        T.StructField("route_key", T.IntegerType()),
        T.StructField("origin_airport_key", T.IntegerType()),
        T.StructField("destination_airport_key", T.IntegerType()),
    ]),
    "dim_weather": T.StructType([
        T.StructField("weather_key", T.IntegerType()),
        T.StructField("temperature", TEMPERATURE_TYPE),
        T.StructField("rainfall", MEASURE_TYPE),
        T.StructField("wind_speed", MEASURE_TYPE),
        T.StructField("visibility", MEASURE_TYPE),
        T.StructField("weather_condition", T.StringType()),
    ]),
    "fact_flight": T.StructType([
        T.StructField("flight_key", T.LongType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("airline_key", T.IntegerType()),
        T.StructField("route_key", T.IntegerType()),
        T.StructField("weather_key", T.IntegerType()),
        T.StructField("departure_time", T.TimestampNTZType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("delay_minutes", T.IntegerType()),
        T.StructField("flight_duration_minutes", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("cancelled_flag", T.BooleanType()),
    ]),
}

# Parents first: the order in which a load writes its tables.
WAREHOUSE_TABLES = ("dim_date", "dim_airline", "dim_airport", "dim_route", "dim_weather", "fact_flight")

# Surrogate key column of each warehouse table.
SURROGATE_KEYS = {
    "dim_date": "date_key",
    "dim_airline": "airline_key",
    "dim_airport": "airport_key",
    "dim_route": "route_key",
    "dim_weather": "weather_key",
    "fact_flight": "flight_key",
}

# Columns that hold a value in every row: the primary keys, and those declared NOT NULL.
REQUIRED_COLUMNS = {
    "dim_date": ("date_key", "full_date"),
    "dim_airline": ("airline_key", "airline_code", "airline_name"),
    "dim_airport": ("airport_key", "airport_code", "airport_name"),
    "dim_route": ("route_key", "origin_airport_key", "destination_airport_key"),
    "dim_weather": ("weather_key",),
    "fact_flight": ("flight_key", "date_key", "airline_key", "route_key"),
}

# Character limits of the warehouse text columns; columns of the same name have the same limit in every table.
TEXT_LIMITS = {
    "airline_code": 10, "airport_code": 10,
    "flight_number": 20, "month_name": 20, "day_name": 20,
    "weather_condition": 50,
    "airline_name": 100, "city": 100, "country": 100,
    "airport_name": 150,
}

# What an omitted value of a fact counts as.
DEFAULT_VALUES = {"delay_minutes": "0", "cancelled_flag": "false"}

# Primary and business keys that must be unique.
UNIQUE_KEYS = (
    ("dim_date", ("date_key",)),
    ("dim_airline", ("airline_key",)),
    ("dim_airline", ("airline_code",)),
    ("dim_airport", ("airport_key",)),
    ("dim_airport", ("airport_code",)),
    ("dim_route", ("route_key",)),
    ("dim_route", ("origin_airport_key", "destination_airport_key")),
    ("dim_weather", ("weather_key",)),
    ("fact_flight", ("flight_key",)),
)

# The six foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("dim_route", "origin_airport_key", "dim_airport", "airport_key"),
    ("dim_route", "destination_airport_key", "dim_airport", "airport_key"),
    ("fact_flight", "date_key", "dim_date", "date_key"),
    ("fact_flight", "airline_key", "dim_airline", "airline_key"),
    ("fact_flight", "route_key", "dim_route", "route_key"),
    ("fact_flight", "weather_key", "dim_weather", "weather_key"),
)

AUDIT_SCHEMA = T.StructType([
    T.StructField("rows_extracted", T.LongType()),
    T.StructField("skipped_existing", T.LongType()),
    T.StructField("skipped_duplicate", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
])
