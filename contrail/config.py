"""Constants that fix the formats of the sources and the shape of the warehouse."""

# Field texts that the landing feed uses for a missing value (exact, case-sensitive, untrimmed).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# The 17 data fields of a landing-feed line, in header order.
FEED_FIELDS = (
    "flight_date", "flight_number", "airline_code", "airline_name", "airline_country",
    "origin_airport", "destination_airport", "departure_time", "arrival_time",
    "departure_delay_minutes", "flight_duration_minutes", "cancelled_flag",
    "temperature", "rainfall", "wind_speed", "visibility", "weather_condition",
)

# Feed position columns: lines are ordered by file name, then line number.
FEED_ORDER = ("source_file", "line_no")

# Flag texts (trimmed, compared case-insensitively) that read as true or false.
TRUE_WORDS = ("1", "true", "t", "yes", "y")
FALSE_WORDS = ("0", "false", "f", "no", "n")

# The five weather attributes that together identify a weather dimension row.
WEATHER_FIELDS = ("temperature", "rainfall", "wind_speed", "visibility", "weather_condition")

# WMO weather-interpretation codes mapped to condition names; any other code reads as Clear.
WMO_CONDITIONS = {
    0: "Clear", 1: "Clear",
    2: "Cloudy", 3: "Cloudy",
    45: "Foggy", 48: "Foggy",
    51: "Rain", 61: "Rain", 63: "Rain", 80: "Rain",
    95: "Thunderstorm",
}
WMO_DEFAULT_CONDITION = "Clear"

# Visibility is not reported by the forecast service; replies load it as this constant.
API_VISIBILITY = "10.00"

# Forecast request: endpoint and the current readings asked for.
FORECAST_ENDPOINT = "https://api.open-meteo.com/v1/forecast"
FORECAST_CURRENT_FIELDS = "temperature_2m,relative_humidity_2m,precipitation,weather_code,wind_speed_10m"

# A flight is on time when its delay is at most this many minutes and it was not cancelled.
ON_TIME_THRESHOLD_MINUTES = 15

# Character limits of the warehouse text columns that feed fields are loaded into.
FEED_TEXT_LIMITS = {
    "flight_number": 20,
    "airline_code": 10,
    "airline_name": 100,
    "airline_country": 100,
    "origin_airport": 10,
    "destination_airport": 10,
    "weather_condition": 50,
}

# Magnitude bounds (exclusive) of the warehouse weather decimals: DECIMAL(5,2) and DECIMAL(6,2).
WEATHER_DECIMAL_LIMITS = {
    "temperature": 1000,
    "rainfall": 10000,
    "wind_speed": 10000,
    "visibility": 10000,
}

# Placeholder attributes invented for an airport code seen only in the feed.
PLACEHOLDER_NAME_SUFFIX = " Airport"
PLACEHOLDER_COUNTRY = "Unknown"

# The exact status text that marks an operational flight as cancelled.
CANCELLED_STATUS = "CANCELLED"
# Booking status counted as a passenger (compared ignoring case, untrimmed).
CONFIRMED_STATUS = "CONFIRMED"
