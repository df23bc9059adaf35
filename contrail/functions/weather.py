"""Expressions for forecast-service requests and replies."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.config import (
    API_VISIBILITY,
    FORECAST_CURRENT_FIELDS,
    FORECAST_ENDPOINT,
    WMO_CONDITIONS,
    WMO_DEFAULT_CONDITION,
)

# Fields of the reply's "current" object that the load reads, as exact decimals.
_CURRENT_SCHEMA = (
    "time string, temperature_2m decimal(38,18), precipitation decimal(38,18), "
    "wind_speed_10m decimal(38,18), weather_code decimal(38,18)"
)


def wmo_condition(code: Column, conditions: Mapping[int, str] = WMO_CONDITIONS, default: str = WMO_DEFAULT_CONDITION) -> Column:
    """Condition name of a WMO weather code; unlisted, absent or NULL codes have the `default` name."""
    mapping = F.create_map(*[x for k, v in conditions.items() for x in (F.lit(k), F.lit(v))])
    whole = F.when(code == F.floor(code), code.try_cast("int"))
    return F.coalesce(F.try_element_at(mapping, whole), F.lit(default))


def plain_decimal_text(x: Column, max_digits: int = 17) -> Column:
    """The shortest plain decimal text (no exponent) that reads back as the same double.

    Tries 0, 1, 2 ... fraction digits (correctly rounded from the binary value) and
    keeps the first text whose parse equals the input, so the result never depends
    on the JVM's own double-to-text conversion.
    """
    candidates = []
    for digits in range(max_digits + 1):
        text = F.format_string(f"%.{digits}f", x)
        candidates.append(F.when(text.try_cast("double") == x, text))
    # Smaller numbers need more digits: write out the exponent of d.dddE-n.
    text = F.abs(x).cast("string")
    zeros = F.repeat(F.lit("0"), F.substring_index(text, "E-", -1).try_cast("int") - 1)
    small = F.concat(F.when(x < 0, "-").otherwise(""), F.lit("0."), zeros,
                     F.regexp_replace(F.translate(F.substring_index(text, "E-", 1), ".", ""), "0+$", ""))
    return F.coalesce(*candidates, small)


def request_url(lat: Column, lon: Column) -> Column:
    """Forecast request address for a coordinate; NULL when either is NULL."""
    return F.when(
        lat.isNotNull() & lon.isNotNull(),
        F.concat(
            F.lit(FORECAST_ENDPOINT + "?latitude="), plain_decimal_text(lat),
            F.lit("&longitude="), plain_decimal_text(lon),
            F.lit("&current=" + FORECAST_CURRENT_FIELDS + "&timezone=auto"),
        ),
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def parse_current(body: Column) -> Column:
    """The reply's "current" object as a struct, NULL unless the body is valid JSON with an object current."""
    # As the only element of a list: text after the object makes the list invalid, or longer.
    replies = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<current: string>>")
    current_text = _once(replies, lambda found: F.when(F.size(found) == 1, F.get(found, 0)["current"]))
    return _once(current_text, lambda text: F.when(text.startswith("{"), F.from_json(text, _CURRENT_SCHEMA)))


def reading_columns(current: Column, conditions: Mapping[int, str] = WMO_CONDITIONS, default: str = WMO_DEFAULT_CONDITION) -> list[Column]:
    """Warehouse-typed weather reading from a parsed "current" struct.

    Absent or NULL readings count as 0; values are rounded half to even on the
    exact decimal as written; visibility is a constant.
    """
    def measure(field: str, precision: int) -> Column:
        return F.bround(F.coalesce(current[field], F.lit(0)), 2).try_cast(f"decimal({precision},2)")

    return [
        measure("temperature_2m", 5).alias("temperature"),
        measure("precipitation", 6).alias("rainfall"),
        measure("wind_speed_10m", 6).alias("wind_speed"),
        F.lit(API_VISIBILITY).cast("decimal(6,2)").alias("visibility"),
        wmo_condition(current["weather_code"], conditions, default).alias("weather_condition"),
    ]
