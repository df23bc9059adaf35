"""Weather stations, stored forecast replies, and fetching replies from the service."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.config import WMO_CONDITIONS, WMO_DEFAULT_CONDITION
from contrail.functions.weather import parse_current, reading_columns, request_url, wmo_condition
from contrail.session import path_exists
from contrail.sources.tables import read_source

REPLY_SCHEMA = T.StructType([
    T.StructField("airport_code", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


#: Takes requests (airport_code, url) to their replies, shaped as REPLY_SCHEMA; stations without a reply may be missing.
Transport = Callable[[DataFrame], DataFrame]


def request_urls(stations: DataFrame) -> DataFrame:
    """One forecast request address per station."""
    return stations.select("airport_code", request_url(F.col("lat"), F.col("lon")).alias("url"))


def parse_replies(replies: DataFrame, conditions: Mapping[int, str] = WMO_CONDITIONS, default: str = WMO_DEFAULT_CONDITION) -> DataFrame:
    """Weather readings of the replies with status 200 and a valid body holding an object "current".

    `conditions` names the reported weather codes, `default` those that it doesn't list.
    """
    parsed = current_weather(replies)
    return parsed.select(
        "airport_code", "requested_at", *reading_columns(F.col("_current"), conditions, default),
        F.when(F.col("_current.time").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"),
               F.col("_current.time").try_cast("timestamp_ntz")).alias("observed_at"),
    )


def current_weather(replies: DataFrame) -> DataFrame:
    """The replies with status 200 and a valid body, with its object "current" as the struct `_current`.

    Exploding a list of at most one object drops the other replies and parses each body once; a filter would parse it again.
    """
    found = F.array_compact(F.array(parse_current(F.col("body"))))
    return replies.where(F.col("status") == 200).select("*", F.explode(found).alias("_current"))


def code_conditions(replies: DataFrame, conditions: Mapping[int, str], default: str) -> DataFrame:
    """How often each weather code was reported, with its name in the load and its name in the caller's `conditions`.

    Whatever isn't a whole JSON number counts as one missing code.
    """
    value = F.try_variant_get(F.try_parse_json("body"), "$.current.weather_code", "variant")
    number = F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|FLOAT|DOUBLE)"), F.try_variant_get(value, "$", "decimal(38,18)"))
    code = F.when(number == F.floor(number), number.cast("long")).alias("weather_code")
    counted = current_weather(replies).groupBy(code).agg(F.count(F.lit(1)).alias("replies"))
    return counted.select("weather_code", "replies", wmo_condition(F.col("weather_code")).alias("load_condition"),
                          wmo_condition(F.col("weather_code"), conditions, default).alias("caller_condition"))


def newest_reading(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The reading last observed of every group of `keys`; of equal ones the last requested, then the smallest, counts.

    A grouped minimum, so a task passes on one reading per group.
    """
    start = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    latest_first = [(-F.timestamp_diff("MICROSECOND", start, F.col(c))).alias(f"_{c}") for c in ("observed_at", "requested_at")]
    values = ("temperature", "rainfall", "wind_speed", "weather_condition", "observed_at", "requested_at", "visibility")
    best = readings.where(F.col("observed_at").isNotNull()).groupBy(*keys).agg(F.min(F.struct(*latest_first, *values)).alias("_best"))
    return best.select("airport_code", *[F.col("_best")[c].alias(c) for c in (
        "observed_at", "requested_at", "temperature", "rainfall", "wind_speed", "visibility", "weather_condition")])


def read_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "weather_responses")


def _urllib_transport(url: str, timeout: float) -> tuple[int, str | None]:
    """GET `url`; the HTTP status and body, or status 0 with the error text when no reply came."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except Exception as err:
        return 0, f"{type(err).__name__}: {err}"


def over_http(send: Callable[[str, float], tuple[int, str | None]] | None = None, timeout: float = 10.0) -> Transport:
    """A transport that requests every address now, in parallel across tasks, through `send` (url, timeout) -> (status, body).

    A failed request gives a row with its status instead of failing the job.
    """
    get = send or _urllib_transport

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for code, url in zip(batch["airport_code"], batch["url"]):
                stamp = pd.Timestamp.now(tz="UTC").tz_localize(None)
                status, body = (0, None) if url is None else get(url, timeout)
                rows.append((code, stamp, int(status), body))
            yield pd.DataFrame(rows, columns=["airport_code", "requested_at", "status", "body"])

    return lambda requests: requests.mapInPandas(fetch, REPLY_SCHEMA)


def from_recording(recording: DataFrame) -> Transport:
    """A transport that answers from stored replies: with the latest one of the station, then that of lowest status and smallest body."""
    start = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    order = F.struct((-F.timestamp_diff("MICROSECOND", start, F.col("requested_at"))).alias("age"), "status", "body", "requested_at")
    latest = recording.groupBy("airport_code").agg(F.min(order).alias("_reply"))
    return lambda requests: requests.join(latest, "airport_code").select("airport_code", "_reply.requested_at", "_reply.status", "_reply.body")


def fetch_replies(
    stations: DataFrame,
    transport: Callable[[str, float], tuple[int, str | None]] | None = None,
    timeout: float = 10.0,
) -> DataFrame:
    """Request current weather for every station over HTTP.  Write the result once, so a retried stage does not fetch again."""
    return over_http(transport, timeout)(request_urls(stations))


def fetch_once(stations: DataFrame, transport: Transport, path: str) -> DataFrame:
    """The current weather reply of every station, stored at `path`; whatever reads it again doesn't fetch again.

    Stations without a coordinate are not requested.  They, and those that got no reply, have a row without status and body.
    If `path` holds the replies of an earlier call, these are returned.
    """
    spark = stations.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        replies = transport(request_urls(stations).where("url IS NOT NULL"))
        stations.select("airport_code").join(replies, "airport_code", "left").select(*REPLY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
    return spark.read.schema(REPLY_SCHEMA).parquet(path)
