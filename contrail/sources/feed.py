"""The landing feed: one row per CSV data line, with its file and line number.

Lines are kept as text exactly as written, except that the feed's null tokens
become NULL.  Feed order is (source_file, line_no); it is captured at read time,
so later steps never depend on the physical order of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import FEED_FIELDS, FEED_ORDER, NULL_TOKENS
from contrail.functions import cleaning as C
from contrail.operators.keys import assign_dense_keys
from contrail.operators.lookups import bounded_broadcast
from contrail.sources.csv_records import csv_records, text_lines
from contrail.sources.tables import read_source


def resolve_null_tokens(lines: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Replace null tokens in the 17 data fields by NULL; position columns are kept."""
    return lines.select(
        *[F.col(c) for c in lines.columns if c not in FEED_FIELDS],
        *[C.null_tokens(F.col(f), tokens).alias(f) for f in FEED_FIELDS],
    )


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing table of feed lines (source_file, line_no and 17 text fields), null tokens resolved."""
    return resolve_null_tokens(read_source(spark, source_dir, "flight_csv"))


def read_feed_csv(spark: SparkSession, paths: str | list[str], null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Read raw landing CSV files into the landing-table shape, as `parse_feed_text` describes."""
    return parse_feed_text(text_lines(spark.read.text(paths, lineSep="\n")), null_tokens)


def parse_feed_text(lines: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Feed lines (source_file, line_no and 17 text fields) of the lines of CSV files, `null_tokens` resolved.

    The header of each file names its fields, so files may order them differently and have
    more of them; a file without one of the feed's fields is an error.  Quoted values may hold commas, quotes and
    line breaks.  line_no is the physical line on which a record begins, blank ones counted.
    """
    records = csv_records(lines)
    headers = (records.groupBy("path").agg(F.min(F.struct("line_no", "value")).alias("header"))
               .select("path", "header.*").checkpoint(eager=True))
    cells = [f"c{i}" for i in range(1 + (headers.agg(F.max(F.regexp_count("value", F.lit(",")))).first()[0] or 0))]

    def with_cells(rows: DataFrame) -> DataFrame:
        split = F.from_csv("value", ", ".join(f"{c} string" for c in cells), {"escape": '"', "multiLine": "true"})
        return rows.withColumn("split", split).withColumn("cells", F.array(*[F.col("split")[c] for c in cells]))

    def place(field: str):
        at = F.array_position("cells", F.lit(field))
        missing = F.raise_error(F.concat("path", F.lit(f" has no field {field}")))
        return F.when(at > 0, at - 1).otherwise(missing).alias(f"at_{field}")

    places = with_cells(headers).select("path", F.col("line_no").alias("header_no"), *[place(f) for f in FEED_FIELDS])
    rows = records.join(bounded_broadcast(places), "path").where("line_no > header_no")
    return resolve_null_tokens(with_cells(rows).select(
        "source_file", "line_no", *[F.get("cells", F.col(f"at_{f}")).alias(f) for f in FEED_FIELDS]), null_tokens)


def with_feed_pos(lines: DataFrame) -> DataFrame:
    """Add feed_pos, the 1-based position of each line in feed order, as the first column."""
    numbered = assign_dense_keys(lines, "feed_pos", list(FEED_ORDER), key_type="long")
    return numbered.select("feed_pos", *lines.columns)


def clean_feed(lines: DataFrame) -> DataFrame:
    """Typed flight values for every feed line (null tokens already resolved)."""
    date = F.col("flight_date")
    return lines.withColumn("flight_date", C.parse_iso_date(date)).select(
        "source_file", "line_no", "flight_date",
        C.trim_unicode(F.col("flight_number")).alias("flight_number"),
        "airline_code", "airline_name", "airline_country", "origin_airport", "destination_airport",
        C.combine_date_time(date, F.col("departure_time")).alias("departure_time"),
        C.combine_date_time(date, F.col("arrival_time")).alias("arrival_time"),
        C.whole_minutes(F.col("departure_delay_minutes")).alias("delay_minutes"),
        C.whole_minutes(F.col("flight_duration_minutes")).alias("flight_duration_minutes"),
        C.cancel_flag(F.col("cancelled_flag")).alias("cancelled_flag"),
        C.decimal_2dp(F.col("temperature"), 5).alias("temperature"),
        C.decimal_2dp(F.col("rainfall"), 6).alias("rainfall"),
        C.decimal_2dp(F.col("wind_speed"), 6).alias("wind_speed"),
        C.decimal_2dp(F.col("visibility"), 6).alias("visibility"),
        "weather_condition",
    )
