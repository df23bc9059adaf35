"""What airlines were called over time in the landing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.lookups import bounded_broadcast
from contrail.plans.versions import replace_table
from contrail.plans.warehouse import Warehouse


def airline_versions(lines: DataFrame) -> DataFrame:
    """(airline_code, version, airline_name, country, first_file, next_file): every name and country that a code had, in order of files.

    A file's last line counts; where it has no country, that of the code's file before stays.
    """
    named = lines.where(F.col("airline_code").isNotNull() & F.col("airline_name").isNotNull())
    files = named.groupBy("airline_code", "source_file").agg(F.max(F.struct("line_no", "airline_name", "airline_country")).alias("last"))
    order = Window.partitionBy("airline_code").orderBy("source_file")
    filled = files.select("airline_code", "source_file", "last.airline_name", F.last("last.airline_country", ignorenulls=True).over(order).alias("country"))
    now = F.struct("airline_name", "country")
    starts = filled.withColumn("before", F.lag(now).over(order)).where(F.col("before").isNull() | ~now.eqNullSafe(F.col("before")))
    return starts.select("airline_code", F.row_number().over(order).alias("version"), "airline_name", "country",
                         F.col("source_file").alias("first_file"), F.lead("source_file").over(order).alias("next_file"))


def with_version(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """`facts` (airline_code, source_file) with the one `version` of their airline that their file belongs to; the first also has all earlier files."""
    own = bounded_broadcast(versions.select(F.col("airline_code").alias("_code"), "version", "first_file", "next_file"))
    begun = (F.col("version") == 1) | (F.col("source_file") >= F.col("first_file"))
    ended = F.coalesce(F.col("source_file") >= F.col("next_file"), F.lit(False))
    return facts.join(own, (F.col("airline_code") == F.col("_code")) & begun & ~ended).drop("_code", "first_file", "next_file")


def write_airline_history(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Store the versions of all airlines beside dim_airline, and return them with the number of feed facts that belong to each."""
    versions = wh.spark.read.parquet(replace_table(airline_versions(lines), f"{wh.location}/airline_versions"))
    airlines = bounded_broadcast(wh.table("dim_airline").select("airline_key", "airline_code"))
    facts = wh.stored("fact_flight").where("source_file IS NOT NULL").join(airlines, "airline_key").select("airline_code", "source_file")
    counts = with_version(facts, versions).groupBy("airline_code", "version").agg(F.count(F.lit(1)).alias("facts"))
    return versions.join(counts, ["airline_code", "version"], "left").select(*versions.columns, F.coalesce("facts", F.lit(0)).alias("facts"))
