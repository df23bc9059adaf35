"""Departures and mean departure delay per scheduled hour, maintained as flights stream in.

A streaming aggregate keeps, per hour, the flight count, the departed count
and the sum of whole-minute delays; its state lives in the checkpoint, so a
record arriving long after its hour still updates that hour.  Each batch puts the
changed hours in the place of the stored ones, so a batch takes as much as is there, up to about a
gigabyte, however many files hold it; readers compute the rounded mean
from the exact sums.  A stream that begins anew, without its checkpoint, counts
every hour again from the landing files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.metrics import exact_ratio
from contrail.operators.extract import minutes_between
from contrail.plans.versions import CurrentTable
from contrail.schemas import SOURCE_SCHEMAS


#: Landing data of one batch, unless a number of files is given.
BATCH_BYTES = 1 << 30


@dataclass
class HourlyDelayStream:
    spark: SparkSession
    landing_dir: str
    table_dir: str
    checkpoint: str
    files_per_batch: int | None = None
    _table: CurrentTable | None = None

    def _upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Put the batch's hours into the table: one current row per hour, replaced as a whole."""
        self._table = self._table or CurrentTable(self.spark, self.table_dir)
        stored = self._table.read()
        self._table.replace(batch if stored is None else stored.join(batch, "hour_start", "left_anti").unionByName(batch))

    def run(self) -> None:
        limit = ("maxFilesPerTrigger", self.files_per_batch) if self.files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
        flights = self.spark.readStream.schema(SOURCE_SCHEMAS["flights"]).option(*limit).parquet(self.landing_dir)
        timed = flights.where(F.col("scheduled_departure").isNotNull()).select(
            F.date_trunc("hour", F.col("scheduled_departure")).cast("timestamp_ntz").alias("hour_start"),
            F.col("actual_departure").isNotNull().alias("departed"),
            minutes_between(F.col("scheduled_departure"), F.col("actual_departure")).alias("delay"))
        hourly = timed.groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("flights"), F.count_if("departed").alias("departed"),
            F.sum(F.col("delay").cast("long")).alias("delay_sum"))
        (hourly.writeStream.outputMode("update").foreachBatch(self._upsert)
         .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start().awaitTermination())

    def table(self) -> DataFrame:
        """Flights, departed flights and their mean delay per scheduled hour."""
        return CurrentTable(self.spark, self.table_dir).read().select(
            "hour_start", "flights", "departed", exact_ratio(F.col("delay_sum"), F.col("departed")).alias("avg_delay_mins"))
