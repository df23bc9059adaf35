"""Continuous weather loads from stored replies arriving as files.

`WeatherDimensionStream` adds each new reading tuple to dim_weather once per
micro-batch.  `StationLatestStream` keeps, per station, the newest reading as a
streaming aggregate whose state lives in the checkpoint: the per-station best
row is a `min` over a struct ordered so that the latest observation wins, so a
late reply with an older observation can never replace a newer one.  The same holds where a
batch meets the table of current readings, so that a stream that begins anew, without its
checkpoint, changes nothing for the worse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.versions import CurrentTable
from contrail.plans.warehouse import UNIT, Warehouse
from contrail.plans.weather_load import plan_weather_load
from contrail.operators.keys import row_count
from contrail.sources.weather import REPLY_SCHEMA, newest_reading, parse_replies
from contrail.streaming.progress import batch_name


@dataclass
class WeatherDimensionStream:
    spark: SparkSession
    landing_dir: str
    wh: Warehouse
    checkpoint: str
    files_per_batch: int = 200

    def _load_batch(self, batch: DataFrame, batch_id: int) -> None:
        unit = batch_name(self.spark, self.checkpoint, "weather-stream", batch_id)
        plan = plan_weather_load(self.wh, batch, unit)
        delta = plan.deltas.get("dim_weather")
        if delta is not None and row_count(delta) > 0:
            self.wh.write("dim_weather", delta.withColumn(UNIT, F.lit(plan.dimension_unit)))
        self.wh.record("weather-stream", unit, "ok", plan.counts)

    def run(self) -> None:
        stream = (self.spark.readStream.schema(REPLY_SCHEMA)
                  .option("maxFilesPerTrigger", self.files_per_batch).parquet(self.landing_dir))
        (stream.writeStream.foreachBatch(self._load_batch).option("checkpointLocation", self.checkpoint)
         .trigger(availableNow=True).start().awaitTermination())

    def dimension(self) -> DataFrame:
        return self.wh.table("dim_weather").select(
            "temperature", "rainfall", "wind_speed", "visibility", "weather_condition", "weather_key")


@dataclass
class StationLatestStream:
    spark: SparkSession
    landing_dir: str
    table_dir: str
    checkpoint: str
    files_per_batch: int = 200
    _table: CurrentTable | None = None

    def _upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table: one current row per station, replaced as a whole."""
        self._table = self._table or CurrentTable(self.spark, self.table_dir)
        stored = self._table.read()
        self._table.replace(newest_reading(batch if stored is None else stored.unionByName(batch), ["airport_code"]))

    def run(self) -> None:
        replies = (self.spark.readStream.schema(REPLY_SCHEMA)
                   .option("maxFilesPerTrigger", self.files_per_batch).parquet(self.landing_dir))
        readings = parse_replies(replies).where(F.col("observed_at").isNotNull())
        out = newest_reading(readings, ["airport_code"])
        (out.writeStream.outputMode("update").foreachBatch(self._upsert)
         .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start().awaitTermination())

    def table(self) -> DataFrame:
        """The newest reading of every station."""
        return CurrentTable(self.spark, self.table_dir).read()
