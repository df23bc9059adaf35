"""Continuous feed load: landing files are applied in name order as they arrive.

Each micro-batch holds all landing files that are there and not yet read, and is
loaded with `foreachBatch` as per-file units in file-name order, stored under the
batch's id.  There is no limit of files per batch: with one, the file source would choose by time of
arrival, and among files that arrived together take later names first.  Spark's checkpoint records which files each
batch held; the warehouse's load log records which files finished.  On
restart, a batch that was interrupted mid-write is planned again against the
warehouse without its own partial rows and rewritten; finished files are
skipped, so no file is loaded twice and no dimension row is written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from contrail.plans.feed_load import run_feed_load
from contrail.plans.warehouse import Warehouse
from contrail.schemas import FEED_TEXT_SCHEMA
from contrail.sources.csv_records import text_lines
from contrail.sources.feed import parse_feed_text, resolve_null_tokens
from contrail.streaming.progress import batch_name


class BatchInterrupted(RuntimeError):
    """Raised by the interruption hook to stop a stream part-way through a batch."""


@dataclass
class FeedStream:
    """A restartable streaming feed load from `landing_dir` into `wh`, with progress kept at `checkpoint`."""

    spark: SparkSession
    landing_dir: str
    wh: Warehouse
    checkpoint: str
    interrupt_batch: int | None = None
    file_format: str = "parquet"  # or csv, for raw landing files

    def _load_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = parse_feed_text(batch) if self.file_format == "csv" else resolve_null_tokens(batch)
        stop = self.interrupt_batch is not None and batch_id == self.interrupt_batch
        run_feed_load(self.wh, lines, per_file=True, stop_before_facts=stop,
                      batch=batch_name(self.spark, self.checkpoint, "stream", batch_id))
        if stop:
            self.interrupt_batch = None
            raise BatchInterrupted(f"batch {batch_id} stopped after its dimensions were written")

    def run(self) -> None:
        """Consume every landing file available now, then stop (re-run to continue after new arrivals)."""
        reader = self.spark.readStream
        if self.file_format == "csv":
            stream = text_lines(reader.text(self.landing_dir, lineSep="\n"))
        else:
            stream = reader.schema(FEED_TEXT_SCHEMA).parquet(self.landing_dir)
        query = (stream.writeStream.foreachBatch(self._load_batch)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def facts(self) -> DataFrame:
        """Every loaded fact with the landing file and line it came from."""
        return self.wh.stored("fact_flight").select("flight_number", "source_file", "line_no", "flight_key")


def run_until_done(stream: FeedStream, attempts: int = 10) -> int:
    """Run (and restart after interruptions) until the stream consumed everything; returns restarts used."""
    for attempt in range(attempts):
        try:
            stream.run()
            return attempt
        except Exception as err:
            if "BatchInterrupted" not in repr(err) and "stopped after its dimensions" not in str(err):
                raise
    raise RuntimeError("stream did not finish")
