"""The full load: feed, then weather replies, then the operational database.

Sources run in that order on one warehouse, each seeing what the previous
left.  A failing source is reported with its error and does not stop the next.
"""

from __future__ import annotations

import traceback
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.operators.facts import FLIGHT_IDENTITY
from contrail.plans.feed_load import MissingKeys, run_feed_load
from contrail.plans.oltp_load import run_oltp_load
from contrail.plans.warehouse import Warehouse
from contrail.plans.weather_load import run_weather_load
from contrail.sources.feed import read_feed
from contrail.sources.tables import read_oltp
from contrail.sources.weather import read_replies

OUTCOME_FIELDS = (T.StructField("source", T.StringType()), T.StructField("status", T.StringType()))

_COUNTS = ("rows_extracted", "skipped_existing", "skipped_duplicate", "rejected", "rows_loaded")


@dataclass
class SourceOutcome:
    source: str
    status: str
    counts: dict
    error: str | None = None

    def row(self, columns: Sequence[str] = _COUNTS) -> tuple:
        return (self.source, self.status, *[int(self.counts.get(c, 0)) for c in columns])


def run_master_load(spark: SparkSession, wh: Warehouse, source_dir: str, loaders: dict | None = None,
                    identity: Sequence[str] = FLIGHT_IDENTITY, on_missing_key: str = "quarantine") -> list[SourceOutcome]:
    """Run the three source loads in order; `loaders` may replace a source's load (name -> callable(wh)).

    `identity` names the fact columns that tell flights apart.  With on_missing_key="fail" a flight source with a flight that lacks a
    key is not loaded at all; its outcome then has the counts of what it would have loaded from.
    """
    options = {"identity": identity, "on_missing_key": on_missing_key}
    steps = {
        "csv": lambda w: run_feed_load(w, read_feed(spark, source_dir), **options),
        "weather": lambda w: run_weather_load(w, read_replies(spark, source_dir)),
        "oltp": lambda w: run_oltp_load(w, read_oltp(spark, source_dir), **options),
    }
    steps.update(loaders or {})
    outcomes = []
    for name in ("csv", "weather", "oltp"):
        try:
            plan = steps[name](wh)
            outcomes.append(SourceOutcome(name, "ok", plan.counts))
        except Exception as err:
            message = "".join(traceback.format_exception_only(type(err), err)).strip()
            outcomes.append(SourceOutcome(name, "failed", err.counts if isinstance(err, MissingKeys) else {}, message))
            try:
                wh.record(name, f"{name}-failed", "failed", {}, message)
            except Exception:
                pass
    return outcomes


def outcomes_frame(spark: SparkSession, outcomes: list[SourceOutcome], columns: Sequence[str] = _COUNTS) -> DataFrame:
    """One row per source: status and the counts named by `columns`."""
    schema = T.StructType([*OUTCOME_FIELDS, *(T.StructField(c, T.LongType()) for c in columns)])
    return spark.createDataFrame([o.row(columns) for o in outcomes], schema)
