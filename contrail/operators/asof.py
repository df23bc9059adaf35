"""As-of join: attach to each event the last observation made for its key up to its time.

Events and observations of a key are sorted together, and one pass carries the last observation on to the events.  A key
with a large share of all rows would fill one task, so the pass covers one span of time per key.  What a span inherits is
found from one row per key and span: the last observation of the spans before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(events: DataFrame, observations: DataFrame, key: str, event_time: str, seen_time: str, span: str = "day") -> DataFrame:
    """`events` with a struct `latest`: the observation of the same `key` with the greatest `seen_time` not after `event_time`.

    `latest` is NULL where there is none, or where the event has no key or time.  `observations` has one row per key and
    time, and `span` is a unit of time as for date_trunc: shorter ones split busy keys further.
    """
    timed = F.col(key).isNotNull() & F.col(event_time).isNotNull()
    seen = observations.where(F.col(key).isNotNull() & F.col(seen_time).isNotNull())
    shape = {"event": events.schema, "seen": seen.schema}
    rows = events.where(timed).select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.struct(*events.columns).alias("event"),
                                      F.lit(None).cast(shape["seen"]).alias("seen")).unionByName(
        seen.select(F.col(key).alias("_key"), F.col(seen_time).alias("_time"), F.lit(None).cast(shape["event"]).alias("event"),
                    F.struct(*seen.columns).alias("seen"))).withColumn("_span", F.date_trunc(span, "_time"))
    before = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (rows.groupBy("_key", "_span").agg(F.max_by("seen", F.when(F.col("seen").isNotNull(), F.col("_time"))).alias("last"))
                 .select("_key", "_span", F.last("last", ignorenulls=True).over(before).alias("inherited")))
    # At equal times observations come first.
    so_far = Window.partitionBy("_key", "_span").orderBy("_time", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    passed = rows.withColumn("latest", F.last("seen", ignorenulls=True).over(so_far)).where("event IS NOT NULL")
    joined = passed.join(inherited, ["_key", "_span"]).select("event.*", F.coalesce("latest", "inherited").alias("latest"))
    return joined.unionByName(events.where(~timed).withColumn("latest", F.lit(None).cast(shape["seen"])))
