"""Latest observation before an event, also where one key holds most rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from contrail.operators.asof import join_latest

DAY = dt.datetime(2024, 1, 1)
EVENTS = "id int, code string, at timestamp_ntz"
SEEN = "code string, seen_at timestamp_ntz, value int"


def test_hand_worked_cases(spark):
    at = lambda *hours: [DAY + dt.timedelta(hours=h) for h in hours]
    seen = spark.createDataFrame([("A", at(5)[0], 1), ("A", at(7)[0], 2), ("B", at(1)[0], 3), (None, at(1)[0], 4), ("C", None, 5)], SEEN)
    # Before any, at the same moment, between two, three days later, another key's, no key, no time, a key never seen.
    events = [(1, "A", at(4)[0]), (2, "A", at(5)[0]), (3, "A", at(6)[0]), (4, "A", at(80)[0]), (5, "B", at(80)[0]), (6, None, at(9)[0]), (7, "A", None), (8, "C", at(9)[0])]
    got = join_latest(spark.createDataFrame(events, EVENTS), seen, "code", "at", "seen_at").select("id", "latest.value").collect()
    assert dict(map(tuple, got)) == {1: None, 2: 1, 3: 1, 4: 2, 5: 3, 6: None, 7: None, 8: None}


@pytest.mark.parametrize("span", ["hour", "month"])
def test_equals_a_plain_search(spark, span):
    rnd = random.Random(8)
    time = lambda: DAY + dt.timedelta(minutes=rnd.randrange(60 * 24 * 70))
    code = lambda: rnd.choice("AAAAAAAAB")
    seen = list({(c, t): (c, t, i) for i, (c, t) in enumerate((code(), time()) for _ in range(80))}.values())
    events = [(i, code(), time()) for i in range(300)]
    got = join_latest(spark.createDataFrame(events, EVENTS), spark.createDataFrame(seen, SEEN), "code", "at", "seen_at", span)
    want = {i: max(((t, v) for c2, t, v in seen if c2 == c and t <= at), default=(None, None))[1] for i, c, at in events}
    assert {r.id: r.latest and r.latest.value for r in got.collect()} == want


def test_a_busy_key_is_split_over_tasks(spark):
    """With all rows at one airport, no task of the sorted pass gets more than a small part of them."""
    events = spark.range(20_000).select(F.col("id").cast("int"), F.lit("HUB").alias("code"), (F.lit(DAY) + F.make_dt_interval(mins=F.col("id") * 5)).cast("timestamp_ntz").alias("at"))
    seen = events.where("id % 7 = 0").select("code", F.col("at").alias("seen_at"), F.col("id").alias("value"))
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = join_latest(events, seen, "code", "at", "seen_at")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 20_000 and max(sizes) < 5_000
    assert joined.where("latest.value != id - id % 7").isEmpty()
