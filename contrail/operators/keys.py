"""Dense, ordered surrogate keys without funnelling rows through one partition.

A global `row_number()` window puts every row in one task.  Instead the rows are
range-partitioned on the ordering columns and sorted within partitions; the
position inside a partition comes from `monotonically_increasing_id()` (whose
upper bits are the partition index), and each partition's starting offset is
the running total of the partition sizes -- one number per partition, so the
offsets travel to the tasks as a small literal array.  The range bounds are
sampled, so the numbered frame is checkpointed to the shared folder before it
is counted and reused: every later use sees the same numbering, and a lost
executor recomputes nothing from an unstable plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the lower 33 bits


def _sort_orders(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_dense_keys(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    start_after: int = 0,
    key_type: str = "int",
) -> DataFrame:
    """Number the rows start_after+1, start_after+2, ... in `order` (strings sort ascending, nulls first).

    Ties in `order` are numbered in an arbitrary but fixed order, so callers pass a
    total order when the result must be reproducible.  The returned frame reads
    from a checkpoint, so it may be appended to a table that its input reads;
    its row count is available as `frame.row_count` without another job.
    """
    shared_dir(df.sparkSession)
    orders = _sort_orders(order)
    ranged = (df.repartitionByRange(*orders).sortWithinPartitions(*orders)
              .withColumn("_key_rid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    pid = F.shiftright("_key_rid", _ROW_BITS)
    sizes = {int(r[0]): int(r[1]) for r in ranged.groupBy(pid.alias("p")).count().collect()}
    offsets, running = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.get(F.lit(offsets), pid) if offsets else F.lit(0)
    idx = F.col("_key_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = ranged.withColumn(key, (F.lit(start_after) + offset + idx + F.lit(1)).cast(key_type)).drop("_key_rid")
    numbered.row_count = running
    return numbered


def table_stats(df: DataFrame, key: str | None = None) -> tuple[int, int]:
    """(row count, largest `key` or 0) in one aggregate, remembered on the frame for reuse."""
    cached = getattr(df, "_contrail_stats", {})
    if key in cached:
        return cached[key]
    aggs = [F.count(F.lit(1)).alias("n")] + ([F.max(key).alias("m")] if key else [])
    row = df.agg(*aggs).first()
    stats = (int(row["n"]), int((row["m"] if key else 0) or 0))
    cached = {**cached, key: stats, None: (stats[0], 0)}
    df._contrail_stats = cached
    return stats


def max_key(df: DataFrame, key: str) -> int:
    """The largest key in a table, 0 when it is empty (one scalar reaches the driver)."""
    return table_stats(df, key)[1]


def row_count(df: DataFrame) -> int:
    """Row count, reusing one recorded when the frame was keyed or measured."""
    known = getattr(df, "row_count", None)
    if known is not None:
        return int(known)
    cached = getattr(df, "_contrail_stats", {})
    if cached:
        return next(iter(cached.values()))[0]
    return table_stats(df)[0]
