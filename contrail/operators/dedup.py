"""Keep-first deduplication with map-side combining.

A window ranked per key would send every row of a hot key to one task.  Taking
the minimum of a struct that starts with the ordering columns is an ordinary
aggregate: each task pre-reduces its rows to one per key before the shuffle,
so a key holding a third of the data still moves one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """One row per distinct `keys` (NULL is one group): the row that sorts first by `order`.

    Returns keys, order and payload columns of that row, plus the group's row
    count when `count_as` is given.  `order` columns should be non-null and
    together identify a row, so "first" is well defined.
    """
    keys, order, payload = list(keys), list(order), [c for c in payload if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + payload])
    aggs = [F.min(packed).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in order + payload]
    if count_as:
        cols.append(F.col(count_as))
    return grouped.select(*cols)
