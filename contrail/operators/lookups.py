"""Broadcasting a dimension only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast to every task only when it has at most this many rows;
# above it the join is left to a shuffle join with adaptive skew handling.
BROADCAST_ROW_LIMIT = 500_000


def bounded_broadcast(dim: DataFrame, row_limit: int | None = None, rows: int | None = None) -> DataFrame:
    """Hint a broadcast for `dim` only when its row count (`rows`, or counted now) is within the limit."""
    limit = BROADCAST_ROW_LIMIT if row_limit is None else row_limit
    n = rows if rows is not None else getattr(dim, "row_count", None)
    if n is None:
        n = dim.count()
    return F.broadcast(dim) if n <= limit else dim
