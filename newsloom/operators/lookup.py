"""Size-checked broadcast of lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup table whose planned size is at most this many bytes is broadcast without counting it.
BROADCAST_BYTES = 64 * 1024 * 1024


def planned_size_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (file sizes for a scan); None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it is provably small.

    A planned size within ``max_bytes`` (the estimate for a filtered scan bounds the files read)
    is proof enough; otherwise the rows are counted up to ``max_rows + 1``. Above the bound the frame
    is returned unhinted, so the planner (and AQE at run time) picks a shuffle join instead of
    shipping a large table to every executor.
    """
    size = planned_size_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
