"""Broadcast a join side only when its measured size is within a bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS_CONF = "orderstar.broadcast.maxRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def max_broadcast_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Return ``df`` marked for broadcast if it holds at most ``max_rows`` rows.

    The side is cached and counted first, so the check and the join read the
    same materialized rows.  Beyond the bound the side is returned unmarked and
    the join falls back to a shuffle join, where adaptive execution still
    splits skewed partitions.
    """
    limit = max_rows if max_rows is not None else max_broadcast_rows(df)
    cached = df.cache()
    # Count at most limit + 1 rows: enough to decide, bounded work.
    rows = cached.limit(limit + 1).count()
    if rows <= limit:
        return F.broadcast(cached)
    return cached
