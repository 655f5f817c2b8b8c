"""Join helpers: broadcast a side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (in rows) broadcast to every executor by these helpers.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``limit`` rows, else ``df`` unchanged so the
    planner (and adaptive execution) picks a shuffle join.

    The check counts at most ``limit + 1`` rows, so it stays cheap on a large table.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
