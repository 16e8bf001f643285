"""Join helpers: broadcast a side only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is one aggregate over ``side`` (a manifest or a dimension, never
    the fact-sized input).  Above the bound the side is returned unmarked and
    the join is planned as a shuffle join, with adaptive execution free to
    split skewed keys.  The mark also fixes the build side, so the large side
    is never the one copied to every task.
    """
    n = side.count()
    return F.broadcast(side) if n <= max_rows else side
