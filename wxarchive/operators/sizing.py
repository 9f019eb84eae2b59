"""Size checks: which joins may broadcast, and how many tasks share rows that are sorted or grouped.

A side is broadcast only after counting it, with the count capped so the check
itself stays cheap. Past the cap the plain DataFrame is returned and Spark plans a
shuffle join (or adaptive execution converts it at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension-sized sides: the full station list is ~120k rows; file listings are ~1k.
MAX_BROADCAST_ROWS = 2_000_000

# Observations compress to a few bytes a row, but take about 200 in memory. Tasks sized by bytes on
# disk would hold many millions of them.
MAX_TASK_ROWS = 1_000_000
# Fewer rows aren't worth another task, nor another file where they are written.
MIN_TASK_ROWS = 250_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else leave it to a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def tasks_for(df: DataFrame) -> int:
    """How many tasks should sort or group the rows of ``df``, so that each can keep its share in memory."""
    rows = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-rows // MAX_TASK_ROWS), min(cores, rows // MIN_TASK_ROWS))

