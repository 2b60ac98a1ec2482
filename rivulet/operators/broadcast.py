"""Broadcasting a join side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a checked side may have and still be broadcast to every executor.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking it has at most ``max_rows`` rows.

    Use it for aggregated metadata (one row per topic partition or per
    consumer group), whose size does not grow with the records.  Beyond the
    limit the side is returned unmarked and Spark plans a shuffled join,
    with adaptive execution splitting skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
