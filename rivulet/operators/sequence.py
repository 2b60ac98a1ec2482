"""Running numbers and running maxima over large ordered groups.

A window function partitioned by a handful of groups (say, the three
partitions of a topic) sorts each whole group in one task.  These helpers
split each group into *chunks* that follow the order (an offset range, an
hour of time) and work in two levels: inside a chunk with an ordinary window
function, whose partitions are bounded by the chunk size; across chunks with
a prefix over a one-row-per-chunk table.  The result equals the single
window, and no task holds more than one chunk of rows.

The chunk columns must be non-decreasing along the order within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _cols(xs: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def _with_chunks(df: DataFrame, chunks: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    names = [f"_chunk{i}" for i in range(len(chunks))]
    return df.withColumns(dict(zip(names, chunks))), names


def offset_chunk(offset: ColumnLike = "offset", size: int = 1 << 16) -> Column:
    """Chunk of an offset: ``offset div size`` (offsets are non-negative)."""
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(c / F.lit(size)).cast("long")


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[ColumnLike],
                  chunks: Sequence[Column], out: str = "seq") -> DataFrame:
    """Dense 0-based position of each row in its group, in ``order``.

    Equivalent to ``row_number() - 1`` over ``partitionBy(group).orderBy(order)``
    without sorting a whole group in one task.  ``order`` should be unique
    within a group for a deterministic answer.
    """
    d, names = _with_chunks(df, chunks)
    keys = [*group, *names]
    counts = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*_cols(order))) - 1
    return (d.join(starts, keys)
             .withColumn(out, (F.col("_start") + local).cast("long"))
             .drop("_start", *names))


def running_max_before(df: DataFrame, group: Sequence[str], order: Sequence[ColumnLike],
                       value: str, chunks: Sequence[Column], out: str, *,
                       strictly_lower: bool = False) -> DataFrame:
    """Greatest ``value`` among earlier rows of the group, in ``order``.

    Null for the first row of a group.  Equivalent to ``max(value)`` over
    ``partitionBy(group).orderBy(order).rowsBetween(unboundedPreceding, -1)``.
    With ``strictly_lower`` (``order`` is one numeric column) only rows with
    a lower order value count, so rows sharing a value, such as delivered
    copies of one offset, never see each other.
    """
    d, names = _with_chunks(df, chunks)
    keys = [*group, *names]
    inside = Window.partitionBy(*keys).orderBy(*_cols(order))
    if strictly_lower:
        if len(order) != 1:
            raise ValueError("strictly_lower needs a single order column")
        inside = inside.rangeBetween(Window.unboundedPreceding, -1)
    else:
        inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    chunk_max = d.groupBy(*keys).agg(F.max(value).alias("_cmax"))
    earlier = Window.partitionBy(*group).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    prev = chunk_max.withColumn("_prev", F.max("_cmax").over(earlier)).drop("_cmax")
    return (d.join(prev, keys)
             .withColumn(out, F.greatest(F.max(value).over(inside), F.col("_prev")))
             .drop("_prev", *names))
