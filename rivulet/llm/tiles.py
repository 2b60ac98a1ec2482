"""Comparing all members of a group with each other in tiles of bounded size.

A group may hold a large share of all rows.  Its members are dealt into chunks
of about ``size`` rows and each pair of chunks becomes one tile, so no task
sees more than two chunks at once and no pair of members becomes a row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiles(members: DataFrame, key: list[str], item: str, size: int) -> DataFrame:
    """``key..., tile, left, right``: the items of two chunks of a group (``right`` null: one chunk by itself).

    ``item`` must be distinct inside a group and hashable by Spark. Groups of one member
    have nothing to compare and are left out.
    """
    counts = (members.groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1")
                     .withColumn("_chunks", F.ceil(F.col("_n") / size).cast("int")).drop("_n"))
    own = members.join(counts, key).withColumn(
        "_c", F.pmod(F.xxhash64(item, F.lit("chunk")), F.col("_chunks")).cast("int"))
    dealt = own.withColumn("_o", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    tile = F.struct(F.least("_c", "_o").alias("i"), F.greatest("_c", "_o").alias("j"))
    first = F.col("_c") <= F.col("_o")
    return (dealt.select(*key, tile.alias("tile"), first.alias("_first"), item)
                 .groupBy(*key, "tile")
                 .agg(F.collect_list(F.when(F.col("_first"), F.col(item))).alias("left"),
                      F.collect_list(F.when(~F.col("_first"), F.col(item))).alias("right")))


def spanning(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Rows ``(x, y)`` that connect the same members as all pairs marked in ``near``, one per member at most.

    ``near`` has a row for each member of ``a`` and a column for each of ``b``.
    """
    left, fresh = near.any(1), np.ones(len(b), bool)
    found = [np.empty((0, 2), a.dtype)]
    while left.any():  # breadth first, one component after the other
        start = int(np.argmax(left))
        wave, root = np.array([start]), a[start]
        left[start] = False
        while len(wave):
            reach = np.flatnonzero(near[wave].any(0) & fresh)
            fresh[reach] = False
            wave = np.flatnonzero(near[:, reach].any(1) & left)
            left[wave] = False
            found += [np.stack([x, np.full(len(x), root)], 1) for x in (b[reach], a[wave])]
    edges = np.concatenate(found)
    return edges[edges[:, 0] != edges[:, 1]]
