"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder, so later steps reread it after a loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node next to it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(least, "a").where("b > a")
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _shorten(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component_id`` for every node of the links ``a, b``; the id is the smallest node reachable.

    Alternates two steps that shorten paths until every node links straight to
    its minimum; the number of passes grows with the logarithm of the longest
    path.  Nulls and self-links are ignored, repeated links count once, and an
    empty table gives an empty result.  Nodes with very many links are split
    by Spark's skew join, as the joins are inner joins.
    """
    cols = links.columns
    a, b = F.col(cols[0]), F.col(cols[1])
    now = cut(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
                now.select("b", "b").distinct())
        mark = seen
        now = cut(_shorten(_toward_minimum(now)))
