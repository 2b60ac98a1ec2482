"""Value mapping, source tagging and the bag union of feeds.

All of these are narrow: one projection or a union, no shuffle, so they
stream unchanged and keep Spark's partitioning of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import PROCESSED_SUFFIX, merge_envelope, with_suffix


def map_values(df: DataFrame, mapper: Callable[[Column], Column], *, keep_nulls: bool = True) -> DataFrame:
    """Replace each value with ``mapper(value)``; one row out per row in.

    ``mapper`` is any ``Column -> Column`` callable: built-in expressions stay
    in generated code, and a ``pandas_udf`` fits the same slot when Python is
    unavoidable.  With ``keep_nulls`` a null value stays null and the mapper
    does not see it.  Key, position and timestamp are unchanged.
    """
    mapped = mapper(F.col("value"))
    if keep_nulls:
        mapped = F.when(F.col("value").isNotNull(), mapped)
    return df.withColumn("value", mapped)


def mark_processed(df: DataFrame, suffix: str = PROCESSED_SUFFIX) -> DataFrame:
    """Append ``suffix`` to every value; a null value prints as ``null``."""
    return df.withColumn("value", with_suffix(F.col("value"), suffix))


def tag_source(df: DataFrame, source: str | Column | None = None) -> DataFrame:
    """Rename ``topic`` to ``source`` and ``value`` to ``data``.

    ``source`` defaults to each record's own topic name; pass a name to tag
    a feed whose rows carry no topic.
    """
    src = F.col("topic") if source is None else (F.lit(source) if isinstance(source, str) else source)
    out = df.withColumn("source", src).withColumnRenamed("value", "data")
    return out.drop("topic") if "topic" in out.columns else out


def merge(*feeds: DataFrame) -> DataFrame:
    """Bag union of any number of feeds with the same columns.

    Duplicates, shared keys and resends all stay, and nothing waits for
    anything: this is ``UNION ALL`` by column name.
    """
    if not feeds:
        raise ValueError("merge needs at least one feed")
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def merge_topics(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """One tagged feed of the listed topics of a record log.

    A topic listed twice is read once.  Reading a single log filtered by the
    topic list lets the filter reach the scan; feeds from separate sources
    are combined with :func:`merge`.
    """
    names = sorted(set(topics))
    return tag_source(records.where(F.col("topic").isin(names)))


def tagged_merge(feeds: Iterable[DataFrame], style: str = "json") -> DataFrame:
    """The merge pipeline: tag each feed with its topic, wrap, then union.

    Each feed is a record frame.  Adds ``source``, ``data`` and ``envelope``
    (see :func:`rivulet.functions.text.merge_envelope` for the styles).
    """
    tagged = [tag_source(f) for f in feeds]
    out = merge(*tagged)
    return out.withColumn("envelope", merge_envelope(F.col("source"), F.col("data"), style))
