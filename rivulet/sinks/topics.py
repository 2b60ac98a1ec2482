"""Publishing records into folder-backed topics.

A topic folder holds the record frame partitioned by ``topic``; each record
gets a partition from its key and an offset that rises with publish order
inside its topic partition, as a broker would assign them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.broadcast import bounded_broadcast
from rivulet.operators.layout import key_partition
from rivulet.operators.sequence import number_within, offset_chunk
from rivulet.sources.topics import RECORD_SCHEMA, read_written


def assign_positions(df: DataFrame, catalog: DataFrame, order: str, *, chunk_size: int = 1 << 16,
                     ends: DataFrame | None = None) -> DataFrame:
    """Give each row a ``partition`` by key and an ``offset`` by ``order``.

    The partition count of each topic comes from the catalog (one row per
    topic, broadcast after a size check).  Equal keys of a topic share a
    partition; null keys are spread by ``order``.  Offsets are 0, 1, 2, ...
    per topic partition in ``order``; with ``ends`` (``topic, partition, end``)
    they go on from there.  Rows are numbered in chunks of ``order`` so a hot
    partition is numbered by many tasks; the chunks divide the range of
    ``order`` in the data by the number of rows, whatever its spacing.
    """
    low, high, n = df.agg(F.min(order), F.max(order), F.count(order)).first()
    width = max(1, -(-(high - low + 1) * chunk_size // n)) if n else 1
    counts = bounded_broadcast(catalog.select("topic", "partitions"))
    d = df.join(counts, "topic")
    d = d.withColumn("partition", key_partition(F.col("key"), F.col("partitions"), [F.col(order)])).drop("partitions")
    placed = number_within(d, ["topic", "partition"], [order],
                           [offset_chunk(F.col(order) - F.lit(low), width)], out="offset")
    if ends is None:
        return placed
    return (placed.join(bounded_broadcast(ends), ["topic", "partition"], "left")
                  .withColumn("offset", F.col("offset") + F.coalesce("end", F.lit(0))).drop("end"))


def log_ends(spark: SparkSession, path: str) -> DataFrame:
    """``topic, partition, end``: the next offset of each partition published under ``path``."""
    present = read_written(spark, path, "topic STRING, partition INT, offset BIGINT")
    return present.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))


def publish(df: DataFrame, catalog: DataFrame, path: str, order: str, mode: str = "append") -> None:
    """Write rows ``topic, key, value, timestamp`` (plus ``order``) as topic logs.

    Each topic lands in its own folder ``path/topic=NAME``.  Appending goes on
    from the offsets that are there; one writer at a time may publish to a path.
    """
    ends = log_ends(df.sparkSession, path) if mode == "append" else None
    assign_positions(df, catalog, order, ends=ends).write.mode(mode).partitionBy("topic").parquet(path)


def read_topics(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                schema: StructType | str = RECORD_SCHEMA) -> DataFrame:
    """Read published topics back; listing topics prunes the other folders.

    ``schema`` names the columns to read, such as the one that gave the publish order.
    """
    df = read_written(spark, path, schema)
    if topics is not None:
        df = df.where(F.col("topic").isin(sorted(set(topics))))
    return df


def append_missing(df: DataFrame, path: str, identity: list[str]) -> DataFrame:
    """Append the rows of ``df`` that ``path`` does not hold yet, told by ``identity``; returns those added.

    Nulls in ``identity`` equal each other.  Every call writes a folder
    ``added=ID`` of its own, and rows of an attempt that was cut off count as
    present, so repeating a call adds nothing twice and changes nothing that is
    there.  One writer at a time may append to a path.
    """
    spark = df.sparkSession
    there = read_written(spark, path, df.schema).select(*[F.col(c).alias(f"_{c}") for c in identity])
    known = F.lit(True)
    for c in identity:
        known = known & F.col(c).eqNullSafe(F.col(f"_{c}"))
    added = f"{path}/added={uuid.uuid4().hex}"
    df.join(there, known, "left_anti").write.parquet(added)
    return read_written(spark, added, df.schema)


RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
