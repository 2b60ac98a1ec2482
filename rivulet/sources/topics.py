"""Topic logs as DataFrames.

Every source yields the *record frame*: the column names of Spark's Kafka
source, so a file-backed topic and a broker topic look the same downstream::

    topic STRING, partition INT, offset BIGINT, key STRING, value STRING, timestamp TIMESTAMP

A record is identified by its position ``(topic, partition, offset)``.  Logs
delivered at least once can hold the same position twice; those rows are
copies of one record and :func:`unique_records` collapses them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from rivulet.operators.broadcast import bounded_broadcast

POSITION = ["topic", "partition", "offset"]

RECORD_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("timestamp", TimestampType()),
])

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def read_table(spark: SparkSession, folder: str, name: str, *, streaming: bool = False,
               schema: StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet table ``name`` kept as ``{folder}/{name}.parquet``.

    The table may be one file or a folder of files.  As a stream, files added
    to that folder later are picked up; a stream needs a fixed schema, taken
    from ``schema`` or from the files present.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if not streaming:
        return spark.read.parquet(path)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream source takes a single file only by a pattern; this one matches the table alone.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def read_records(spark: SparkSession, path: str, *, streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of record-frame Parquet files, as a batch or a stream."""
    if not streaming:
        return spark.read.schema(RECORD_SCHEMA).parquet(path)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The columns of ``schema`` that jobs have written to ``path``: an empty table if they had nothing to write yet."""
    empty = spark.createDataFrame([], schema)
    try:
        # Folders named by further columns would add them.
        return spark.read.schema(empty.schema).parquet(path).select(empty.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def select_topics(df: DataFrame, topics: Iterable[str] | str) -> DataFrame:
    """Keep the records of the listed topics; names match exactly.

    The predicate is a plain ``IN`` on ``topic``, so it reaches the Parquet
    scan as a pushed filter and prunes topic-partitioned folders.
    """
    if isinstance(topics, str):
        topics = [topics]
    names = sorted(set(topics))
    return df.where(F.col("topic").isin(names))


def unique_records(df: DataFrame, position: list[str] | None = None) -> DataFrame:
    """One row per log position: copies delivered more than once collapse.

    Producer resends (same key, value and timestamp at a new offset) are
    separate records and stay.  This is one shuffle on the position, which is
    close to unique, so it has no hot keys; partial aggregation before the
    shuffle drops copies that sit in the same input split.
    """
    return df.dropDuplicates(position or POSITION)


def unique_records_stream(df: DataFrame, position: list[str] | None = None,
                          horizon: str | None = None) -> DataFrame:
    """Streaming form of :func:`unique_records`: each position is emitted once.

    However late a copy is delivered, and after any number of restarts, it is
    recognised: the state store keeps every position seen, on disk with the
    library's session defaults.  Event time plays no part, so late or
    early-stamped records are never dropped.  Where copies are known to come
    soon, ``horizon`` (such as ``"6 hours"``, on the micro-batch clock) lets
    older positions be forgotten; a copy after that is a new record.
    """
    if horizon is None:
        return df.dropDuplicates(position or POSITION)
    arrival = "_rivulet_arrival"
    return (df.withColumn(arrival, F.current_timestamp())
              .withWatermark(arrival, horizon)
              .dropDuplicatesWithinWatermark(position or POSITION)
              .drop(arrival))


def dedup(df: DataFrame, horizon: str | None = None) -> DataFrame:
    """:func:`unique_records` for batches, :func:`unique_records_stream` for streams."""
    return unique_records_stream(df, horizon=horizon) if df.isStreaming else unique_records(df)


def offset_ranges(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records of the listed topic partitions with ``start <= offset < end``.

    ``ranges`` has columns ``topic, partition, start, end``; partitions not
    listed give nothing.  The range table is one row per topic partition, so
    it is broadcast after a size check and the records are filtered where
    they are read.
    """
    r = ranges.select("topic", "partition", F.col("start").cast("long").alias("_start"),
                      F.col("end").cast("long").alias("_end"))
    return (df.join(bounded_broadcast(r), ["topic", "partition"])
              .where((F.col("offset") >= F.col("_start")) & (F.col("offset") < F.col("_end")))
              .drop("_start", "_end"))


def partition_ranges(catalog: DataFrame, topic: str, start: int, end: int) -> DataFrame:
    """One range row per partition of ``topic`` as the topic catalog lists it."""
    return (catalog.where(F.col("topic") == topic)
                   .select("topic", F.explode(F.sequence(F.lit(0), F.col("partitions") - 1)).alias("partition"))
                   .select("topic", F.col("partition").cast("int").alias("partition"),
                           F.lit(start).cast("long").alias("start"), F.lit(end).cast("long").alias("end")))


def since_time(df: DataFrame, at: Column | str) -> DataFrame:
    """Records of each partition from its first offset stamped at or after ``at``.

    The start offset of a partition is the smallest offset whose timestamp is
    ``>= at``; every record at or after it is kept whatever its own timestamp,
    so late records stamped earlier are included, as a consumer seeking by time
    would read them.  The per-partition starts are a one-row-per-partition
    aggregate that is broadcast back onto the records; a minimum needs no
    dedup, so copies may still be present in ``df`` and in the result.
    """
    # A string should name its zone (e.g. "2026-02-20T00:00:00Z"); without one
    # Spark reads it in the session's time zone.
    at_col = F.lit(at).cast("timestamp") if isinstance(at, str) else at
    starts = (df.where(F.col("timestamp") >= at_col)
                .groupBy("topic", "partition").agg(F.min("offset").alias("_start")))
    return (df.join(bounded_broadcast(starts), ["topic", "partition"])
              .where(F.col("offset") >= F.col("_start")).drop("_start"))
