"""Replaying stored records as they arrived: one micro-batch for each interval of arrival time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rivulet.sources.topics import POSITION
from rivulet.streaming.runner import drain, start_batches, state_for

FILE_ROWS = 1 << 20  # records of a micro-batch that are written to one file
SHARES = 16  # parts in which a micro-batch's records are gathered, before their number is known


def store_in_order(records: DataFrame, turn: str, base: str) -> tuple[list[Row], int]:
    """Write ``records`` under ``base/arrived`` so that a stream reads one value of the column ``turn`` after another.

    Returns the values in order, each with its ``count`` of records, and the number of
    files that each is written to: a stream that takes as many at a time has one
    value in each micro-batch.  Large ones are written by as many tasks as they have
    files.  Where there are several, a row of nulls makes sure of each.
    """
    spark, columns = records.sparkSession, records.columns
    # Gathered by turn first, so that each turn reads its own records only; in shares, as a few turns can hold a large log.
    (records.withColumns({"turn": F.col(turn).cast("long"), "share": F.pmod(F.xxhash64(*POSITION), F.lit(SHARES))})
            .hint("rebalance", "turn", "share").drop("share").write.partitionBy("turn").parquet(f"{base}/turns"))
    stored = spark.read.schema(StructType([*records.schema.fields, StructField("turn", LongType())])).parquet(f"{base}/turns")
    sizes = stored.groupBy("turn").count().orderBy("turn").collect()  # one row per micro-batch to come
    files = max((-(-row["count"] // FILE_ROWS) for row in sizes), default=1)
    marks = spark.range(files).select(*[F.lit(None).cast(records.schema[c].dataType).alias(c) for c in columns],
                                      F.col("id").cast("int").alias("file"))
    for n, row in enumerate(sizes):
        mine, path = stored.where(F.col("turn") == row["turn"]).select(*columns), f"{base}/arrived/{n:08d}"
        if files == 1:
            mine.coalesce(1).write.parquet(path)
        else:
            (mine.withColumn("file", F.pmod(F.xxhash64(*POSITION), F.lit(files)).cast("int")).unionByName(marks)
                 .repartitionById(files, "file").write.partitionBy("file").parquet(path))
    return sizes, files


def stream_in_order(spark: SparkSession, base: str, schema: StructType, files: int) -> DataFrame:
    """The stream over what :func:`store_in_order` wrote."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files)
                 .option("recursiveFileLookup", "true").parquet(f"{base}/arrived").where("topic IS NOT NULL"))


def replay_by_arrival(records: DataFrame, base: str, interval_s: int, build: Callable[[DataFrame], DataFrame],
                      handle: Callable[[DataFrame, int, datetime], None], name: str = "replay") -> None:
    """Run a stream over ``records``, each micro-batch holding what arrived in one interval.

    ``records`` have an ``arrived_at``; intervals are aligned to the epoch, and
    those without arrivals have no micro-batch.  ``build`` makes the stream's
    result from the records, and ``handle`` gets each batch of it with the batch's id and
    the start of its interval.
    """
    spark = records.sparkSession
    start = F.floor(F.unix_seconds("arrived_at") / interval_s) * interval_s
    timed = records.withColumn("interval", start)
    sizes, files = store_in_order(timed, "interval", base)
    if not sizes:
        return

    def batch(rows: DataFrame, batch_id: int) -> None:
        if batch_id < len(sizes):
            handle(rows, batch_id, datetime.fromtimestamp(sizes[batch_id]["turn"], timezone.utc))
        else:  # a last batch without input clears state; it has to be run all the same
            rows.write.format("noop").mode("overwrite").save()

    stream = stream_in_order(spark, base, timed.schema, files).drop("interval")
    with state_for(spark, sum(row["count"] for row in sizes)):
        query = start_batches(build(stream), name, f"{base}/checkpoint", batch)
    drain(query)
