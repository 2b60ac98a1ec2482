"""Archiving the record log by topic and event day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.sequence import offset_chunk
from rivulet.plans.streams import record_stream
from rivulet.plans.tables import RECORD_ARRIVALS, load
from rivulet.session import run_dir
from rivulet.sources.seen import first_deliveries
from rivulet.sources.topics import POSITION, read_written
from rivulet.streaming.runner import JobPaths, drain, start_files

ARCHIVE_SCHEMA = ("topic STRING, partition INT, offset BIGINT, key STRING, value STRING, timestamp TIMESTAMP, day DATE, "
                  "arrived_at TIMESTAMP")


def start_archive(records: DataFrame, arrivals: DataFrame, paths: JobPaths) -> StreamingQuery:
    """File each record of a stream once under its topic and the UTC day of its timestamp, with its arrival time.

    Late records go to their own day, also if that was archived before.
    ``arrivals`` is read anew for every micro-batch.  A topic's day is written by as
    many tasks as it has ranges of offsets.
    """
    arrived = arrivals.groupBy(*POSITION).agg(F.min("arrived_at").alias("arrived_at"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    filed = (first_deliveries(records).join(arrived, POSITION, "left").withColumn("day", day)
             .repartition("topic", "day", offset_chunk("offset")))
    return start_files(filed, "archive", paths, partition_by=["topic", "day"])


def topic_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every record of all topics once, by topic and event day, with its arrival time."""
    paths = JobPaths.under(run_dir(spark, "archive"))
    drain(start_archive(record_stream(spark, folder), load(spark, folder, RECORD_ARRIVALS), paths))
    return read_written(spark, paths.output, ARCHIVE_SCHEMA)


ARCHIVED_RECORDS_SQL = """
WITH a AS (SELECT topic, partition, "offset", min(arrived_at) AS arrived_at FROM record_arrivals GROUP BY ALL)
SELECT DISTINCT r.topic, r.partition, r."offset", r.key, r.value, r.timestamp,
       CAST(r.timestamp AT TIME ZONE 'UTC' AS DATE) AS day, a.arrived_at
FROM topic_records r LEFT JOIN a USING (topic, partition, "offset")
"""
