"""Monitoring the traffic of all topics by hour of event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.plans.streams import record_stream
from rivulet.session import run_dir
from rivulet.sources.topics import POSITION, dedup
from rivulet.streaming.runner import drain, overwrite_batch, start_batches

FIGURES = ["records", "null_keys", "null_values", "value_bytes"]


def start_traffic_monitor(records: DataFrame, base: str, name: str = "traffic-monitor") -> StreamingQuery:
    """Start counting a record stream under ``base``.

    Each micro-batch adds its own counts to ``base/counts/batch_id=N``; a
    replayed one overwrites them.  The checkpoint is ``base/checkpoint``.
    """
    seconds = F.unix_seconds("timestamp")
    narrow = records.select(*POSITION, F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour"),
                            F.lit(1).cast("long").alias("records"), F.col("key").isNull().cast("long").alias("null_keys"),
                            F.col("value").isNull().cast("long").alias("null_values"),
                            F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("value_bytes"))
    return start_batches(dedup(narrow), name, f"{base}/checkpoint",
                         lambda batch, batch_id: overwrite_batch(_totals(batch), f"{base}/counts", batch_id))


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("topic", "hour").agg(*[F.sum(c).alias(c) for c in FIGURES])


def traffic_table(spark: SparkSession, base: str) -> DataFrame:
    """The hourly table as of now: the counts of all micro-batches so far, added up."""
    return _totals(spark.read.parquet(f"{base}/counts"))


def traffic_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records, null keys, null values and payload bytes per topic and UTC hour, from one stream of all topics."""
    base = run_dir(spark, "traffic")
    drain(start_traffic_monitor(record_stream(spark, folder), base))
    return traffic_table(spark, base)


HOURLY_TRAFFIC_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records)
SELECT topic, to_timestamp(epoch_us(timestamp) // 3600000000 * 3600) AS hour, count(*) AS records,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS value_bytes
FROM r GROUP BY 1, 2
"""
