"""Jobs that need to know when the broker appended each record."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import joinable, window_join
from rivulet.plans.tables import JOIN_LEFT, JOIN_RIGHT, RECORD_ARRIVALS, TOPIC_RECORDS, load
from rivulet.session import run_dir
from rivulet.sources.topics import POSITION, read_written, select_topics, unique_records
from rivulet.streaming.arrivals import replay_by_arrival
from rivulet.streaming.runner import overwrite_batch

DAY_S = 24 * 3600
DELAY_SCHEMA = ("left_partition INT, left_offset BIGINT, right_partition INT, right_offset BIGINT, batch_start TIMESTAMP, "
                "arrived_at TIMESTAMP, emitted_at TIMESTAMP, delay_ms BIGINT")


def join_emit_delay(spark: SparkSession, folder: str, interval_s: int = DAY_S) -> DataFrame:
    """How long after its later record's arrival each pair was emitted by a join that runs once per interval."""
    topics = (JOIN_LEFT, JOIN_RIGHT)
    arrivals = select_topics(load(spark, folder, RECORD_ARRIVALS), topics).dropDuplicates(POSITION)
    records = unique_records(joinable(select_topics(load(spark, folder, TOPIC_RECORDS), topics)))
    # The arrival takes the value's place, so that the join carries nothing else.
    timed = records.join(arrivals, POSITION).withColumn("value", F.unix_micros("arrived_at").cast("string"))
    base = run_dir(spark, "emit-delay")

    def pairs(stream: DataFrame) -> DataFrame:
        return window_join(stream.where(F.col("topic") == JOIN_LEFT), stream.where(F.col("topic") == JOIN_RIGHT), 5000,
                           lateness_ms=math.inf, dedup=False)

    def report(found: DataFrame, batch_id: int, start: datetime) -> None:
        arrived = F.timestamp_micros(F.greatest(F.col("left_value").cast("long"), F.col("right_value").cast("long")))
        end = F.timestamp_seconds(F.lit(int(start.timestamp()) + interval_s))
        overwrite_batch(found.select(
            "left_partition", "left_offset", "right_partition", "right_offset", F.lit(start).alias("batch_start"),
            arrived.alias("arrived_at"), end.alias("emitted_at"),
            (F.unix_millis(end) - F.unix_millis(arrived)).alias("delay_ms")), f"{base}/pairs", batch_id)

    replay_by_arrival(timed, base, interval_s, pairs, report, "join-by-arrival")
    return read_written(spark, f"{base}/pairs", DELAY_SCHEMA)


EMIT_DELAYS_SQL = """
WITH r AS (SELECT DISTINCT r.*, epoch_us(timestamp) // 1000 AS ms, arrived_at
           FROM topic_records r JOIN (SELECT DISTINCT * FROM record_arrivals) USING (topic, partition, "offset")
           WHERE key IS NOT NULL AND value IS NOT NULL),
p AS (SELECT a.partition AS left_partition, a."offset" AS left_offset, b.partition AS right_partition,
             b."offset" AS right_offset, greatest(a.arrived_at, b.arrived_at) AS arrived_at
      FROM r a JOIN r b ON a.key = b.key AND abs(a.ms - b.ms) <= 5000
      WHERE a.topic = 'join-input-topic-1' AND b.topic = 'join-input-topic-2'),
d AS (SELECT *, time_bucket(INTERVAL 1 DAY, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch_start FROM p)
SELECT left_partition, left_offset, right_partition, right_offset, batch_start, arrived_at,
       batch_start + INTERVAL 1 DAY AS emitted_at,
       epoch_us(batch_start + INTERVAL 1 DAY) // 1000 - epoch_us(arrived_at) // 1000 AS delay_ms
FROM d
"""
