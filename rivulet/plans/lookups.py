"""Orders and payments matched otherwise than by the windowed join."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import epoch_millis
from rivulet.operators.joins import joinable, latest_before, window_join
from rivulet.plans.tables import JOIN_LEFT, JOIN_RIGHT, TOPIC_RECORDS, load
from rivulet.sources.topics import select_topics


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tuple(select_topics(load(spark, folder, TOPIC_RECORDS), topic) for topic in (JOIN_LEFT, JOIN_RIGHT))


def payment_order_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment with the latest order its customer had placed by then."""
    found = latest_before(*_sides(spark, folder))
    order = [F.col(f"latest.{c}").alias(f"order_{c}") for c in ("partition", "offset", "value", "timestamp")]
    return found.select("partition", "offset", "key", "value", "timestamp", *order,
                        (epoch_millis(F.col("timestamp")) - epoch_millis(F.col("latest.timestamp"))).alias("age_ms"))


def near_miss_pairs(spark: SparkSession, folder: str, within_ms: int = 5000) -> DataFrame:
    """Pairs that the join misses only because their keys differ in case (A to Z) or in spaces at the ends."""
    def alike(side: DataFrame) -> DataFrame:
        # The key as given takes the value's place, so that the join carries nothing else.
        return joinable(side).withColumn("value", F.col("key")).withColumn(
            "key", F.translate(F.trim("key"), ascii_uppercase, ascii_lowercase))
    pairs = window_join(*map(alike, _sides(spark, folder)), within_ms).where("left_value <> right_value")
    return pairs.select("left_partition", "left_offset", "right_partition", "right_offset",
                        F.col("left_value").alias("left_key"), F.col("right_value").alias("right_key"), "gap_ms")


_SIDES = """r AS (SELECT DISTINCT *, epoch_us(timestamp) // 1000 AS ms FROM topic_records
           WHERE key IS NOT NULL AND value IS NOT NULL),
o AS (SELECT * FROM r WHERE topic = 'join-input-topic-1'),
p AS (SELECT * FROM r WHERE topic = 'join-input-topic-2')"""

LATEST_ORDERS_SQL = f"""
WITH {_SIDES},
n AS (SELECT p.*, o.partition AS order_partition, o."offset" AS order_offset, o.value AS order_value,
             o.timestamp AS order_timestamp, p.ms - o.ms AS age_ms,
             row_number() OVER (PARTITION BY p.partition, p."offset"
                                ORDER BY o.timestamp DESC, o."offset" DESC, o.partition DESC) AS n
      FROM p LEFT JOIN o ON o.key = p.key AND o.timestamp <= p.timestamp)
SELECT partition, "offset", key, value, timestamp, order_partition, order_offset, order_value, order_timestamp, age_ms
FROM n WHERE n = 1
"""

ALIKE_KEYS_SQL = f"""
WITH {_SIDES},
a AS (SELECT *, translate(trim(key, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS alike FROM r)
SELECT o.partition AS left_partition, o."offset" AS left_offset, p.partition AS right_partition, p."offset" AS right_offset,
       o.key AS left_key, p.key AS right_key, p.ms - o.ms AS gap_ms
FROM a o JOIN a p ON o.alike = p.alike AND o.key <> p.key AND abs(p.ms - o.ms) <= 5000
WHERE o.topic = 'join-input-topic-1' AND p.topic = 'join-input-topic-2'
"""
