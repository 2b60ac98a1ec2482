"""Operational reports: hot keys, dead-letter volumes and stalled consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.broadcast import bounded_broadcast
from rivulet.operators.offsets import consumer_lag
from rivulet.plans.records import null_field_letters
from rivulet.plans.tables import CONSUMER_COMMITS, PUBLISH_REQUESTS, TOPIC_RECORDS, load
from rivulet.sources import requests as req
from rivulet.sources.topics import POSITION


def hot_key_report(spark: SparkSession, folder: str, min_share: float = 0.005) -> DataFrame:
    """Keys holding at least ``min_share`` of their topic's records.

    These are the keys that pile into one partition of a key-partitioned
    topic or one task of a key-only join; they size the join's time buckets
    and the partition counts.  Counts are distinct records; per-key counts
    are partial aggregates, so the hot keys themselves cost nothing extra.
    """
    rec = load(spark, folder, TOPIC_RECORDS).select(*POSITION, "key").dropDuplicates(POSITION)
    per_key = rec.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = bounded_broadcast(rec.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_records")))
    return (per_key.join(totals, "topic")
                   .withColumn("share", F.col("records") / F.col("topic_records"))
                   .where(F.col("share") >= F.lit(min_share))
                   .select("topic", "key", "records", "topic_records", "share"))


HOT_KEYS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key FROM topic_records),
t AS (SELECT topic, count(*) AS topic_records FROM r GROUP BY topic),
k AS (SELECT topic, key, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY topic, key)
SELECT k.topic, k.key, k.records, t.topic_records, k.records / t.topic_records AS share
FROM k JOIN t USING (topic) WHERE k.records / t.topic_records >= 0.005
"""


def dead_letter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many requests and records were dead-lettered, where, and why.

    ``kind`` is ``request`` (rejected publish requests, by route) or
    ``record`` (records a listener refuses, by topic).
    """
    requests = (req.rejected_requests(req.classify_requests(load(spark, folder, PUBLISH_REQUESTS)))
                .groupBy("route", "reason").agg(F.count(F.lit(1)).alias("dead_letters"))
                .select(F.lit("request").alias("kind"), F.col("route").alias("source"), "reason", "dead_letters"))
    records = (null_field_letters(spark, folder)
               .groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("dead_letters"))
               .select(F.lit("record").alias("kind"), F.col("topic").alias("source"), "reason", "dead_letters"))
    return requests.unionByName(records)


DEAD_LETTER_COUNTS_SQL = """
WITH c AS (
  SELECT route,
    CASE WHEN route NOT IN ('/api/kafka/publish', '/api/merge/topic1', '/api/merge/topic2',
                            '/api/join/topic1', '/api/join/topic2') THEN 'unknown_route'
         WHEN body IS NULL OR NOT coalesce(json_valid(body), false)
              OR json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
         WHEN coalesce(json_type(body, '$.key'), 'NULL') = 'NULL'
              OR coalesce(json_type(body, '$.message'), 'NULL') = 'NULL' THEN 'missing_field'
         WHEN json_type(body, '$.key') IN ('OBJECT', 'ARRAY')
              OR json_type(body, '$.message') IN ('OBJECT', 'ARRAY') THEN 'bad_type'
    END AS reason
  FROM publish_requests),
d AS (SELECT DISTINCT topic, partition, "offset", CASE WHEN key IS NULL THEN 'null_key' ELSE 'null_value' END AS reason
      FROM topic_records WHERE key IS NULL OR value IS NULL)
SELECT 'request' AS kind, route AS source, reason, count(*) AS dead_letters FROM c WHERE reason IS NOT NULL GROUP BY route, reason
UNION ALL
SELECT 'record', topic, reason, count(*) FROM d GROUP BY topic, reason
"""


def stalled_consumers(spark: SparkSession, folder: str, stall_ms: int = 86_400_000) -> DataFrame:
    """Consumer positions that stopped moving while their partition kept growing.

    One row per group and topic partition whose latest commit is more than
    ``stall_ms`` (a day by default; commits normally trail the log by hours)
    older than the newest record of that partition and which still has
    records at or after its position.  ``stalled_ms`` is the
    distance between the two times.  Builds on the lag report, so it shares
    its plan: positions are one row per group partition and are broadcast.
    """
    records = load(spark, folder, TOPIC_RECORDS)
    lag = consumer_lag(load(spark, folder, CONSUMER_COMMITS), records)
    newest = records.groupBy("topic", "partition").agg(F.max("timestamp").alias("newest_record_at"))
    return (lag.join(newest, ["topic", "partition"])
               .withColumn("stalled_ms", F.unix_millis("newest_record_at") - F.unix_millis("last_commit_at"))
               .where((F.col("stalled_ms") > F.lit(stall_ms)) & (F.col("pending") > 0))
               .select("group_id", "topic", "partition", "position", "last_commit_at", "newest_record_at",
                       "pending", "stalled_ms"))


STALLED_CONSUMERS_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
pos AS (SELECT group_id, topic, partition, committed_offset AS position, committed_at AS last_commit_at
        FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                           ORDER BY committed_at DESC, committed_offset DESC) AS rn FROM c)
        WHERE rn = 1),
r AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_records),
n AS (SELECT topic, partition, max(timestamp) AS newest_record_at FROM r GROUP BY 1, 2),
p AS (SELECT pos.group_id, pos.topic, pos.partition, count(r."offset") AS pending
      FROM pos LEFT JOIN r ON r.topic = pos.topic AND r.partition = pos.partition AND r."offset" >= pos.position
      GROUP BY 1, 2, 3)
SELECT pos.group_id, pos.topic, pos.partition, pos.position, pos.last_commit_at, n.newest_record_at,
       p.pending, epoch_us(n.newest_record_at) // 1000 - epoch_us(pos.last_commit_at) // 1000 AS stalled_ms
FROM pos JOIN n USING (topic, partition) JOIN p USING (group_id, topic, partition)
WHERE epoch_us(n.newest_record_at) // 1000 - epoch_us(pos.last_commit_at) // 1000 > 86400000 AND p.pending > 0
"""
