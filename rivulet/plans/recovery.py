"""Jobs after a failure: replaying dead letters, and adding the pairs that an outage cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.broadcast import bounded_broadcast
from rivulet.operators.joins import combine_pairs, window_join
from rivulet.operators.layout import key_partition
from rivulet.operators.offsets import committed_positions
from rivulet.operators.sequence import number_within, offset_chunk
from rivulet.plans.records import listener_dead_letters
from rivulet.plans.requests import request_dead_letters
from rivulet.plans.tables import (CONSUMER_COMMITS, JOIN_LEFT, JOIN_OUTPUT, JOIN_RIGHT, TOPIC_CATALOG, TOPIC_RECORDS, load)
from rivulet.session import run_dir
from rivulet.sinks.topics import append_missing, log_ends
from rivulet.sources.requests import classify_requests
from rivulet.sources.topics import read_written, select_topics, unique_records
from rivulet.streaming.jobs import JOIN_COLUMNS

# What tells replayed dead letters apart: a record's own position, or a request's id.
LETTER_IDENTITY = ["kind", "topic", "source_partition", "source_offset", "request_id"]
REPLAYED_COLUMNS = [*LETTER_IDENTITY, "new_partition", "new_offset", "key", "value", "timestamp"]
REPLAYED_SCHEMA = ("kind STRING, topic STRING, source_partition INT, source_offset BIGINT, request_id BIGINT, "
                   "new_partition INT, new_offset BIGINT, key STRING, value STRING, timestamp TIMESTAMP")
PAIR_IDENTITY = ["left_partition", "left_offset", "right_partition", "right_offset"]
PAIR_SCHEMA = ("key STRING, left_partition INT, left_offset BIGINT, right_partition INT, right_offset BIGINT, "
               "value STRING, timestamp TIMESTAMP")


def replayable(record_letters: DataFrame, request_letters: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dead letters that handlers accept once null keys and messages are allowed, with the partition each goes to.

    Records return to the topic partition they came from.  Requests that were
    rejected for a missing field are validated again, which leaves out those with an
    object or array, and go to a partition of their route's topic by key.
    """
    records = record_letters.select(
        F.lit("record").alias("kind"), "topic", F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), F.lit(None).cast("long").alias("request_id"),
        F.col("partition").alias("new_partition"), "key", "value", "timestamp")
    asked = classify_requests(request_letters.where("reason = 'missing_field'").drop("reason"), accept_nulls=True)
    placed = asked.where("reason IS NULL").join(bounded_broadcast(catalog.select("topic", "partitions")), "topic")
    return records.unionByName(placed.select(
        F.lit("request").alias("kind"), "topic", F.lit(None).cast("int").alias("source_partition"),
        F.lit(None).cast("long").alias("source_offset"), "request_id",
        key_partition(F.col("key"), F.col("partitions"), [F.col("request_id")]).alias("new_partition"),
        "key", F.col("message").alias("value"), F.col("received_at").alias("timestamp")))


def replay(letters: DataFrame, log: DataFrame, path: str) -> DataFrame:
    """Append the letters that ``path`` does not hold yet, above every offset of ``log`` and ``path``; returns those added.

    However often letters are replayed, also after an attempt that stopped
    halfway, each is there once.
    """
    spark = letters.sparkSession
    there = read_written(spark, path, REPLAYED_SCHEMA)
    replayed = there.select("topic", F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset"))
    ends = (log.select("topic", "partition", "offset").unionByName(replayed)
               .groupBy("topic", F.col("partition").alias("new_partition")).agg((F.max("offset") + 1).alias("end")))
    order = F.coalesce("source_offset", "request_id")
    numbered = number_within(letters.withColumn("order", order), ["topic", "new_partition"], ["kind", "order"],
                             [F.col("kind"), offset_chunk("order")], out="seq")
    placed = (numbered.join(bounded_broadcast(ends), ["topic", "new_partition"], "left")
                      .withColumn("new_offset", F.coalesce("end", F.lit(0)) + F.col("seq")))
    return append_missing(placed.select(REPLAYED_COLUMNS), path, LETTER_IDENTITY)


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Re-publish dead-lettered records and requests that are acceptable once nulls are, with their origin."""
    letters = replayable(listener_dead_letters(spark, folder), request_dead_letters(spark, folder), load(spark, folder, TOPIC_CATALOG))
    path = f"{run_dir(spark, 'replay')}/replayed"
    replay(letters, load(spark, folder, TOPIC_RECORDS), path)
    return read_written(spark, path, REPLAYED_SCHEMA)


def marked_read(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records with ``read``: whether they lie below the group's last committed position."""
    positions = committed_positions(commits.where(F.col("group_id") == group)).select("topic", "partition", "position")
    return (records.join(bounded_broadcast(positions), ["topic", "partition"], "left")
                   .withColumn("read", F.coalesce(F.col("offset") < F.col("position"), F.lit(False))).drop("position"))


def _pairs(left: DataFrame, right: DataFrame, within_ms: int) -> DataFrame:
    return combine_pairs(window_join(left, right, within_ms, dedup=False)).select(*JOIN_COLUMNS)


def backfill(left: DataFrame, right: DataFrame, path: str, within_ms: int = 5000) -> DataFrame:
    """Append the pairs that the join output at ``path`` lacks because a record of theirs was not ``read``.

    Only pairs with an unread record are looked for, so the work follows the length of the outage.
    """
    missing = _pairs(left.where("NOT read"), right, within_ms).unionByName(
        _pairs(left.where("read"), right.where("NOT read"), within_ms))
    return append_missing(missing, path, PAIR_IDENTITY)


def join_outage_backfill(spark: SparkSession, folder: str, group: str = "streams-app") -> DataFrame:
    """Add the order-payment pairs that the join output lacks since its group stopped; returns those added."""
    records = unique_records(select_topics(load(spark, folder, TOPIC_RECORDS), (JOIN_LEFT, JOIN_RIGHT)))
    marked = marked_read(records, load(spark, folder, CONSUMER_COMMITS), group)
    left, right = marked.where(F.col("topic") == JOIN_LEFT), marked.where(F.col("topic") == JOIN_RIGHT)
    output = f"{run_dir(spark, 'backfill')}/topics/{JOIN_OUTPUT}"
    # What the group had joined before it stopped.
    append_missing(_pairs(left.where("read"), right.where("read"), 5000), output, PAIR_IDENTITY)
    return backfill(left, right, output)


_CLEAN = """r AS (SELECT DISTINCT * FROM topic_records)"""

OUTAGE_PAIRS_SQL = f"""
WITH {_CLEAN},
pos AS (SELECT topic, partition, arg_max(committed_offset, (committed_at, committed_offset)) AS position
        FROM consumer_commits WHERE group_id = 'streams-app' GROUP BY 1, 2),
j AS (SELECT r.*, epoch_us(timestamp) // 1000 AS ms, coalesce("offset" < position, false) AS seen
      FROM r LEFT JOIN pos USING (topic, partition) WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT l.key, l.partition AS left_partition, l."offset" AS left_offset,
       p.partition AS right_partition, p."offset" AS right_offset,
       CAST(json_object('topic1', l.value, 'topic2', p.value,
                        'joinTime', CAST(greatest(l.ms, p.ms) AS VARCHAR)) AS VARCHAR) AS value,
       greatest(l.timestamp, p.timestamp) AS timestamp
FROM j l JOIN j p ON l.key = p.key AND abs(p.ms - l.ms) <= 5000
WHERE l.topic = 'join-input-topic-1' AND p.topic = 'join-input-topic-2' AND NOT (l.seen AND p.seen)
"""
