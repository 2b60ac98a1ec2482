"""Batch jobs over the record log: reads, projections, merges and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import code_points, merge_envelope
from rivulet.operators import audit, layout, offsets, transform
from rivulet.operators.joins import joinable
from rivulet.plans.streams import record_stream
from rivulet.plans.tables import (JOIN_LEFT, JOIN_RIGHT, MERGE_INPUTS, MERGE_OUTPUT, TOPIC_CATALOG,
                                  TOPIC_RECORDS, TRANSFORM_INPUT, load)
from rivulet.session import run_dir
from rivulet.sources import topics as src
from rivulet.streaming.listeners import listener_handler, null_field_handler
from rivulet.streaming.runner import drain, start_batches

REC = ["topic", "partition", "offset", "key", "value", "timestamp"]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, TOPIC_RECORDS)


def redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per log position, written as a table and read back.

    Copies delivered more than once collapse; producer resends at new
    offsets stay.  The table goes to a new folder under the shared folder.
    """
    out = run_dir(spark, "unique-records")
    src.unique_records(_records(spark, folder)).select(*REC).write.parquet(out)
    return spark.read.parquet(out)


UNIQUE_RECORDS_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, timestamp FROM topic_records
"""


def mark_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every topic with ' (processed)' after its value."""
    return transform.mark_processed(src.unique_records(_records(spark, folder))).select(*REC)


PROCESSED_VALUES_SQL = """
SELECT DISTINCT topic, partition, "offset", key,
       coalesce(value, 'null') || ' (processed)' AS value, timestamp
FROM topic_records
"""


def map_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each value replaced by its length in code points, as decimal text."""
    return transform.map_values(src.unique_records(_records(spark, folder)), code_points).select(*REC)


VALUE_LENGTHS_SQL = """
SELECT DISTINCT topic, partition, "offset", key,
       CAST(length(value) AS VARCHAR) AS value, timestamp
FROM topic_records
"""


def audit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each record with its position, as columns and as one audit line."""
    return audit.audit_lines(src.unique_records(_records(spark, folder))).select(*REC, "line")


AUDIT_LINES_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, timestamp,
       coalesce(key, 'null') || ' - ' || coalesce(value, 'null') || ' [topic : ' || topic
       || ', partition: ' || partition || ', offset: ' || "offset" || ']' AS line
FROM topic_records
"""


def tag_with_source(spark: SparkSession, folder: str) -> DataFrame:
    """Records of both merge inputs with their topic as a typed ``source`` column."""
    rec = src.unique_records(src.select_topics(_records(spark, folder), MERGE_INPUTS))
    return transform.tag_source(rec).select("source", "partition", "offset", "key", "data", "timestamp")


MERGE_SOURCES_SQL = """
SELECT DISTINCT topic AS source, partition, "offset", key, value AS data, timestamp
FROM topic_records WHERE topic IN ('merge-input-topic-1', 'merge-input-topic-2')
"""


def merge_envelope_template(spark: SparkSession, folder: str) -> DataFrame:
    """The merge output in the legacy text envelope, byte for byte, unescaped."""
    rec = src.unique_records(src.select_topics(_records(spark, folder), MERGE_INPUTS))
    tagged = transform.tag_source(rec)
    return tagged.select("source", "partition", "offset", "key",
                         merge_envelope(F.col("source"), F.col("data"), "template").alias("envelope"),
                         "timestamp")


MERGE_ENVELOPE_TEXT_SQL = """
SELECT DISTINCT topic AS source, partition, "offset", key,
       '{ "source": "' || topic || '", "data": "' || coalesce(value, 'null') || '" }' AS envelope,
       timestamp
FROM topic_records WHERE topic IN ('merge-input-topic-1', 'merge-input-topic-2')
"""

ALL_INPUT_TOPICS = (TRANSFORM_INPUT, *MERGE_INPUTS, JOIN_LEFT, JOIN_RIGHT)


def merge_all_topics(spark: SparkSession, folder: str, topics=ALL_INPUT_TOPICS) -> DataFrame:
    """Bag union of the listed topics, each record tagged with its source."""
    rec = src.unique_records(_records(spark, folder))
    return (transform.merge_topics(rec, topics)
                     .select("source", "partition", "offset", "key", F.col("data").alias("value"), "timestamp"))


ALL_TOPICS_SQL = """
SELECT DISTINCT topic AS source, partition, "offset", key, value, timestamp
FROM topic_records
WHERE topic IN ('input-topic', 'merge-input-topic-1', 'merge-input-topic-2',
                'join-input-topic-1', 'join-input-topic-2')
"""


def multi_topic_read(spark: SparkSession, folder: str,
                     topics=(TRANSFORM_INPUT, MERGE_INPUTS[1])) -> DataFrame:
    """Several topics read as one feed with the fixed record schema."""
    rec = spark.read.schema(src.RECORD_SCHEMA).parquet(f"{folder}/{TOPIC_RECORDS}.parquet")
    return src.unique_records(src.select_topics(rec, topics)).select(*REC)


TWO_TOPICS_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, timestamp
FROM topic_records WHERE topic IN ('input-topic', 'merge-input-topic-2')
"""


def bounded_topic_read(spark: SparkSession, folder: str, topic: str = JOIN_RIGHT) -> DataFrame:
    """One topic from its earliest record to the end present when the read starts.

    A batch read lists the log's files when it is planned, so records added
    later are not read and the read ends by itself.
    """
    return src.unique_records(src.select_topics(_records(spark, folder), topic)).select(*REC)


ONE_TOPIC_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, timestamp
FROM topic_records WHERE topic = 'join-input-topic-2'
"""


def offset_range_read(spark: SparkSession, folder: str, topic: str = JOIN_LEFT,
                      start: int = 1000, end: int = 100000) -> DataFrame:
    """Records of every partition of ``topic`` with ``start <= offset < end``."""
    ranges = src.partition_ranges(load(spark, folder, TOPIC_CATALOG), topic, start, end)
    rec = src.select_topics(_records(spark, folder), topic)
    return src.unique_records(src.offset_ranges(rec, ranges)).select(*REC)


OFFSET_RANGE_SQL = """
SELECT DISTINCT r.topic, r.partition, r."offset", r.key, r.value, r.timestamp
FROM topic_records r JOIN topic_catalog c ON r.topic = c.topic
WHERE r.topic = 'join-input-topic-1' AND r.partition >= 0 AND r.partition < c.partitions
  AND r."offset" >= 1000 AND r."offset" < 100000
"""


def records_since_time(spark: SparkSession, folder: str, topic: str = TRANSFORM_INPUT,
                       at: str = "2026-02-20T00:00:00Z") -> DataFrame:
    """A topic read from each partition's first offset stamped at or after ``at``."""
    rec = src.select_topics(_records(spark, folder), topic)
    return src.unique_records(src.since_time(rec, at)).select(*REC)


SINCE_TIME_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'input-topic'),
s AS (SELECT topic, partition, min("offset") AS start FROM r
      WHERE timestamp >= TIMESTAMPTZ '2026-02-20 00:00:00+00' GROUP BY 1, 2)
SELECT r.topic, r.partition, r."offset", r.key, r.value, r.timestamp
FROM r JOIN s USING (topic, partition) WHERE r."offset" >= s.start
"""


def joinable_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Join input records with a non-null key and a non-null value."""
    rec = src.select_topics(_records(spark, folder), (JOIN_LEFT, JOIN_RIGHT))
    return src.unique_records(joinable(rec)).select(*REC)


JOINABLE_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, timestamp FROM topic_records
WHERE topic IN ('join-input-topic-1', 'join-input-topic-2') AND key IS NOT NULL AND value IS NOT NULL
"""


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: distinct records and the lowest and highest offset."""
    return audit.delivery_report(_records(spark, folder))


DELIVERY_SQL = """
SELECT topic, partition, count(DISTINCT "offset") AS records,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM topic_records GROUP BY topic, partition
"""


def merge_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Keys present in both merge inputs, with each side's record count."""
    rec = src.select_topics(_records(spark, folder), MERGE_INPUTS).where(F.col("key").isNotNull())
    counts = (rec.select("topic", "partition", "offset", "key").dropDuplicates(src.POSITION)
                 .groupBy("key")
                 .agg(F.count_if(F.col("topic") == MERGE_INPUTS[0]).alias("records_1"),
                      F.count_if(F.col("topic") == MERGE_INPUTS[1]).alias("records_2")))
    return counts.where((F.col("records_1") > 0) & (F.col("records_2") > 0))


KEY_OVERLAP_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key FROM topic_records
           WHERE topic IN ('merge-input-topic-1', 'merge-input-topic-2') AND key IS NOT NULL)
SELECT key, count(*) FILTER (WHERE topic = 'merge-input-topic-1') AS records_1,
       count(*) FILTER (WHERE topic = 'merge-input-topic-2') AS records_2
FROM r GROUP BY key
HAVING records_1 > 0 AND records_2 > 0
"""


def listener_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Records a listener refuses for a null key or value, from its dead-letter table.

    A listener runs over every topic of the log as a stream; records it
    refuses go to their own table with ``null_key`` or ``null_value``, all
    others are delivered.  Returns the dead-letter table.
    """
    base = run_dir(spark, "listener-dead-letters")
    handler = listener_handler(f"{base}/delivered", f"{base}/dead_letters")
    drain(start_batches(src.dedup(record_stream(spark, folder)), "all-topics-listener",
                        f"{base}/checkpoint", handler))
    return spark.read.parquet(f"{base}/dead_letters").select(*REC, "reason")


def null_field_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of :func:`listener_dead_letters`, filtering before dedup."""
    reason = null_field_handler(F.col("key"), F.col("value"))
    refused = _records(spark, folder).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return src.unique_records(refused).select(*REC, "reason")


NULL_FIELD_LETTERS_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, timestamp,
       CASE WHEN key IS NULL THEN 'null_key' ELSE 'null_value' END AS reason
FROM topic_records WHERE key IS NULL OR value IS NULL
"""


def late_records_report(spark: SparkSession, folder: str, delay_ms: int = 10_000) -> DataFrame:
    """Records more than ``delay_ms`` behind their partition's stream time."""
    return offsets.late_records(_records(spark, folder), delay_ms)


LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records),
m AS (SELECT *, max(epoch_us(timestamp) // 1000) OVER (PARTITION BY topic, partition ORDER BY "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms
      FROM r)
SELECT topic, partition, "offset", key, value, timestamp,
       stream_ms - epoch_us(timestamp) // 1000 AS behind_ms
FROM m WHERE stream_ms - epoch_us(timestamp) // 1000 > 10000
"""


def key_partitioned_output(spark: SparkSession, folder: str) -> DataFrame:
    """Merged records written into the output topic's partitions by key.

    The partition count comes from the topic catalog.  Returns the written
    records read back with ``out_partition`` and ``seq``.
    """
    n = (load(spark, folder, TOPIC_CATALOG).where(F.col("topic") == MERGE_OUTPUT)
         .select("partitions").first())
    if n is None:
        raise ValueError(f"topic {MERGE_OUTPUT!r} is not in the topic catalog")
    rec = src.unique_records(src.select_topics(_records(spark, folder), MERGE_INPUTS))
    numbered = layout.key_partitioned(rec.select("topic", "partition", "offset", "key"), int(n[0]))
    out = run_dir(spark, "key-partitioned")
    layout.write_key_partitioned(numbered, out)
    return src.read_written(spark, out, "topic STRING, partition INT, offset BIGINT, key STRING, out_partition INT, seq BIGINT")


def partition_layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Layout findings of the log against the topic catalog.

    When there are findings, the records they concern are written to a
    quarantine table under the shared folder; the findings are returned.
    """
    rec, catalog = _records(spark, folder), load(spark, folder, TOPIC_CATALOG)
    findings = layout.partition_layout_findings(rec, catalog)
    out = run_dir(spark, "layout-check")
    findings.write.parquet(f"{out}/findings")
    found = spark.read.parquet(f"{out}/findings")
    if found.limit(1).count():
        _, quarantined = layout.enforce_layout(rec, catalog, findings=found)
        quarantined.write.parquet(f"{out}/quarantine")
    return found


LAYOUT_FINDINGS_SQL = """
WITH tp AS (SELECT DISTINCT topic, partition FROM topic_records)
SELECT 'unknown_topic' AS "check", topic, partition, CAST(NULL AS VARCHAR) AS key
FROM tp WHERE topic NOT IN (SELECT topic FROM topic_catalog)
UNION ALL
SELECT 'partition_out_of_range', tp.topic, tp.partition, NULL
FROM tp JOIN topic_catalog c USING (topic) WHERE tp.partition < 0 OR tp.partition >= c.partitions
UNION ALL
SELECT 'key_split', topic, partition, key FROM (
  SELECT DISTINCT topic, partition, key FROM topic_records WHERE key IS NOT NULL) d
WHERE (topic, key) IN (SELECT topic, key FROM topic_records WHERE key IS NOT NULL
                       GROUP BY topic, key HAVING count(DISTINCT partition) > 1)
"""
