"""Batch jobs over HTTP publish requests: dead letters and bulk publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.tables import MERGE_INPUTS, PUBLISH_REQUESTS, TOPIC_CATALOG, load
from rivulet.session import run_dir
from rivulet.sinks import topics as sink
from rivulet.sources import requests as req


def ingest_requests(requests: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Validate requests and write accepted ones by topic, rejected ones apart.

    Accepted requests land in ``accepted_path/topic=NAME``; rejected ones,
    with their reason, in the dead-letter table at ``rejected_path``.
    """
    classified = req.classify_requests(requests).persist()
    try:
        req.accepted_requests(classified).write.partitionBy("topic").parquet(accepted_path)
        req.rejected_requests(classified).write.parquet(rejected_path)
    finally:
        classified.unpersist()


def request_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Every request ingest rejects, with the first reason that applies.

    The dead-letter table is written next to the accepted records and read
    back.
    """
    base = run_dir(spark, "request-ingest")
    ingest_requests(load(spark, folder, PUBLISH_REQUESTS), f"{base}/topics", f"{base}/dead_letters")
    return spark.read.parquet(f"{base}/dead_letters").select("request_id", "route", "body", "reason", "received_at")


_CLASSIFIED = """
c AS (
  SELECT *,
    CASE WHEN route NOT IN ('/api/kafka/publish', '/api/merge/topic1', '/api/merge/topic2',
                            '/api/join/topic1', '/api/join/topic2') THEN 'unknown_route'
         WHEN body IS NULL OR NOT coalesce(json_valid(body), false)
              OR json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
         WHEN coalesce(json_type(body, '$.key'), 'NULL') = 'NULL'
              OR coalesce(json_type(body, '$.message'), 'NULL') = 'NULL' THEN 'missing_field'
         WHEN json_type(body, '$.key') IN ('OBJECT', 'ARRAY')
              OR json_type(body, '$.message') IN ('OBJECT', 'ARRAY') THEN 'bad_type'
    END AS reason,
    CASE route WHEN '/api/kafka/publish' THEN 'input-topic'
               WHEN '/api/merge/topic1' THEN 'merge-input-topic-1'
               WHEN '/api/merge/topic2' THEN 'merge-input-topic-2'
               WHEN '/api/join/topic1' THEN 'join-input-topic-1'
               WHEN '/api/join/topic2' THEN 'join-input-topic-2' END AS topic
  FROM publish_requests)
"""

REJECTED_REQUESTS_SQL = f"""
WITH {_CLASSIFIED}
SELECT request_id, route, body, reason, received_at FROM c WHERE reason IS NOT NULL
"""

ACCEPTED_REQUESTS_SQL = f"""
WITH {_CLASSIFIED}
SELECT request_id, topic, json_extract_string(body, '$.key') AS key,
       json_extract_string(body, '$.message') AS message, received_at
FROM c WHERE reason IS NULL
"""


def _accepted_as_records(spark: SparkSession, folder: str) -> DataFrame:
    acc = req.accepted_requests(req.classify_requests(load(spark, folder, PUBLISH_REQUESTS)))
    return acc.select("request_id", "topic", "key", F.col("message").alias("value"),
                      F.col("received_at").alias("timestamp"))


PUBLISHED_SCHEMA = ("request_id BIGINT, topic STRING, partition INT, offset BIGINT, key STRING, value STRING, "
                    "timestamp TIMESTAMP")


def publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish accepted requests as topic records and read the topics back.

    Partitions follow the key with the catalog's partition count; offsets
    rise with ``request_id`` inside each topic partition.
    """
    out = run_dir(spark, "published")
    sink.publish(_accepted_as_records(spark, folder), load(spark, folder, TOPIC_CATALOG), out, "request_id")
    return sink.read_topics(spark, out, schema=PUBLISHED_SCHEMA).select("request_id", "topic", "partition", "offset", "key",
                                               "value", "timestamp")


def publish_and_subscribe(spark: SparkSession, folder: str, topics=MERGE_INPUTS) -> DataFrame:
    """Publish every accepted request, then read two topics back as one feed."""
    out = run_dir(spark, "published")
    sink.publish(_accepted_as_records(spark, folder), load(spark, folder, TOPIC_CATALOG), out, "request_id")
    return sink.read_topics(spark, out, topics).select("topic", "key", "value", "timestamp")


SUBSCRIBED_SQL = f"""
WITH {_CLASSIFIED}
SELECT topic, json_extract_string(body, '$.key') AS key,
       json_extract_string(body, '$.message') AS value, received_at AS timestamp
FROM c WHERE reason IS NULL AND topic IN ('merge-input-topic-1', 'merge-input-topic-2')
"""
