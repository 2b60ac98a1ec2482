"""Publish requests taken through the whole application, with every output traced to its requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.requests import ACCEPTED_REQUESTS_SQL
from rivulet.plans.streams import (ACCEPTED_SCHEMA, JOIN_OUTPUT_SCHEMA, MAX_FILES_PER_TRIGGER, TRANSFORM_OUTPUT_SCHEMA,
                                   start_join, start_merge, start_request_ingest, start_transform)
from rivulet.plans.tables import PUBLISH_REQUESTS, TOPIC_CATALOG, load, pipeline_topics
from rivulet.session import run_dir
from rivulet.sources.topics import read_table, read_written
from rivulet.streaming.jobs import JOIN_LATENESS_MS
from rivulet.streaming.runner import JobPaths, drain

MERGED_SCHEMA = "source STRING, partition INT, offset BIGINT, key STRING, envelope STRING, timestamp TIMESTAMP"


def published_stream(spark: SparkSession, path: str) -> DataFrame:
    """Requests that ingest has written to their topics' folders, as a record stream.

    A request is published at its own id: the ids are unique and rise with
    the time of receipt, so what a pipeline says about a record's offset names the request.
    """
    # A stream needs its folder to exist, also before the first request is accepted.
    spark.createDataFrame([], ACCEPTED_SCHEMA).write.mode("append").partitionBy("topic").parquet(path)
    written = (spark.readStream.schema(f"{ACCEPTED_SCHEMA}, batch_id BIGINT")
                    .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER).parquet(path))
    return written.select("topic", F.lit(0).alias("partition"), F.col("request_id").alias("offset"), "key",
                          F.col("message").alias("value"), F.col("received_at").alias("timestamp"))


def run_application(requests: DataFrame, catalog: DataFrame, base: str) -> DataFrame:
    """Ingest a stream of requests, run the three pipelines on what was accepted, and trace their outputs.

    Everything is kept under ``base``: topics, dead letters, outputs and one
    checkpoint for each of the four streams.  Running again on the same folder takes up
    new requests where each stream had stopped; pairs across the stop are found.
    """
    spark = requests.sparkSession
    topics = pipeline_topics(catalog)
    drain(start_request_ingest(requests, f"{base}/ingest"))
    published = f"{base}/ingest/topics"
    paths = {name: JobPaths.under(f"{base}/{name}", output) for name, (_, output) in topics.items()}
    stream = published_stream(spark, published)
    ms = F.unix_millis("received_at")
    span = read_written(spark, published, ACCEPTED_SCHEMA).agg(F.max(ms) - F.min(ms)).first()[0] or 0
    left, right = (stream.where(F.col("topic") == topic) for topic in topics["join"][0])
    drain(start_transform(stream, paths["transform"], topics["transform"][0][0]),
          start_merge(stream, paths["merge"], topics["merge"][0]),
          start_join(left, right, paths["join"], lateness_ms=max(JOIN_LATENESS_MS, span + 1000)))

    def traced(name: str, schema: str, request: str, partner: str | None, value: str) -> DataFrame:
        return read_written(spark, paths[name].output, schema).select(
            F.lit(topics[name][1]).alias("output_topic"), F.col(request).alias("request_id"),
            (F.col(partner) if partner else F.lit(None).cast("long")).alias("partner_request_id"),
            "key", F.col(value).alias("value"), "timestamp")

    return (traced("transform", TRANSFORM_OUTPUT_SCHEMA, "source_offset", None, "value")
            .unionByName(traced("merge", MERGED_SCHEMA, "offset", None, "envelope"))
            .unionByName(traced("join", JOIN_OUTPUT_SCHEMA, "left_offset", "right_offset", "value")))


def request_to_output_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish requests, run all three pipelines on them and name the requests behind every output record."""
    requests = read_table(spark, folder, PUBLISH_REQUESTS, streaming=True, max_files_per_trigger=MAX_FILES_PER_TRIGGER)
    return run_application(requests, load(spark, folder, TOPIC_CATALOG), run_dir(spark, "application"))


TRACED_OUTPUTS_SQL = f"""
WITH a AS (SELECT *, epoch_us(received_at) // 1000 AS ms FROM ({ACCEPTED_REQUESTS_SQL}))
SELECT 'output-topic' AS output_topic, request_id, CAST(NULL AS BIGINT) AS partner_request_id, key,
       message || ' (processed)' AS value, received_at AS timestamp
FROM a WHERE topic = 'input-topic'
UNION ALL
SELECT 'merge-output-topic-1', request_id, NULL, key,
       CAST(json_object('source', topic, 'data', message) AS VARCHAR), received_at
FROM a WHERE topic IN ('merge-input-topic-1', 'merge-input-topic-2')
UNION ALL
SELECT 'join-output-topic', l.request_id, p.request_id, l.key,
       CAST(json_object('topic1', l.message, 'topic2', p.message,
                        'joinTime', CAST(greatest(l.ms, p.ms) AS VARCHAR)) AS VARCHAR),
       greatest(l.received_at, p.received_at)
FROM a l JOIN a p ON l.key = p.key AND abs(p.ms - l.ms) <= 5000
WHERE l.topic = 'join-input-topic-1' AND p.topic = 'join-input-topic-2'
"""
