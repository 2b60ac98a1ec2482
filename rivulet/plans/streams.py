"""The pipelines run as Structured Streaming jobs over a folder of tables.

Each job reads its topics as streams, writes an output folder under a
checkpoint of its own in a new run folder under the shared folder
(``spark.checkpoint.dir``), runs until all present input is processed,
stops cleanly, and returns a batch read of what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.text import pair_audit_line
from rivulet.operators.layout import key_partition
from rivulet.operators.sequence import number_within, offset_chunk
from rivulet.plans.tables import (JOIN_LEFT, JOIN_OUTPUT, JOIN_RIGHT, MERGE_INPUTS, MERGE_OUTPUT,
                                  PUBLISH_REQUESTS, TOPIC_CATALOG, TOPIC_RECORDS, TRANSFORM_INPUT,
                                  TRANSFORM_OUTPUT, WIRE_RECORDS, load, pipeline_topics)
from rivulet.session import run_dir
from rivulet.sources import requests as req
from rivulet.sources.topics import RECORD_SCHEMA, dedup, read_table, read_written, select_topics
from rivulet.sources.wire import WIRE_SCHEMA_DDL
from rivulet.streaming import jobs
from rivulet.streaming.listeners import listener_handler
from rivulet.streaming.progress import progress_report, recorded, tap_report
from rivulet.streaming.runner import JobPaths, drain, overwrite_batch, start_batches, start_files

TRANSFORM_OUTPUT_SCHEMA = "source_partition INT, source_offset BIGINT, key STRING, value STRING, timestamp TIMESTAMP"
JOIN_OUTPUT_SCHEMA = ("key STRING, left_partition INT, left_offset BIGINT, right_partition INT, "
                      "right_offset BIGINT, value STRING, timestamp TIMESTAMP")

ACCEPTED_SCHEMA = "request_id BIGINT, topic STRING, key STRING, message STRING, received_at TIMESTAMP"

# Files a job takes per micro-batch.  A backlog (a first run, or a restart
# after a long stop) is processed as a series of bounded micro-batches in
# arrival order instead of one batch holding everything.
MAX_FILES_PER_TRIGGER = 1000


def record_stream(spark: SparkSession, folder: str, topics=None,
                  max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The record log of ``folder`` as a stream with the fixed record schema."""
    s = read_table(spark, folder, TOPIC_RECORDS, streaming=True, schema=RECORD_SCHEMA,
                   max_files_per_trigger=max_files_per_trigger)
    return select_topics(s, topics) if topics is not None else s


def catalog_partition_count(spark: SparkSession, folder: str, topic: str) -> int:
    """Partition count of one topic from the catalog (a configuration lookup)."""
    row = load(spark, folder, TOPIC_CATALOG).where(F.col("topic") == topic).select("partitions").first()
    if row is None:
        raise ValueError(f"topic {topic!r} is not in the topic catalog")
    return int(row[0])


# -- starting the three pipelines --------------------------------------------

def start_transform(records: DataFrame, paths: JobPaths, topic: str = TRANSFORM_INPUT,
                    name: str = "transform") -> StreamingQuery:
    return start_files(jobs.transform_stream(records, topic), name, paths)


def start_merge(feed: DataFrame, paths: JobPaths, topics=MERGE_INPUTS, name: str = "merge",
                taps: bool = False) -> StreamingQuery:
    return start_files(jobs.merge_stream(feed, list(topics), "json", taps=taps), name, paths)


def start_join(left: DataFrame, right: DataFrame, paths: JobPaths, name: str = "join",
               within_ms: int = 5000, clock: Column | None = None, lateness_ms: int = jobs.JOIN_LATENESS_MS,
               joiner: Callable[[Column, Column], Column] | None = None) -> StreamingQuery:
    return start_files(jobs.join_stream(left, right, within_ms, lateness_ms=lateness_ms, clock=clock, joiner=joiner),
                       name, paths)


def whole_table_lateness(spark: SparkSession, folder: str, topics=(JOIN_LEFT, JOIN_RIGHT)) -> int:
    """A join lateness in ms at which no record of the stored topics is late, in whatever order their files are read."""
    ms = F.unix_millis("timestamp")
    span = select_topics(load(spark, folder, TOPIC_RECORDS), topics).agg(F.max(ms) - F.min(ms)).first()[0]
    return max(jobs.JOIN_LATENESS_MS, (span or 0) + 1000)


def _merge_feed(spark: SparkSession, folder: str) -> DataFrame:
    return record_stream(spark, folder)


def _join_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return record_stream(spark, folder, JOIN_LEFT), record_stream(spark, folder, JOIN_RIGHT)


# -- registered jobs -----------------------------------------------------------

def transform_job(spark: SparkSession, folder: str, topic: str = TRANSFORM_INPUT) -> DataFrame:
    """Stream ``topic``, append ' (processed)' to each value, write the output topic."""
    paths = JobPaths.under(run_dir(spark, "transform"), TRANSFORM_OUTPUT)
    drain(start_transform(record_stream(spark, folder), paths, topic))
    return spark.read.schema(TRANSFORM_OUTPUT_SCHEMA).parquet(paths.output)


def replay_from_start(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform, then rerun it on a fresh checkpoint and output folder.

    Without a checkpoint a file stream starts from the earliest file, so the
    second run replays every record; the first run's folders stay as they
    were.  Returns the second run's output.
    """
    first = JobPaths.under(run_dir(spark, "transform"), TRANSFORM_OUTPUT)
    drain(start_transform(record_stream(spark, folder), first))
    second = JobPaths.under(run_dir(spark, "transform-replay"), TRANSFORM_OUTPUT)
    drain(start_transform(record_stream(spark, folder), second))
    return spark.read.schema(TRANSFORM_OUTPUT_SCHEMA).parquet(second.output)


def transform_wire_job(spark: SparkSession, folder: str, topic: str = "input-topic2") -> DataFrame:
    """The transform on raw bytes of ``topic``: decode, append, encode, write."""
    raw = read_table(spark, folder, WIRE_RECORDS, streaming=True,
                     schema=spark.createDataFrame([], WIRE_SCHEMA_DDL).schema,
                     max_files_per_trigger=MAX_FILES_PER_TRIGGER)
    paths = JobPaths.under(run_dir(spark, "transform-wire"))
    drain(start_files(jobs.transform_wire_stream(raw, topic), "transform-wire", paths))
    return spark.read.parquet(paths.output)


def tagged_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both merge inputs, wrap each value in a JSON envelope, union, write."""
    paths = JobPaths.under(run_dir(spark, "merge"), MERGE_OUTPUT)
    drain(start_merge(_merge_feed(spark, folder), paths))
    return spark.read.parquet(paths.output).select(*jobs.MERGE_COLUMNS)


def window_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream orders and payments, pair them within 5 s, write the pairs."""
    paths = JobPaths.under(run_dir(spark, "join"), JOIN_OUTPUT)
    drain(start_join(*_join_feeds(spark, folder), paths, lateness_ms=whole_table_lateness(spark, folder)))
    return spark.read.schema(JOIN_OUTPUT_SCHEMA).parquet(paths.output)


def window_join_wall_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The join job stamping each pair with the wall-clock time it is made."""
    paths = JobPaths.under(run_dir(spark, "join-wall-clock"), JOIN_OUTPUT)
    drain(start_join(*_join_feeds(spark, folder), paths, clock=F.current_timestamp(),
                     lateness_ms=whole_table_lateness(spark, folder)))
    return spark.read.schema(JOIN_OUTPUT_SCHEMA).parquet(paths.output)


def _start_all(spark: SparkSession, folder: str, base: str,
               topics: dict[str, tuple[list[str], str]]) -> dict[str, tuple[StreamingQuery, JobPaths]]:
    started = {}
    for name in ("transform", "merge", "join"):
        inputs, output = topics[name]
        paths = JobPaths.under(f"{base}/{name}", output)
        if name == "transform":
            q = start_transform(record_stream(spark, folder), paths, inputs[0])
        elif name == "merge":
            q = start_merge(_merge_feed(spark, folder), paths, inputs)
        else:
            q = start_join(record_stream(spark, folder, inputs[0]), record_stream(spark, folder, inputs[1]), paths,
                           lateness_ms=whole_table_lateness(spark, folder, inputs))
        started[name] = (q, paths)
    return started


def all_streams_job(spark: SparkSession, folder: str,
                    topics: dict[str, tuple[list[str], str]] | None = None) -> DataFrame:
    """Start the three pipelines together, drain them, stop them, report output rows.

    ``topics`` maps each pipeline to its input topics and output topic; it
    defaults to what the topic catalog assigns.
    """
    topics = topics or pipeline_topics(load(spark, folder, TOPIC_CATALOG))
    started = _start_all(spark, folder, run_dir(spark, "all-streams"), topics)
    drain(*[q for q, _ in started.values()])
    parts = []
    for name, (_, paths) in started.items():
        inputs, output = topics[name]
        parts.append(spark.read.parquet(paths.output).agg(F.count(F.lit(1)).alias("rows_out"))
                     .select(F.lit(name).alias("pipeline"),
                             F.array(*[F.lit(t) for t in sorted(inputs)]).alias("input_topics"),
                             F.lit(output).alias("output_topic"), "rows_out"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch of the three running pipelines: rows, state, late drops, rate."""
    topics = pipeline_topics(load(spark, folder, TOPIC_CATALOG))
    with recorded(spark) as log:
        started = _start_all(spark, folder, run_dir(spark, "progress"), topics)
        queries = [q for q, _ in started.values()]
        drain(*queries)
        return progress_report(spark, log, queries)


def tap_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and null keys seen at each tap of the merge (inputs and merged)."""
    paths = JobPaths.under(run_dir(spark, "merge-taps"), MERGE_OUTPUT)
    with recorded(spark) as log:
        q = start_merge(_merge_feed(spark, folder), paths, name="merge-taps", taps=True)
        drain(q)
        return tap_report(spark, log, [q]).select("tap", "rows", "null_keys")


def tap_distinct_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-null keys at each tap of the merge."""
    paths = JobPaths.under(run_dir(spark, "merge-taps"), MERGE_OUTPUT)
    with recorded(spark) as log:
        q = start_merge(_merge_feed(spark, folder), paths, name="merge-taps", taps=True)
        drain(q)
        return tap_report(spark, log, [q]).select("tap", "distinct_keys")


def start_merge_by_key(feed: DataFrame, topics, partitions: int, base: str,
                       name: str = "merge-by-key", output_topic: str = MERGE_OUTPUT) -> StreamingQuery:
    """Start the merge stream writing key-partitioned files under ``base``.

    Each micro-batch is written by many tasks, split by input offset so that
    a hot key is shared out, to ``base/topics/<output topic>/batch_id=N``; a
    replayed batch overwrites its own earlier attempt.  In each file, records
    of an input partition stand in offset order.  The checkpoint is ``base/checkpoint``; starting
    again on it resumes after the last batch.
    """
    out = f"{base}/topics/{output_topic}"

    def write(batch: DataFrame, batch_id: int) -> None:
        pos = [F.col("source"), F.col("partition"), F.col("offset")]
        laid = (batch.withColumn("out_partition", key_partition(F.col("key"), partitions, pos))
                     .repartition("out_partition", "source", "partition", offset_chunk("offset"))
                     .sortWithinPartitions("out_partition", "source", "partition", "offset"))
        overwrite_batch(laid, out, batch_id, partition_by=["out_partition"])

    merged = jobs.merge_stream(feed, list(topics), "json")
    return start_batches(merged, name, f"{base}/checkpoint", write)


def stream_merge_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The merge stream written into the output topic's partitions by key."""
    n = catalog_partition_count(spark, folder, MERGE_OUTPUT)
    base = run_dir(spark, "merge-by-key")
    drain(start_merge_by_key(_merge_feed(spark, folder), MERGE_INPUTS, n, base))
    return read_written(spark, f"{base}/topics/{MERGE_OUTPUT}",
                        "source STRING, partition INT, offset BIGINT, key STRING, data STRING, envelope STRING, out_partition INT")


def start_request_ingest(requests: DataFrame, base: str, name: str = "request-ingest",
                         routes: dict[str, str] | None = None) -> StreamingQuery:
    """Start validating a stream of requests under ``base``.

    Accepted requests go to ``base/topics/topic=NAME/batch_id=N`` and
    rejected ones, with their reason, to ``base/dead_letters/batch_id=N``;
    each micro-batch overwrites only its own folders, so a replay is
    idempotent.  The checkpoint is ``base/checkpoint``.
    """
    accepted_path, rejected_path = f"{base}/topics", f"{base}/dead_letters"

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = req.classify_requests(batch, routes).persist()
        try:
            (req.accepted_requests(classified).withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("topic", "batch_id").parquet(accepted_path))
            overwrite_batch(req.rejected_requests(classified), rejected_path, batch_id)
        finally:
            classified.unpersist()

    return start_batches(requests, name, f"{base}/checkpoint", write)


def request_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate requests as a stream; accepted ones go to their topics' folders.

    Rejected requests go to a dead-letter table next to them, with the
    reason.  Returns the accepted requests as written.
    """
    base = run_dir(spark, "ingest")
    stream = read_table(spark, folder, PUBLISH_REQUESTS, streaming=True,
                        max_files_per_trigger=MAX_FILES_PER_TRIGGER)
    drain(start_request_ingest(stream, base))
    return read_written(spark, f"{base}/topics", ACCEPTED_SCHEMA)


# -- listeners -----------------------------------------------------------------

def _listen(stream: DataFrame, name: str, base: str) -> StreamingQuery:
    handler = listener_handler(f"{base}/{name}/delivered", f"{base}/{name}/dead_letters")
    return start_batches(stream, name, f"{base}/{name}/checkpoint", handler)


def _delivered(spark: SparkSession, base: str, names: list[str]) -> DataFrame:
    cols = ["topic", "partition", "offset", "key", "message", "line"]
    parts = [spark.read.parquet(f"{base}/{n}/delivered").select(*cols) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def output_listener_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listen to input-topic and to the transform's output-topic; audit each delivery.

    The output topic is the folder the transform job writes; a record there
    is addressed by the input position it came from, which is unique.
    """
    transform_paths = JobPaths.under(run_dir(spark, "transform"), TRANSFORM_OUTPUT)
    drain(start_transform(record_stream(spark, folder), transform_paths))
    base = run_dir(spark, "output-listeners")
    inputs = dedup(record_stream(spark, folder, TRANSFORM_INPUT))
    outputs = (spark.readStream.schema(TRANSFORM_OUTPUT_SCHEMA).parquet(transform_paths.output)
                    .select(F.lit(TRANSFORM_OUTPUT).alias("topic"), F.col("source_partition").alias("partition"),
                            F.col("source_offset").alias("offset"), "key", "value", "timestamp"))
    drain(_listen(inputs, "input-topic-listener", base), _listen(outputs, "output-topic-listener", base))
    return _delivered(spark, base, ["input-topic-listener", "output-topic-listener"])


def merge_listener_job(spark: SparkSession, folder: str) -> DataFrame:
    """One listener per merge input topic, each with its own checkpoint."""
    base = run_dir(spark, "merge-listeners")
    names = [f"{t}-listener" for t in MERGE_INPUTS]
    queries = [_listen(dedup(record_stream(spark, folder, t)), n, base) for t, n in zip(MERGE_INPUTS, names)]
    drain(*queries)
    return _delivered(spark, base, names)


def join_result_listener_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listen to the join job's output and give an audit line per pair.

    Pairs are placed in the output topic's partitions by key; offsets rise
    with the listener's micro-batches and, inside one, with the left record's position.
    """
    join_paths = JobPaths.under(run_dir(spark, "join"), JOIN_OUTPUT)
    drain(start_join(*_join_feeds(spark, folder), join_paths, lateness_ms=whole_table_lateness(spark, folder)))
    n = catalog_partition_count(spark, folder, JOIN_OUTPUT)
    base = run_dir(spark, "join-listener")
    out = f"{base}/delivered"

    def handle(batch: DataFrame, batch_id: int) -> None:
        placed = batch.withColumn("partition", key_partition(F.col("key"), n))
        numbered = number_within(placed, ["partition"],
                                 ["left_partition", "left_offset", "right_partition", "right_offset"],
                                 [F.col("left_partition"), offset_chunk("left_offset")], out="seq")
        rows = (numbered.withColumn("offset", F.lit(batch_id).cast("long") * F.lit(1 << 32) + F.col("seq"))
                        .select("key", "value", "partition", "offset")
                        .withColumn("line", pair_audit_line(F.col("key"), F.col("value"),
                                                            F.col("partition"), F.col("offset"))))
        overwrite_batch(rows, out, batch_id)

    pairs = spark.readStream.schema(JOIN_OUTPUT_SCHEMA).parquet(join_paths.output)
    drain(start_batches(pairs, "join-output-listener", f"{base}/checkpoint", handle))
    return spark.read.parquet(out).select("key", "value", "partition", "offset", "line")


# -- SQL stating the streams' final results ------------------------------------

TRANSFORMED_INPUT_SQL = """
SELECT DISTINCT partition AS source_partition, "offset" AS source_offset, key,
       coalesce(value, 'null') || ' (processed)' AS value, timestamp
FROM topic_records WHERE topic = 'input-topic'
"""

MERGE_ENVELOPES_SQL = """
SELECT DISTINCT topic AS source, partition, "offset", key, value AS data,
       CAST(json_object('source', topic, 'data', value) AS VARCHAR) AS envelope, timestamp
FROM topic_records WHERE topic IN ('merge-input-topic-1', 'merge-input-topic-2')
"""

PAIR_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records WHERE key IS NOT NULL AND value IS NOT NULL),
l AS (SELECT *, epoch_us(timestamp) // 1000 AS ms FROM r WHERE topic = 'join-input-topic-1'),
p AS (SELECT *, epoch_us(timestamp) // 1000 AS ms FROM r WHERE topic = 'join-input-topic-2')
SELECT l.key, l.partition AS left_partition, l."offset" AS left_offset,
       p.partition AS right_partition, p."offset" AS right_offset,
       CAST(json_object('topic1', l.value, 'topic2', p.value,
                        'joinTime', CAST(greatest(l.ms, p.ms) AS VARCHAR)) AS VARCHAR) AS value,
       greatest(l.timestamp, p.timestamp) AS timestamp
FROM l JOIN p ON l.key = p.key AND abs(p.ms - l.ms) <= 5000
"""

PIPELINE_ROWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records),
l AS (SELECT *, epoch_us(timestamp) // 1000 AS ms FROM r
      WHERE topic = 'join-input-topic-1' AND key IS NOT NULL AND value IS NOT NULL),
p AS (SELECT *, epoch_us(timestamp) // 1000 AS ms FROM r
      WHERE topic = 'join-input-topic-2' AND key IS NOT NULL AND value IS NOT NULL)
SELECT 'transform' AS pipeline, ['input-topic'] AS input_topics, 'output-topic' AS output_topic,
       (SELECT count(*) FROM r WHERE topic = 'input-topic') AS rows_out
UNION ALL
SELECT 'merge', ['merge-input-topic-1', 'merge-input-topic-2'], 'merge-output-topic-1',
       (SELECT count(*) FROM r WHERE topic IN ('merge-input-topic-1', 'merge-input-topic-2'))
UNION ALL
SELECT 'join', ['join-input-topic-1', 'join-input-topic-2'], 'join-output-topic',
       (SELECT count(*) FROM l JOIN p ON l.key = p.key AND abs(p.ms - l.ms) <= 5000)
"""

TAP_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key FROM topic_records
           WHERE topic IN ('merge-input-topic-1', 'merge-input-topic-2'))
SELECT topic AS tap, count(*) AS rows, count(*) FILTER (WHERE key IS NULL) AS null_keys FROM r GROUP BY topic
UNION ALL
SELECT 'merged', count(*), count(*) FILTER (WHERE key IS NULL) FROM r
"""

MERGE_DELIVERIES_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value AS message,
       key || ' - ' || value || ' [topic : ' || topic || ', partition: ' || partition
       || ', offset: ' || "offset" || ']' AS line
FROM topic_records
WHERE topic IN ('merge-input-topic-1', 'merge-input-topic-2') AND key IS NOT NULL AND value IS NOT NULL
"""
