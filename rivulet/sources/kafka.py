"""Reading and writing topics on a Kafka broker through Spark's connector.

The connector's rows have the wire shape (``key``/``value`` as bytes plus
``topic, partition, offset, timestamp, timestampType``), so a broker topic
decodes to the same record frame as a folder-backed topic and every
operator applies unchanged.  The connector is a separate package
(``spark-sql-kafka``); :func:`kafka_available` tells whether this session
has it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.sources.topics import RECORD_COLUMNS
from rivulet.sources.wire import decode_utf8, encode_utf8


def kafka_available(spark: SparkSession) -> bool:
    """True when the Kafka data source can be loaded in this session."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def source_options(bootstrap: str, topics: Iterable[str], *, starting_offsets: str = "earliest",
                   ending_offsets: str | None = None, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``spark.read``/``readStream`` ``.format("kafka")``.

    Reading starts from the earliest offsets (a stream's own default is the
    latest); a checkpoint then resumes where the last run stopped, and a new
    checkpoint replays everything.
    """
    opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": ",".join(sorted(set(topics))),
            "startingOffsets": starting_offsets, "includeHeaders": "true"}
    if ending_offsets is not None:
        opts["endingOffsets"] = ending_offsets
    opts.update(extra or {})
    return opts


def sink_options(bootstrap: str, *, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for writing to Kafka: wait for all replicas to acknowledge."""
    opts = {"kafka.bootstrap.servers": bootstrap, "kafka.acks": "all"}
    opts.update(extra or {})
    return opts


def from_kafka_frame(df: DataFrame) -> DataFrame:
    """Connector rows to the record frame, decoding key and value as UTF-8.

    A ``timestamp`` header, as :func:`to_kafka_frame` writes it, is the event
    time; without one the broker's own timestamp is.
    """
    time = F.col("timestamp")
    if "headers" in df.columns:
        sent = F.get(F.filter("headers", lambda h: h["key"] == "timestamp"), F.lit(0))["value"]
        time = F.coalesce(F.timestamp_millis(sent.cast("string").try_cast("long")), time)
    return df.select(F.col("topic"), F.col("partition"), F.col("offset"),
                     decode_utf8(F.col("key")).alias("key"), decode_utf8(F.col("value")).alias("value"),
                     time.alias("timestamp"))


def to_kafka_frame(df: DataFrame, topic: str | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Records to the connector's write shape: ``topic``, ``key`` and ``value`` bytes.

    Equal keys land in the same broker partition by the producer's own key
    hash.  The connector cannot set a record timestamp, so event time
    travels in a ``timestamp`` header as epoch milliseconds.  Columns named in
    ``keep`` stay as they are.
    """
    t = F.lit(topic) if topic is not None else F.col("topic")
    ts_header = F.array(F.struct(F.lit("timestamp").alias("key"),
                                 encode_utf8(F.unix_millis("timestamp").cast("string")).alias("value")))
    return df.select(t.alias("topic"), encode_utf8(F.col("key")).alias("key"),
                     encode_utf8(F.col("value")).alias("value"), ts_header.alias("headers"), *keep)


def read_kafka(spark: SparkSession, bootstrap: str, topics: Iterable[str], *, streaming: bool = True,
               **kw) -> DataFrame:
    """Topics of a broker as a record frame, as a stream or a bounded batch."""
    if not kafka_available(spark):
        raise RuntimeError("the Kafka connector is not on this session's classpath")
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**source_options(bootstrap, topics, **kw)).load()
    return from_kafka_frame(raw).select(*RECORD_COLUMNS)


def write_kafka(df: DataFrame, bootstrap: str, *, topic: str | None = None,
                checkpoint: str | None = None, name: str | None = None) -> StreamingQuery | None:
    """Append records to a broker: a batch write, or a stream under a checkpoint."""
    if not kafka_available(df.sparkSession):
        raise RuntimeError("the Kafka connector is not on this session's classpath")
    out = to_kafka_frame(df, topic)
    opts = sink_options(bootstrap)
    if not df.isStreaming:
        out.write.format("kafka").options(**opts).save()
        return None
    if checkpoint is None:
        raise ValueError("a streaming write needs a checkpoint")
    w = out.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.start()
