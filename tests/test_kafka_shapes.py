"""Broker edge: option sets and the connector's row shape, without a broker."""

import pytest

from rivulet.sources import kafka
from tests.conftest import at


def test_source_options_start_at_earliest():
    opts = kafka.source_options("b:9092", ["merge-input-topic-2", "merge-input-topic-1", "merge-input-topic-1"])
    assert opts["subscribe"] == "merge-input-topic-1,merge-input-topic-2"
    assert opts["startingOffsets"] == "earliest"
    assert kafka.sink_options("b:9092")["kafka.acks"] == "all"


def test_connector_rows_decode_to_record_frame(spark):
    # Rows shaped like the connector's output, made up for the test.
    raw = spark.createDataFrame([(b"k", b"a\xff", "t", 1, 7, at(5), 0), (None, None, "t", 0, 8, at(6), 0)],
                                "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                                "timestamp TIMESTAMP, timestampType INT")
    rec = kafka.from_kafka_frame(raw).collect()
    assert [(r.key, r.value, r.offset) for r in rec] == [("k", "a�", 7), (None, None, 8)]
    back = kafka.to_kafka_frame(kafka.from_kafka_frame(raw)).collect()
    assert back[0].key == b"k" and back[0].topic == "t"
    assert back[0].headers[0].value == b"1704067200005"


def test_missing_connector_is_reported(spark):
    if kafka.kafka_available(spark):
        pytest.skip("connector present")
    with pytest.raises(RuntimeError):
        kafka.read_kafka(spark, "b:9092", ["t"])
