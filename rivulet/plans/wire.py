"""Batch jobs converting between broker bytes and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans.tables import TOPIC_RECORDS, WIRE_RECORDS, load
from rivulet.sources import topics as src
from rivulet.sources import wire


def decode_wire_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records decoded to text, with ``value_valid`` flagging repaired values."""
    raw = src.unique_records(load(spark, folder, WIRE_RECORDS))
    return wire.decode_records(raw).select("topic", "partition", "offset", "key", "value",
                                           "timestamp", "timestampType", "value_valid")


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records encoded to UTF-8 bytes, nulls kept."""
    rec = src.unique_records(load(spark, folder, TOPIC_RECORDS))
    return wire.encode_records(rec).select("topic", "partition", "offset", "key", "value", "timestamp")


UTF8_BYTES_SQL = """
SELECT DISTINCT topic, partition, "offset", encode(key) AS key, encode(value) AS value, timestamp
FROM topic_records
"""


def wire_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records decoded and encoded again, with ``changed`` when bytes differ."""
    raw = src.unique_records(load(spark, folder, WIRE_RECORDS))
    return wire.roundtrip(raw).select("topic", "partition", "offset", "key", "value", "changed")
