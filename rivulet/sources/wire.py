"""Raw broker bytes to text and back.

Keys and values travel as bytes meant as UTF-8.  Decoding replaces each
maximal ill-formed subsequence with one U+FFFD, which is the Unicode
Standard's recommended practice and what a Java string decoder does; NUL
bytes and byte-order marks are ordinary characters.  Null stays null and
empty bytes give an empty string.  All of this is Spark's own
``make_valid_utf8`` and ``is_valid_utf8``, evaluated in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode_utf8(c: Column) -> Column:
    """Bytes to text, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(c: Column) -> Column:
    """True when the bytes are valid UTF-8, null for null."""
    return F.is_valid_utf8(c.cast("string"))


def encode_utf8(c: Column) -> Column:
    """Text to its UTF-8 bytes; null stays null."""
    return c.cast("binary")


def decode_records(df: DataFrame) -> DataFrame:
    """Decode ``key`` and ``value`` and flag values that needed repair.

    Adds ``value_valid``: true for valid UTF-8, false when a byte was
    replaced, null for a null value.  Other columns pass through unchanged.
    """
    return (df.withColumn("value_valid", is_valid_utf8(F.col("value")))
              .withColumn("key", decode_utf8(F.col("key")))
              .withColumn("value", decode_utf8(F.col("value"))))


def encode_records(df: DataFrame) -> DataFrame:
    """Encode ``key`` and ``value`` to UTF-8 bytes, ready to publish."""
    return (df.withColumn("key", encode_utf8(F.col("key")))
              .withColumn("value", encode_utf8(F.col("value"))))


def roundtrip(df: DataFrame) -> DataFrame:
    """Decode and re-encode, with ``changed`` true when any byte differs.

    Bytes change exactly when some input bytes were invalid UTF-8; nulls stay
    null and count as unchanged.
    """
    k2 = encode_utf8(decode_utf8(F.col("key")))
    v2 = encode_utf8(decode_utf8(F.col("value")))
    changed = ~(F.col("key").eqNullSafe(k2) & F.col("value").eqNullSafe(v2))
    return df.withColumn("changed", changed).withColumn("key", k2).withColumn("value", v2)


WIRE_SCHEMA_DDL = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                   "timestamp TIMESTAMP, timestampType INT")
