"""Byte decoding and encoding against Python's own UTF-8 codec."""

import random

from pyspark.sql import functions as F

from rivulet.sources import wire

# Deliberately malformed UTF-8 byte strings, made up for the test.
MALFORMED = [b"a\xff", b"\xed\xa0\x80x", b"\xc0\xafz", b"\xe2\x82", b"\xf0\x9f\x98", b"\x00\xef\xbb\xbfok",
             b"\xf4\x90\x80\x80", b"\xe0\x80\x80", b"ok\xe2\x82\xac", b"", b"\x80\x80", b"\xc2"]


def random_bytes(rng, n):
    pool = [b"a", b"\x00", b"\xef\xbb\xbf", "한".encode(), "😀".encode(), b"\xff", b"\xc3", b"\x80", b"\xed\xa0\x80", b"\xe2\x82"]
    return b"".join(rng.choice(pool) for _ in range(n))


def test_decode_matches_python(spark):
    rng = random.Random(3)
    samples = MALFORMED + [random_bytes(rng, rng.randrange(0, 12)) for _ in range(300)] + [None]
    df = spark.createDataFrame([(b, b) for b in samples], "key BINARY, value BINARY")
    got = wire.decode_records(df).collect()
    for b, r in zip(samples, got):
        if b is None:
            assert r.value is None and r.value_valid is None
            continue
        assert r.value == b.decode("utf-8", "replace")
        try:
            b.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r.value_valid is valid


def test_roundtrip_changes_only_invalid_bytes(spark):
    samples = [(b"k", b"ok"), (b"k", b"a\xff"), (None, None), (b"\xc2", b""), (b"", "한".encode())]
    df = spark.createDataFrame(samples, "key BINARY, value BINARY")
    got = [r.changed for r in wire.roundtrip(df).collect()]
    assert got == [False, True, False, True, False]


def test_encode_keeps_text(spark):
    df = spark.createDataFrame([("a\nb\t😀",), ("",), (None,)], "key STRING").withColumn("value", F.col("key"))
    back = wire.decode_records(wire.encode_records(df)).collect()
    assert [r.key for r in back] == ["a\nb\t😀", "", None]
