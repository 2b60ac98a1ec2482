"""Round trips and codec agreement over generated text and bytes."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions import text
from rivulet.sources import wire

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=30))
def test_json_envelopes_parse_back(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    rows = df.select("i",
                     text.merge_envelope(F.lit("t"), F.col("v"), "json").alias("m"),
                     text.pair_envelope(F.col("v"), F.coalesce(F.col("v"), F.lit("")), F.lit(5), "json").alias("p")
                     ).orderBy("i").collect()
    for v, r in zip(values, rows):
        assert json.loads(r.m) == {"source": "t", "data": v}
        if v is not None:
            assert json.loads(r.p) == {"topic1": v, "topic2": v, "joinTime": "5"}


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=30))
def test_template_and_audit_text_is_exact(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    rows = df.select("i", text.merge_envelope(F.lit("s"), F.col("v"), "template").alias("m"),
                     text.audit_line(F.col("v"), F.col("v"), F.lit("t"), F.lit(1), F.lit(2)).alias("a"),
                     text.with_suffix(F.col("v")).alias("x")).orderBy("i").collect()
    for v, r in zip(values, rows):
        shown = "null" if v is None else v
        assert r.m == '{ "source": "s", "data": "' + shown + '" }'
        assert r.a == f"{shown} - {shown} [topic : t, partition: 1, offset: 2]"
        assert r.x == shown + " (processed)"


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.binary(max_size=24)), min_size=1, max_size=40))
def test_utf8_repair_matches_python(spark, blobs):
    df = spark.createDataFrame([(i, b, b) for i, b in enumerate(blobs)], "i INT, key BINARY, value BINARY")
    decoded = wire.decode_records(df).orderBy("i").collect()
    again = wire.roundtrip(df).orderBy("i").collect()
    for b, d, r in zip(blobs, decoded, again):
        expect = None if b is None else b.decode("utf-8", "replace")
        assert d.value == expect
        assert r.value == (None if expect is None else expect.encode())
        assert r.changed == (b is not None and expect.encode() != b)
