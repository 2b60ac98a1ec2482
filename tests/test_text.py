"""Exact output text of the pipelines."""

from pyspark.sql import functions as F

from rivulet.functions import text
from rivulet.operators import transform
from tests.conftest import records


def test_transform_marks_every_value(spark):
    # The three demo feeds of the transform pipeline, five records each.
    rows = []
    for prefix_k, prefix_v in [("key", "test-message"), ("key", "message"), ("auto-key", "auto-message")]:
        rows += [("input-topic", 0, i, f"{prefix_k}-{i}", f"{prefix_v}-{i}", 0) for i in range(1, 6)]
    out = transform.mark_processed(records(spark, rows)).select("key", "value").collect()
    assert len(out) == 15
    assert all(r.value.endswith(" (processed)") for r in out)
    assert ("key-1", "test-message-1 (processed)") in [tuple(r) for r in out]


def test_awkward_values(spark):
    df = records(spark, [("t", 0, 0, "k", None, 0), ("t", 0, 1, "k", "", 0), ("t", 0, 2, "k", 'a"b', 0)])
    got = {r.offset: r for r in transform.tagged_merge([df], "json")
           .withColumn("template", text.merge_envelope(F.col("source"), F.col("data"), "template"))
           .withColumn("processed", text.with_suffix(F.col("data"))).collect()}
    assert got[0].processed == "null (processed)"
    assert got[1].processed == " (processed)"
    assert got[2].processed == 'a"b (processed)'
    assert got[0].template == '{ "source": "t", "data": "null" }'
    assert got[1].template == '{ "source": "t", "data": "" }'
    assert got[2].template == '{ "source": "t", "data": "a"b" }'
    assert got[0].envelope == '{"source":"t","data":null}'
    assert got[1].envelope == '{"source":"t","data":""}'
    assert got[2].envelope == '{"source":"t","data":"a\\"b"}'


def test_merge_envelope_template_with_hangul(spark):
    df = records(spark, [("merge-input-topic-1", 0, 0, "topic1-key-1", "왼쪽 1", 0)])
    env = df.select(text.merge_envelope(F.col("topic"), F.col("value"), "template").alias("e")).first().e
    assert env == '{ "source": "merge-input-topic-1", "data": "왼쪽 1" }'


def test_pair_template(spark):
    df = spark.createDataFrame([("왼쪽 1", "오른쪽 1", 1704067200000)], "l STRING, r STRING, t BIGINT")
    got = df.select(text.pair_envelope(F.col("l"), F.col("r"), F.col("t"), "template").alias("v")).first().v
    assert got == '{"topic1": "왼쪽 1", "topic2": "오른쪽 1", "joinTime": "1704067200000"}'
    js = df.select(text.pair_envelope(F.col("l"), F.col("r"), F.col("t"), "json").alias("v")).first().v
    assert js == '{"topic1":"왼쪽 1","topic2":"오른쪽 1","joinTime":"1704067200000"}'


def test_audit_line_prints_nulls(spark):
    df = records(spark, [("input-topic", 2, 17, None, "v", 0)])
    line = df.select(text.audit_line(F.col("key"), F.col("value"), F.col("topic"), F.col("partition"),
                                     F.col("offset")).alias("l")).first().l
    assert line == "null - v [topic : input-topic, partition: 2, offset: 17]"


def test_interpolate_keeps_percent_signs(spark):
    df = spark.createDataFrame([("50%s",)], "v STRING")
    assert df.select(text.interpolate("<%s>", F.col("v")).alias("x")).first().x == "<50%s>"


def test_code_points_count_combining_marks_and_emoji(spark):
    # e + combining acute, a family emoji of 5 code points, and empty text.
    df = spark.createDataFrame([("é",), ("\U0001F468‍\U0001F469‍\U0001F467",), ("",), (None,)], "v STRING")
    got = [r.n for r in df.select(text.code_points(F.col("v")).alias("n")).collect()]
    assert got == ["2", "5", "0", None]
