"""Jobs without a SQL statement, checked by brute force and invariants."""

import os

import duckdb
import pyarrow.parquet as pq
from urllib.parse import unquote, urlparse
import pytest
from pyspark.sql import functions as F

from rivulet.plans import records, requests, streams, wire


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def raw_wire(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT topic, partition, \"offset\", key, value FROM "
                       f"read_parquet('{folder}/wire_records.parquet')").fetchall()
    return {(t, p, o): (k, v) for t, p, o, k, v in rows}


def py_decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def test_decode_wire_records_by_python(spark, folder):
    raw = raw_wire(folder)
    got = wire.decode_wire_records(spark, folder).collect()
    assert len(got) == len(raw)
    for r in got:
        k, v = raw[(r.topic, r.partition, r.offset)]
        assert (r.key, r.value) == (py_decode(k), py_decode(v))
        if v is None:
            assert r.value_valid is None
        else:
            assert r.value_valid == (py_decode(v).encode() == bytes(v))


def test_wire_roundtrip_by_python(spark, folder):
    raw = raw_wire(folder)
    for r in wire.wire_roundtrip(spark, folder).collect():
        k, v = raw[(r.topic, r.partition, r.offset)]
        ek = None if k is None else py_decode(k).encode()
        ev = None if v is None else py_decode(v).encode()
        assert (r.key, r.value) == (ek, ev)
        assert r.changed == ((ek != (None if k is None else bytes(k))) or (ev != (None if v is None else bytes(v))))


def test_transform_wire_job(spark, folder):
    raw = {k: v for k, v in raw_wire(folder).items() if k[0] == "input-topic2"}
    got = streams.transform_wire_job(spark, folder).collect()
    assert len(got) == len(raw)
    for r in got:
        k, v = raw[("input-topic2", r.source_partition, r.source_offset)]
        assert r.key == (None if k is None else bytes(k))
        assert r.value == ((py_decode(v) if v is not None else "null") + " (processed)").encode()


def test_publish_job_layout(spark, folder):
    out = requests.publish_job(spark, folder).cache()
    accepted = requests.request_dead_letters(spark, folder)
    total = spark.read.parquet(f"{folder}/publish_requests.parquet").count()
    assert out.count() + accepted.count() == total
    assert out.where(F.col("key").isNotNull()).groupBy("topic", "key") \
        .agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    rows = sorted(out.select("topic", "partition", "request_id", "offset").collect())
    seen = {}
    for t, p, rid, off in rows:
        assert off > seen.get((t, p), -1)
        seen[(t, p)] = off


def test_tap_distinct_keys_within_five_percent(spark, folder):
    got = {r.tap: r.distinct_keys for r in streams.tap_distinct_keys_approx(spark, folder).collect()}
    con = duckdb.connect()
    exact = dict(con.execute(f"""
        WITH r AS (SELECT DISTINCT topic, partition, "offset", key FROM read_parquet('{folder}/topic_records.parquet')
                   WHERE topic IN ('merge-input-topic-1', 'merge-input-topic-2'))
        SELECT topic, count(DISTINCT key) FROM r GROUP BY topic
        UNION ALL SELECT 'merged', count(DISTINCT key) FROM r""").fetchall())
    for tap, n in exact.items():
        assert abs(got[tap] - n) <= 0.05 * n


def test_stream_merge_by_key_layout(spark, folder):
    out = streams.stream_merge_by_key(spark, folder)
    tagged = streams.tagged_merge_job(spark, folder)
    assert out.count() == tagged.count()
    assert out.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("out_partition").alias("n")) \
        .where("n > 1").count() == 0
    paths = {r.f for r in out.select(F.input_file_name().alias("f")).distinct().collect()}
    for path in paths:
        t = pq.read_table(unquote(urlparse(path).path)).to_pandas()
        for _, g in t.groupby(["source", "partition"]):
            assert g["offset"].is_monotonic_increasing, path


def test_listeners_split_every_record(spark, folder):
    delivered = streams.merge_listener_job(spark, folder)
    dead = records.listener_dead_letters(spark, folder).where(F.col("topic").startswith("merge-input"))
    tagged = records.tag_with_source(spark, folder)
    assert delivered.count() + dead.count() == tagged.count()
    assert delivered.where(F.col("key").isNull() | F.col("message").isNull()).count() == 0


def test_join_listener_pairs_one_to_one(spark, folder):
    got = streams.join_result_listener_job(spark, folder)
    pairs = streams.window_join_job(spark, folder)
    assert got.count() == pairs.count()
    assert got.select("partition", "offset").distinct().count() == got.count()
    assert got.where(~F.col("line").contains(" [partition: ")).count() == 0


def test_key_partitioned_output(spark, folder):
    out = records.key_partitioned_output(spark, folder)
    assert out.count() == records.tag_with_source(spark, folder).count()
    per = out.groupBy("out_partition").agg(F.count("*").alias("n"), F.max("seq").alias("m")).collect()
    assert all(r.m == r.n - 1 for r in per)


def test_progress_report_covers_all_jobs(spark, folder):
    rep = streams.stream_progress_report(spark, folder)
    assert {r.job for r in rep.collect()} == {"transform", "merge", "join"}
    assert rep.where(F.col("input_rows") < 0).count() == 0
