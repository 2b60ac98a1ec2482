"""Streams reach the batch answer, survive restarts, and route failures."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.operators import joins
from rivulet.sources.topics import RECORD_COLUMNS, read_records
from rivulet.streaming import jobs
from rivulet.streaming.listeners import listener_handler
from rivulet.streaming.runner import JobPaths, drain, start_batches, start_files
from tests.conftest import records

L, R = "join-input-topic-1", "join-input-topic-2"


def stage(df, folder, name):
    df.select(*RECORD_COLUMNS).coalesce(1).write.parquet(os.path.join(folder, name))


def test_transform_stream_once_and_idempotent(spark, scratch):
    rows = [("input-topic", 0, o, f"key-{o}", f"message-{o}", o) for o in range(1, 6)]
    rows += [("input-topic", 0, 3, "key-3", "message-3", 3), ("other", 0, 1, "k", "v", 0)]
    stage(records(spark, rows), scratch, "in/part-1")
    paths = JobPaths.under(scratch + "/job")
    for _ in range(2):  # the second run finds nothing new
        drain(start_files(jobs.transform_stream(read_records(spark, scratch + "/in/*", streaming=True), "input-topic"),
                          "t", paths))
        out = spark.read.parquet(paths.output)
        assert sorted(r.value for r in out.collect()) == [f"message-{o} (processed)" for o in range(1, 6)]
    fresh = JobPaths.under(scratch + "/job2")
    drain(start_files(jobs.transform_stream(read_records(spark, scratch + "/in/*", streaming=True), "input-topic"),
                      "t", fresh))
    assert spark.read.parquet(fresh.output).count() == 5


def run_join_steps(spark, scratch, steps, lateness_ms):
    paths = JobPaths.under(scratch + f"/join-{lateness_ms}")
    for i, rows in enumerate(steps):
        stage(records(spark, rows), scratch, f"in-{lateness_ms}/step-{i}")
        s = read_records(spark, scratch + f"/in-{lateness_ms}/*", streaming=True)
        q = start_files(jobs.join_stream(s.where(F.col("topic") == L), s.where(F.col("topic") == R), 5000,
                                         lateness_ms=lateness_ms), "j", paths)
        drain(q)
    return sorted(r.key for r in spark.read.parquet(paths.output).collect())


@pytest.mark.parametrize("lateness_ms, keys", [(10_000, ["in", "next", "ooo", "tie"]), (0, ["in", "next"])])
def test_out_of_order_across_restart(spark, scratch, lateness_ms, keys):
    step1 = [(L, 0, 0, "tick", "a", 20000), (R, 0, 0, "tock", "b", 20000), (L, 0, 1, "ooo", "a", 18000),
             (L, 0, 2, "tie", "a", 19000), (L, 0, 3, "next", "a", 19000), (L, 0, 4, "in", "a", 0),
             (R, 0, 1, "in", "b", 2000)]
    step2 = [(R, 0, 2, "ooo", "b", 19000), (R, 0, 3, "tie", "b", 20000), (R, 0, 4, "next", "b", 20001),
             (R, 0, 5, "in", "b", 1000)]
    # With no delay the pairs whose records arrive 1-2 s out of order are lost.
    assert run_join_steps(spark, scratch, [step1, step2], lateness_ms) == keys


def test_stream_join_equals_batch(spark, scratch):
    import random
    rng = random.Random(11)
    rows = [(rng.choice([L, R]), 0, o, f"k{rng.randrange(6)}", "v", rng.randrange(0, 60_000)) for o in range(300)]
    df = records(spark, rows)
    batch = sorted((r.key, r.left_offset, r.right_offset)
                   for r in joins.window_join(df.where(F.col("topic") == L), df.where(F.col("topic") == R), 5000).collect())
    stage(df, scratch, "in/part-1")
    s = read_records(spark, scratch + "/in/*", streaming=True)
    paths = JobPaths.under(scratch + "/job")
    drain(start_files(jobs.join_stream(s.where(F.col("topic") == L), s.where(F.col("topic") == R), 5000), "j", paths))
    stream = sorted((r.key, r.left_offset, r.right_offset) for r in spark.read.parquet(paths.output).collect())
    assert stream == batch


def test_listener_dead_letters_failing_handler(spark, scratch):
    rows = [("input-topic", 0, o, f"key-{o}", f"test-message-{o}", o) for o in range(1, 6)]
    stage(records(spark, rows), scratch, "in/part-1")

    def handler(key, message):
        if key == "key-3":
            raise ValueError("cannot take key-3")

    out, dead = scratch + "/delivered", scratch + "/dead"
    q = start_batches(read_records(spark, scratch + "/in/*", streaming=True), "listener", scratch + "/ck",
                      listener_handler(out, dead, python_handler=handler, retries=2))
    drain(q)
    delivered = spark.read.parquet(out)
    letters = spark.read.parquet(dead).collect()
    assert delivered.count() == 4
    assert [(r.key, r.reason.startswith("error: ValueError")) for r in letters] == [("key-3", True)]
    assert pd.Series([r.line for r in delivered.collect()]).str.contains(r"\[topic : input-topic").all()


def test_join_state_is_evicted(spark, scratch):
    # Records spread over ten minutes; after the stream drains, state holds
    # only what the watermark still allows to match.
    rows = [(L if o % 2 else R, 0, o, f"k{o % 7}", "v", o * 1000) for o in range(600)]
    stage(records(spark, rows), scratch, "in/part-1")
    s = read_records(spark, scratch + "/in/*", streaming=True)
    q = start_files(jobs.join_stream(s.where(F.col("topic") == L), s.where(F.col("topic") == R), 5000),
                    "bounded", JobPaths.under(scratch + "/job"))
    drain(q)
    last = q.recentProgress[-1]
    join_state = [o.numRowsTotal for o in last.stateOperators if o.operatorName == "symmetricHashJoin"]
    assert join_state and join_state[0] < 60


def test_merge_by_key_resumes_without_loss_or_repeats(spark, scratch):
    from rivulet.plans.streams import start_merge_by_key
    t1, t2 = "merge-input-topic-1", "merge-input-topic-2"
    first = [(t1, o % 3, o, f"k{o % 5}", f"v{o}", o) for o in range(30)] + [(t1, 0, 0, "k0", "v0", 0)]
    second = [(t2, o % 3, o, f"k{o % 5}", f"w{o}", 100 + o) for o in range(20)] + [(t1, 1, 99, None, None, 5)]
    base = scratch + "/job"
    for i, rows in enumerate([first, second]):
        stage(records(spark, rows), scratch, f"in/part-{i}")
        drain(start_merge_by_key(read_records(spark, scratch + "/in/*", streaming=True), [t1, t2], 3, base))
    out = spark.read.parquet(base + "/topics/merge-output-topic-1")
    assert out.count() == 51
    assert out.select("source", "partition", "offset").distinct().count() == 51
    assert out.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("out_partition").alias("n")) \
        .where("n > 1").count() == 0
    assert out.select("batch_id").distinct().count() == 2


def test_request_ingest_resumes(spark, scratch):
    from rivulet.plans.streams import start_request_ingest
    ddl = "request_id BIGINT, received_at TIMESTAMP, route STRING, body STRING"
    from tests.conftest import at
    # Requests made up for the test.
    batch1 = [(1, at(0), "/api/kafka/publish", '{"key":"a","message":"x"}'),
              (2, at(1), "/api/kafka/publish/", '{"key":"a","message":"x"}')]
    batch2 = [(3, at(2), "/api/join/topic1", '{"key":"b","message":7}'),
              (4, at(3), "/api/join/topic1", '{"key":"b"}')]
    base = scratch + "/job"
    for i, rows in enumerate([batch1, batch2]):
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{scratch}/in/part-{i}")
        stream = spark.readStream.schema(ddl).parquet(scratch + "/in/*")
        drain(start_request_ingest(stream, base))
    accepted = sorted((r.request_id, r.topic, r.message) for r in spark.read.parquet(base + "/topics").collect())
    rejected = sorted((r.request_id, r.reason) for r in spark.read.parquet(base + "/dead_letters").collect())
    assert accepted == [(1, "input-topic", "x"), (3, "join-input-topic-1", "7")]
    assert rejected == [(2, "unknown_route"), (4, "missing_field")]
