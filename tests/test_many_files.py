"""Tables stored as folders of many files, read in several micro-batches."""

import os
import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators import joins
from rivulet.plans import payments, streams
from rivulet.sinks import topics as sink
from rivulet.sources import requests as req
from rivulet.sources.topics import POSITION, read_table, unique_records
from rivulet.streaming import jobs
from rivulet.streaming.listeners import listener_handler
from rivulet.streaming.progress import progress_report, recorded, tap_report
from rivulet.streaming.runner import JobPaths, drain, start_batches
from tests.conftest import at, records

L, R = "join-input-topic-1", "join-input-topic-2"
DAY = 24 * 3600 * 1000


@pytest.fixture
def one_file_each(monkeypatch):
    monkeypatch.setattr(streams, "MAX_FILES_PER_TRIGGER", 1)
    monkeypatch.setattr(streams.record_stream, "__defaults__", (None, 1))


def append(spark, scratch, rows):
    records(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/topic_records.parquet")


def test_jobs_over_a_folder_give_the_rows_of_the_table(spark, data_dir, scratch, one_file_each):
    source = spark.read.parquet(os.path.join(data_dir, "sf0.001", "topic_records.parquet"))
    source.repartition(4).write.parquet(f"{scratch}/topic_records.parquet")
    positions = ["source_partition", "source_offset"]
    got = streams.transform_job(spark, scratch)
    want = unique_records(source).where("topic = 'input-topic'")
    assert got.count() == want.count() == got.select(*positions).distinct().count()
    assert streams.tagged_merge_job(spark, scratch).count() == unique_records(source).where("topic like 'merge%'").count()


def test_late_records_find_their_partners_in_later_batches(spark, scratch, one_file_each):
    rng = random.Random(13)
    for part in range(4):
        append(spark, scratch, [(rng.choice([L, R]), 0, part * 100 + o, f"k{rng.randrange(4)}", "v",
                                 rng.choice([0, 3, 6]) * DAY + rng.randrange(9000)) for o in range(60)])
    both = spark.read.parquet(f"{scratch}/topic_records.parquet")
    want = joins.window_join(both.where(F.col("topic") == L), both.where(F.col("topic") == R), 5000)
    key = ["left_offset", "right_offset"]
    got = streams.window_join_job(spark, scratch)
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))
    assert want.count() > 50


def test_stored_pairs_of_any_age_are_joined(spark, scratch, one_file_each):
    for part, day in enumerate([30, 29, 0, 8, 0]):
        append(spark, scratch, [(topic, 0, part, f"k{day}", "{}", day * DAY + part)
                                for topic in ((L, R) if day else (L,) if part == 2 else (R,))])
    for job in (streams.window_join_job, streams.window_join_wall_clock, payments.order_payment_job):
        assert sorted(r.key for r in job(spark, scratch).collect()) == ["k0", "k29", "k30", "k8"]
    assert {r.tap: r.rows for r in payments.join_tap_report(spark, scratch).collect()}["joined"] == 4


def test_a_copy_delivered_after_a_restart_is_not_written_again(spark, scratch):
    paths = JobPaths.under(scratch + "/job")
    for rows in ([("input-topic", 0, o, "k", "v", o) for o in range(5)],
                 [("input-topic", 0, 1, "k", "v", 1), ("input-topic", 0, 9, "k", "late", -DAY)]):
        append(spark, scratch, rows)
        drain(streams.start_transform(streams.record_stream(spark, scratch), paths))
    assert sorted(r.source_offset for r in spark.read.parquet(paths.output).collect()) == [0, 1, 2, 3, 4, 9]


def test_every_micro_batch_is_reported(spark, scratch, one_file_each):
    for part in range(6):
        append(spark, scratch, [("merge-input-topic-1", 0, part * 10 + o, None if o else "k", "v", o) for o in range(3)])
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        with recorded(spark) as log:
            q = streams.start_merge(streams.record_stream(spark, scratch), JobPaths.under(scratch + "/job"), taps=True)
            drain(q)
            report = progress_report(spark, log, [q]).agg(F.sum("input_rows"), F.sum("output_rows")).first()
            taps = {r.tap: (r.rows, r.null_keys) for r in tap_report(spark, log, [q]).collect()}
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert tuple(report) == (18, 18)
    assert taps == {"merged": (18, 12), "merge-input-topic-1": (18, 12), "merge-input-topic-2": (0, 0)}


def test_a_handler_decides_once(spark, scratch):
    append(spark, scratch, [("input-topic", 0, o, f"k{o}", "v", o) for o in range(40)])

    def moody(key, message):
        if random.random() < 0.5:
            raise ValueError("not now")

    stream = read_table(spark, scratch, "topic_records", streaming=True)
    drain(start_batches(stream, "moody", scratch + "/ck",
                        listener_handler(scratch + "/good", scratch + "/dead", python_handler=moody, retries=0)))
    good, dead = ({r.offset for r in spark.read.parquet(scratch + p).collect()} for p in ("/good", "/dead"))
    assert not good & dead and good | dead == set(range(40)) and good and dead


def test_publishing_twice_goes_on_with_the_offsets(spark, scratch):
    catalog = spark.createDataFrame([("t", 2)], "topic string, partitions int")
    for run in range(2):
        rows = [("t", f"k{i}", "v", at(i), (run * 50 + i) * 10 ** 11) for i in range(50)]
        frame = spark.createDataFrame(rows, "topic string, key string, value string, timestamp timestamp, id long")
        sink.publish(frame, catalog, scratch + "/log", "id")
    log = spark.read.parquet(scratch + "/log")
    assert log.count() == log.select(*POSITION).distinct().count() == 100
    ordered = [r.offset for r in log.where("partition = 0").orderBy("id").collect()]
    assert ordered == list(range(len(ordered)))


def test_request_bodies_must_be_one_object_and_numbers_keep_their_text(spark):
    # Bodies made up for the test; the first few are deliberately broken.
    long = "x1" * 40_000
    cases = {
        '{"key":"k","message":"m"} junk }': None, '{"key":"k","message":"m"}{"key":"k","message":"m"}': None,
        '{"key":"k","message":"m"},{"key":"k","message":"m"}': None, '[{"key":"k","message":"m"}]': None,
        '{"key":"k","message":01}': None, '{"key":1.50,"message":1e3}': ("1.50", "1e3"),
        ' {"a1":[2,{"b":-3}],"key":-0,"message":true} ': ("-0", "true"),
        '{"key":"4 \\"5\\" 6","message":' + "9" * 41 + "}": ('4 "5" 6', "9" * 41),
        '{"key":"' + long + '","message":7}': (long, "7")}
    rows = [(i, "/api/kafka/publish", body) for i, body in enumerate(cases)]
    got = req.classify_requests(spark.createDataFrame(rows, "request_id int, route string, body string")).orderBy("request_id").collect()
    for row, (body, want) in zip(got, cases.items()):
        assert (row.reason, row.key, row.message) == ((None, *want) if want else ("not_json_object", None, None)), body[:80]


def test_a_caller_joins_the_values(spark):
    rows = [(L, 0, 1, "k", "order", 0), (R, 0, 1, "k", "payment", 10)]
    both = records(spark, rows)
    out = jobs.join_stream(both.where(F.col("topic") == L), both.where(F.col("topic") == R),
                           joiner=lambda left, right: F.concat_ws("+", left, right))
    assert [r.value for r in out.collect()] == ["order+payment"]
