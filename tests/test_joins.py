"""The windowed join: rules, brute force, unmatched records and fan-out."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.functions.text import epoch_millis
from rivulet.operators import joins
from tests.conftest import records

L, R = "join-input-topic-1", "join-input-topic-2"


def pair_set(df):
    return sorted((r.key, r.left_offset, r.right_offset) for r in df.collect())


def test_same_keys_same_time(spark):
    left = records(spark, [(L, 0, i, f"join-key-{i}", f"왼쪽 {i}", 0) for i in range(1, 4)])
    right = records(spark, [(R, 0, i, f"join-key-{i}", f"오른쪽 {i}", 0) for i in range(1, 4)])
    out = joins.combine_pairs(joins.window_join(left, right, 5000), style="template")
    got = {r.key: r.value for r in out.collect()}
    assert len(got) == 3
    assert got["join-key-1"] == '{"topic1": "왼쪽 1", "topic2": "오른쪽 1", "joinTime": "1704067200000"}'


def test_windowed_demo(spark):
    left = records(spark, [(L, 0, 1, "windowed-key-1", "a", 0), (L, 0, 2, "windowed-key-2", "a", 0),
                           (L, 0, 3, "windowed-key-3", "a", 0), (L, 0, 4, "late-key", "a", 0),
                           (L, 0, 5, "different-key-1", "a", 0)])
    right = records(spark, [(R, 0, 1, "windowed-key-1", "b", 2000), (R, 0, 2, "windowed-key-2", "b", 2000),
                            (R, 0, 3, "windowed-key-3", "b", 2000), (R, 0, 4, "late-key", "b", 6000),
                            (R, 0, 5, "different-key-2", "b", 0)])
    pairs = joins.window_join(left, right, 5000)
    assert sorted(r.key for r in pairs.collect()) == ["windowed-key-1", "windowed-key-2", "windowed-key-3"]
    times = {r.t for r in pairs.select(epoch_millis(F.col("timestamp")).alias("t")).collect()}
    assert times == {1704067202000}
    lonely = {(r.side, r.key): r.reason for r in joins.unmatched(left, right, 5000).collect()}
    assert lonely == {("left", "late-key"): "outside_window", ("right", "late-key"): "outside_window",
                      ("left", "different-key-1"): "no_such_key", ("right", "different-key-2"): "no_such_key"}


@pytest.mark.parametrize("lms, rms, pairs", [
    (0, 5000, 1), (5000, 0, 1), (0, 5001, 0), (0, 5000.9, 1), (0, -5000, 1), (0, -5001, 0),
])
def test_band_edges(spark, lms, rms, pairs):
    left = records(spark, [(L, 0, 0, "k", "a", lms)])
    right = records(spark, [(R, 0, 0, "k", "b", rms)])
    assert joins.window_join(left, right, 5000).count() == pairs


def test_join_rules(spark):
    left = records(spark, [
        (L, 0, 0, "m", "a", 0), (L, 0, 1, "m", "a", 1000),          # many to many
        (L, 0, 2, "dup", "a", 0), (L, 0, 3, "dup", "a", 0),         # resends at two offsets
        (L, 0, 4, None, "a", 0),                                     # null key
        (L, 0, 5, "nv", None, 0),                                    # null value
        (L, 0, 6, "", "a", 0),                                       # empty key
        (L, 0, 7, "a", "a", 0),                                      # case differs
        (L, 0, 7, "a", "a", 0),                                      # delivered twice
    ])
    right = records(spark, [
        (R, 0, 0, "m", "b", 2000), (R, 0, 1, "m", "b", 3000), (R, 0, 2, "m", "b", 4000),
        (R, 0, 3, "dup", "b", 0), (R, 0, 4, None, "b", 0), (R, 0, 5, "nv", "b", 0),
        (R, 0, 6, "", "b", 0), (R, 0, 7, "A", "b", 0),
    ])
    got = joins.window_join(left, right, 5000).groupBy("key").count().collect()
    assert {r.key: r["count"] for r in got} == {"m": 6, "dup": 2, "": 1}


def brute_force(left_rows, right_rows, within):
    lu = {(t, p, o): (k, v, ms) for t, p, o, k, v, ms in left_rows}
    ru = {(t, p, o): (k, v, ms) for t, p, o, k, v, ms in right_rows}
    out = []
    for (_, _, lo), (lk, lv, lms) in lu.items():
        for (_, _, ro), (rk, rv, rms) in ru.items():
            if lk is not None and lk == rk and lv is not None and rv is not None and abs(int(rms) - int(lms)) <= within:
                out.append((lk, lo, ro))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_pairs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = [f"common-key-{n}" for n in range(10)] + [None, "", "hot"]

    def gen(topic, n):
        rows = []
        for o in range(n):
            k = rng.choice(keys) if rng.random() < 0.5 else f"random-{rng.randrange(1000)}"
            if rng.random() < 0.3:
                k = "hot"
            v = None if rng.random() < 0.05 else "v"
            rows.append((topic, o % 3, o, k, v, rng.randrange(-10_000, 60_000)))
        rows += rows[:5]  # delivered twice
        return rows

    lr, rr = gen(L, 400), gen(R, 400)
    expect = brute_force(lr, rr, 5000)
    for bucket, skew in ((None, None), (1000, 3), (5000, None), (40_000, 5), (None, 1)):
        got = pair_set(joins.window_join(records(spark, lr), records(spark, rr), 5000, bucket_ms=bucket,
                                         skew_rows=skew))
        assert got == expect


def test_unmatched_and_fanout_agree_with_pairs(spark):
    rng = random.Random(7)
    lr = [(L, 0, o, f"k{rng.randrange(8)}", "v", rng.randrange(0, 100_000)) for o in range(200)]
    rr = [(R, 0, o, f"k{rng.randrange(10)}", "v", rng.randrange(0, 100_000)) for o in range(200)]
    left, right = records(spark, lr), records(spark, rr)
    pairs = brute_force(lr, rr, 5000)
    matched_l = {lo for _, lo, _ in pairs}
    matched_r = {ro for _, _, ro in pairs}
    for skew in (None, 2):
        lonely = joins.unmatched(left, right, 5000, skew_rows=skew).collect()
        assert {r.offset for r in lonely if r.side == "left"} == {o for _, _, o, *_ in lr} - matched_l
        assert {r.offset for r in lonely if r.side == "right"} == {o for _, _, o, *_ in rr} - matched_r
    fan = {r.key: r for r in joins.fanout_by_key(left, right, 5000).collect()}
    assert sum(r.pairs for r in fan.values()) == len(pairs)
    assert all(r.candidates == r.left_records * r.right_records for r in fan.values())


def test_join_plan_shuffles_on_position_then_key_and_bucket(spark):
    left = records(spark, [(L, 0, 0, "k", "a", 0)])
    right = records(spark, [(R, 0, 0, "k", "b", 0)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joins.window_join(left, right, 5000)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 4
    assert sum("_bucket" in line for line in exchanges) == 2
    assert "PythonUDF" not in plan and "SortMergeJoin" in plan


def test_hot_bucket_is_salted(spark):
    left = records(spark, [(L, 0, o, "hot", "a", o) for o in range(40)])
    right = records(spark, [(R, 0, o, "hot", "b", 20 + o) for o in range(10)])
    hot = joins.hot_buckets(left, 10_000, 8).collect()
    assert [(r.key, r._salts) for r in hot] == [("hot", 5)]
    assert joins.window_join(left, right, 5000, skew_rows=8).count() == 400


def test_adaptive_execution_splits_hot_bucket(spark):
    # One key, all at the same instant, holds a third of the left records.
    ids = spark.range(60_000)
    left = ids.select(
        F.lit(L).alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("key"),
        F.sha2(F.col("id").cast("string"), 256).alias("value"),
        F.timestamp_millis(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") * 1000) + F.lit(1704067200000)).alias("timestamp"))
    right = left.where(F.col("offset") % 500 == 0).withColumn("topic", F.lit(R))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16"}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        agg = joins.window_join(left, right, 5000).agg(F.max("left_value"), F.count("*").alias("n"))
        n = agg.collect()[0].n
        plan = agg._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in conf:
            spark.conf.unset(k)
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert "AQEShuffleRead skewed" in plan
    expect = left.where("key = 'hot'").count() * right.where("key = 'hot'").count()
    assert n >= expect


def test_one_bucket_with_many_pairs_is_shared_out(spark):
    rows = lambda topic: records(spark, [(topic, 0, n, "k", "v", n) for n in range(60)] + [(topic, 0, 60, "other", "v", 0)])
    pairs = joins.window_join(rows("l"), rows("r"), 3_600_000, task_pairs=100)
    found = pairs.select("left_offset", "right_offset", F.spark_partition_id().alias("task")).collect()
    assert len(found) == len({(r.left_offset, r.right_offset) for r in found}) == 60 * 60 + 1
    assert len({r.task for r in found}) > 4  # more than the session shuffles to
