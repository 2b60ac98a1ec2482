"""Pairs are emitted by the micro-batch in which their later record arrived."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from rivulet.plans import arrivals
from rivulet.streaming import arrivals as replay
from tests.compare import duck, same_multiset, spark_rows
from tests.conftest import records


@pytest.mark.parametrize("name, days", [("sf0.001", 1), ("odd", 7)])
def test_delays_equal_sql(spark, data_dir, monkeypatch, name, days):
    if name == "odd":
        monkeypatch.setattr(replay, "FILE_ROWS", 20)  # several files for each interval
    folder, sql = f"{data_dir}/{name}", arrivals.EMIT_DELAYS_SQL.replace("INTERVAL 1 DAY", f"INTERVAL {days} DAY")
    ok, message = same_multiset(*spark_rows(arrivals.join_emit_delay(spark, folder, days * arrivals.DAY_S)), *duck(folder, sql))
    assert ok, message


def test_state_follows_the_input(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(arrivals, "run_dir", lambda *_: scratch)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    arrivals.join_emit_delay(spark, f"{data_dir}/odd", 7 * arrivals.DAY_S)
    # A few records need one partition of state, however many the session shuffles to.
    assert [name for name in os.listdir(f"{scratch}/checkpoint/state/0") if name.isdigit()] == ["0"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != "1"


def test_large_turns_are_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(replay, "FILE_ROWS", 20)
    rows = records(spark, [("t", 0, n, "k", "v", n) for n in range(70)]).withColumn("slice", F.when(F.col("offset") < 50, 3).otherwise(7))
    sizes, files = replay.store_in_order(rows, "slice", scratch)
    assert [(r["turn"], r["count"]) for r in sizes] == [(3, 50), (7, 20)] and files == 3
    assert [len(glob.glob(f"{scratch}/arrived/{n:08d}/*/*.parquet")) for n in range(2)] == [3, 3]


def test_a_turn_is_gathered_by_several_tasks(spark, scratch):
    rows = records(spark, [("t", 0, n, "k", "v", n) for n in range(200)]).withColumn("slice", F.lit(0))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # would join what is as small as here
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        sizes, _ = replay.store_in_order(rows, "slice", scratch)
    finally:
        spark.conf.set(setting, before)
    assert [r["count"] for r in sizes] == [200]
    assert len(glob.glob(f"{scratch}/turns/turn=0/*.parquet")) > 1
