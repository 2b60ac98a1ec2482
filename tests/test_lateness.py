"""Pairs that a streaming join loses to its watermark, by the micro-batch that lost them."""

import pytest
from pyspark.sql import functions as F

from rivulet.streaming.arrivals import store_in_order, stream_in_order
from rivulet.streaming.lateness import late_loss
from rivulet.streaming.runner import JobPaths
from tests.conftest import records

HOUR = 3_600_000
LOST = 40


@pytest.fixture
def plain_shuffles(spark):
    """Shuffles as large tables have them: no side is small enough to be copied, and no partitions are joined."""
    wanted = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_one_batch_loses_most_pairs(spark, scratch, plain_shuffles):
    # Both sides of the last batch are hours behind what came before.
    rows = [(t, 0, n, f"k{n}", "v", ms) for t in ("l", "r") for n, ms in
            [(0, 5 * HOUR), (1, 6 * HOUR), (2, 7 * HOUR), *[(3 + i, i * 1000) for i in range(LOST)]]]
    arrived = records(spark, rows).withColumn("arrival_batch", F.least("offset", F.lit(3)).cast("int"))
    _, files = store_in_order(arrived, "arrival_batch", scratch)
    stream = stream_in_order(spark, scratch, arrived.schema, files)
    report = late_loss(spark, stream.where("topic = 'l'"), stream.where("topic = 'r'"), arrived.where("topic = 'l'"),
                       arrived.where("topic = 'r'"), JobPaths.under(f"{scratch}/job"))
    found = report.withColumn("task", F.spark_partition_id()).collect()
    lost = [r for r in found if r["key"] is not None]
    assert sorted(r["batch_id"] for r in found if r["key"] is None) == [0, 1, 2]
    assert {r["batch_id"] for r in lost} == {3} and {r["key"] for r in lost} == {f"k{3 + i}" for i in range(LOST)}
    assert len(lost) == LOST and all(r["rows_dropped_by_watermark"] > 0 for r in lost)
    assert len({r["task"] for r in lost}) > 1  # not all in the task of their batch
