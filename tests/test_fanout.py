"""Counting pairs without making them."""

from pyspark.sql import functions as F

from rivulet.operators.joins import fanout_by_key, window_join
from tests.conftest import RECORD_DDL


def side(spark, topic, rows, keys, step):
    """Made-up records of a few keys, ``step`` ms apart, each delivered twice."""
    n = F.col("id")
    records = spark.range(rows).select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"), n.alias("offset"),
                                       (n % keys).cast("string").alias("key"), F.lit("v").alias("value"),
                                       F.timestamp_millis(n * step - 40_000).alias("timestamp"))
    return records.union(records)


def test_counts_equal_the_pairs(spark):
    left, right = side(spark, "l", 900, 7, 613), side(spark, "r", 1100, 5, 1000)
    pairs = {r.key: r["count"] for r in window_join(left, right, 5000).groupBy("key").count().collect()}
    for chunk_ms in (1, 7000, 3_600_000):
        found = {r.key: r for r in fanout_by_key(left, right, 5000, chunk_ms).collect()}
        assert {k: r.pairs for k, r in found.items() if r.pairs} == pairs
        assert found["6"].right_records == 0 and found["0"].candidates == found["0"].left_records * found["0"].right_records


def test_a_key_with_many_records_on_both_sides(spark):
    left, right = side(spark, "l", 100_000, 1, 1), side(spark, "r", 100_000, 1, 1)
    report = fanout_by_key(left, right, 5000)
    assert "Join" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert report.first().pairs == 100_000 * 10_001 - 5000 * 5001


def test_empty_sides(spark):
    none = spark.createDataFrame([], RECORD_DDL)
    assert fanout_by_key(none, none).collect() == []
    assert fanout_by_key(side(spark, "l", 3, 3, 1), none).agg(F.sum("pairs")).first()[0] == 0
