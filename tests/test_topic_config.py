"""Topic configuration from the catalog, and reads by offset range or time."""

import pytest
from pyspark.sql import functions as F

from rivulet.plans.tables import pipeline_topics
from rivulet.sources import topics as src
from tests.conftest import at, records

CATALOG_DDL = "topic STRING, partitions INT, replication_factor INT, pipeline STRING, role STRING"


def test_pipeline_topics_follow_the_catalog(spark):
    cat = spark.createDataFrame([
        ("in", 1, 1, "transform", "input"), ("out", 1, 1, "transform", "output"),
        ("m2", 3, 1, "merge", "input"), ("m1", 3, 1, "merge", "input"), ("mo", 3, 1, "merge", "output"),
        ("r", 3, 1, "join", "right"), ("l", 3, 1, "join", "left"), ("jo", 3, 1, "join", "output"),
        ("spare", 1, 1, "none", "unused")], CATALOG_DDL)
    assert pipeline_topics(cat) == {"transform": (["in"], "out"), "merge": (["m1", "m2"], "mo"),
                                    "join": (["l", "r"], "jo")}


def test_pipeline_topics_refuse_an_incomplete_catalog(spark):
    cat = spark.createDataFrame([("in", 1, 1, "transform", "input")], CATALOG_DDL)
    with pytest.raises(ValueError):
        pipeline_topics(cat)


def test_offset_ranges_keep_only_listed_partitions(spark):
    log = records(spark, [("t", p, o, "k", "v", 0) for p in range(3) for o in range(0, 100, 10)])
    ranges = spark.createDataFrame([("t", 0, 20, 50), ("t", 2, 0, 11)],
                                   "topic STRING, partition INT, start BIGINT, end BIGINT")
    got = sorted((r.partition, r.offset) for r in src.offset_ranges(log, ranges).collect())
    assert got == [(0, 20), (0, 30), (0, 40), (2, 0), (2, 10)]


def test_since_time_keeps_late_records_after_the_start(spark):
    log = records(spark, [("t", 0, 0, "k", "a", 0), ("t", 0, 1, "k", "b", 5000), ("t", 0, 2, "k", "c", 1000),
                          ("t", 1, 0, "k", "d", 100)])
    got = sorted((r.partition, r.offset) for r in src.since_time(log, F.lit(at(4000))).collect())
    assert got == [(0, 1), (0, 2)]


def test_all_streams_job_uses_configured_topics(spark, data_dir):
    import os

    import duckdb

    from rivulet.plans.streams import all_streams_job
    folder = os.path.join(data_dir, "sf0.001")
    topics = {"transform": (["merge-input-topic-1"], "elsewhere"),
              "merge": (["input-topic", "merge-input-topic-2"], "merged-elsewhere"),
              "join": (["join-input-topic-1", "join-input-topic-2"], "pairs")}
    got = {r.pipeline: (r.input_topics, r.output_topic, r.rows_out) for r in all_streams_job(spark, folder, topics).collect()}
    con = duckdb.connect()
    n = dict(con.execute(f"""SELECT topic, count(*) FROM (SELECT DISTINCT topic, partition, "offset"
                             FROM read_parquet('{folder}/topic_records.parquet')) GROUP BY topic""").fetchall())
    assert got["transform"] == (["merge-input-topic-1"], "elsewhere", n["merge-input-topic-1"])
    assert got["merge"] == (["input-topic", "merge-input-topic-2"], "merged-elsewhere",
                            n["input-topic"] + n["merge-input-topic-2"])
    assert got["join"][1] == "pairs"


def test_null_keys_spread_over_partitions(spark):
    from rivulet.operators.layout import key_partition
    df = spark.range(300).select(F.lit(None).cast("string").alias("key"), F.col("id").alias("offset"))
    parts = {r.p for r in df.select(key_partition(F.col("key"), 3, [F.col("offset")]).alias("p")).collect()}
    assert parts == {0, 1, 2}
    keyed = spark.createDataFrame([("a", i) for i in range(50)], "key STRING, offset BIGINT")
    assert keyed.select(key_partition(F.col("key"), 3, [F.col("offset")]).alias("p")).distinct().count() == 1
