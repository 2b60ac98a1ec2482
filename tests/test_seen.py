"""Copies are recognised after any delay and restart, at a bit per offset."""

from pyspark.sql import functions as F

from rivulet.plans.archive import ARCHIVE_SCHEMA, start_archive
from rivulet.sources.seen import SPAN, first_deliveries
from rivulet.sources.topics import read_records, read_written
from rivulet.streaming.runner import JobPaths, drain, start_files
from tests.conftest import RECORD_DDL, records


def test_each_position_once_over_restarts(spark, scratch):
    paths, feed = JobPaths.under(f"{scratch}/job"), read_records(spark, f"{scratch}/in/*", streaming=True)
    many = spark.range(3 * SPAN).select(
        F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"), F.col("id").alias("offset"),
        F.when(F.col("id") % 5 > 0, F.col("id").cast("string")).alias("key"), F.lit(None).cast("string").alias("value"),
        F.timestamp_seconds("id").alias("timestamp"))
    parts = [many.where("offset % 3 = 0"), many, many.where("offset % 7 = 0")]
    for n, part in enumerate(parts):
        part.unionByName(part.where("offset % 4 = 0")).write.parquet(f"{scratch}/in/{n}")
        drain(start_files(first_deliveries(feed), "seen", paths))
    found = read_written(spark, paths.output, RECORD_DDL)
    assert found.count() == 3 * SPAN
    assert found.exceptAll(many).count() == 0
    state = spark.read.format("statestore").load(paths.checkpoint).select("value.groupState.bits")
    assert state.count() == 6
    assert state.agg(F.max(F.octet_length("bits"))).first()[0] <= SPAN // 8


def test_archive_files_late_records_under_their_day(spark, scratch):
    day = 86_400_000
    rows = [("t", 0, 5, "a", "x", day), ("t", 0, 6, None, None, 2 * day - 1), ("u", 1, 5, "a", "x", -1)]
    records(spark, rows).write.parquet(f"{scratch}/in/1")
    feed, paths = read_records(spark, f"{scratch}/in/*", streaming=True), JobPaths.under(f"{scratch}/job")
    logged = records(spark, [("t", 0, 5, "", "", 7 * day), ("t", 0, 5, "", "", 7 * day), ("t", 0, 99, "", "", 7 * day)])
    arrivals = logged.select("topic", "partition", "offset", F.col("timestamp").alias("arrived_at"))
    drain(start_archive(feed, arrivals, paths))
    records(spark, [*rows, ("t", 0, 2, "late", "y", day + 1)]).write.parquet(f"{scratch}/in/2")
    for _ in range(2):  # the second run finds nothing new
        drain(start_archive(feed, arrivals, paths))
        found = read_written(spark, paths.output, ARCHIVE_SCHEMA).orderBy("topic", "offset").collect()
        assert [(r.topic, r.offset, r.key, str(r.day), r.arrived_at is not None) for r in found] == [
            ("t", 2, "late", "2024-01-02", False), ("t", 5, "a", "2024-01-02", True), ("t", 6, None, "2024-01-02", False),
            ("u", 5, "a", "2023-12-31", False)]
