"""Replays, backfills and the whole application: against SQL, repeated, and stopped halfway."""

import pytest
from pyspark.sql import functions as F

from rivulet.plans import application, recovery
from rivulet.plans.tables import load
from rivulet.session import run_dir
from rivulet.sources.topics import read_written
from tests.compare import duck, same_multiset, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_backfill_equals_sql_and_adds_nothing_twice(spark, folder):
    added = recovery.join_outage_backfill(spark, folder)
    ok, message = same_multiset(*spark_rows(added), *duck(folder, recovery.OUTAGE_PAIRS_SQL))
    assert ok, message


def test_append_missing_after_an_attempt_cut_off(spark):
    path = f"{run_dir(spark, 'append')}/table"
    rows = spark.range(100).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), F.lit("x").alias("b"))
    recovery.append_missing(rows.where("a % 3 = 0 OR a IS NULL"), path, ["a"])
    assert recovery.append_missing(rows, path, ["a"]).count() == 66
    assert recovery.append_missing(rows, path, ["a"]).count() == 0
    assert read_written(spark, path, rows.schema).distinct().count() == 100


def test_replay_keeps_origins_and_survives_a_stop(spark, folder):
    whole = recovery.dead_letter_replay(spark, folder)
    assert whole.columns == recovery.REPLAYED_COLUMNS
    letters = spark.createDataFrame(
        whole.drop("new_offset").collect(), whole.drop("new_offset").schema)
    log = load(spark, folder, "topic_records")
    path = f"{run_dir(spark, 'replay')}/replayed"
    recovery.replay(letters.where(F.hash("source_offset", "request_id") % 2 == 0), log, path)
    first = {tuple(r) for r in read_written(spark, path, recovery.REPLAYED_SCHEMA).collect()}
    recovery.replay(letters, log, path)
    assert recovery.replay(letters, log, path).count() == 0
    found = read_written(spark, path, recovery.REPLAYED_SCHEMA)
    assert first <= {tuple(r) for r in found.collect()}
    assert found.count() == found.select(recovery.LETTER_IDENTITY).distinct().count() == letters.count()
    assert found.select("topic", "new_partition", "new_offset").distinct().count() == found.count()
    ends = {(r.topic, r.partition): r.end for r in log.groupBy("topic", "partition").agg(F.max("offset").alias("end")).collect()}
    assert all(r.new_offset > ends.get((r.topic, r.new_partition), -1) for r in found.collect())
    _, null_records = duck(folder, 'SELECT DISTINCT topic, partition, "offset" FROM topic_records WHERE key IS NULL OR value IS NULL')
    assert found.where("kind = 'record'").count() == len(null_records)
    _, asked = duck(folder, """SELECT count(*) FROM publish_requests
        WHERE route IN ('/api/kafka/publish', '/api/merge/topic1', '/api/merge/topic2', '/api/join/topic1', '/api/join/topic2')
          AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND (coalesce(json_type(body, '$.key'), 'NULL') = 'NULL' OR coalesce(json_type(body, '$.message'), 'NULL') = 'NULL')
          AND coalesce(json_type(body, '$.key'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
          AND coalesce(json_type(body, '$.message'), 'NULL') NOT IN ('OBJECT', 'ARRAY')""")
    assert found.where("kind = 'request'").count() == asked[0][0]


def test_application_equals_sql_in_one_run_and_in_two(spark, folder):
    expected = duck(folder, application.TRACED_OUTPUTS_SQL)
    ok, message = same_multiset(*spark_rows(application.request_to_output_job(spark, folder)), *expected)
    assert ok, message
    base, requests = run_dir(spark, "application"), load(spark, folder, "publish_requests")
    middle = requests.approxQuantile("request_id", [0.5], 0.0)[0]
    for part in (F.col("request_id") <= middle, F.col("request_id") > middle):
        requests.where(part).write.mode("append").parquet(f"{base}/requests")
        stream = spark.readStream.schema(requests.schema).parquet(f"{base}/requests")
        found = application.run_application(stream, load(spark, folder, "topic_catalog"), base)
    ok, message = same_multiset(*spark_rows(found), *expected)
    assert ok, message
