"""The state a stopped join holds, before and after records expire."""

import pytest

from rivulet.plans import payments
from rivulet.session import run_dir
from rivulet.sources.topics import RECORD_SCHEMA
from rivulet.streaming.jobs import join_stream
from rivulet.streaming.runner import JobPaths, drain, start_files
from rivulet.streaming.state import held_records
from tests.compare import duck, same_multiset, spark_rows
from tests.conftest import records


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_report_equals_sql(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    ok, message = same_multiset(*spark_rows(payments.join_state_report(spark, folder)), *duck(folder, payments.HELD_RECORDS_SQL))
    assert ok, message


def test_records_expire_and_the_job_resumes(spark):
    base = run_dir(spark, "state")
    paths = JobPaths.under(base)
    steps = [[("l", 0, 1, "a", "x", 0), ("l", 0, 2, "b", "x", 60_000), ("r", 0, 1, "c", "y", 50_000)],
             [("r", 0, 2, "b", "y", 61_000), ("l", 0, 3, "d", "x", 200_000), ("r", 0, 3, "e", "y", 200_000)]]
    held = []
    for rows in steps:
        records(spark, rows).write.mode("append").parquet(f"{base}/input")
        stream = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{base}/input")
        drain(start_files(join_stream(stream.where("topic = 'l'"), stream.where("topic = 'r'"), 5000, lateness_ms=10_000), "state", paths))
        found = held_records(spark, paths.checkpoint, 5000, 10_000)
        held.append(sorted((r.side, r.offset, r.key, (r.expires_at - r.timestamp).total_seconds()) for r in found.collect()))
    assert held == [[("left", 2, "b", 15.0), ("right", 1, "c", 15.0)], [("left", 3, "d", 15.0), ("right", 3, "e", 15.0)]]
    assert spark.read.parquet(paths.output).count() == 1


def test_a_job_without_input_holds_nothing(spark, data_dir):
    assert payments.join_state_report(spark, f"{data_dir}/sf0.001", until="2000-01-01T00:00:00Z").count() == 0
    assert held_records(spark, f"{run_dir(spark, 'never')}/checkpoint", 1, 1).count() == 0
