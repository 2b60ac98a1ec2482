"""Command line, continuous triggers and batch taps."""

import os
import subprocess
import sys

from pyspark.sql import Observation

from rivulet.operators.audit import tap
from rivulet.plans.catalog import JOBS
from rivulet.sources.topics import read_records
from rivulet.streaming import jobs
from rivulet.streaming.runner import JobPaths, start_files
from tests.conftest import records

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args):
    return subprocess.run([sys.executable, "-m", "rivulet", *args], cwd=ROOT, capture_output=True,
                          text=True, timeout=300)


def test_cli_lists_and_runs_a_job(data_dir, scratch):
    listed = run_cli("--list")
    assert listed.returncode == 0
    assert set(listed.stdout.split()) == set(JOBS)
    out = os.path.join(scratch, "report")
    ran = run_cli("delivery_report", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out,
                  "--master", "local[2]")
    assert ran.returncode == 0, ran.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(out))


def test_processing_time_trigger_runs_until_stopped(spark, scratch):
    rows = [("input-topic", 0, o, f"k{o}", f"v{o}", o) for o in range(10)]
    records(spark, rows).coalesce(1).write.parquet(scratch + "/in/part-0")
    q = start_files(jobs.transform_stream(read_records(spark, scratch + "/in/*", streaming=True), "input-topic"),
                    "continuous", JobPaths.under(scratch + "/job"), available_now=False,
                    processing_time="100 milliseconds")
    try:
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    assert spark.read.parquet(scratch + "/job/output").count() == 10


def test_batch_tap_reports_through_an_observation(spark):
    df = records(spark, [("t", 0, 0, None, "v", 0), ("t", 0, 1, "a", "v", 0), ("t", 0, 2, "b", "v", 0)])
    seen = Observation("stage")
    assert tap(df, seen).count() == 3
    got = seen.get
    assert got["rows"] == 3 and got["null_keys"] == 1
