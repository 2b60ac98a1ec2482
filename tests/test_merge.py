"""The bag union of feeds."""

from pyspark.sql import functions as F

from rivulet.operators import transform
from tests.conftest import records


def test_tagged_merge_keeps_everything(spark):
    left = records(spark, [("merge-input-topic-1", 0, i, f"topic1-key-{i}", f"왼쪽 {i}", i) for i in range(1, 4)])
    right = records(spark, [("merge-input-topic-2", 0, i, f"topic2-key-{i}", f"오른쪽 {i}", i) for i in range(1, 4)])
    out = transform.tagged_merge([left, right], "json")
    assert out.count() == 6
    assert {r.source for r in out.collect()} == {"merge-input-topic-1", "merge-input-topic-2"}


def test_shared_keys_and_duplicates_stay(spark):
    rows1 = [("merge-input-topic-1", 0, i, f"concurrent-key-{i}-aaaaaa", "x", i) for i in range(30)]
    rows2 = [("merge-input-topic-2", 0, i, f"concurrent-key-{i}-bbbbbb", "y", i) for i in range(30)]
    rows1 += [("merge-input-topic-1", 0, 100 + i, f"shared-key-{i}", "x", 0) for i in range(1, 4)]
    rows2 += [("merge-input-topic-2", 0, 100 + i, f"shared-key-{i}", "y", 0) for i in range(1, 4)]
    out = transform.tagged_merge([records(spark, rows1), records(spark, rows2)])
    assert out.count() == 66
    assert out.select("key").distinct().count() == 63
    assert out.where(F.col("source") == "merge-input-topic-1").count() == 33


def test_merge_topics_lists_a_topic_once(spark):
    df = records(spark, [("a", 0, 0, "k", "v", 0), ("b", 0, 0, "k", "v", 0), ("c", 0, 0, "k", "v", 0)])
    assert transform.merge_topics(df, ["a", "b", "a"]).count() == 2


def test_map_values_leaves_nulls(spark):
    df = records(spark, [("t", 0, 0, "k", None, 0), ("t", 0, 1, "k", "abc", 0)])
    got = {r.offset: r.value for r in transform.map_values(df, F.upper).collect()}
    assert got == {0: None, 1: "ABC"}


def test_transform_and_merge_do_not_shuffle(spark):
    df = records(spark, [("t", 0, 0, "k", "v", 0)])
    plan = transform.tagged_merge([transform.mark_processed(df), df])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
