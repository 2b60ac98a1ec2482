"""Chunked numbering and running maxima equal their single-window forms."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators.sequence import number_within, offset_chunk, running_max_before


def frame(spark, n=500, seed=5):
    rng = random.Random(seed)
    offsets = rng.sample(range(10_000), n)
    rows = [(rng.choice("ab"), o, rng.randrange(-50, 50)) for o in offsets]
    rows.append(("c", 0, None))
    return spark.createDataFrame(rows, "g STRING, o BIGINT, v BIGINT")


def test_number_within(spark):
    df = frame(spark)
    got = number_within(df, ["g"], ["o"], [offset_chunk("o", 64)], out="seq")
    expect = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("o")) - 1)
    assert sorted(map(tuple, got.select("g", "o", "seq").collect())) == \
        sorted(map(tuple, expect.select("g", "o", "seq").collect()))


def test_running_max_before(spark):
    df = frame(spark)
    got = running_max_before(df, ["g"], ["o"], "v", [offset_chunk("o", 37)], "m")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expect = df.withColumn("m", F.max("v").over(w))
    assert sorted(map(tuple, got.select("g", "o", "m").collect()), key=str) == \
        sorted(map(tuple, expect.select("g", "o", "m").collect()), key=str)


def test_running_max_strictly_lower_ignores_copies(spark):
    rows = [("a", 1, 5), ("a", 2, 9), ("a", 2, 9), ("a", 3, 1), ("a", 70, 4), ("a", 70, 4), ("a", 71, 0)]
    df = spark.createDataFrame(rows, "g STRING, o BIGINT, v BIGINT")
    got = running_max_before(df, ["g"], ["o"], "v", [offset_chunk("o", 64)], "m", strictly_lower=True)
    assert sorted((r.o, r.m) for r in got.collect()) == [(1, None), (2, 5), (2, 5), (3, 9), (70, 9), (70, 9), (71, 9)]
