"""Key partitioning and the catalog layout checks."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators import layout
from tests.conftest import records


def catalog(spark):
    return spark.createDataFrame([("a", 3, 1, "merge", "input"), ("b", 1, 1, "none", "unused")],
                                 "topic STRING, partitions INT, replication_factor INT, pipeline STRING, role STRING")


def test_findings(spark):
    log = records(spark, [("a", 0, 0, "k1", "v", 0), ("a", 2, 0, "k1", "v", 0), ("a", 3, 0, "k2", "v", 0),
                          ("b", 0, 0, "k1", "v", 0), ("x", 0, 0, None, "v", 0), ("a", 1, 0, None, "v", 0)])
    got = sorted(map(tuple, layout.partition_layout_findings(log, catalog(spark)).collect()), key=str)
    assert got == sorted([("unknown_topic", "x", 0, None), ("partition_out_of_range", "a", 3, None),
                          ("key_split", "a", 0, "k1"), ("key_split", "a", 2, "k1")], key=str)
    clean, bad = layout.enforce_layout(log, catalog(spark))
    assert clean.count() == 2 and bad.count() == 4
    with pytest.raises(layout.LayoutError):
        layout.enforce_layout(log, catalog(spark), mode="fail")


def test_key_partitioned_numbering(spark, scratch):
    rows = [("s", p, o, f"k{o % 7}" if o % 5 else None, "v", 0) for p in range(3) for o in range(60)]
    out = layout.key_partitioned(records(spark, rows).drop("value"), 3, chunk_size=8)
    layout.write_key_partitioned(out, scratch + "/out", batch_rows=16)
    back = out.sparkSession.read.parquet(scratch + "/out")
    assert back.count() == 180
    assert back.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("out_partition").alias("n")) \
        .where("n > 1").count() == 0
    for part in back.select("out_partition").distinct().collect():
        seqs = sorted(r.seq for r in back.where(F.col("out_partition") == part.out_partition).collect())
        assert seqs == list(range(len(seqs)))
    files = back.select(F.input_file_name().alias("f"), "out_partition", "batch").distinct()
    assert files.count() == files.select("out_partition", "batch").distinct().count()
