"""Watching records without changing them: audit lines, taps, delivery reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rivulet.functions.text import audit_line

# Precision of the distinct-key sketch: 2^14 registers (16 KB), about 0.8 %
# relative standard error, so estimates stay well inside 5 %.
SKETCH_LG_K = 14


def audit_lines(df: DataFrame, message: str = "value") -> DataFrame:
    """Add ``line``: key, value and the record's position as one line of text."""
    return df.withColumn("line", audit_line(F.col("key"), F.col(message), F.col("topic"),
                                            F.col("partition"), F.col("offset")))


def tap_metrics(key: Column | None = None) -> list[Column]:
    """Aggregates a tap records: rows, null keys and a distinct-key sketch.

    The sketch is a mergeable HyperLogLog, so per-batch sketches of a stream
    combine into one estimate for the whole run.
    """
    k = key if key is not None else F.col("key")
    return [F.count(F.lit(1)).alias("rows"),
            F.count_if(k.isNull()).alias("null_keys"),
            F.hll_sketch_agg(k, SKETCH_LG_K).alias("key_sketch")]


def tap_by_topic(df: DataFrame, topics: list[str]) -> DataFrame:
    """Tap each listed topic of a multi-topic feed under the topic's name.

    One scan serves all taps: each tap's aggregates only count rows of its
    topic.
    """
    for t in topics:
        mine = F.col("topic") == t
        df = df.observe(t, F.count_if(mine).alias("rows"),
                        F.count_if(mine & F.col("key").isNull()).alias("null_keys"),
                        F.hll_sketch_agg(F.when(mine, F.col("key")), SKETCH_LG_K).alias("key_sketch"))
    return df


def tap(df: DataFrame, name: str | Observation, key: Column | None = None,
        measures: dict[str, Column] | None = None) -> DataFrame:
    """Observe a stage of a pipeline under ``name``; rows pass unchanged.

    ``measures`` names the aggregates to record instead of :func:`tap_metrics`.

    For a stream the metrics appear in each micro-batch's progress under
    ``observedMetrics[name]``; for a batch pass an ``Observation``.  Filters
    placed after a tap are not pushed past it, so filter first.
    """
    return df.observe(name, *([c.alias(n) for n, c in measures.items()] if measures else tap_metrics(key)))


def delivery_report(records: DataFrame) -> DataFrame:
    """Where records landed: per topic partition, records and offset range.

    ``records`` counts distinct offsets, so delivered copies count once; only
    the three position columns are read and shuffled.
    """
    return (records.groupBy("topic", "partition")
                   .agg(F.count_distinct("offset").alias("records"),
                        F.min("offset").alias("min_offset"),
                        F.max("offset").alias("max_offset")))
