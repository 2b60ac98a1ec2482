"""The three pipelines as streaming DataFrames, ready to start.

Each builder takes streaming record frames and returns the streaming result;
:mod:`rivulet.streaming.runner` starts it against a folder and a checkpoint.
The same builders accept batch frames, which gives the batch answer the
stream must reach.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import PROCESSED_SUFFIX, with_suffix
from rivulet.operators import joins, transform
from rivulet.operators.audit import tap, tap_by_topic
from rivulet.sources import wire
from rivulet.sources.topics import dedup, select_topics

MERGE_COLUMNS = ["source", "partition", "offset", "key", "data", "envelope", "timestamp"]

# How far a join record may lie behind the newest one and still find partners.
# Producer clocks run days behind; state older than this is evicted.
JOIN_LATENESS_MS = 14 * 24 * 3600 * 1000

JOIN_COLUMNS = ["key", "left_partition", "left_offset", "right_partition", "right_offset", "value", "timestamp"]


def transform_stream(records: DataFrame, topic: str, suffix: str = PROCESSED_SUFFIX) -> DataFrame:
    """Records of ``topic`` with ``suffix`` appended to each value.

    Copies of a position are emitted once; everything else is one narrow
    projection, so the job has no shuffle besides the copy check.
    """
    rec = dedup(select_topics(records, topic))
    out = transform.mark_processed(rec, suffix)
    return out.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                      "key", "value", "timestamp")


def transform_wire_stream(raw: DataFrame, topic: str, suffix: str = PROCESSED_SUFFIX) -> DataFrame:
    """The transform on raw bytes: decode the value, append, encode again.

    Key bytes pass through untouched.
    """
    rec = dedup(select_topics(raw, topic))
    value = wire.encode_utf8(with_suffix(wire.decode_utf8(F.col("value")), suffix))
    return rec.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                      "key", value.alias("value"), "timestamp")


def merge_stream(feed: DataFrame, topics: list[str], style: str = "json", taps: bool = False) -> DataFrame:
    """The tagged merge of the listed topics of one record feed.

    Reading the log once and keeping the listed topics gives the bag union
    of the topic feeds with a single scan.  With ``taps`` the input is
    observed per topic (named after the topic) and the output as
    ``merged``: rows, null keys and a distinct-key sketch, rows unchanged.
    """
    names = sorted(set(topics))
    rec = dedup(select_topics(feed, names))
    if taps:
        rec = tap_by_topic(rec, names)
    merged = transform.tagged_merge([rec], style)
    if taps:
        merged = tap(merged, "merged")
    return merged.select(*MERGE_COLUMNS)


def join_stream(left: DataFrame, right: DataFrame, within_ms: int = 5000, *,
                lateness_ms: int | None = None, clock: Column | None = None,
                style: str = "json", joiner: Callable[[Column, Column], Column] | None = None,
                taps: tuple[str, str, str] | None = None, measures: dict[str, Column] | None = None) -> DataFrame:
    """The join pipeline: windowed pairs rendered as output records.

    ``taps`` names observations of the left input, the right input (copies
    removed, nulls still there) and the pairs, recording ``measures``.

    ``clock`` defaults to the pair's event time; pass
    ``F.current_timestamp()`` to stamp each pair with the time it is made.
    A ``joiner`` computes the output value from the left and the right value.
    """
    if taps:
        left, right = (tap(dedup(side), name, measures=measures) for side, name in zip((left, right), taps))
    pairs = joins.window_join(left, right, within_ms, lateness_ms=lateness_ms, dedup=not taps)
    combined = joins.combine_pairs(pairs, style=style, clock=clock, joiner=joiner).select(*JOIN_COLUMNS)
    return tap(combined, taps[2], measures=measures) if taps else combined
