"""Consumer positions, lag, rewinds and late arrivals over a record log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.broadcast import bounded_broadcast
from rivulet.operators.sequence import offset_chunk, running_max_before
from rivulet.sources.topics import POSITION

GROUP_PARTITION = ["group_id", "topic", "partition"]


def unique_commits(commits: DataFrame) -> DataFrame:
    """Commit rows logged twice count once."""
    return commits.distinct()


def committed_positions(commits: DataFrame) -> DataFrame:
    """Each group's position per topic partition: its latest commit's offset.

    Latest is the greatest ``committed_at``, ties broken by the greater
    offset, so a rewind counts when it is the latest commit.  Columns:
    ``group_id, topic, partition, position, last_commit_at``.
    """
    c = unique_commits(commits)
    return (c.groupBy(*GROUP_PARTITION)
             .agg(F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("position"),
                  F.max("committed_at").alias("last_commit_at")))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and topic partition: position, log end and records pending.

    ``end_offset`` is one past the greatest offset in the log (null for an
    empty partition); ``pending`` counts distinct records at or after the
    position.  Offsets have gaps, so pending and end minus position differ.
    """
    pos = committed_positions(commits)
    rec = records.select(*POSITION)
    ends = rec.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    pending = (rec.join(bounded_broadcast(pos.select(*GROUP_PARTITION, "position")), ["topic", "partition"])
                  .where(F.col("offset") >= F.col("position"))
                  .groupBy(*GROUP_PARTITION).agg(F.count_distinct("offset").alias("pending")))
    return (pos.join(ends, ["topic", "partition"], "left")
               .join(pending, GROUP_PARTITION, "left")
               .select(*GROUP_PARTITION, "position", "last_commit_at", "end_offset",
                       F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending")))


def records_after_commit(commits: DataFrame, records: DataFrame) -> DataFrame:
    """What each group reads on resuming from its committed positions.

    A group reads the topics it has commits for: every record at or after
    its position, and all records of partitions where it has no commit.
    Groups and positions are one row per group and topic partition, so both
    are broadcast onto the records.
    """
    pos = committed_positions(commits).select(*GROUP_PARTITION, "position")
    reads = bounded_broadcast(unique_commits(commits).select("group_id", "topic").distinct())
    # What a group has read already goes before copies are looked for.
    return (records.join(reads, "topic")
                   .join(bounded_broadcast(pos), GROUP_PARTITION, "left")
                   .where(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
                   .dropDuplicates(["group_id", *POSITION])
                   .select("group_id", "topic", "partition", "offset", "key", "value", "timestamp"))


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that move a group's position below an earlier commit's.

    Commits of a group partition are taken in ``committed_at`` order, ties by
    offset.  ``previous_max`` is the greatest earlier offset and
    ``replayed_offsets`` how far the commit goes back.  The running maximum
    is computed per minute of commits, then carried across minutes, so a
    burst of commits never lands in one task.
    """
    c = unique_commits(commits)
    minute = F.date_trunc("minute", F.col("committed_at"))
    m = running_max_before(c, GROUP_PARTITION, ["committed_at", "committed_offset"],
                           "committed_offset", [minute], "previous_max")
    return (m.where(F.col("committed_offset") < F.col("previous_max"))
             .select(*GROUP_PARTITION, "committed_offset", "committed_at", "previous_max",
                     (F.col("previous_max") - F.col("committed_offset")).alias("replayed_offsets")))


def behind_stream_time(records: DataFrame, chunk_size: int = 1 << 16) -> DataFrame:
    """Add ``behind_ms``: how far each record is stamped behind its partition's stream time.

    Stream time is the greatest timestamp at lower offsets of the topic
    partition; the first record of a partition has none and gets null.
    """
    timed = records.withColumn("_ms", F.unix_millis("timestamp"))
    m = running_max_before(timed, ["topic", "partition"], ["offset"], "_ms",
                           [offset_chunk("offset", chunk_size)], "_stream_ms", strictly_lower=True)
    return m.withColumn("behind_ms", F.col("_stream_ms") - F.col("_ms")).drop("_ms", "_stream_ms")


def late_records(records: DataFrame, delay_ms: int = 10_000, chunk_size: int = 1 << 16) -> DataFrame:
    """Records stamped more than ``delay_ms`` behind their partition's stream time.

    A record's stream time is the greatest timestamp among records with a
    lower offset in its topic partition, which is how far event time had
    advanced when it arrived.  ``behind_ms`` is stream time minus its own
    timestamp.  The first record of a partition is never late.

    Copies are removed once, combining them before they move.  Stream time
    is computed on the position and timestamp alone, and the few late
    positions are joined back onto the deduplicated records, which are
    already partitioned by position.
    """
    rec = records.dropDuplicates(POSITION)
    late = (behind_stream_time(rec.select(*POSITION, "timestamp"), chunk_size)
            .where(F.col("behind_ms") > F.lit(delay_ms))
            .select(*POSITION, "behind_ms"))
    return (rec.join(late, POSITION)
               .select("topic", "partition", "offset", "key", "value", "timestamp", "behind_ms"))
