"""The windowed inner join of two keyed feeds, and reports around it.

A pair is a left and a right record with equal non-null keys (byte for
byte) and non-null values whose timestamps are at most ``within_ms`` apart
either way; a gap of exactly ``within_ms`` matches.  Every qualifying pair
is one row, so m left and n right records of a key give up to m x n rows.

Plan.  A plain equi-join on the key sends every record of a key to one task
and tests all m x n candidates there, so one hot key stalls the job.  Here
the equi-join key is ``(key, time bucket)``: the left record goes to the
bucket of its timestamp, and the right record to every bucket its band
``[t - within, t + within]`` touches (two, with the default bucket of twice
the band).  Each pair then meets in exactly one bucket, a hot key is spread
over time, and the band is a residual filter on the bucket's few candidates.
A bucket that is itself hot (one key, dense in time) is split further at
run time by adaptive execution's skew join, since the join's shuffle is
Spark's own; it can also be salted explicitly (``skew_rows``): its left
records spread over salts and its right records copied to each salt.  The
same plan runs as a streaming symmetric hash join, where the band
on the watermarked timestamps lets Spark evict state.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import epoch_millis, pair_envelope
from rivulet.operators.broadcast import bounded_broadcast
from rivulet.sources.topics import POSITION

BUCKET = "_bucket"


def joinable(df: DataFrame) -> DataFrame:
    """Records that can take part in a join: non-null key and value.

    Empty keys and values stay; keys that differ in case or spacing are
    different keys.
    """
    return df.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def _floor_div(a: Column, b: int) -> Column:
    """Integer floor division, exact for negative numbers too."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def _one_bucket(ms: Column, bucket_ms: int) -> Column:
    return _floor_div(ms, bucket_ms)


def _band_buckets(ms: Column, within_ms: int, bucket_ms: int) -> Column:
    """Every bucket the band around ``ms`` touches."""
    return F.explode(F.sequence(_floor_div(ms - F.lit(within_ms), bucket_ms),
                                _floor_div(ms + F.lit(within_ms), bucket_ms)))


def _coarse_band(lt: Column, rt: Column, within_ms: int) -> Column:
    """Timestamps less than ``within_ms + 1`` ms apart, as a range on the raw columns.

    Gaps are decided on whole milliseconds, so two timestamps up to (but not
    including) one extra millisecond apart can still match.  Stated on the
    timestamp columns themselves, the range also tells a streaming join
    when state can be evicted; the exact millisecond test follows it.
    """
    slack = F.expr(f"INTERVAL {within_ms + 1} MILLISECONDS")
    return (rt > lt - slack) & (rt < lt + slack)


def _side(df: DataFrame, prefix: str, within_ms: int, bucket_ms: int, spread: bool) -> DataFrame:
    ms = epoch_millis(F.col("timestamp"))
    bucket = _band_buckets(ms, within_ms, bucket_ms) if spread else _one_bucket(ms, bucket_ms)
    return df.select(
        F.col("key"),
        F.col("topic").alias(f"{prefix}_topic"),
        F.col("partition").alias(f"{prefix}_partition"),
        F.col("offset").alias(f"{prefix}_offset"),
        F.col("value").alias(f"{prefix}_value"),
        F.col("timestamp").alias(f"{prefix}_timestamp"),
        bucket.alias(BUCKET),
    )


SALT = "_salt"

def hot_buckets(left: DataFrame, bucket_ms: int, skew_rows: int) -> DataFrame:
    """``(key, bucket, salts)`` for buckets with more than ``skew_rows`` left records.

    Counted on the key and timestamp columns alone, before copies are
    removed, so the count is an upper bound and the pass is cheap: a partial
    aggregate whose output is one row per key and bucket.
    """
    ms = epoch_millis(F.col("timestamp"))
    counts = (joinable(left).select("key", _one_bucket(ms, bucket_ms).alias(BUCKET))
              .groupBy("key", BUCKET).agg(F.count(F.lit(1)).alias("_n")))
    return (counts.where(F.col("_n") > F.lit(skew_rows))
                  .select("key", BUCKET, F.ceil(F.col("_n") / F.lit(skew_rows)).cast("int").alias("_salts")))


def heavy_buckets(left: DataFrame, right: DataFrame, within_ms: int, bucket_ms: int, pairs: int) -> tuple[DataFrame, int]:
    """``(key, bucket, salts)`` for buckets that compare more than ``pairs`` pairs, and how many tasks all buckets need.

    A wide band makes many pairs of few records, so sizes in bytes do not tell
    how long a task will take.  Copies are counted, too.
    """
    ms = epoch_millis(F.col("timestamp"))

    def count(side: DataFrame, bucket: Column, name: str) -> DataFrame:
        return joinable(side).select("key", bucket.alias(BUCKET)).groupBy("key", BUCKET).agg(F.count(F.lit(1)).alias(name))

    work = (count(left, _one_bucket(ms, bucket_ms), "_l").join(count(right, _band_buckets(ms, within_ms, bucket_ms), "_r"), ["key", BUCKET])
            .select("key", BUCKET, F.ceil(F.col("_l") * F.col("_r") / F.lit(pairs)).cast("int").alias("_salts"),
                    (F.col("_l") * F.col("_r")).alias("_n")))
    total = work.agg(F.sum("_n")).first()[0] or 0
    return work.where("_salts > 1").drop("_n"), max(1, -(-total // pairs))


def _salted(probe: DataFrame, build: DataFrame, hot: DataFrame,
            probe_position: list[str]) -> tuple[DataFrame, DataFrame]:
    """Spread hot buckets over salts: one salt per probe record, every salt per build record."""
    h = bounded_broadcast(hot)
    probe = (probe.join(h, ["key", BUCKET], "left")
                  .withColumn(SALT, F.when(F.col("_salts").isNull(), F.lit(0))
                                     .otherwise(F.pmod(F.xxhash64(*probe_position), F.col("_salts")).cast("int")))
                  .drop("_salts"))
    build = (build.join(h, ["key", BUCKET], "left")
                  .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                  .drop("_salts"))
    return probe, build


def window_join(left: DataFrame, right: DataFrame, within_ms: int = 5000, *,
                bucket_ms: int | None = None, lateness_ms: float | None = None,
                dedup: bool = True, skew_rows: int | None = None, task_pairs: int | None = None) -> DataFrame:
    """Pair left and right records with equal keys at most ``within_ms`` apart.

    Inputs are record frames, as batches or both as streams.  Output columns:
    ``key, left_topic, left_partition, left_offset, left_value,
    left_timestamp, right_...``, ``gap_ms`` (right minus left, in ms) and
    ``timestamp`` (the later of the two).

    ``bucket_ms`` sets the bucket width (default twice the band).  With
    ``dedup`` copies of a position count once: in a batch by a shuffle on the
    position, which combines copies before they move, so even a record
    delivered millions of times costs one row per map task.

    A hot bucket is split at run time by adaptive execution's skew join.
    With ``skew_rows`` set, a batch also pre-counts buckets and salts those
    holding more than ``skew_rows`` left records (see :func:`hot_buckets`),
    for sessions without adaptive execution; each pair still meets once.
    With ``task_pairs`` set, a batch is shared out by the pairs to compare, about
    so many for each task (see :func:`heavy_buckets`); this is for wide bands.

    For streams, ``lateness_ms`` is the watermark delay on both sides
    (default twice the band): a record further behind the latest event time
    than that may miss partners, and state older than the band plus the
    delay is evicted.  With ``math.inf`` every record is kept for partners
    however late they come, and no micro-batch searches the state for old records.
    """
    bucket_ms = bucket_ms or 2 * within_ms
    if bucket_ms <= 0 or within_ms < 0:
        raise ValueError("within_ms must be >= 0 and bucket_ms > 0")
    streaming = left.isStreaming or right.isStreaming
    left, right = given = joinable(left), joinable(right)
    if streaming and lateness_ms != math.inf:
        delay = f"{lateness_ms if lateness_ms is not None else 2 * within_ms} milliseconds"
        left = left.withWatermark("timestamp", delay)
        right = right.withWatermark("timestamp", delay)
        if dedup:
            left = left.dropDuplicatesWithinWatermark(POSITION)
            right = right.dropDuplicatesWithinWatermark(POSITION)
    elif dedup:
        left, right = left.dropDuplicates(POSITION), right.dropDuplicates(POSITION)
    l = _side(left, "left", within_ms, bucket_ms, spread=False)
    r = _side(right, "right", within_ms, bucket_ms, spread=True)
    keys, tasks = ["key", BUCKET], 1
    if (skew_rows or task_pairs) and not streaming:
        if task_pairs:
            hot, tasks = heavy_buckets(*given, within_ms, bucket_ms, task_pairs)
        else:
            hot = hot_buckets(left, bucket_ms, skew_rows)
        if hot.limit(1).count():
            l, r = _salted(l, r, hot, [f"left_{c}" for c in POSITION])
            keys.append(SALT)
    renamed = {k: f"_r{k}" for k in keys}
    rb = r.withColumnsRenamed(renamed)
    if tasks > 1:  # a number that is asked for is not made smaller at run time
        l, rb = l.repartition(tasks, *keys), rb.repartition(tasks, *renamed.values())
    lt, rt = F.col("left_timestamp"), F.col("right_timestamp")
    gap = epoch_millis(rt) - epoch_millis(lt)
    cond = _coarse_band(lt, rt, within_ms)
    for k, rk in renamed.items():
        cond = cond & (F.col(k) == F.col(rk))
    pairs = l.join(rb, cond, "inner").drop(*renamed.values(), *[k for k in keys if k != "key"])
    return (pairs.withColumn("gap_ms", gap)
                 .where(F.abs(F.col("gap_ms")) <= F.lit(within_ms))
                 .withColumn("timestamp", F.greatest(lt, rt)))


PAIR_COLUMNS = ["key", "left_partition", "left_offset", "right_partition", "right_offset",
                "left_value", "right_value", "left_timestamp", "right_timestamp", "gap_ms"]


def combine_pairs(pairs: DataFrame, style: str = "json", clock: Column | None = None,
                  joiner: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Turn joined pairs into output records: key, value envelope, timestamp.

    The envelope holds the left value, the right value and a join time in
    epoch ms.  ``clock`` defaults to the pair's event time (the later of the
    two timestamps), which makes the output reproducible; pass
    ``F.current_timestamp()`` for the wall-clock time the pair is produced.
    A ``joiner`` makes ``value`` from the left and the right value instead.
    """
    if joiner is not None:
        return pairs.withColumn("value", joiner(F.col("left_value"), F.col("right_value")))
    when = epoch_millis(clock if clock is not None else F.col("timestamp"))
    return pairs.withColumn("value", pair_envelope(F.col("left_value"), F.col("right_value"), when, style))


def unmatched(left: DataFrame, right: DataFrame, within_ms: int = 5000, *,
              bucket_ms: int | None = None, skew_rows: int | None = None) -> DataFrame:
    """Joinable records that found no partner, and why.

    One row per left or right record (copies once) with ``side``,
    ``topic, partition, offset, key, timestamp`` and ``reason``:
    ``outside_window`` when the other side has the key but not within the
    band, ``no_such_key`` when it lacks the key.

    Each side is an anti-join against the other side spread over buckets, so
    no pair is ever materialised; hot buckets are split as in
    :func:`window_join`.  The reason is a join to the other side's distinct
    keys, which are aggregated before they are shuffled.
    """
    bucket_ms = bucket_ms or 2 * within_ms
    left, right = joinable(left), joinable(right)

    def lonely(probe: DataFrame, build: DataFrame, side: str) -> DataFrame:
        p = _side(probe.dropDuplicates(POSITION), "p", within_ms, bucket_ms, spread=False)
        # Only whether a partner exists matters, so the build side is reduced
        # to distinct (key, timestamp), combined before it moves.
        moments = build.select("key", "timestamp").distinct()
        b = moments.select("key", F.col("timestamp").alias("b_timestamp"),
                           _band_buckets(epoch_millis(F.col("timestamp")), within_ms, bucket_ms).alias(BUCKET))
        keys = ["key", BUCKET]
        if skew_rows:
            hot = hot_buckets(probe, bucket_ms, skew_rows)
            if hot.limit(1).count():
                p, b = _salted(p, b, hot, [f"p_{c}" for c in POSITION])
                keys.append(SALT)
        renamed = {k: f"_b{k}" for k in keys}
        b = b.withColumnsRenamed(renamed)
        cond = (_coarse_band(F.col("p_timestamp"), F.col("b_timestamp"), within_ms)
                & (F.abs(epoch_millis(F.col("b_timestamp")) - epoch_millis(F.col("p_timestamp"))) <= within_ms))
        for k, bk in renamed.items():
            cond = cond & (F.col(k) == F.col(bk))
        alone = p.join(b, cond, "left_anti")
        keys_there = build.select(F.col("key").alias("_okey")).distinct().withColumn("_has", F.lit(True))
        return (alone.join(keys_there, alone["key"] == keys_there["_okey"], "left")
                     .select(F.lit(side).alias("side"), F.col("p_topic").alias("topic"),
                             F.col("p_partition").alias("partition"), F.col("p_offset").alias("offset"),
                             "key", F.col("p_timestamp").alias("timestamp"),
                             F.when(F.col("_has"), "outside_window").otherwise("no_such_key").alias("reason")))

    return lonely(left, right, "left").unionByName(lonely(right, left, "right"))


def unmatched_stream(left: DataFrame, right: DataFrame, within_ms: int = 5000, *, lateness_ms: int,
                     bucket_ms: int | None = None) -> DataFrame:
    """Streaming form of :func:`unmatched`: a record is reported once, when no partner can come any more.

    That is when the stream's time has passed the record by the band and
    ``lateness_ms``; a record that comes later than that itself is dropped.
    Columns: ``side, topic, partition, offset, key, value, timestamp`` and
    ``closed_at``, the last event time a partner could have had.

    Each side is an outer join with the other, spread over the buckets its bands
    touch, so a hot key is shared out and a record is alone or not in one place.
    """
    bucket_ms, delay = bucket_ms or 2 * within_ms, f"{lateness_ms} milliseconds"
    left, right = (joinable(side).withWatermark("timestamp", delay) for side in (left, right))

    def lonely(probe: DataFrame, build: DataFrame, side: str) -> DataFrame:
        p = _side(probe.dropDuplicatesWithinWatermark(POSITION), "p", within_ms, bucket_ms, spread=False)
        b = build.select(F.col("key").alias("_bkey"), F.col("timestamp").alias("b_timestamp"),
                         _band_buckets(epoch_millis(F.col("timestamp")), within_ms, bucket_ms).alias("_bbucket"))
        pt, bt = F.col("p_timestamp"), F.col("b_timestamp")
        partner = ((F.col("key") == F.col("_bkey")) & (F.col(BUCKET) == F.col("_bbucket")) & _coarse_band(pt, bt, within_ms)
                   & (F.abs(epoch_millis(bt) - epoch_millis(pt)) <= within_ms))
        return p.join(b, partner, "left_outer").where(bt.isNull()).select(
            F.lit(side).alias("side"), F.col("p_topic").alias("topic"), F.col("p_partition").alias("partition"),
            F.col("p_offset").alias("offset"), "key", F.col("p_value").alias("value"), pt.alias("timestamp"),
            (pt + F.expr(f"INTERVAL {within_ms} MILLISECONDS")).alias("closed_at"))

    return lonely(left, right, "left").unionByName(lonely(right, left, "right"))


def latest_before(left: DataFrame, right: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Each joinable right record with the latest left record of its key that is not stamped after it.

    Columns: ``partition, offset, key, value, timestamp`` of the right record and
    ``latest``, a struct of ``timestamp, offset, partition, value``, null if
    there is none.  Of equal timestamps the greater offset wins, then the
    greater partition.

    The latest is a running maximum inside chunks of time, and across chunks one over
    a single row per key and chunk, so a hot key is shared out by time.
    """
    left, right = (joinable(side).dropDuplicates(POSITION) for side in (left, right))
    found = F.struct("timestamp", "offset", "partition", "value")
    nothing = F.when(F.lit(False), found)
    event = lambda side, latest, asks: side.select("key", "timestamp", latest.alias("latest"), asks.alias("asks"))
    events = (event(left, found, nothing).unionByName(event(right, nothing, found))
              .withColumn("chunk", _floor_div(epoch_millis(F.col("timestamp")), chunk_ms)))
    so_far = Window.partitionBy("key", "chunk").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.groupBy("key", "chunk").agg(F.max("latest").alias("top"))
                    .select("key", "chunk", F.max("top").over(earlier).alias("before")))
    return (events.withColumn("inside", F.max("latest").over(so_far)).where("asks IS NOT NULL")
                  .join(before, ["key", "chunk"])
                  .select("asks.partition", "asks.offset", "key", "asks.value", "timestamp",
                          F.coalesce("inside", "before").alias("latest")))


def fanout_by_key(left: DataFrame, right: DataFrame, within_ms: int = 5000,
                  chunk_ms: int = 3_600_000) -> DataFrame:
    """Per join key: joinable records per side, their product, and actual pairs.

    ``candidates`` is what a key-only join would test; ``pairs`` is what the
    band keeps.  Keys with a large ratio are the hot keys the bucketed plan
    protects against.

    No pair is made.  A left record's partners are the right records up to the
    end of its band less those before its start, so a sweep over the times of a key,
    with the running count of right records, adds and subtracts that count where a
    band ends and starts.  Equal times are summed before they move, and the running
    count is kept inside chunks of time and carried across them, so a hot key
    is swept by many tasks.
    """
    narrow = ["topic", "partition", "offset", "key", "timestamp"]
    l, r = (joinable(side).select(*narrow).dropDuplicates(POSITION).select("key", epoch_millis(F.col("timestamp")).alias("ms"))
            for side in (left, right))
    one, none, less = (F.lit(n).cast("long") for n in (1, 0, -1))
    event = lambda side, ms, rights, lefts, sign: side.select(
        "key", ms.alias("ms"), rights.alias("rights"), lefts.alias("lefts"), sign.alias("sign"))
    events = (event(r, F.col("ms"), one, none, none)
              .unionByName(event(l, F.col("ms") + within_ms, none, one, one))
              .unionByName(event(l, F.col("ms") - within_ms - 1, none, none, less))
              .groupBy("key", "ms").agg(*[F.sum(c).alias(c) for c in ("rights", "lefts", "sign")])
              .withColumn("chunk", _floor_div(F.col("ms"), chunk_ms)))
    so_far = F.sum("rights").over(Window.partitionBy("key", "chunk").orderBy("ms").rowsBetween(Window.unboundedPreceding, 0))
    chunks = (events.withColumn("inside", F.col("sign") * so_far).groupBy("key", "chunk")
                    .agg(*[F.sum(c).alias(c) for c in ("rights", "lefts", "sign", "inside")]))
    before = F.coalesce(F.sum("rights").over(
        Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (chunks.withColumn("pairs", F.col("inside") + F.col("sign") * before)
                  .groupBy("key").agg(F.sum("lefts").alias("left_records"), F.sum("rights").alias("right_records"),
                                       F.sum("pairs").alias("pairs"))
                  .select("key", "left_records", "right_records",
                          (F.col("left_records") * F.col("right_records")).alias("candidates"), "pairs"))
