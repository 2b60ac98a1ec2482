"""Key-to-partition layout: assigning, numbering and checking it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.broadcast import bounded_broadcast
from rivulet.operators.sequence import number_within, offset_chunk


def key_partition(key: Column, partitions: Column | int, spread: list[Column] | None = None) -> Column:
    """Partition of a record by its key: ``pmod(hash(key), partitions)``.

    Equal keys, byte for byte, always share a partition.  A null key has no
    partition of its own; it is spread by a hash of ``spread`` (for example
    its position) so null-keyed records do not pile into one partition.
    """
    n = F.lit(partitions) if isinstance(partitions, int) else partitions
    by_key = F.pmod(F.hash(key), n)
    if spread:
        return F.when(key.isNull(), F.pmod(F.hash(*spread), n)).otherwise(by_key).cast("int")
    return by_key.cast("int")


def key_partitioned(records: DataFrame, partitions: int, *, source: str = "topic",
                    chunk_size: int = 1 << 16) -> DataFrame:
    """Give each record an ``out_partition`` by key and its ``seq`` inside it.

    ``seq`` runs from 0 in each output partition and keeps, for records of
    one input ``(source, partition)``, their offset order.  Numbering is
    done in offset chunks, so an output partition holding a third of all
    records is still numbered by many tasks.
    """
    pos = [F.col(source), F.col("partition"), F.col("offset")]
    d = records.withColumn("out_partition", key_partition(F.col("key"), partitions, pos))
    return number_within(d, ["out_partition"], [source, "partition", "offset"],
                         [F.col(source), F.col("partition"), offset_chunk("offset", chunk_size)])


def write_key_partitioned(df: DataFrame, path: str, *, batch_rows: int = 1 << 20,
                          mode: str = "errorifexists") -> None:
    """Write rows numbered by :func:`key_partitioned` as partition logs.

    Each output partition is cut into batches of ``batch_rows`` consecutive
    ``seq`` values, and each (partition, batch) is one file under
    ``out_partition=N/batch=B/``, sorted by ``seq``.  A partition holding a
    third of all records is therefore written by many tasks in parallel,
    while every file still keeps offsets rising per input partition.
    """
    laid = (df.withColumn("batch", F.floor(F.col("seq") / F.lit(batch_rows)).cast("long"))
              .repartition("out_partition", "batch")
              .sortWithinPartitions("out_partition", "batch", "seq"))
    laid.write.mode(mode).partitionBy("out_partition", "batch").parquet(path)


def partition_layout_findings(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records that break the topic catalog's layout, one row per finding.

    ``unknown_topic``: a topic absent from the catalog (per topic partition).
    ``partition_out_of_range``: a partition below 0 or not below the topic's
    partition count.  ``key_split``: a non-null key seen in more than one
    partition of a topic (one row per partition holding it, with the key).
    A clean log gives no rows.
    """
    cat = bounded_broadcast(catalog.select("topic", "partitions"))
    tp = records.select("topic", "partition").distinct()
    unknown = (tp.join(cat, "topic", "left_anti")
                 .select(F.lit("unknown_topic").alias("check"), "topic", "partition",
                         F.lit(None).cast("string").alias("key")))
    out_of_range = (tp.join(cat, "topic")
                      .where((F.col("partition") < 0) | (F.col("partition") >= F.col("partitions")))
                      .select(F.lit("partition_out_of_range").alias("check"), "topic", "partition",
                              F.lit(None).cast("string").alias("key")))
    split = (records.where(F.col("key").isNotNull())
                    .groupBy("topic", "key").agg(F.collect_set("partition").alias("_parts"))
                    .where(F.size("_parts") > 1)
                    .select(F.lit("key_split").alias("check"), "topic",
                            F.explode("_parts").alias("partition"), "key"))
    return unknown.unionByName(out_of_range).unionByName(split)


class LayoutError(ValueError):
    """Raised when records break the catalog's layout and the mode is ``fail``."""


def enforce_layout(records: DataFrame, catalog: DataFrame, mode: str = "quarantine",
                   findings: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split records into those that pass the layout checks and those that don't.

    Returns ``(clean, quarantined)``.  With ``mode="fail"`` any finding raises
    :class:`LayoutError` instead.  A record is quarantined when its topic
    partition is unknown or out of range, or its key is split.
    """
    f = findings if findings is not None else partition_layout_findings(records, catalog)
    if mode == "fail":
        if f.limit(1).count():
            raise LayoutError("records break the topic catalog's partition layout")
        return records, records.limit(0)
    bad_tp = f.where(F.col("key").isNull()).select("topic", "partition").distinct()
    bad_key = f.where(F.col("key").isNotNull()).select("topic", "key").distinct()
    tagged = (records.join(bad_tp.withColumn("_bad_tp", F.lit(True)), ["topic", "partition"], "left")
                     .join(bad_key.withColumn("_bad_key", F.lit(True)), ["topic", "key"], "left"))
    bad = F.coalesce(F.col("_bad_tp"), F.col("_bad_key"), F.lit(False))
    cols = records.columns
    return tagged.where(~bad).select(*cols), tagged.where(bad).select(*cols)
