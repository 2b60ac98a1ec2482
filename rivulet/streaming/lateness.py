"""What a streaming join loses to its watermark.

A stream-stream join drops input rows that arrive behind the watermark, and
pairs they would have made are never produced.  This compares the stream's
output with the batch join over the same records and attributes each
missing pair to the micro-batch in which its later-arriving record came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import joins
from rivulet.session import run_dir
from rivulet.streaming import jobs
from rivulet.streaming.progress import consumed_batches, progress_report, recorded
from rivulet.streaming.runner import JobPaths, drain, start_files

PAIR_KEY = ["left_partition", "left_offset", "right_partition", "right_offset"]


def late_loss(spark: SparkSession, left: DataFrame, right: DataFrame,
              left_all: DataFrame, right_all: DataFrame, paths: JobPaths, *,
              within_ms: int = 5000, lateness_ms: int | None = None,
              arrival: str = "arrival_batch") -> DataFrame:
    """Run the join over ``left``/``right`` streams and report lost pairs.

    ``left_all`` and ``right_all`` are the same records as batches, each with
    the ``arrival`` column telling the micro-batch the record arrives in
    (the streams must deliver one arrival batch per trigger).  One row per
    micro-batch with ``rows_dropped_by_watermark``, joined with the pairs
    lost in that batch (pair columns null when it lost none).
    """
    with recorded(spark) as log:
        q = start_files(jobs.join_stream(left.drop(arrival), right.drop(arrival), within_ms,
                                         lateness_ms=lateness_ms), "join-late-loss", paths)
        drain(q)
        consumed, batches = consumed_batches(log, q), progress_report(spark, log, [q])
    made = spark.read.schema(
        "key STRING, left_partition INT, left_offset BIGINT, right_partition INT, right_offset BIGINT"
    ).parquet(paths.output).select(*PAIR_KEY).distinct()
    la = left_all.select("topic", "partition", "offset", F.col(arrival).alias("_la")).dropDuplicates(["topic", "partition", "offset"])
    ra = right_all.select("topic", "partition", "offset", F.col(arrival).alias("_ra")).dropDuplicates(["topic", "partition", "offset"])
    expected = joins.window_join(left_all.drop(arrival), right_all.drop(arrival), within_ms)
    lost = (expected.join(made, PAIR_KEY, "left_anti")
                    .join(la.withColumnRenamed("partition", "left_partition").withColumnRenamed("offset", "left_offset")
                            .withColumnRenamed("topic", "left_topic"), ["left_topic", "left_partition", "left_offset"])
                    .join(ra.withColumnRenamed("partition", "right_partition").withColumnRenamed("offset", "right_offset")
                            .withColumnRenamed("topic", "right_topic"), ["right_topic", "right_partition", "right_offset"])
                    .withColumn("arrival_batch", F.greatest("_la", "_ra"))
                    .select("arrival_batch", "key", *PAIR_KEY, "left_timestamp", "right_timestamp", "gap_ms"))
    # One batch can lose most pairs. They are stored, so that the few batches come to them and not they to their batch.
    found = f"{run_dir(spark, 'lost-pairs')}/pairs"
    lost.write.parquet(found)
    lost = spark.read.schema(lost.schema).parquet(found)
    # The n-th micro-batch that took input delivered arrival batch n.
    arrivals = spark.createDataFrame([(b, i) for i, b in enumerate(consumed)],
                                     "batch_id BIGINT, arrival_batch INT")
    batches = batches.select("batch_id", "input_rows", "rows_dropped_by_watermark").join(arrivals, "batch_id")
    whole = batches.join(lost.select("arrival_batch").distinct(), "arrival_batch", "left_anti")
    return (F.broadcast(batches).join(lost, "arrival_batch")
             .unionByName(whole, allowMissingColumns=True)
             .drop("arrival_batch"))
