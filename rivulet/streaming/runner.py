"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import SESSION_DEFAULTS

# The metric that counts the rows a job hands to its output folder.
WRITTEN = "written"


# Records that one partition of a stream's state is made for.
STATE_ROWS = 250_000


@contextmanager
def state_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Queries that start inside keep their state on disk, in as many partitions as ``rows`` records need.

    Each micro-batch opens and commits every partition of the state, however few
    records it brings, so a partition more costs time in every one of them.  A
    query that resumes keeps the partitions that its checkpoint has.
    """
    wanted = {"spark.sql.shuffle.partitions": str(max(1, -(-rows // STATE_ROWS))),
              **{k: v for k, v in SESSION_DEFAULTS.items() if ".stateStore." in k}}
    before = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@dataclass
class JobPaths:
    """Where one streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, base: str, topic: str | None = None) -> "JobPaths":
        """Folders under ``base``; with ``topic`` the output is that topic's folder."""
        output = f"{base}/topics/{topic}" if topic else f"{base}/output"
        return cls(output=output, checkpoint=f"{base}/checkpoint")


def start_files(df: DataFrame, name: str, paths: JobPaths, *, available_now: bool = True,
                processing_time: str | None = None, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a folder of files under a checkpoint, in subfolders by ``partition_by``.

    The file sink commits each micro-batch through its own log, so a restart
    on the same checkpoint neither loses nor repeats rows.  With
    ``available_now`` the query processes everything present and stops;
    otherwise it runs on a ``processing_time`` trigger until stopped.
    """
    w = (df.observe(WRITTEN, F.count(F.lit(1)).alias("rows")).writeStream.queryName(name).format(fmt).outputMode("append")
           .option("checkpointLocation", paths.checkpoint))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "100 milliseconds")
    return w.start(paths.output)


def start_batches(df: DataFrame, name: str, checkpoint: str,
                  handler: Callable[[DataFrame, int], None], *, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Hand every micro-batch to ``handler(batch, batch_id)`` under a checkpoint.

    A micro-batch can be replayed after a failure, so handlers write to a
    folder named by the batch id and overwrite it, which makes a replay
    idempotent.
    """
    w = (df.writeStream.queryName(name).outputMode("append")
           .option("checkpointLocation", checkpoint).foreachBatch(handler))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "100 milliseconds")
    return w.start()


def drain(*queries: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until each query has processed all available input, then stop it.

    Errors of a failed query are raised.  Stopping after the drain is a
    clean stop: the last micro-batch is committed.
    """
    try:
        for q in queries:
            if timeout_s is None:
                q.awaitTermination()
            else:
                q.awaitTermination(timeout_s)
            if q.isActive:
                q.processAllAvailable()
            exc = q.exception()
            if exc is not None:
                raise exc
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def settle(query: StreamingQuery) -> None:
    """Let a query that runs until stopped process all that is there, what it adds to its own input included, and stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to ``path/batch_id=N``, replacing an earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/batch_id={batch_id}")
