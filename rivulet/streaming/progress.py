"""Reading what streaming jobs report about themselves.

Every micro-batch reports its input and output rows, state rows, rows
dropped behind the watermark, throughput, and the metrics of any taps
(``observe``).  These are a few numbers per batch, so they are gathered
on the Spark driver and turned into small DataFrames.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import StringType, StructField, StructType

from rivulet.streaming.runner import WRITTEN

PROGRESS_SCHEMA = ("job STRING, batch_id BIGINT, input_rows BIGINT, output_rows BIGINT, "
                   "state_rows BIGINT, rows_dropped_by_watermark BIGINT, "
                   "input_rows_per_second DOUBLE, processed_rows_per_second DOUBLE")

TAP_SCHEMA = "job STRING, batch_id BIGINT, tap STRING, rows BIGINT, null_keys BIGINT, key_sketch BINARY"


def _num(x) -> float:
    try:
        v = float(x)
    except (TypeError, ValueError):
        return 0.0
    return 0.0 if v != v else v


class ProgressLog(StreamingQueryListener):
    """Every progress report of the queries that start while it listens.

    A query object itself remembers only its latest reports.
    """

    def __init__(self) -> None:
        self._reports: dict[str, list] = defaultdict(list)
        self._ended: set[str] = set()
        self._change = Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._reports[str(event.progress.runId)].append(event.progress)

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def of(self, query: StreamingQuery, timeout_s: float = 120) -> list:
        """All reports of a stopped query; they arrive a moment after it has ended."""
        run = str(query.runId)
        with self._change:
            if not self._change.wait_for(lambda: run in self._ended, timeout_s):
                raise TimeoutError(f"query {query.name} has not reported its end")
        return self._reports[run]


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ProgressLog]:
    """Record the progress of all queries started inside the block."""
    log = ProgressLog()
    spark.streams.addListener(log)
    try:
        yield log
    finally:
        spark.streams.removeListener(log)


def progress_rows(log: ProgressLog, query: StreamingQuery) -> list[tuple]:
    """One tuple per micro-batch; output rows are counted where they are written."""
    rows = []
    for p in log.of(query):
        ops = p.stateOperators or []
        rows.append((query.name, int(p.batchId), int(p.numInputRows),
                     int(p.observedMetrics[WRITTEN]["rows"]) if WRITTEN in (p.observedMetrics or {}) else 0,
                     sum(int(o.numRowsTotal) for o in ops),
                     sum(int(o.numRowsDroppedByWatermark) for o in ops),
                     _num(p.inputRowsPerSecond), _num(p.processedRowsPerSecond)))
    return rows


def consumed_batches(log: ProgressLog, query: StreamingQuery) -> list[int]:
    """Ids of the micro-batches that took new input from a source, in order.

    A batch that moved a source's offset consumed input even if the input
    held no rows; batches that only advance the watermark did not.
    """
    return [int(p.batchId) for p in log.of(query)
            if any(s.startOffset != s.endOffset for s in (p.sources or []))]


def progress_report(spark: SparkSession, log: ProgressLog, queries: list[StreamingQuery]) -> DataFrame:
    """Per micro-batch of each job: rows in and out, state, late drops and rate."""
    rows = [r for q in queries for r in progress_rows(log, q)]
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)


def tap_rows(log: ProgressLog, query: StreamingQuery) -> list[tuple]:
    rows = []
    for p in log.of(query):
        for name, m in (p.observedMetrics or {}).items():
            if name == WRITTEN:
                continue
            d = m.asDict()
            rows.append((query.name, int(p.batchId), name, int(d.get("rows", 0) or 0),
                         int(d.get("null_keys", 0) or 0), d.get("key_sketch")))
    return rows


def measure_report(spark: SparkSession, log: ProgressLog, query: StreamingQuery, taps: Iterable[str],
                   combine: dict[str, str], schema: StructType) -> DataFrame:
    """One row per tap with a caller's measures over all micro-batches.

    ``combine`` says how each measure's figures add up: ``sum``, ``min`` or
    ``max``; ``schema`` gives the measures' types.  A tap that nothing passed
    has a sum of 0 and no minimum or maximum.
    """
    how = {"sum": sum, "min": lambda v: min(v, default=None), "max": lambda v: max(v, default=None)}
    seen = [p.observedMetrics or {} for p in log.of(query)]
    rows = []
    for tap in taps:
        found = [m[tap] for m in seen if tap in m]
        rows.append((tap, *(how[combine[f.name]]([m[f.name] for m in found if m[f.name] is not None]) for f in schema)))
    return spark.createDataFrame(rows, StructType([StructField("tap", StringType()), *schema.fields]))


def tap_report(spark: SparkSession, log: ProgressLog, queries: list[StreamingQuery]) -> DataFrame:
    """Tap totals over all batches: rows, null keys and estimated distinct keys.

    Per-batch distinct-key sketches are merged, so the estimate covers the
    whole run, not the sum of per-batch estimates.
    """
    rows = [r for q in queries for r in tap_rows(log, q)]
    per_batch = spark.createDataFrame(rows, TAP_SCHEMA)
    return (per_batch.groupBy("tap")
                     .agg(F.sum("rows").cast("long").alias("rows"),
                          F.sum("null_keys").cast("long").alias("null_keys"),
                          F.hll_sketch_estimate(F.hll_union_agg("key_sketch"))
                           .cast("double").alias("distinct_keys")))
