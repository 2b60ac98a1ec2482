"""Listeners: hand every record of a topic to a handler, dead-lettering failures.

A listener is a streaming query with its own checkpoint.  Each micro-batch
is split into delivered records, which get an audit line, and dead letters,
which get the reason the handler refused them; both go to their own
tables, and delivery continues after a failure.

Handlers come in two kinds.  A *column handler* is a ``Column`` expression
giving a refusal reason (null to accept) and runs in the JVM.  A *Python
handler* is any callable on ``(key, message)``; it runs in Arrow batches via
``mapInPandas``, is retried a bounded number of times per record, and a
record that still fails is dead-lettered with the error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rivulet.functions.text import audit_line
from rivulet.streaming.runner import overwrite_batch

DEFAULT_RETRIES = 3


def null_field_handler(key: Column, message: Column) -> Column:
    """Refuse a record without a key (``null_key``) or message (``null_value``).

    Empty strings are not null and are delivered.
    """
    return F.when(key.isNull(), "null_key").when(message.isNull(), "null_value")


def python_handler_reasons(handler: Callable[[object, object], None],
                           retries: int = DEFAULT_RETRIES) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Wrap a per-record Python callable for ``mapInPandas``.

    The result adds a ``reason`` column: null when the handler returned,
    otherwise ``error: <exception>`` after ``retries`` further attempts.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            reasons = []
            for k, m in zip(pdf["key"], pdf["message"]):
                reason = None
                for attempt in range(retries + 1):
                    try:
                        handler(None if pd.isna(k) else k, None if pd.isna(m) else m)
                        reason = None
                        break
                    except Exception as exc:
                        reason = f"error: {type(exc).__name__}: {exc}"
                reasons.append(reason)
            yield pdf.assign(reason=reasons)
    return run


def verdicts(batch: DataFrame, *, message: str = "value",
             handler: Callable[[Column, Column], Column] = null_field_handler,
             python_handler: Callable[[object, object], None] | None = None,
             retries: int = DEFAULT_RETRIES) -> DataFrame:
    """The records with a ``reason``, null for those the handlers accept."""
    checked = batch.withColumn("reason", handler(F.col("key"), F.col(message)))
    if python_handler is not None:
        fields = checked.schema.fields
        accepted = checked.where(F.col("reason").isNull()).drop("reason").withColumnRenamed(message, "message")
        out_schema = StructType([*accepted.schema.fields, StructField("reason", StringType())])
        tried = accepted.mapInPandas(python_handler_reasons(python_handler, retries), schema=out_schema)
        tried = tried.withColumnRenamed("message", message)
        checked = checked.where(F.col("reason").isNotNull()).unionByName(tried.select(*[f.name for f in fields]))
    return checked


def split_delivery(checked: DataFrame, message: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split records with a ``reason`` into ``(delivered, dead_letters)``.

    Delivered rows are ``topic, partition, offset, key, message, line``; dead
    letters keep the record's columns and the reason.
    """
    delivered = (checked.where(F.col("reason").isNull())
                        .select("topic", "partition", "offset", "key", F.col(message).alias("message"))
                        .withColumn("line", audit_line(F.col("key"), F.col("message"), F.col("topic"),
                                                       F.col("partition"), F.col("offset"))))
    dead = checked.where(F.col("reason").isNotNull())
    return delivered, dead


def listener_handler(out: str, dead_letters: str, *, write_attempts: int = 3, message: str = "value",
                     **kw) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing delivered rows and dead letters apart.

    The handlers' verdicts are written first, next to the dead letters, and
    both tables are made from them, so a record is handled once and stands in
    one table.  A failed write of those tables is retried up to
    ``write_attempts`` times; each attempt overwrites the batch's folders, so retries and
    replays leave one copy.  A record the handler refuses never stops
    delivery of the others.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = verdicts(batch, message=message, **kw)
        path = f"{dead_letters}-verdicts"
        overwrite_batch(checked, path, batch_id)
        written = batch.sparkSession.read.schema(checked.schema).parquet(f"{path}/batch_id={batch_id}")
        delivered, dead = split_delivery(written, message)
        for attempt in range(1, write_attempts + 1):
            try:
                overwrite_batch(delivered, out, batch_id)
                overwrite_batch(dead, dead_letters, batch_id)
                break
            except Exception:
                if attempt == write_attempts:
                    raise
    return handle
