"""Listeners that try a failed record again in later micro-batches.

A record that its handler refuses waits in a folder that the listener itself
reads as a second stream, next to the topic.  It comes back with the next
micro-batch, together with new records, so nothing waits behind a record that
keeps failing, and its count of tries outlives any stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rivulet.sources.topics import read_written
from rivulet.streaming.runner import overwrite_batch, start_batches

MOST_TRIES = 10
DELIVERED, DEAD_LETTER, WAITING = "delivered", "dead_letter", "waiting"


def tried_schema(records: StructType) -> StructType:
    """The records' columns with the number of ``tries`` and the ``reason`` of the last refusal."""
    return StructType([*records.fields, StructField("tries", IntegerType()), StructField("reason", StringType())])


def start_retrying_listener(records: DataFrame, base: str, check: Callable[[DataFrame], DataFrame], *,
                            most_tries: int = MOST_TRIES, pause: str = "100 milliseconds",
                            name: str = "retrying-listener") -> StreamingQuery:
    """Hand a stream of records to ``check`` until each is taken or has failed ``most_tries`` times.

    ``check`` gets the records of a micro-batch with ``tries``, the number of
    the present try, and adds a ``reason``: null for a record that it takes.
    :func:`rivulet.streaming.listeners.verdicts` makes one from a column expression or a Python
    function.  ``pause`` is the least time between two tries.

    Taken records go to ``base/delivered`` and those given up to
    ``base/dead_letter``, each batch in a folder of its own.  The outcome of a batch is stored
    before both are made from it, so every record stands in one of them.  A
    batch that a stop cut off is tried again as a whole and replaces its outcome.

    The query runs until it is stopped; ``processAllAvailable`` returns once
    no record waits.
    """
    spark, schema = records.sparkSession, tried_schema(records.schema)
    outcomes = f"{base}/outcomes"
    # The folder of waiting records exists only in batches that had some, which ends the circle.
    again = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                  .parquet(f"{outcomes}/batch_id=*/status={WAITING}").drop("reason"))
    todo = records.withColumn("tries", F.lit(0)).unionByName(again)
    status = (F.when(F.col("reason").isNull(), DELIVERED)
               .when(F.col("tries") >= most_tries, DEAD_LETTER).otherwise(WAITING))

    def handle(batch: DataFrame, batch_id: int) -> None:
        tried = check(batch.withColumn("tries", (F.col("tries") + 1).cast("int")))
        overwrite_batch(tried.select(*schema.names, status.alias("status")), outcomes, batch_id, ["status"])
        stored = batch.sparkSession.read.schema(StructType([*schema.fields, StructField("status", StringType())])) \
                      .parquet(f"{outcomes}/batch_id={batch_id}")
        for final in (DELIVERED, DEAD_LETTER):
            overwrite_batch(stored.where(F.col("status") == final).drop("status"), f"{base}/{final}", batch_id)

    return start_batches(todo, name, f"{base}/checkpoint", handle, available_now=False, processing_time=pause)


def outcomes(records: DataFrame, base: str) -> DataFrame:
    """Every record that the listener under ``base`` has settled, with its ``status``, ``tries`` and last ``reason``."""
    done = [read_written(records.sparkSession, f"{base}/{s}", tried_schema(records.schema)).withColumn("status", F.lit(s))
            for s in (DELIVERED, DEAD_LETTER)]
    return done[0].unionByName(done[1])
