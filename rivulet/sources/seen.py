"""Recognising copies of a record for ever, at one bit per log offset."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SPAN = 1 << 15  # offsets that one bitmap covers: 4 KB


def _first_seen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one offset range that stand at a place not seen before; the state keeps the places as bits."""
    stored = np.frombuffer(state.get[0] if state.exists else b"", np.uint8)
    seen = np.zeros(SPAN, bool)
    seen[:8 * len(stored)] = np.unpackbits(stored)
    for rows in batches:
        at = rows["offset"].to_numpy() % SPAN
        fresh = ~seen[at] & ~rows["offset"].duplicated().to_numpy()
        seen[at] = True
        yield rows[fresh]
    state.update((np.packbits(seen).tobytes().rstrip(b"\0"),))


def first_deliveries(records: DataFrame) -> DataFrame:
    """A stream's records, each position once, however much later and after whatever restarts its copies come.

    The state is a bitmap for each topic partition and range of 32,768
    offsets, where :func:`rivulet.sources.topics.unique_records_stream` keeps a row per record.  Ranges spread
    a busy topic partition over many tasks.  Every record needs a partition and an offset.
    """
    ranged = records.withColumn("_range", F.floor(F.col("offset") / SPAN))
    # Dropping a column afterwards also puts the rows into the form that a shuffle after this needs.
    return ranged.groupBy("topic", "partition", "_range").applyInPandasWithState(
        _first_seen, ranged.schema, "bits BINARY", "append", GroupStateTimeout.NoTimeout).drop("_range")
