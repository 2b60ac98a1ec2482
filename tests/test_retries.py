"""A listener tries failed records again in later micro-batches, also after a stop."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from rivulet.sources.topics import dedup, read_records
from rivulet.streaming.listeners import verdicts
from rivulet.streaming.retries import outcomes, start_retrying_listener
from rivulet.streaming.runner import settle
from tests.conftest import records


def refuse_two_tries(rows):
    """Takes ``later`` at the third try, ``never`` at none, and everything else at once."""
    early = (F.col("value") == "later") & (F.col("tries") < 3)
    return rows.withColumn("reason", F.when(early | (F.col("value") == "never"), F.concat(F.lit("try "), "tries")))


def settled(feed, base):
    return sorted((r.offset, r.status, r.tries, r.reason) for r in outcomes(feed, base).collect())


def test_records_are_delivered_once_or_given_up(spark, scratch):
    rows = records(spark, [("t", 0, 1, "a", "now", 0), ("t", 0, 2, None, "later", 1), ("t", 0, 3, "c", "never", 2)])
    rows.unionByName(rows).write.parquet(f"{scratch}/in/1")
    feed = read_records(spark, f"{scratch}/in/*", streaming=True)
    settle(start_retrying_listener(dedup(feed), f"{scratch}/job", refuse_two_tries))
    expected = [(1, "delivered", 1, None), (2, "delivered", 3, None), (3, "dead_letter", 10, "try 10")]
    assert settled(feed, f"{scratch}/job") == expected
    records(spark, [("t", 0, 4, "d", "later", 3)]).write.parquet(f"{scratch}/in/2")
    settle(start_retrying_listener(dedup(feed), f"{scratch}/job", refuse_two_tries))
    assert settled(feed, f"{scratch}/job") == [*expected, (4, "delivered", 3, None)]


def test_tries_count_on_after_a_failure(spark, scratch):
    records(spark, [("t", 0, 1, "a", "later", 0), ("t", 0, 2, "b", "never", 1)]).write.parquet(f"{scratch}/in/1")
    feed = read_records(spark, f"{scratch}/in/*", streaming=True)
    calls = []

    def breaks_down(rows):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("the handler's host is gone")
        return refuse_two_tries(rows)

    with pytest.raises(Exception, match="host is gone"):
        settle(start_retrying_listener(dedup(feed), f"{scratch}/job", breaks_down))
    assert settled(feed, f"{scratch}/job") == []
    settle(start_retrying_listener(dedup(feed), f"{scratch}/job", breaks_down))
    assert settled(feed, f"{scratch}/job") == [(1, "delivered", 3, None), (2, "dead_letter", 10, "try 10")]
    assert len(calls) == 11  # ten tries and the one that was cut off


def test_no_records(spark, scratch):
    records(spark, []).write.parquet(f"{scratch}/in/1")
    feed = read_records(spark, f"{scratch}/in/*", streaming=True)
    assert settled(feed, f"{scratch}/never-started") == []
    settle(start_retrying_listener(dedup(feed), f"{scratch}/job", refuse_two_tries))
    assert settled(feed, f"{scratch}/job") == []


def test_python_handlers_are_accepted(spark, scratch):
    records(spark, [("t", 0, 1, "a", "x", 0), ("t", 0, 2, "b", "bad", 1), ("t", 0, 3, None, "x", 1)]).write.parquet(f"{scratch}/in/1")
    feed = read_records(spark, f"{scratch}/in/*", streaming=True)

    def handler(key, message):
        if message == "bad":
            raise ValueError(key)

    settle(start_retrying_listener(dedup(feed), f"{scratch}/job", partial(verdicts, python_handler=handler, retries=0), most_tries=2))
    assert settled(feed, f"{scratch}/job") == [
        (1, "delivered", 1, None), (2, "dead_letter", 2, "error: ValueError: b"), (3, "dead_letter", 2, "null_key")]
