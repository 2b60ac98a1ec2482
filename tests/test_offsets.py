"""Consumer positions, lag, rewinds and late records on hand-built logs."""

from datetime import datetime, timezone

from rivulet.operators import offsets
from tests.conftest import at, records

COMMIT_DDL = ("group_id STRING, topic STRING, partition INT, committed_offset BIGINT, "
              "committed_at TIMESTAMP, metadata STRING")


def commits(spark, rows):
    return spark.createDataFrame([(g, t, p, o, at(ms), m) for g, t, p, o, ms, m in rows], COMMIT_DDL)


def test_positions_rewinds_and_lag(spark):
    c = commits(spark, [
        ("g", "t", 0, 5, 0, ""), ("g", "t", 0, 9, 1000, ""), ("g", "t", 0, 9, 1000, ""),  # logged twice
        ("g", "t", 0, 4, 2000, None),                                                      # rewind, latest
        ("g", "t", 1, 3, 0, ""), ("g", "t", 1, 7, 0, ""),                                  # tie on time
        ("h", "t", 0, 100, 0, ""),
    ])
    pos = {(r.group_id, r.partition): r.position for r in offsets.committed_positions(c).collect()}
    assert pos == {("g", 0): 4, ("g", 1): 7, ("h", 0): 100}
    rw = offsets.commit_rewinds(c).collect()
    assert [(r.committed_offset, r.previous_max, r.replayed_offsets) for r in rw] == [(4, 9, 5)]
    log = records(spark, [("t", 0, o, "k", "v", o) for o in (1, 4, 6, 6, 9)] + [("t", 1, 2, "k", "v", 0)])
    lag = {(r.group_id, r.partition): (r.position, r.end_offset, r.pending) for r in offsets.consumer_lag(c, log).collect()}
    assert lag == {("g", 0): (4, 10, 3), ("g", 1): (7, 3, 0), ("h", 0): (100, 10, 0)}
    reads = sorted((r.group_id, r.partition, r.offset) for r in offsets.records_after_commit(c, log).collect())
    assert reads == [("g", 0, 4), ("g", 0, 6), ("g", 0, 9), ("h", 1, 2)]


def test_late_records(spark):
    log = records(spark, [("t", 0, 0, "k", "a", 50_000), ("t", 0, 1, "k", "b", 10_000),
                          ("t", 0, 2, "k", "c", 45_000), ("t", 0, 2, "k", "c", 45_000),
                          ("t", 1, 0, "k", "d", 0), ("t", 1, 5, "k", "e", 90_000), ("t", 1, 9, "k", "f", 79_999)])
    got = sorted((r.partition, r.offset, r.behind_ms) for r in offsets.late_records(log, 10_000, chunk_size=2).collect())
    assert got == [(0, 1, 40_000), (1, 9, 10_001)]


def test_session_is_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert at(0) == datetime(2024, 1, 1, tzinfo=timezone.utc)
