"""Batch jobs over consumer-group commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import offsets
from rivulet.plans.tables import CONSUMER_COMMITS, TOPIC_RECORDS, load


def consumer_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and topic partition: position, log end and pending records."""
    return offsets.consumer_lag(load(spark, folder, CONSUMER_COMMITS), load(spark, folder, TOPIC_RECORDS))


_POSITIONS = """
c AS (SELECT DISTINCT * FROM consumer_commits),
pos AS (SELECT group_id, topic, partition, committed_offset AS position, committed_at AS last_commit_at
        FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                           ORDER BY committed_at DESC, committed_offset DESC) AS rn FROM c)
        WHERE rn = 1)
"""

CONSUMER_LAG_SQL = f"""
WITH {_POSITIONS},
r AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
e AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM r GROUP BY 1, 2)
SELECT pos.group_id, pos.topic, pos.partition, pos.position, pos.last_commit_at, e.end_offset,
       (SELECT count(*) FROM r WHERE r.topic = pos.topic AND r.partition = pos.partition
                                 AND r."offset" >= pos.position) AS pending
FROM pos LEFT JOIN e USING (topic, partition)
"""


def records_after_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Records each group would read on resuming from its committed positions."""
    return offsets.records_after_commit(load(spark, folder, CONSUMER_COMMITS),
                                        load(spark, folder, TOPIC_RECORDS))


RESUME_READS_SQL = f"""
WITH {_POSITIONS},
r AS (SELECT DISTINCT * FROM topic_records),
g AS (SELECT DISTINCT group_id, topic FROM c)
SELECT g.group_id, r.topic, r.partition, r."offset", r.key, r.value, r.timestamp
FROM r JOIN g USING (topic)
LEFT JOIN pos ON pos.group_id = g.group_id AND pos.topic = r.topic AND pos.partition = r.partition
WHERE pos.position IS NULL OR r."offset" >= pos.position
"""


def commit_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that move a group's position backwards."""
    return offsets.commit_rewinds(load(spark, folder, CONSUMER_COMMITS))


COMMIT_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
m AS (SELECT *, max(committed_offset) OVER (PARTITION BY group_id, topic, partition
              ORDER BY committed_at, committed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
      FROM c)
SELECT group_id, topic, partition, committed_offset, committed_at, previous_max,
       previous_max - committed_offset AS replayed_offsets
FROM m WHERE committed_offset < previous_max
"""
