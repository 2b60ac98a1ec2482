"""What a stopped stream still remembers, read from its checkpoint."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HELD_SCHEMA = "side STRING, partition INT, offset BIGINT, key STRING, timestamp TIMESTAMP, expires_at TIMESTAMP"


def held_records(spark: SparkSession, checkpoint: str, within_ms: int, lateness_ms: int) -> DataFrame:
    """Records that a stopped join job holds on either side, with the event time at which each expires.

    The rows come from the join's state store; reading it leaves the job able to
    resume.  A record expires when the stream's time has passed it by the band
    and the allowed lateness.  A job that has processed nothing holds nothing.
    """
    def side(name: str, key: str) -> DataFrame:
        state = (spark.read.format("statestore").option("path", checkpoint).option("operatorId", 0)
                      .option("joinSide", name).load())
        time = F.col(f"value.{name}_timestamp")
        # A record is stored once for every time bucket that its band touches.
        return state.select(
            F.lit(name).alias("side"), F.col(f"value.{name}_partition").alias("partition"),
            F.col(f"value.{name}_offset").alias("offset"), F.col(f"value.{key}").alias("key"), time.alias("timestamp"),
            (time + F.expr(f"INTERVAL {within_ms + lateness_ms} MILLISECONDS")).alias("expires_at")).distinct()

    try:
        return side("left", "key").unionByName(side("right", "_rkey"))
    except PySparkException as missing:
        if missing.getCondition() not in ("STDS_OFFSET_LOG_UNAVAILABLE", "STDS_COMMITTED_BATCH_UNAVAILABLE"):
            raise
        return spark.createDataFrame([], HELD_SCHEMA)
