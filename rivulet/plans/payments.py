"""Jobs around the order-payment join: typed output, taps, lateness settings, republished topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import joins
from rivulet.operators.offsets import behind_stream_time
from rivulet.plans.streams import record_stream, start_join, whole_table_lateness
from rivulet.plans.tables import JOIN_LEFT, JOIN_OUTPUT, JOIN_RIGHT, TOPIC_RECORDS, load
from rivulet.session import run_dir
from rivulet.sources import kafka
from rivulet.sources.topics import POSITION, select_topics, unique_records
from rivulet.streaming import jobs
from rivulet.streaming.progress import measure_report, recorded
from rivulet.streaming.runner import JobPaths, drain, start_files
from rivulet.streaming.state import held_records

# Delays that a lateness plan compares, in ms: none, 10 s, 1 min, 1 h, 3 h, 1 day, 7 days.
LATENESS_SETTINGS = (0, 10_000, 60_000, 3_600_000, 10_800_000, 86_400_000, 604_800_000)

ORDER_FIELDS = {"order_id": "string", "amount": "bigint", "currency": "string"}
PAYMENT_FIELDS = {"payment_id": "string", "method": "string", "status": "string"}


def json_fields(value: Column, fields: dict[str, str]) -> list[Column]:
    """Top-level fields of a JSON object, each null unless it has exactly its type.

    A ``string`` is a JSON string, a ``bigint`` a number without fraction or
    exponent.  A value that is not one whole JSON object has no fields.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    inner = ", ".join(f"{name}: VARIANT" for name in fields)
    # Only a text that is one value and nothing else leaves what follows it in
    # its place both behind a field and behind an array element.
    field = F.from_json(F.concat(F.lit('{"v":'), value, F.lit(',"end":7}')), f"v STRUCT<{inner}>, end INT", options)
    element = F.from_json(F.concat(F.lit("["), value, F.lit(",7]")), "ARRAY<STRING>", options)
    whole = (field["end"] == 7) & (F.size(element) == 2)
    kinds = {"string": "STRING", "bigint": "BIGINT"}
    return [F.when(whole & (F.schema_of_variant(field["v"][name]) == kinds[kind]),
                   F.try_variant_get(field["v"][name], "$", kind)).alias(name) for name, kind in fields.items()]


def order_and_payment(left: Column, right: Column) -> Column:
    """Combine an order's and a payment's JSON text into one struct of typed fields."""
    return F.struct(*json_fields(left, ORDER_FIELDS), *json_fields(right, PAYMENT_FIELDS))


def order_payment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream orders and payments into pairs with typed order and payment columns."""
    left, right = record_stream(spark, folder, JOIN_LEFT), record_stream(spark, folder, JOIN_RIGHT)
    pairs = jobs.join_stream(left, right, 5000, lateness_ms=whole_table_lateness(spark, folder), joiner=order_and_payment)
    typed = pairs.select("key", "left_partition", "left_offset", "right_partition", "right_offset", "value.*", "timestamp")
    paths = JobPaths.under(run_dir(spark, "order-payments"), JOIN_OUTPUT)
    drain(start_files(typed, "order-payments", paths))
    return spark.read.schema(typed.schema).parquet(paths.output)


ORDER_PAYMENTS_SQL = """
WITH r AS (SELECT DISTINCT *, epoch_us(timestamp) // 1000 AS ms,
                  CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j
           FROM topic_records WHERE key IS NOT NULL AND value IS NOT NULL),
l AS (SELECT * FROM r WHERE topic = 'join-input-topic-1'),
p AS (SELECT * FROM r WHERE topic = 'join-input-topic-2')
SELECT l.key, l.partition AS left_partition, l."offset" AS left_offset,
       p.partition AS right_partition, p."offset" AS right_offset,
       CASE json_type(l.j, '$.order_id') WHEN 'VARCHAR' THEN l.j->>'$.order_id' END AS order_id,
       CASE WHEN json_type(l.j, '$.amount') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(l.j->>'$.amount' AS BIGINT) END AS amount,
       CASE json_type(l.j, '$.currency') WHEN 'VARCHAR' THEN l.j->>'$.currency' END AS currency,
       CASE json_type(p.j, '$.payment_id') WHEN 'VARCHAR' THEN p.j->>'$.payment_id' END AS payment_id,
       CASE json_type(p.j, '$.method') WHEN 'VARCHAR' THEN p.j->>'$.method' END AS method,
       CASE json_type(p.j, '$.status') WHEN 'VARCHAR' THEN p.j->>'$.status' END AS status,
       greatest(l.timestamp, p.timestamp) AS timestamp
FROM l JOIN p ON l.key = p.key AND abs(p.ms - l.ms) <= 5000
"""


def guest_measures() -> dict[str, tuple[Column, str]]:
    """Rows, rows of the shared guest key, and the newest timestamp."""
    return {"rows": (F.count(F.lit(1)), "sum"), "guest_rows": (F.count_if(F.col("key") == "cust-guest"), "sum"),
            "latest": (F.max("timestamp"), "max")}


def join_tap_report(spark: SparkSession, folder: str,
                    measures: dict[str, tuple[Column, str]] | None = None) -> DataFrame:
    """Measures of both inputs and the result of the running join, over the whole run.

    ``measures`` names aggregates of ``key``, ``value`` and ``timestamp``, each
    with how the figures of several micro-batches combine: ``sum``, ``min`` or
    ``max``.  The pairs are written as without taps.
    """
    measures = measures or guest_measures()
    taps = {name: column for name, (column, _) in measures.items()}
    left, right = record_stream(spark, folder, JOIN_LEFT), record_stream(spark, folder, JOIN_RIGHT)
    pairs = jobs.join_stream(left, right, 5000, lateness_ms=whole_table_lateness(spark, folder),
                             taps=(JOIN_LEFT, JOIN_RIGHT, "joined"), measures=taps)
    paths = JobPaths.under(run_dir(spark, "join-taps"), JOIN_OUTPUT)
    with recorded(spark) as log:
        query = start_files(pairs, "join-taps", paths)
        drain(query)
        return measure_report(spark, log, query, (JOIN_LEFT, JOIN_RIGHT, "joined"),
                              {name: how for name, (_, how) in measures.items()},
                              left.select(*[c.alias(n) for n, c in taps.items()]).schema)


JOIN_TAPS_SQL = """
WITH r AS (SELECT DISTINCT *, epoch_us(timestamp) // 1000 AS ms FROM topic_records),
l AS (SELECT * FROM r WHERE topic = 'join-input-topic-1'),
p AS (SELECT * FROM r WHERE topic = 'join-input-topic-2'),
t AS (SELECT topic AS tap, key, timestamp FROM l UNION ALL SELECT topic, key, timestamp FROM p
      UNION ALL SELECT 'joined', l.key, greatest(l.timestamp, p.timestamp)
      FROM l JOIN p ON l.key = p.key AND abs(p.ms - l.ms) <= 5000 WHERE l.value IS NOT NULL AND p.value IS NOT NULL)
SELECT n.tap, count(t.tap) AS rows, count(*) FILTER (WHERE t.key = 'cust-guest') AS guest_rows, max(t.timestamp) AS latest
FROM (VALUES ('join-input-topic-1'), ('join-input-topic-2'), ('joined')) n(tap) LEFT JOIN t ON t.tap = n.tap
GROUP BY n.tap
"""


def join_lateness_plan(spark: SparkSession, folder: str, settings: tuple[int, ...] = LATENESS_SETTINGS) -> DataFrame:
    """For each lateness setting of the join, the late records it drops and the pairs that costs.

    Each record's distance behind its partition's stream time goes through
    the join in place of its value, so all settings are judged in one pass.
    """
    records = select_topics(load(spark, folder, TOPIC_RECORDS), (JOIN_LEFT, JOIN_RIGHT))
    narrow = records.select(*POSITION, "key", "timestamp", F.col("value").isNotNull().alias("_full"))
    behind = behind_stream_time(unique_records(narrow))
    ready = behind.where("key IS NOT NULL AND _full").withColumn("value", F.coalesce("behind_ms", F.lit(0)))
    left, right = (select_topics(ready, t).select(*POSITION, "key", "value", "timestamp") for t in (JOIN_LEFT, JOIN_RIGHT))
    pairs = joins.window_join(left, right, 5000, dedup=False).select(F.greatest("left_value", "right_value").alias("_ms"))
    late = lambda topic, ms: F.count_if((F.col("topic") == topic) & (F.col("value") > ms))
    records_late = ready.agg(F.array(*[F.struct(F.lit(ms).cast("long").alias("lateness_ms"), late(JOIN_LEFT, ms).alias("late_left"),
                                                late(JOIN_RIGHT, ms).alias("late_right")) for ms in settings]).alias("rows"))
    lost = lambda ms: F.count_if(F.col("_ms") > ms)
    pairs_late = pairs.agg(F.array(*[F.struct(F.lit(ms).cast("long").alias("lateness_ms"),
                                              (F.count(F.lit(1)) - lost(ms)).alias("pairs"), lost(ms).alias("lost_pairs"))
                                     for ms in settings]).alias("rows"))
    return records_late.select(F.inline("rows")).join(pairs_late.select(F.inline("rows")), "lateness_ms")


LATENESS_PLAN_SQL = """
WITH r AS (SELECT DISTINCT *, epoch_us(timestamp) // 1000 AS ms FROM topic_records
           WHERE topic IN ('join-input-topic-1', 'join-input-topic-2')),
b AS (SELECT *, coalesce(max(ms) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms, 0) AS behind FROM r),
f AS (SELECT * FROM b WHERE key IS NOT NULL AND value IS NOT NULL),
j AS (SELECT greatest(l.behind, p.behind) AS behind FROM f l JOIN f p ON l.key = p.key AND abs(p.ms - l.ms) <= 5000
      WHERE l.topic = 'join-input-topic-1' AND p.topic = 'join-input-topic-2'),
d AS (SELECT unnest([0, 10000, 60000, 3600000, 10800000, 86400000, 604800000]) AS d)
SELECT CAST(d AS BIGINT) AS lateness_ms,
       (SELECT count(*) FROM f WHERE topic = 'join-input-topic-1' AND behind > d) AS late_left,
       (SELECT count(*) FROM f WHERE topic = 'join-input-topic-2' AND behind > d) AS late_right,
       (SELECT count(*) FROM j WHERE behind <= d) AS pairs, (SELECT count(*) FROM j WHERE behind > d) AS lost_pairs
FROM d
"""


def join_state_report(spark: SparkSession, folder: str, until: str = "2026-02-16T00:00:00Z",
                      lateness_ms: int = 6 * 3_600_000) -> DataFrame:
    """Records that the join job still waits for partners of, after it stopped at the records stamped before ``until``."""
    past = record_stream(spark, folder).where(F.col("timestamp") < F.lit(until).cast("timestamp"))
    paths = JobPaths.under(run_dir(spark, "join-state"), JOIN_OUTPUT)
    drain(start_join(past.where(F.col("topic") == JOIN_LEFT), past.where(F.col("topic") == JOIN_RIGHT), paths,
                     lateness_ms=lateness_ms))
    return held_records(spark, paths.checkpoint, 5000, lateness_ms)


HELD_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records
           WHERE key IS NOT NULL AND value IS NOT NULL AND timestamp < TIMESTAMPTZ '2026-02-16 00:00:00+00'),
t AS (SELECT min(latest) AS latest, count(*) AS sides FROM (
        SELECT max(timestamp) AS latest FROM r WHERE topic IN ('join-input-topic-1', 'join-input-topic-2') GROUP BY topic))
SELECT CASE topic WHEN 'join-input-topic-1' THEN 'left' ELSE 'right' END AS side, partition, "offset", key, timestamp,
       timestamp + INTERVAL 5 SECONDS + INTERVAL 6 HOURS AS expires_at
FROM r, t WHERE topic IN ('join-input-topic-1', 'join-input-topic-2')
  AND (sides < 2 OR timestamp >= latest - INTERVAL 6 HOURS - INTERVAL 5 SECONDS)
"""


def republished_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both join topics in a broker's form, read them back and join by original event time.

    The broker's form stamps each record with the time of writing, so the
    event time travels in a header.
    """
    out = run_dir(spark, "republished")
    records = unique_records(select_topics(load(spark, folder, TOPIC_RECORDS), (JOIN_LEFT, JOIN_RIGHT)))
    kafka.to_kafka_frame(records, keep=("partition", "offset")).withColumn("timestamp", F.current_timestamp()) \
         .write.parquet(out)
    back = kafka.from_kafka_frame(spark.read.parquet(out))
    return joins.window_join(select_topics(back, JOIN_LEFT), select_topics(back, JOIN_RIGHT), 5000, dedup=False).select(
        "key", "left_value", "right_value", "left_timestamp", "right_timestamp")


REPUBLISHED_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT *, epoch_us(timestamp) // 1000 AS ms FROM topic_records
           WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT l.key, l.value AS left_value, p.value AS right_value, l.timestamp AS left_timestamp, p.timestamp AS right_timestamp
FROM r l JOIN r p ON l.key = p.key AND abs(p.ms - l.ms) <= 5000
WHERE l.topic = 'join-input-topic-1' AND p.topic = 'join-input-topic-2'
"""
