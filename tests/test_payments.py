"""Typed fields of order and payment texts, and event time carried through a broker."""

import pytest
from pyspark.sql import functions as F

from rivulet.plans.payments import json_fields
from rivulet.sources import kafka
from tests.conftest import at, records

# Values made up for the test, with the order id and the amount they give.
VALUES = [
    ('{"order_id":"o-1","amount":12,"other":[1,{"a":2}]}', "o-1", 12),
    (' {"amount": -5 , "order_id":"a\\"\\u00e9"} ', 'a"é', -5),
    ('{"order_id":7,"amount":"12"}', None, None),
    ('{"order_id":null,"amount":1.5}', None, None),
    ('{"order_id":"x","amount":1.0}', "x", None),
    ('{"order_id":"x","amount":1e3}', "x", None),
    ('{"order_id":"x","amount":9223372036854775808}', "x", None),
    ('{"order_id":"x","amount":9223372036854775807}', "x", 9223372036854775807),
    ('{"order_id":"x","amount":1} junk', None, None),
    ('{"order_id":"x","amount":1},{"order_id":"y"}', None, None),
    ('{"order_id":"x","amount":1}, "b": 2', None, None),
    ('{"order_id":"x","amount":1', None, None),
    ("{'order_id':'x','amount':1}", None, None),
    ('["order_id"]', None, None),
    ('"text"', None, None),
    ("", None, None),
    ('{"order_id":"x","a":1,"a":2,"amount":3}', "x", 3),
]


def test_only_whole_objects_give_fields_of_the_right_type(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(VALUES)], "i INT, value STRING")
    got = df.select("i", *json_fields(F.col("value"), {"order_id": "string", "amount": "bigint"})).orderBy("i").collect()
    assert [(VALUES[r.i][0], r.order_id, r.amount) for r in got] == VALUES


@pytest.mark.parametrize("header, ms", [(b"1704067200005", 5), (b"soon", 99), (None, 99)])
def test_event_time_comes_from_the_header(spark, header, ms):
    raw = kafka.to_kafka_frame(records(spark, [("t", 0, 1, "k", "v", 5)]), keep=("partition", "offset"))
    raw = raw.withColumn("timestamp", F.lit(at(99)))
    if header is None:
        raw = raw.withColumn("headers", F.lit(None).cast(raw.schema["headers"].dataType))
    else:
        raw = raw.withColumn("headers", F.transform("headers", lambda h: h.withField("value", F.lit(header))))
    (row,) = kafka.from_kafka_frame(raw).select("key", "value", F.unix_millis("timestamp").alias("ms")).collect()
    assert (row.key, row.value, row.ms) == ("k", "v", 1704067200000 + ms)
