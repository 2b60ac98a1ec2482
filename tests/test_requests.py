"""Request validation: each body shape and the order of reasons."""

from rivulet.sources import requests as req

# Request bodies made up for the test.
CASES = [
    ("/api/kafka/publish", '{"key":"k","message":"m"}', None, "k", "m"),
    ("/api/kafka/publish", '{"key":"","message":""}', None, "", ""),
    ("/api/kafka/publish", '{"key":"k","message":"m","x":1}', None, "k", "m"),
    ("/api/kafka/publish", '{"key":7,"message":true}', None, "7", "true"),
    ("/api/kafka/publish", '{\n "message": "a\\"b\\nc",\n "key": "k"\n}', None, "k", 'a"b\nc'),
    ("/api/kafka/publish", '{"key":"k"}', "missing_field", None, None),
    ("/api/kafka/publish", '{"key":null,"message":"m"}', "missing_field", None, None),
    ("/api/kafka/publish", '{"key":"k",', "not_json_object", None, None),
    ("/api/kafka/publish", '{"key":"k","message":{"a":1}}', "bad_type", None, None),
    ("/api/kafka/publish", '{"key":"k","message":[1]}', "bad_type", None, None),
    ("/api/kafka/publish", "[1,2]", "not_json_object", None, None),
    ("/api/kafka/publish", "", "not_json_object", None, None),
    ("/api/kafka/publish", None, "not_json_object", None, None),
    ("/api/kafka/publish", '{"key":"k","message":"m"} tail', "not_json_object", None, None),
    ("/api/kafka/publish", "{}", "missing_field", None, None),
    ("/api/kafka/publish", '{"message":{"a":1}}', "missing_field", None, None),
    ("/API/kafka/publish", '{"key":"k","message":"m"}', "unknown_route", None, None),
    ("/api/kafka/publish/", "not json", "unknown_route", None, None),
    ("/api/merge/topic1 ", '{"key":"k","message":"m"}', "unknown_route", None, None),
    ("/api/join/topic2", '{"key":"k","message":"m"}', None, "k", "m"),
]


def test_classification(spark):
    rows = [(i, route, body) for i, (route, body, *_) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id BIGINT, route STRING, body STRING")
    got = {r.request_id: r for r in req.classify_requests(df).collect()}
    for i, (route, body, reason, key, message) in enumerate(CASES):
        assert (got[i].reason, got[i].key, got[i].message) == (reason, key, message), (route, body)
    assert got[19].topic == "join-input-topic-2"
