"""HTTP publish requests to keyed records.

A request is accepted when its route maps to a topic and its body is one
JSON object whose ``key`` and ``message`` fields are both present, not null,
and a string, number or boolean.  Strings are unescaped; numbers and
booleans become their JSON text; extra fields are ignored.  Everything else
is rejected with the first reason that applies, in this order:
``unknown_route``, ``not_json_object``, ``missing_field``, ``bad_type``.

The body is parsed into a Spark VARIANT with ``try_parse_json``; its shape is
read with ``schema_of_variant`` and the fields with ``variant_get``.  Numbers
are put in quotes first, which keeps their text as it was sent.  All of it runs in the JVM, row by row, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Publish routes of the application and the topic each one feeds.
# Matching is exact: case, trailing slashes, spaces and query strings count.
DEFAULT_ROUTES = {
    "/api/kafka/publish": "input-topic",
    "/api/merge/topic1": "merge-input-topic-1",
    "/api/merge/topic2": "merge-input-topic-2",
    "/api/join/topic1": "join-input-topic-1",
    "/api/join/topic2": "join-input-topic-2",
}

# What stands before a number (complete strings, and text without quotes and
# digits), and the number, from the end of the match before.
_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def route_topic(route: Column, routes: dict[str, str] | None = None) -> Column:
    """The topic a route publishes to, or null for an unknown route."""
    routes = routes or DEFAULT_ROUTES
    pairs = []
    for r, t in routes.items():
        pairs += [F.lit(r), F.lit(t)]
    return F.create_map(*pairs)[route]


def classify_requests(df: DataFrame, routes: dict[str, str] | None = None,
                      body: str = "body", route: str = "route", accept_nulls: bool = False) -> DataFrame:
    """Add ``topic``, ``key``, ``message`` and ``reason`` to each request.

    ``reason`` is null for an accepted request; ``key`` and ``message`` are
    null for a rejected one.  With ``accept_nulls`` a missing or null field is
    a null key or message and no reason to reject.
    """
    b = F.col(body)
    # The parser stops after the first complete value.  Only a body that is one
    # value and nothing else is valid both as the sole element of an array and
    # as the value of a field.
    whole = (F.try_parse_json(F.concat(F.lit("["), b, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"b":'), b, F.lit("}"))).isNotNull())
    value = F.when(whole, F.try_parse_json(F.regexp_replace(b, _NUMBER, '$1"$2"')))
    topic = route_topic(F.col(route), routes)
    names = ("key", "message")

    def fields(parsed: Column) -> Column:
        kinds = [F.schema_of_variant(F.variant_get(parsed, f"$.{name}", "variant")).alias(f"{name}_kind") for name in names]
        texts = [F.try_variant_get(parsed, f"$.{name}", "string").alias(name) for name in names]
        return F.struct(F.schema_of_variant(parsed).startswith("OBJECT").alias("object"), *kinds, *texts)

    def judged(found: Column) -> Column:
        kinds = [found[f"{name}_kind"] for name in names]
        missing = [F.lit(False) if accept_nulls else kind.isNull() | (kind == "VOID") for kind in kinds]
        nested = [F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False)) for kind in kinds]
        reason = (F.when(topic.isNull(), "unknown_route").when(~F.coalesce(found["object"], F.lit(False)), "not_json_object")
                   .when(missing[0] | missing[1], "missing_field").when(nested[0] | nested[1], "bad_type"))
        return F.struct(reason.alias("reason"), found["key"].alias("key"), found["message"].alias("message"))

    # Functions of an array's elements bind what they are given, so a body is parsed once however often its parts are used.
    verdict = F.get(F.transform(F.transform(F.array(value), fields), judged), F.lit(0))
    accepted = F.col("_verdict.reason").isNull()
    return (df.withColumn("_verdict", verdict)
              .withColumns({"reason": F.col("_verdict.reason"), "topic": topic,
                            "key": F.when(accepted, F.col("_verdict.key")), "message": F.when(accepted, F.col("_verdict.message"))})
              .drop("_verdict"))


def accepted_requests(classified: DataFrame) -> DataFrame:
    """Accepted requests as ``request_id, topic, key, message, received_at``."""
    return (classified.where(F.col("reason").isNull())
                      .select("request_id", "topic", "key", "message", "received_at"))


def rejected_requests(classified: DataFrame) -> DataFrame:
    """Rejected requests as ``request_id, route, body, reason, received_at``."""
    return (classified.where(F.col("reason").isNotNull())
                      .select("request_id", "route", "body", "reason", "received_at"))
