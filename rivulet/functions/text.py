"""Text produced by the pipelines, as Spark column expressions.

Every function here returns a ``Column`` built from Spark's own functions,
so it runs inside whole-stage generated code.  A null input prints as the
word ``null``, the way string interpolation prints it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The suffix the transform pipeline appends to each value.
PROCESSED_SUFFIX = " (processed)"

# Legacy text envelopes that existing consumers parse, with %s for each field
# in order.  The merge envelope has spaces inside its braces; the pair
# envelope has none.  Neither escapes its fields.
MERGE_TEMPLATE = '{ "source": "%s", "data": "%s" }'
PAIR_TEMPLATE = '{"topic1": "%s", "topic2": "%s", "joinTime": "%s"}'

# Audit lines the listeners log for each record, after their fixed prefix.
AUDIT_TEMPLATE = "%s - %s [topic : %s, partition: %s, offset: %s]"
PAIR_AUDIT_TEMPLATE = "%s - %s [partition: %s, offset: %s]"


def as_text(c: Column) -> Column:
    """String form of a column, with null printed as ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def interpolate(template: str, *cols: Column) -> Column:
    """Fill each ``%s`` of ``template`` with a column's text, in order.

    Literal pieces and values are concatenated as they are, so a ``%`` or a
    quote inside a value is copied through unchanged.
    """
    pieces = template.split("%s")
    if len(pieces) != len(cols) + 1:
        raise ValueError(f"template has {len(pieces) - 1} slots for {len(cols)} columns")
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if pieces[i]:
            parts.append(F.lit(pieces[i]))
        parts.append(as_text(c))
    if pieces[-1]:
        parts.append(F.lit(pieces[-1]))
    return F.concat(*parts)


def with_suffix(value: Column, suffix: str = PROCESSED_SUFFIX) -> Column:
    """The value followed by ``suffix``; null becomes ``null`` + suffix."""
    return F.concat(as_text(value), F.lit(suffix))


def code_points(value: Column) -> Column:
    """Number of Unicode code points, as decimal text; null stays null."""
    return F.char_length(value).cast("string")


def merge_envelope(source: Column, data: Column, style: str = "json") -> Column:
    """Envelope naming the record's source topic around its value.

    ``style="json"`` gives valid JSON ``{"source":..,"data":..}`` with
    escaping and a JSON null for a null value.  ``style="template"`` gives
    legacy text envelope, unescaped, in which a quote inside a
    value makes the envelope invalid JSON.
    """
    if style == "json":
        return F.to_json(F.struct(source.alias("source"), data.alias("data")),
                         {"ignoreNullFields": "false"})
    if style == "template":
        return interpolate(MERGE_TEMPLATE, source, data)
    raise ValueError(f"unknown envelope style {style!r}")


def pair_envelope(left: Column, right: Column, join_time_ms: Column, style: str = "json") -> Column:
    """Envelope of a joined pair: left value, right value and the join time.

    The join time is epoch milliseconds written as a JSON string in both
    styles, as existing consumers of the envelope expect.
    """
    t = join_time_ms.cast("string")
    if style == "json":
        return F.to_json(F.struct(left.alias("topic1"), right.alias("topic2"), t.alias("joinTime")),
                         {"ignoreNullFields": "false"})
    if style == "template":
        return interpolate(PAIR_TEMPLATE, left, right, t)
    raise ValueError(f"unknown envelope style {style!r}")


def audit_line(key: Column, value: Column, topic: Column, partition: Column, offset: Column) -> Column:
    """A listener's line for one record: key, value and its position."""
    return interpolate(AUDIT_TEMPLATE, key, value, topic, partition, offset)


def pair_audit_line(key: Column, value: Column, partition: Column, offset: Column) -> Column:
    """A listener's line for one joined pair at its output position."""
    return interpolate(PAIR_AUDIT_TEMPLATE, key, value, partition, offset)


def epoch_millis(ts: Column) -> Column:
    """Event time as whole epoch milliseconds (truncating finer precision)."""
    return F.unix_millis(ts)
