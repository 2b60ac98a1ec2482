"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kind, pattern and a text without which the pattern cannot match.  Runs are
# possessive, and an e-mail address starts where its run of characters starts
# (or right after the address before), so matching takes linear time.
PATTERNS = [
    ("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    ("card", r"[0-9](?:[ -]?[0-9])++", ""),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+"),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", ""),
    ("secret", r"\b[A-Za-z0-9_/+-]{32,}+", ""),
]

# Words that, shortly before a span, make it likelier to be of that kind.
CONTEXT = {
    "email": "mail|contact|write",
    "ip": "ip|address|host|server",
    "card": "card|visa|credit|payment",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|account|bank",
    "secret": "token|secret|password|passwd|api.?key|credential",
}

# What a confirmed span scores by itself; words nearby add 0.3.  Kinds without
# a checksum need them to reach the threshold.
SCORES = {"email": 0.7, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "secret": 0.3}
THRESHOLD = 0.6
NEAR = 40  # characters before a span in which context words count


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int")))
                       .otherwise(c.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number without spaces leaves 1 when divided by 97, letters counting 10 to 35."""
    turned = F.split(F.concat(F.substring(iban, 5, 64), F.substring(iban, 1, 4)), "")
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    step = lambda rest, c: (rest * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97
    return F.aggregate(turned, F.lit(0), step) == 1


def _confirmed(kind: Column, found: Column) -> Column:
    digits = _digits(found)
    squeezed = F.replace(found, F.lit(" "), F.lit(""))
    parts = F.split(found, r"\.")
    small = F.forall(parts, lambda p: F.regexp_like(p, F.lit("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")))
    return (F.when(kind == "email", found.isNotNull()).when(kind == "ip", small)
             .when(kind == "card", F.length(digits).between(13, 19) & luhn(digits))
             .when(kind == "phone", F.length(digits).between(9, 15))
             .when(kind == "iban", F.length(squeezed).between(15, 34) & mod97(squeezed))
             .otherwise(F.regexp_like(found, F.lit("[0-9]")) & F.regexp_like(found, F.lit("[A-Za-z]"))))


def _pieces(rank: int, kind: str, pattern: str) -> Column:
    """For each match of one kind: how long the text since the last match is, its end, and the match.

    Both come from one search from left to right, so their lengths add up to places.
    """
    both = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.col(kind).alias("found"))
    each = F.transform(both, lambda x, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("i"), F.length(x.gap).alias("gap"),
        F.right(x.gap, F.lit(NEAR)).alias("before"), x.found.alias("found")))
    none = F.array().cast("array<struct<rank:int,i:int,gap:int,before:string,found:string>>")
    return F.when(F.size(kind) > 0, each).otherwise(none)


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row: structs of ``rank, kind, start, end, score``, by rank and start.

    ``rank`` is the kind's place in :data:`PATTERNS`; start and end count code
    points, the end is exclusive.  Kinds may overlap, matches of one kind do
    not.  Null and empty texts have no spans.  Ids may repeat or be null: each
    row is searched by itself.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<string>")
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), whole.alias("text"), *[
        F.when(F.contains(whole, F.lit(need)), F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))).otherwise(none)
        .alias(kind) for kind, pattern, need in PATTERNS])
    pieces = [_pieces(rank, kind, pattern) for rank, (kind, pattern, _) in enumerate(PATTERNS)]
    marker = F.array(F.struct(F.lit(-1).alias("rank"), F.lit(0).alias("i"), F.lit(0).alias("gap"),
                              F.lit("").alias("before"), F.lit(None).cast("string").alias("found")))
    rows = found.select("row", "doc_id", F.explode(F.concat(marker, *pieces)).alias("p")).select("row", "doc_id", "p.*")
    upto = Window.partitionBy("row", "rank").orderBy("i")
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("found"), F.lit(0))).over(upto))
    kinds = F.array(*[F.lit(kind) for kind, _, _ in PATTERNS])
    nearby = F.array(*[F.lit(rf"(?i)\b({CONTEXT[kind]})") for kind, _, _ in PATTERNS])
    scores = F.array(*[F.lit(SCORES[kind]) for kind, _, _ in PATTERNS])
    kind = F.get(kinds, F.col("rank"))
    score = F.when(_confirmed(kind, F.col("found")), F.get(scores, F.col("rank"))
                   + F.when(F.regexp_like("before", F.get(nearby, F.col("rank"))), 0.3).otherwise(0.0))
    span = F.struct("rank", kind.alias("kind"), (F.col("end") - F.length("found")).alias("start"), "end",
                    F.col("score"))
    kept = placed.withColumn("score", score)
    return kept.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(
        F.when(F.col("score") >= THRESHOLD, span))).alias("spans")).drop("row")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first gives the name."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    step = lambda seen, s: F.when(s.start >= seen.upto, F.struct(
        s.end.alias("upto"), F.concat(seen.out, F.array(F.concat(
            F.substring(text, seen.upto.cast("int") + 1, (s.start - seen.upto).cast("int")),
            F.lit("["), s.kind, F.lit("]")))).alias("out"))).otherwise(
        F.struct(F.greatest(seen.upto, s.end).alias("upto"), seen.out.alias("out")))
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, lambda seen: F.concat(
        F.array_join(seen.out, ""), F.substring(text, seen.upto.cast("int") + 1, F.length(text))))).otherwise(text)
