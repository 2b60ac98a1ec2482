"""License texts in documents, found by diagonal voting on rolling word hashes.

Every k words of a document are hashed and joined to the places of the same k
words in the license templates.  Hits of one template that lie on a diagonal
(document place minus template place) support one copy of it; neighbouring
diagonals belong to a copy with words added or left out.  The words of every hit
are compared with the template's, so equal hashes alone prove nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.license_texts import TEXTS

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3

# Label and exact wording; every place where the words stand in a row counts.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Label and the usual notice; most of it must be there, in order.
NOTICES = [
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

LEAST_SHARE = 0.7  # of a notice's k-grams that a copy must hold
DRIFT = 4  # words by which neighbouring diagonals of one copy may differ


def words(text: Column) -> Column:
    """Words of a text, lower-cased; a letter outside ASCII never becomes an ASCII one."""
    kelvin = "K"  # its lower case is a plain k
    return F.regexp_extract_all(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(kelvin), F.lit("κ"))),
                                F.lit(WORD), F.lit(0))


def _grams(own: Column) -> Column:
    """``at, hash, said`` of every k consecutive words."""
    last = F.size(own) - GRAM
    return F.when(last < 0, F.array().cast("array<struct<at:int,hash:bigint,said:string>>")).otherwise(
        F.transform(F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            i.alias("at"), F.array_join(F.slice(own, i + 1, GRAM), " ").alias("said"))),
            lambda g: F.struct(g.at.alias("at"), F.xxhash64(g.said).alias("hash"), g.said.alias("said"))))


def _templates(docs: DataFrame) -> DataFrame:
    """``template, label, exact, length, hash, place``: one row for each k-gram of the fixed templates."""
    rows = [(i, label, i < len(PHRASES), text) for i, (label, text) in enumerate(PHRASES + NOTICES + TEXTS)]
    return (docs.sparkSession.createDataFrame(rows, "template int, label string, exact boolean, text string")
                .withColumn("own", words(F.col("text"))).withColumn("g", F.explode(_grams(F.col("own"))))
                .select("template", "label", "exact", (F.size("own") - GRAM + 1).alias("length"),
                        F.col("g.hash").alias("hash"), F.col("g.said").alias("wording"), F.col("g.at").alias("place")))


def license_places(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row, doc_id, n_words, label, exact, first_word, last_word, share`` for every license text found.

    Every document, null and empty texts too, has one more row with a null
    ``label``, so that none is missing.  ``share`` is the part of the template's k-grams found, 1
    for an exact phrase.  ``row`` numbers the rows of ``docs``: each is searched by
    itself, also where ids repeat or are null.
    """
    # The empty entry at -1 carries a document on when nothing of it matches.
    marker = F.array(F.struct(F.lit(-1).alias("at"), F.lit(None).cast("long").alias("hash"), F.lit(None).cast("string").alias("said")))
    own = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), words(F.col(text)).alias("own"))
    grams = own.select("row", "doc_id", F.size("own").cast("long").alias("n_words"),
                       F.explode(F.concat(marker, _grams(F.col("own")))).alias("g")).select("row", "doc_id", "n_words", "g.*")
    hits = (grams.join(F.broadcast(_templates(docs)), "hash", "left")
                 .where("at = -1 OR said = wording"))
    diagonals = (hits.withColumn("diagonal", F.col("at") - F.col("place"))
                     .groupBy("row", "template", "diagonal")
                     .agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.first("label").alias("label"),
                          F.first("exact").alias("exact"), F.first("length").alias("length"),
                          F.min("at").alias("low"), F.max("at").alias("high"),
                          F.collect_set("place").alias("places")))
    by = Window.partitionBy("row", "template").orderBy("diagonal")
    # A new copy starts where the next diagonal is too far off, and at every exact phrase.
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(by) > DRIFT)
    copies = (diagonals.withColumn("copy", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(by))
                       .groupBy("row", "template", "copy")
                       .agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.first("label").alias("label"),
                            F.first("exact").alias("exact"), F.min("low").cast("long").alias("first_word"),
                            (F.max("high") + GRAM - 1).cast("long").alias("last_word"),
                            (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("length")).alias("share"),
                            F.first("length").alias("length")))
    # A copy must hold enough of its template without being spread over much more text.
    right = F.when(F.col("exact"), F.col("share") == 1).otherwise(
        (F.col("share") >= LEAST_SHARE) & (F.col("last_word") - F.col("first_word") < 2 * (F.col("length") + GRAM)))
    none = F.lit(None)
    return copies.select("row", "doc_id", "n_words", *[F.when(right, F.col(c)).otherwise(none).alias(c)
                                                for c in ("label", "exact", "first_word", "last_word", "share")])
