"""The operators of this package with production settings, over the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``benchmark.parquet``, ``labels.parquet`` and ``embeddings.parquet``, and
returns one row per document (or vector).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (bpe, decontaminate, licenses, pii, quality, ranking, repeats, simhash, token_files, toxicity,
                         unigram, vectors)
from rivulet.session import run_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by the checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def labelled_texts(spark: SparkSession, folder: str, label: str, most: int) -> tuple[list[str], list[int]]:
    """Whole texts and labels for training: up to ``most`` rows of either label, chosen by a hash of the id.

    Held-out documents are never among them.  The bound keeps what the driver
    trains on the same size however large the tables are.
    """
    marks = read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id")
    ids = [marks.where(F.col(label) == value).select("doc_id", F.col(label).alias("label")).distinct()
           .orderBy(order, "doc_id").limit(most) for value in (0, 1)]
    rows = read(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(ids[0].union(ids[1])), "doc_id") \
        .orderBy(order, "doc_id", "label").collect()
    return [r.text or "" for r in rows], [r.label for r in rows]


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document from 0 to 1; 0.7 and more counts as toxic."""
    texts, labels = labelled_texts(spark, folder, "toxic", 2000)
    model = toxicity.train([t.encode() for t in texts], labels)
    score = toxicity.score(spark, F.col("text"), model)
    return read(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_column(spark: SparkSession, folder: str) -> Column:
    """Quality of the column ``text``, as the folder's labels teach it."""
    return quality.score(spark, F.col("text"), quality.train(*labelled_texts(spark, folder, "quality", 1500)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document from 0 to 1; 0.5 and more counts as good."""
    score = quality_column(spark, folder)
    return read(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash of 4-word shingles, at most 4 bits apart."""
    return simhash.near_duplicates(read(spark, folder, "documents"), words=4, max_bits=4)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a 10-word passage of a benchmark item, and which items."""
    found = decontaminate.benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"), 10)
    items = F.array_sort(F.array_distinct(F.col("matches.item")))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def encoded(docs: DataFrame) -> DataFrame:
    """``doc_id, ids, n_tokens, ids_sha256, decoded_sha256``: byte-level BPE ids and digests of a round trip."""
    spark, tokens = docs.sparkSession, bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    coded = docs.select("doc_id", bpe.round_trip(spark, F.col("text"), tokens).alias("r")).select("doc_id", "r.*")
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of each document and the bytes they decode to, as digests."""
    return encoded(read(spark, folder, "documents")).drop("ids")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document when the 32k piece vocabulary is read as a unigram vocabulary."""
    pieces = unigram.read_pieces(tokenizer("piece_bpe_32k.model"))
    return read(spark, folder, "documents").select(
        "doc_id", unigram.count_tokens(spark, F.col("text"), pieces).alias("n_tokens"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of each document."""
    places = licenses.license_places(read(spark, folder, "documents"))
    base = lambda column: F.when(F.col("exact"), F.col(column))
    names = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    return places.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.count(base("label")).alias("n_base"),
        F.min(base("first_word")).alias("first_word"), F.max(base("first_word")).alias("last_word"),
        names(base("label")).alias("base_labels"), names(F.col("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts of the four common kinds and all spans."""
    found = pii.personal_spans(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    join = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *[count(k) for k in ("email", "ip", "card", "phone")],
                        F.sha2(join(F.filter("spans", lambda s: s.rank < 4)).cast("binary"), 256).alias("base_sha256"),
                        join(F.col("spans")).alias("spans"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of equally labelled embeddings with a cosine of 0.93 or more."""
    return vectors.near_vectors(read(spark, folder, "embeddings"), 0.93)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    return repeats.without_repeats(read(spark, folder, "documents"), 100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of each document's ids, read back from the token files of the corpus."""
    path = run_dir(spark, "token-files")
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as vocabulary:
        token_files.write_tokens(read(spark, folder, "documents"), path, vocabulary.read(), end_id=2)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return ranking.best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), 20)
