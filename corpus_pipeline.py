"""From raw documents to token ids: five stages that clean a corpus and encode it.

Each stage takes the session, the documents its predecessor kept and the
folder with the labels and the benchmark, and returns the documents it keeps.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import decontaminate, pii, queries, simhash
from rivulet.session import run_dir


def placed(docs: DataFrame) -> DataFrame:
    """``doc, place``: each document as one value, and its place in the files it is stored in; others are stored first.

    Findings are matched back by the place, as ids may repeat or be null, and
    the document's own columns cannot clash with theirs.
    """
    try:
        return docs.select(F.struct("*").alias("doc"), F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
    except AnalysisException:
        path = run_dir(docs.sparkSession, "documents")
        docs.write.parquet(path)
        return placed(docs.sparkSession.read.parquet(path))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(queries.quality_column(spark, sf_dir) >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates; one without an id only if none has one."""
    rows = placed(docs)
    ranked = rows.select("doc.text", F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "place").alias("rank"))
    copies = simhash.near_duplicates(ranked, words=4, max_bits=4, doc_id="rank").where("doc_id.place <> component_id.place")
    return rows.join(copies.select("doc_id.place"), "place", "left_anti").select("doc.*")


def outside_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a 10-word passage of a benchmark item."""
    rows = placed(docs)
    found = decontaminate.benchmark_matches(rows.select("doc.text", "place"), queries.read(spark, sf_dir, "benchmark"), 10, doc_id="place")
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias("place")), "place", "left_anti").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind in brackets in place of personal data."""
    rows = placed(docs)
    found = pii.personal_spans(rows.select("doc.text", "place"), doc_id="place").where(F.size("spans") > 0)
    text = pii.redact(F.col("doc.text"), F.col("spans"))
    clean = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        clean = clean.withField("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType))
    return (rows.join(found.withColumnRenamed("doc_id", "place"), "place", "left")
                .select(F.when(F.col("spans").isNull(), F.col("doc")).otherwise(clean).alias("doc")).select("doc.*"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document, with digests of the ids and of what they decode to."""
    return queries.encoded(docs)


STAGES = [
    ("quality", good_quality),
    ("near-duplicates", one_of_each),
    ("decontamination", outside_benchmark),
    ("personal data", without_personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again by the next stage.

    The written tables stay under the cluster's shared folder, so a lost
    executor costs no more than its part of the stage at hand.
    """
    docs, folder = queries.read(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
