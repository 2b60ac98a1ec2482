"""Classifiers on small made-up texts: held-out accuracy, odd texts and missing labels."""

import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import quality, toxicity
from rivulet.llm.queries import held_out, labelled_texts, quality_scores, toxicity_scores
from tests.llm.odd_texts import ODD

# Mild words stand in for insults here.
RUDE = ["blockhead", "numbskull", "nitwit"]


def prose(rng, n):
    return [rng.choice("the of river stone walks green over lamp seven quiet house and then".split()) for _ in range(n)]


def rude_text(rng):
    words = prose(rng, rng.randrange(20, 200))
    for _ in range(2 + len(words) // 40):
        words[rng.randrange(len(words))] = rng.choice(RUDE)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [(rude_text(rng), 1) if i % 3 == 0 else (" ".join(prose(rng, rng.randrange(5, 200))), 0) for i in range(450)]


def test_toxicity_on_held_out_texts_and_misspellings(texts):
    model = toxicity.train([t.encode() for t, _ in texts[:300]], [y for _, y in texts[:300]], updates=120)
    right = [(model.score(t.encode()) >= 0.7) == y for t, y in texts[300:]]
    assert np.mean(right) > 0.95
    assert model.score(b"the blokhead walks over the river with a numskull") > model.score(b"the stone walks over the river") + 0.3


def test_quality_on_held_out_texts():
    rng = random.Random(9)
    junk = lambda: rng.choice([" ".join([w + "$$$" for w in prose(rng, 40)]), "again " * 50, " ".join(prose(rng, 50)).upper() + "!!"])
    rows = [(junk(), 0) if i % 3 == 0 else (" ".join(prose(rng, rng.randrange(5, 99))) + ".", 1) for i in range(450)]
    vectors, network = quality.train([t for t, _ in rows[:300]], [y for _, y in rows[:300]])
    scores = network.score(np.array([vectors.pool(t) for t, _ in rows[300:]]))
    assert np.mean((scores >= 0.5) == [y for _, y in rows[300:]]) > 0.95


@pytest.mark.parametrize("operator, kind", [(toxicity, bytes), (quality, str)])
def test_every_text_has_a_score_even_without_labels(spark, operator, kind, texts):
    some = [t.encode() if kind is bytes else t for t, _ in texts[:60]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, score string")
    for labels in ([y for _, y in texts[:60]], [1] * 60, None):
        model = operator.train(some if labels else [], labels or [])
        got = docs.select("doc_id", operator.score(spark, F.col("text"), model).alias("p")).collect()
        assert len(got) == len(ODD) and all(0 <= r.p <= 1 for r in got)


def test_queries_learn_only_from_the_other_documents(spark, scratch, texts):
    spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string") \
        .write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1 - y, y) for i, (_, y) in enumerate(texts)] + [(9999, None, 1), (3, 0, 1)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    used, labels = labelled_texts(spark, scratch, "toxic", 50)
    kept = {t for i, (t, _) in enumerate(texts) if crc32(str(i).encode()) % 3 == 1}
    assert len(used) == 99 and sum(labels) == 49 and not kept & set(used)
    got = toxicity_scores(spark, scratch).collect()
    assert len(got) == len(texts) and np.mean([r.predicted == texts[r.doc_id][1] for r in got if r.held_out]) > 0.9
    assert quality_scores(spark, scratch).where(held_out(F.col("doc_id")) != F.col("held_out")).count() == 0
