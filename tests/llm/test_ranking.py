"""Ranked search against scoring every document for every item."""

import math
import random
from collections import Counter

import numpy as np

from rivulet.llm import ranking
from tests.llm.odd_texts import ODD


def ranked(docs, items, top):
    """All ranks by brute force: ``(item, rank, doc, score)``."""
    terms = [(i, Counter(ranking.terms_of(t.encode() if t else None))) for i, t in docs]
    n, total = sum(1 for _, c in terms if c), sum(sum(c.values()) for _, c in terms)
    having = Counter(t for _, c in terms for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in terms:
            m = 100 - 25 + 25 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in ranking.terms_of(text.encode() if text else None) if t in c)
            scores.append((-score, doc is not None, doc, score))
        found += [(item, r + 1, doc, score) for r, (_, _, doc, score) in enumerate(sorted(scores)[:top]) if score > 0]
    return found


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "AT_ONCE", 4)
    monkeypatch.setattr(ranking, "SHARD_BYTES", 2000)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(3000)]
    text = lambda most: " ".join(rng.choice(words) for _ in range(rng.randrange(most)))
    docs = [(i, t) for i, t in enumerate(ODD + [text(80) for _ in range(400)] + ["w1 w2 the same"] * 60)]
    docs += [(5, "w7 W7 repeated id"), (None, "w7 no id")]
    items = [(i, text(12)) for i in range(40)] + [(40, None), (41, "..."), (42, "w1 w1 w2 same"), (43, "absent"), (44, "日本語 é")]
    rng.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS score", "0 AS item").repartition(5)
    queries = spark.createDataFrame(items, "item_id int, text string")
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 10 ** 9)
    whole = ranking.best_documents(table, queries, 7).collect()
    assert sorted(map(tuple, whole)) == sorted(ranked(docs, items, 7))
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 700)
    assert sorted(ranking.best_documents(table, queries, 7).collect()) == sorted(whole)


def test_range_maxima():
    rng = np.random.default_rng(2)
    counts = np.array([1, 40, 7])
    places = np.concatenate([np.sort(rng.choice(60, n, False)) for n in counts])
    shard = ranking.Shard(np.arange(3), np.cumsum(counts), places, rng.integers(0, 9, 48))
    for a, b in ((0, 1), (1, 41), (5, 17), (41, 48), (40, 41)):
        assert shard.impacts[shard.greatest(np.array([a]), np.array([b]))[0]] == shard.impacts[a:b].max()


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(r, "doc_id long, text string") for r in ([], [(1, "a b")]))
    assert ranking.best_documents(none, one, item_id="doc_id").collect() == []
    assert ranking.best_documents(one, none, item_id="doc_id").collect() == []
