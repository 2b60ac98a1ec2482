"""Benchmark matches against a search of every window in every document."""

import random
import re

from rivulet.llm import decontaminate
from rivulet.llm.decontaminate import benchmark_matches
from tests.llm.odd_texts import ODD


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    out = []
    for text in docs:
        words, hit, found = plain_words(text), set(), set()
        for name, item in items:
            own = plain_words(item)
            n = min(k, len(own))
            for at in range(len(own) - n + 1 if n else 0):
                for i in range(len(words) - n + 1):
                    if words[i:i + n] == own[at:at + n]:
                        hit.update(range(i, i + n))
                        found.add(str(name))
        out.append((len(words), len(hit), found))
    return out


def tables(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["ab", "Cd", "é", "7", "xy-z"])
    items = [(i, " ".join(word() for _ in range(rng.choice([0, 2, 5, 9])))) for i in range(12)]
    items += [(90, None), (91, "zz"), (items[0][0], items[0][1])]
    texts = ODD + [" ".join(word() for _ in range(rng.randrange(60))) for _ in range(60)] + ["zz"] * 3
    texts += ["Zz, " + (items[3][1] or "") + "!" + (items[4][1] or "")]
    docs = spark.createDataFrame([(i, t, "mine", "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, item_id string, _scan string")
    return texts, items, docs, spark.createDataFrame(items, "item_id long, text string")


def check(spark):
    texts, items, docs, benchmark = tables(spark)
    want = plain(texts, items, 4)
    for row in benchmark_matches(docs, benchmark, 4).collect():
        assert (row.n_words, row.n_hit, {m.item for m in row.matches}) == want[row.doc_id], row.doc_id
        for m in row.matches:
            own = [w for name, t in items if str(name) == m.item for w in [plain_words(t)]]
            there = plain_words(texts[row.doc_id])[m.start:m.start + m.length]
            assert any(w[m.offset:m.offset + m.length] == there for w in own)
    assert sum(bool(w[1]) for w in want) > 10


def test_windows_match_a_plain_search(spark):
    check(spark)


def test_a_benchmark_in_many_blocks_and_documents_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 100)
    check(spark)


def test_empty_tables(spark):
    texts, items, docs, benchmark = tables(spark)
    assert {r.n_hit for r in benchmark_matches(docs, benchmark.limit(0), 4).collect()} == {0}
    assert benchmark_matches(docs.limit(0), benchmark, 4).count() == 0


def test_rows_of_equal_and_null_id_stay_apart_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 10)
    docs = spark.createDataFrame([(1, "one two three"), (1, "four"), (None, "one two"), (None, "five six seven")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three"), (2, "five six seven"), (3, "other words here")], "item_id long, text string")
    found = benchmark_matches(docs, benchmark, 3).select("doc_id", "n_words", "n_hit").collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in found) == [(0, 2, 0), (0, 3, 3), (1, 1, 0), (1, 3, 3)]
