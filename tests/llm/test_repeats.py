"""Repeated passages against a search of every window in all earlier text."""

import random

import pytest

from rivulet.llm import repeats
from tests.llm.odd_texts import ODD


def plain(docs, length):
    seen, out = set(), {}
    for doc, text in sorted(docs):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i:i + length])
        spans = sum(i - 1 not in gone for i in gone)
        out[doc] = (len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    return out


@pytest.mark.parametrize("array_bytes, batch_bytes", [(1 << 20, 8 << 20), (900, 3000)])
def test_removed_bytes_match_a_plain_search(spark, monkeypatch, array_bytes, batch_bytes):
    monkeypatch.setattr(repeats, "ARRAY_BYTES", array_bytes)
    monkeypatch.setattr(repeats, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 40_000)
    rng = random.Random(10)
    pool = ["".join(rng.choice("ab c\0é") for _ in range(rng.randrange(30, 300))) for _ in range(25)]
    texts = ODD + ["".join(rng.choice(pool) for _ in range(rng.randrange(5))) for _ in range(90)]
    texts += [texts[40]] * 8 + ["ab" * 300, "x" + "ab" * 200, "\0" * 250]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    want = plain(rows, 100)
    assert {k for k in want if got[k] != want[k]} == set()
    assert sum(bool(w[1]) for w in want.values()) > 40


@pytest.mark.parametrize("parts, batch_bytes", [(1, 8 << 20), (4, 2000)])
def test_rows_that_stand_twice_keep_their_text(spark, monkeypatch, parts, batch_bytes):
    monkeypatch.setattr(repeats, "BATCH_BYTES", batch_bytes)
    rng = random.Random(11)
    shared = "".join(rng.choice("abcdefgh ") for _ in range(400))  # every document has it
    rows = [(i, "".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(300))) + shared) for i in range(30)] + [(30, None)]
    docs = spark.createDataFrame(rows + rows[::2] + rows[:3], "doc_id long, text string").repartition(parts)
    got = repeats.without_repeats(docs).collect()
    want = plain(rows, 100)
    assert len(got) == len(rows) + 19
    assert all((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id] for r in got)


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("phrase_bytes", [20, 70, 99])
def test_a_phrase_in_many_surroundings_is_spread(spark, monkeypatch, phrase_bytes):
    monkeypatch.setattr(repeats, "HOT_BYTES", 8000)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 20_000)
    rng = random.Random(phrase_bytes)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    phrase = letters(phrase_bytes)
    texts = [letters(90) + phrase + letters(90) for _ in range(300)]
    texts += [letters(50) + text[20:-20] for text in texts[:40]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    hot, _ = repeats.hot_anchors(docs.selectExpr("doc_id", "cast(text as binary) text"), 100)
    met = {}
    for text in texts:
        for first, end, anchor in zip(*repeats.stretches(text.encode(), 100, hot)):
            met.setdefault(anchor, set()).add(text[first:end + 99])
    assert hot and max(sum(map(len, parts)) for parts in met.values()) < 8000
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    assert got == plain(rows, 100)
