"""SimHash groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from rivulet.llm.components import components
from rivulet.llm.simhash import near_duplicates, simhash
from rivulet.llm.tiles import spanning
from tests.llm.odd_texts import ODD


def plain_fingerprint(text, k):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", low)
    grams = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reach(n, near):
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(n):
                if near(i, j) and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_fingerprint_by_definition():
    rng = random.Random(1)
    texts = [t for t in ODD if t] + [" ".join(rng.choice("ab cd EF gh".split()) for _ in range(n)) for n in range(12)]
    for text in texts:
        for k in (1, 4):
            assert simhash(text.encode(), k) == plain_fingerprint(text, k), text[:40]


def test_groups_match_all_pairs(spark):
    rng = random.Random(2)
    base = [[rng.choice("abcdefghijklmnop") * 2 for _ in range(400)] for _ in range(12)]
    texts = list(ODD)
    for words in base:
        for _ in range(6):
            copy = list(words)
            copy[rng.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicates(docs, words=4, max_bits=4).collect()}
    prints = [plain_fingerprint(t, 4) for t in texts]
    want = reach(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert len(set(want)) < len(texts) - 20


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tile_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    for _ in range(20):
        seeds = rng.integers(-2**63, 2**63, 4)
        a, b = ((rng.choice(seeds, 30) ^ (1 << rng.integers(0, 62, 30))) for _ in range(2))
        both = np.concatenate([a, b])
        near = np.bitwise_count((a[:, None] ^ b[None, :]).view("u8")) <= 1
        want = reach(60, lambda i, j: both[i] == both[j] or i < 30 <= j and near[i, j - 30] or j < 30 <= i and near[j, i - 30])
        links = {frozenset(map(int, e)) for e in spanning(near, a, b)}
        got = reach(60, lambda i, j: both[i] == both[j] or frozenset((int(both[i]), int(both[j]))) in links)
        assert got == want


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    links = spark.createDataFrame([*path, *star, (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component_id for r in components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 700)}}
