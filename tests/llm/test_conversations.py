"""Conversation repair against trying every sequence of edits; all conversations are made up for the tests."""

import random
from functools import lru_cache

import pytest

from rivulet.llm import conversations


FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(rows):
    """Cost and letters by trying all edits; ``rows`` are ``(initial, fault)``."""
    @lru_cache(None)
    def rest(i, last, inserted):
        found = [(0, "")] if i == len(rows) and last in ("", "a") else []
        ways = [("I", 5, 0, role) for role in "ua" if inserted < 2]
        if i < len(rows):
            initial, fault = rows[i]
            more = 5 if fault == conversations.TRUNCATED else 0
            ways.append(("D", 2, 1, None))
            if fault != conversations.WORTHLESS:
                ways += [("K", more, 1, initial), ("R", 1 + more, 1, "u"), ("R", 1 + more, 1, "a")]
        for letter, price, used, role in ways:
            if role is None or (last, role) in FOLLOWS:
                cost, letters = rest(i + used, last if role is None else role, 0 if used else inserted + 1)
                found.append((cost + price, letter + letters))
        return min(found, default=(10 ** 9, ""))
    return rest(0, "", 0)


@pytest.mark.parametrize("stretch", [2, 16])
def test_edits_are_the_cheapest_and_first_in_order(monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    rng = random.Random(stretch)
    for k in range(1500):
        rows = tuple((rng.choice("suaauaux"), rng.choice([0, 0, 0, 1, 2])) for _ in range(rng.randrange(12) + 60 * (k % 100 == 0)))
        codes = bytes(3 * ("sua".find(role) if role in "sua" else 3) + fault for role, fault in rows)
        assert conversations.cheapest_edits(codes) == cheapest(rows), rows


def test_long_conversation():
    assert conversations.cheapest_edits(bytes([3, 6] * 50_000)) == (0, "K" * 100_000)
    assert conversations.cheapest_edits(bytes([3] * 20_000)) == (10_000, "KR" * 10_000)


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),        # fine
        (2, 5, "user", "Are you there?"), (2, 5, "user", "Are you there?"), (2, 8, "assistant", "Yes!"),  # repeated, gap
        (3, 0, "user", "One."), (3, 1, "user", "Two."), (3, None, "assistant", " \t"),                    # wrong role, blank
        (4, 0, "user", "and then"), (4, 1, "assistant", "Fine."),                                          # cut off
        (5, None, None, None), (None, 1, "user", "Nobody's."), (None, 2, "assistant", "Indeed."),
        (6, 0, "tool", "x" * 50_000 + "."), (6, 1, "assistant", "Long."),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS audit", "2 AS gaps")
    found = {r.conv_id: r for r in conversations.repair(table).collect()}
    report = lambda i: tuple(found[i][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert report(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert report(2) == (2, 0, 1, 0, 1, 2, "KDK")
    assert report(3) == (0, 1, 0, 0, 1, 3, "DKR")
    assert report(4) == (0, 0, 0, 1, 0, 4, "DD")
    assert report(5) == (0, 1, 0, 0, 0, 2, "D") and found[5].repaired == []
    assert report(None) == (0, 0, 0, 0, 0, 0, "KK")
    assert report(6) == (0, 0, 0, 0, 1, 1, "RK") and [m.role for m in found[6].repaired] == ["user", "assistant"]
    assert [tuple(m) for m in found[3].repaired] == [("user", "One."), ("assistant", "Two.")]


def test_empty_table(spark):
    assert conversations.repair(spark.createDataFrame([], "conv_id string, turn int, role string, text string")).count() == 0
