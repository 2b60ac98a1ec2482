"""License phrases and personal data against plain Python searches."""

import random
import re

from pyspark.sql import functions as F

from rivulet.llm import licenses, pii
from rivulet.llm.queries import license_labels, personal_data
from tests.llm.odd_texts import ODD

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def save(spark, scratch, texts):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kind string, hash int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_phrases_match_a_plain_search(spark, scratch):
    rng = random.Random(6)
    parts = ["Released under the MIT License.", "under the mit", "license", "Apache License, Version 2.0", "CC BY-NC",
             "cc by nc by nc", "under\nthe\tMIT-license", "under the MİT license", "MIT Key", "the", "Ö", "2"]
    texts = ODD + [" ".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(120)]
    got = {r.doc_id: r for r in license_labels(spark, save(spark, scratch, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for label, phrase in licenses.PHRASES for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(places)), text
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1


def test_notices_may_differ_by_some_words(spark):
    notice = dict(licenses.NOTICES)["bsd"].split()
    changed = notice[:6] + ["certain"] + notice[6:]
    docs = spark.createDataFrame([(1, " ".join(changed)), (2, " ".join(notice[:6])), (3, " x ".join(notice))],
                                 "doc_id long, text string")
    assert [(r.doc_id, r.label) for r in licenses.license_places(docs).collect() if r.label] == [(1, "bsd")]


def test_whole_license_texts_in_rows_without_an_id_of_their_own(spark):
    texts = dict(licenses.TEXTS)
    filled = "Copyright 2020 A. Writer " + texts["mit"].replace("AUTHORS OR", "AUTHORS, MAINTAINERS OR") + " def main(): pass"
    mixed = texts["zlib"].split()
    random.Random(3).shuffle(mixed)
    rows = [(None, filled), (None, texts["zlib"]), (None, None), (7, texts["isc"]), (7, " ".join(mixed)), (7, "plain words")]
    found = licenses.license_places(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.row for r in found}) == len(rows)
    assert {(r.doc_id, r.label) for r in found if r.label} == {(None, "mit"), (None, "zlib"), (7, "isc")}
    assert sum(r.label == "zlib" for r in found) == 1
    assert max(r.last_word - r.first_word for r in found if r.label == "mit") > 150


def test_equal_hashes_of_other_words_do_not_count(spark, monkeypatch):
    monkeypatch.setattr(licenses.F, "xxhash64", lambda said: F.length(said).cast("long"))
    docs = spark.createDataFrame([(1, "cc by nc"), (2, "ab cd ef")], "doc_id long, text string")
    assert [(r.doc_id, r.label) for r in licenses.license_places(docs).collect() if r.label] == [(1, "cc-by-nc")]


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, right in kinds
            for m in re.finditer(pattern, text) if right(m)]


def test_common_kinds_match_a_plain_search(spark, scratch):
    # All numbers, addresses and keys here are made up for the test.
    rng = random.Random(7)
    parts = ["a.b@c.de", "a@b.c_d@e.f", "@x.y", "me@host", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.02.3.255",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+49 30 123456", "+1+2 3", "🙂", "é", " ", "-",
             ".", "7", "\n", "+", "x", "%", "_", "79927398713", "GB82 WEST 1234 5698 7654 32"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(400)]
    got = {r.doc_id: r for r in personal_data(spark, save(spark, scratch, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain_spans(text or "")
        spans = [s for s in got[i].spans.split(",") if s]
        assert [s for s in spans if s.split(":")[0] in ("email", "ip", "card", "phone")] == want, text
        assert got[i].n_ip == sum(s.startswith("ip") for s in want)


def test_checksums_context_and_redaction(spark):
    # The account number is a published example; the token is made up.
    texts = ["pay to GB82 WEST 1234 5698 7654 32 now", "pay to GB82 WEST 1234 5698 7654 33 now",
             'token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"', "sum 9233a8ecf7c5b09fe5949719b6b82bc439e9329b",
             "🙂 mail a@b.cd or 1.2.3.4!", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.personal_spans(docs).join(docs, "doc_id")
    got = {r.doc_id: r.clean for r in found.select("doc_id", pii.redact(found.text, found.spans).alias("clean")).collect()}
    assert got == {0: "pay to [iban] now", 1: texts[1], 2: 'token = "[secret]"', 3: texts[3],
                   4: "🙂 mail [email] or [ip]!", 5: None, 6: ""}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.license_places(none).count() == 0 and pii.personal_spans(none).count() == 0


def test_long_secrets_are_masked_whole(spark):
    secret = "a1B2" * 100  # made up for the test
    docs = spark.createDataFrame([(1, f"password={secret} end")], "doc_id long, text string")
    found = docs.join(pii.personal_spans(docs), "doc_id").select(pii.redact(F.col("text"), F.col("spans")))
    assert found.first()[0] == "password=[secret] end"
