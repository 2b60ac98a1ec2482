"""Token ids and counts against the public tokenizer libraries."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from rivulet.llm import bpe, unigram
from tests.llm.odd_texts import ODD


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    letters = "abcdefghijklmnoprstuwéß 'ЖД中\n\t 123.,!🙂"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(200)]


def test_perfect_hash_has_one_slot_per_entry(tokens):
    table = bpe.PerfectHash(tokens)
    assert sorted(table.slots) == list(range(len(tokens)))
    assert all(table.rank(t) == i for i, t in enumerate(tokens))
    assert table.rank(b"no such entry at all") is None and table.rank(b"") is None


def test_ids_equal_the_library_and_decode_to_the_text(spark, tokens, texts):
    library = tiktoken.Encoding("made for this test", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = docs.withColumn("ids", bpe.encode(spark, F.col("text"), tokens))
    both = coded.withColumn("back", bpe.decode(spark, F.col("ids"), tokens))
    for row in both.withColumn("trip", bpe.round_trip(spark, F.col("text"), tokens)).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.back) == bytes(row.trip.decoded) == text.encode() and row.trip.ids == row.ids


def test_unigram_counts_equal_the_library(spark, texts):
    pieces = unigram.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    low = min(score for _, score in pieces)
    entries = [("<unk>", low), *((f"<0x{b:02X}>", low) for b in range(256)), *pieces]
    library = Tokenizer(models.Unigram(entries, 0, True))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in docs.select("doc_id", unigram.count_tokens(spark, F.col("text"), pieces).alias("n")).collect():
        text = texts[row.doc_id]
        assert row.n == (len(library.encode("▁" + text.replace(" ", "▁")).ids) if text else 0), text[:50]


def test_ties_prefer_the_longer_last_piece_and_spaces_inside_pieces_are_kept():
    assert unigram.Counter([("▁", 0.), ("a", -1.), ("b", -1.), ("ab", -2.), ("▁ab", -2.)]).count("ab") == 1
    joined = unigram.Counter([("▁", -1.), ("a", -1.), ("a▁a", -0.5)])
    assert joined.count("a a") == 2 and joined.count("a b") == 4


def test_empty_table(spark, tokens):
    none = spark.createDataFrame([], "text string")
    assert none.select(bpe.encode(spark, F.col("text"), tokens)).count() == 0
