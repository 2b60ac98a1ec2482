"""Token files: the library's ids, and an exact way back from the files."""

import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from rivulet.llm import token_files
from tests.llm.odd_texts import ODD


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_planes_come_back_whole_and_by_block():
    rng = np.random.default_rng(5)
    for n in (0, 1, token_files.BLOCK_IDS, 3 * token_files.BLOCK_IDS + 7):
        ids = rng.integers(0, 2 ** 32, n, dtype="u4")
        data, ends = token_files.pack(ids)
        assert (token_files.unpack(data, ends) == ids).all()
        second = slice(token_files.BLOCK_IDS, 2 * token_files.BLOCK_IDS)
        assert (token_files.unpack(data, ends, 1, 2) == ids[second]).all()


def test_files_hold_the_librarys_ids_in_order(spark, vocabulary, monkeypatch):
    rng = random.Random(8)
    letters = "abcdeEéÉßœ 'sS.,!(\n\t\x1c\x85́ ΣςİК9中🙂"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(300))) for _ in range(300)]
    rows = [(7 * i % 1000, t) for i, t in enumerate(texts)] + [(None, "no id"), (None, "none"), (14, "Repeated id.")]
    rng.shuffle(rows)
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS data").repartition(3)
    token_files.write_tokens(docs, path, vocabulary, 2)
    found = token_files.read_tokens(spark, path).orderBy("start").collect()
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    ids = lambda text: [*library.encode(text or "", add_special_tokens=False).ids, 2]
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in found) \
        == sorted((i or -1, ids(text)) for i, text in rows)


def test_long_documents_fill_chunks_of_their_own(spark, vocabulary, monkeypatch):
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    long = "word " * (token_files.CHUNK_IDS + 5)
    token_files.write_tokens(spark.createDataFrame([(1, "a"), (2, long), (3, "b")], "doc_id int, text string"), path, vocabulary, 2)
    assert [r.n_tokens for r in token_files.read_tokens(spark, path).orderBy("start").collect()] \
        == [2, token_files.CHUNK_IDS + 6, 2]


def test_empty_table(spark, vocabulary):
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, vocabulary, 2)
    assert token_files.read_tokens(spark, path).collect() == []
