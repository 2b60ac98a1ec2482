"""Token ids of a corpus in compact files: ids cut into blocks, blocks into byte planes, planes compressed.

A file row is a chunk of whole documents.  Its ids are cut into blocks of
``BLOCK_IDS``; each block of 32-bit ids is transposed, so that the first bytes
of all its ids stand together, then the second ones, and so on.  Every such
plane is compressed on its own with zstandard: the upper bytes of a small
vocabulary nearly vanish.  The row's ``ends`` index tells where each plane ends
in ``data``, so any block can be read without the others.

The rows are written by Spark as Parquet, which makes the files whole or absent
and readable from any store.  Documents lie in ascending order of their id,
over the parts of the table and inside each.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.workers import Remembered, kept

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20  # a chunk is closed when it holds as many; a longer document is a chunk by itself
PLANES = 4

# Lower-case letters that are one character in every normal form.
_LETTERS = "a-zß-öø-įı-ſ"
# Anything but ASCII and such letters (with their capitals), and the controls that only Python takes for white space.
_OTHER = re.compile("[^\x00-\x1b -\x7fÀ-ÖØ-öø-įı-ſ]")
# The vocabulary's own split rule, for texts of such characters.
_PIECES = re.compile(rf"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\s0-9{_LETTERS}]+")
# The character that a byte-level vocabulary writes for each byte: itself where it is printable, else the next above 255.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """``data`` and ``ends``: the compressed planes of all blocks, and where each ends."""
    press, planes, ends = zstandard.ZstdCompressor(level=3), [], []
    for at in range(0, len(ids), BLOCK_IDS):
        for plane in ids[at:at + BLOCK_IDS].astype("<u4").view("u1").reshape(-1, PLANES).T:
            planes.append(press.compress(plane.tobytes()))
            ends.append(len(planes[-1]) + (ends[-1] if ends else 0))
    return b"".join(planes), ends


def unpack(data: bytes, ends: list[int], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive; all by default) of a chunk."""
    opened, starts, blocks = zstandard.ZstdDecompressor(), [0, *ends], []
    for at in range(first * PLANES, len(ends) if last is None else min(last * PLANES, len(ends)), PLANES):
        planes = [np.frombuffer(opened.decompress(data[starts[p]:starts[p + 1]]), "u1") for p in range(at, at + PLANES)]
        blocks.append(np.stack(planes, 1).reshape(-1).view("<u4"))
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


class Words:
    """Ids of texts by a ``tokenizers`` vocabulary that drops white space, piece by piece.

    Texts in Latin letters are split here, by the vocabulary's rule, and each piece
    goes straight to the library's merges.  In other texts no rule
    reaches over white space, so the library's ids of a text are those of its
    words in a row.  Pieces and words seen lately are remembered.
    """

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.library.encode_special_tokens = True
        self.merges = self.library.model
        self.pieces, self.words = Remembered(self.piece), Remembered(self.word, 64 << 20)

    def piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isalpha()):
            piece = piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array("I", [token.id for token in self.merges.tokenize(piece)]).tobytes()

    def word(self, word: str) -> bytes:
        if _OTHER.search(word):
            return array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        return self.encode(word)

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers, lowest byte first."""
        if _OTHER.search(text):
            return b"".join(map(self.words.__getitem__, re.findall("[^ \t\n\r]+", text)))
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text.lower())))


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Encode every text, add ``end_id`` to each, and write the ids to ``path`` by ascending document id.

    ``vocabulary`` is the JSON text of a ``tokenizers`` file that drops white
    space; text that looks like a special token is ordinary text.  Null and
    empty texts consist of the end id alone.  Null ids come first; rows of equal
    id lie side by side, each with its own ids.  An empty table gives a table without chunks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    name = "words " + hashlib.sha256(vocabulary.encode()).hexdigest()
    end = array("I", [end_id]).tobytes()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept(name, lambda: Words(shared.value))
        part, before, ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def chunk() -> pa.RecordBatch:
            data, ends = pack(np.frombuffer(b"".join(held), "<u4"))
            row = {"part": part, "before": before, "n_ids": size, "doc_ids": ids, "lengths": [len(h) // 4 for h in held],
                   "ends": ends, "data": data}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                ("doc_ids", pa.list_(batch.schema.field("doc_id").type)), ("lengths", pa.list_(pa.int64())),
                ("ends", pa.list_(pa.int64())), ("data", pa.binary())])
            for one, content in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(one)
                held.append(words.encode(content.as_py()) + end)
                size += len(held[-1]) // 4
                if size >= CHUNK_IDS:
                    yield chunk()
                    before, ids, held, size = before + size, [], [], 0
        if held:
            yield chunk()

    kind = docs.schema[doc_id].dataType.simpleString()
    # Equal and null ids are told apart by their text, so that no part has to hold them all.
    (rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
         .mapInArrow(chunks, f"part int, before long, n_ids long, doc_ids array<{kind}>, lengths array<long>, "
                             "ends array<long>, data binary")
         .write.option("compression", "none").parquet(path))


def _texts(rows: Iterable[dict], starts: dict[int, int]) -> Iterator[dict]:
    for row in rows:
        ids, lengths = unpack(row["data"], row["ends"]), np.array(row["lengths"])
        ends = np.cumsum(lengths)
        yield {"doc_id": row["doc_ids"], "start": starts[row["part"]] + row["before"] + ends - lengths,
               "n_tokens": lengths, "ids": [ids[b - n:b].tobytes() for b, n in zip(ends, lengths)]}


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document written to ``path``.

    ``start`` counts the ids of all documents before it, ``ids`` holds its own as
    32-bit integers, lowest byte first.
    """
    files = spark.read.parquet(path)
    # One number for each part of the table, as many as the tasks that wrote it.
    sizes = dict(files.groupBy("part").agg(F.sum("n_ids")).collect())
    parts = sorted(sizes)
    starts = dict(zip(parts, np.cumsum([0, *(sizes[p] for p in parts)]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.schema.field("doc_ids").type.value_type
            for at in range(len(batch)):
                for found in _texts(batch.slice(at, 1).to_pylist(), starts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found["doc_id"], kind), pa.array(found["start"], pa.int64()),
                         pa.array(found["n_tokens"], pa.int64()), pa.array(found["ids"], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    return files.mapInArrow(documents, f"doc_id {kind}, start long, n_tokens long, ids binary")
