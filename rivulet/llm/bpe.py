"""Byte-level BPE encoding and decoding with a ready vocabulary of ranks.

A text is cut into pre-tokens by the vocabulary's split pattern.  A pre-token
that is itself a vocabulary entry is resolved by one probe of a minimal
perfect hash; any other is merged pair by pair, lowest rank first, with a heap
over linked bytes.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.workers import Remembered, kept

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts whose ids and bytes a Python worker holds before it hands them on.
TEXTS_AT_ONCE = 256


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a ``.tiktoken`` file, each entry at the position of its rank."""
    with open(path, "rb") as lines:
        pairs = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines)]
    tokens = [token for _, token in sorted(pairs)]
    if [rank for rank, _ in sorted(pairs)] != list(range(len(pairs))):
        raise ValueError("ranks must run from 0 without gaps")
    return tokens


class PerfectHash:
    """Rank of each vocabulary entry by hash and displace: as many slots as entries, none shared."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, n = tokens, len(tokens)
        buckets: dict[int, list[int]] = {}
        for rank, token in enumerate(tokens):
            buckets.setdefault(xxhash.xxh3_64_intdigest(token) % n, []).append(rank)
        self.displace, self.slots = [0] * n, [-1] * n
        alone = []
        for bucket, ranks in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(ranks) == 1:
                alone.append((bucket, ranks[0]))
                continue
            seed = 1
            while True:
                places = [xxhash.xxh3_64_intdigest(tokens[r], seed) % n for r in ranks]
                if len(set(places)) == len(places) and all(self.slots[p] < 0 for p in places):
                    break
                seed += 1
            self.displace[bucket] = seed
            for place, rank in zip(places, ranks):
                self.slots[place] = rank
        free = (i for i, rank in enumerate(self.slots) if rank < 0)
        for (bucket, rank), place in zip(alone, free):
            self.displace[bucket] = -1 - place
            self.slots[place] = rank

    def rank(self, token: bytes) -> int | None:
        """The rank of ``token``, or None if it is no vocabulary entry."""
        n = len(self.slots)
        seed = self.displace[xxhash.xxh3_64_intdigest(token) % n]
        found = self.slots[-1 - seed if seed < 0 else xxhash.xxh3_64_intdigest(token, seed) % n]
        return found if self.tokens[found] == token else None


def merge_table(tokens: list[bytes]) -> dict[int, int]:
    """The id that two adjacent ids merge into, by ``first << 32 | second``."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items()
            for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}


def merge(ids: list[int], merged: dict[int, int]) -> list[int]:
    """Merge the ids of single bytes: the adjacent pair of lowest rank first, the leftmost among equals.

    The parts form a linked list; the heap holds ``rank << 32 | position`` of
    pairs that can merge.  An entry whose pair has changed since is skipped.
    """
    n = len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    found = merged.get
    heap = [rank << 32 | at for at, rank in enumerate(map(found, [a << 32 | b for a, b in zip(ids, ids[1:])]))
            if rank is not None]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        at, rank = entry & 0xFFFFFFFF, entry >> 32
        gone = after[at]
        if gone >= n or ids[at] < 0 or found(ids[at] << 32 | ids[gone]) != rank:
            continue
        ids[at], ids[gone] = rank, -1
        after[at] = end = after[gone]
        if end < n:
            before[end] = at
            if (new := found(rank << 32 | ids[end])) is not None:
                heappush(heap, new << 32 | at)
        if (left := before[at]) >= 0 and (new := found(ids[left] << 32 | rank)) is not None:
            heappush(heap, new << 32 | left)
    return [i for i in ids if i >= 0]


class Encoder:
    """Ids of texts; those of pre-tokens seen lately are remembered as packed integers."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.table = PerfectHash(tokens)
        self.merged = merge_table(tokens)
        self.bytes = [self.table.rank(bytes([b])) for b in range(256)]
        self.split = regex.compile(pattern).findall
        self.packed = Remembered(self.pack)

    def pack(self, piece: str) -> bytes:
        """The ids of one pre-token, looked up, else merged."""
        data = piece.encode()
        rank = self.table.rank(data)
        ids = merge(list(map(self.bytes.__getitem__, data)), self.merged) if rank is None else [rank]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.packed.__getitem__, self.split(text))), "i4")


def join_tokens(tokens: list[bytes], ids: np.ndarray) -> bytes:
    """The bytes that ids stand for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def _share(spark: SparkSession, tokens: list[bytes], pattern: str) -> tuple[Broadcast, str]:
    """The vocabulary for the executors, and a name for the encoder that their workers make of it."""
    return (spark.sparkContext.broadcast(tokens),
            "bpe " + hashlib.sha256(repr((pattern, tokens)).encode()).hexdigest())


def encode(spark: SparkSession, text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as ``array<int>``; null and empty texts give an empty array.

    ``tokens`` is a vocabulary from :func:`read_ranks`: a fixed table of some
    ten thousand entries, sent to every executor once.  Text that looks like a
    special token is ordinary text.
    """
    shared, name = _share(spark, tokens, pattern)

    @F.pandas_udf("array<int>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = kept(name, lambda: Encoder(shared.value, pattern))
        for texts in batches:
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)
    return of(F.coalesce(text, F.lit("")))


def round_trip(spark: SparkSession, text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """``ids`` as :func:`encode` gives them and ``decoded``, the bytes they stand for, in one pass over the texts."""
    shared, name = _share(spark, tokens, pattern)

    @F.pandas_udf("ids array<int>, decoded binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = kept(name, lambda: Encoder(shared.value, pattern))
        for texts in (batch[at:at + TEXTS_AT_ONCE] for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            ids = [encoder.encode(t) for t in texts]
            back = [join_tokens(encoder.table.tokens, i) for i in ids]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(back, dtype=object)})
    return of(F.coalesce(text, F.lit("")))


def decode(spark: SparkSession, ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that an ``array<int>`` column of ids stands for; null gives no bytes."""
    shared = spark.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def of(arrays: pd.Series) -> pd.Series:
        return pd.Series([join_tokens(shared.value, a) for a in arrays], dtype=object)
    return of(F.coalesce(ids, F.array().cast("array<int>")))
