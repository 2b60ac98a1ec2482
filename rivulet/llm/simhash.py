"""SimHash near-duplicates: fingerprints, pigeonhole blocks and Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import components, cut
from rivulet.llm.tiles import spanning, tiles

SEED = 42
TILE = 2048


def simhash(text: bytes, words: int) -> int:
    """The 64-bit fingerprint of one text: each bit is the majority of its shingles' hash bits."""
    parts = text.lower().split()
    if not parts:
        return 0
    ends = list(accumulate(map(len, parts), lambda at, n: at + 1 + n))
    line = b" ".join(parts)
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], SEED) for s, e in zip(starts, ends[words - 1:] or ends[-1:])], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return sum(1 << int(i) for i in np.flatnonzero(2 * bits.sum(0, dtype=np.int64) > len(hashes)))


def fingerprint(text: Column, words: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer.

    A-Z are lower-cased, words are runs without ASCII white space.  Texts with
    fewer than ``words`` words are one shingle; null and empty texts give 0.
    """
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], "u8").view("i8"))
    return of(F.coalesce(text.cast("binary"), F.lit(b"")))


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links that connect whatever lies within ``max_bits`` in each tile: one per member at most."""
    for batch in batches:
        out = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            a = left.values.to_numpy(zero_copy_only=False)
            b = right.values.to_numpy(zero_copy_only=False) if len(right) else a
            near = np.bitwise_count((a[:, None] ^ b[None, :]).view("u8")) <= max_bits
            out.append(spanning(near, a, b))
        edges = np.concatenate(out) if out else np.empty((0, 2), "i8")
        yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])


def link_fingerprints(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Links ``a, b`` connecting all distinct fingerprints within ``max_bits`` bits of each other.

    The 64 bits are cut into ``max_bits + 2`` blocks: a close pair agrees on two
    of them at least, so fingerprints meet under each pair of equal blocks and
    their distance is then checked.  Groups of any size are compared in tiles.
    """
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    signed = [(x ^ (1 << 63)) - (1 << 63) for x in (p | q for p, q in combinations(masks, 2))]
    value = F.col(column)
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                     for i, m in enumerate(signed)])
    met = prints.select(column).distinct().select(F.explode(keys).alias("k"), F.col(column).alias("item")) \
                .select("k.pair", "k.bits", "item")
    return tiles(met, ["pair", "bits"], "item", TILE).select("left", "right").mapInArrow(
        lambda batches: _links(batches, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, max_bits: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links, itself included.
    Equal fingerprints are compared once, whatever the number of copies.  Null
    and empty texts have fingerprint zero and link like any other; rows with a
    null id keep a null id and take part with their text.
    """
    prints = cut(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words).alias("bits")))
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("low"))
    reached = components(link_fingerprints(groups, "bits", max_bits))
    placed = groups.join(reached, groups.bits == reached.node, "left").select(
        "bits", "low", F.coalesce("component_id", "bits").alias("part"))
    lowest = placed.groupBy("part").agg(F.min("low").alias("component_id"))
    ids = placed.join(lowest, "part").select("bits", "component_id")
    return prints.join(ids, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
