"""Near-duplicate vectors through product quantisation.

Vectors are filed in inverted lists around coarse centroids, and what remains
of them is coded subspace by subspace.  A query looks into the lists nearest
to it, estimates distances by table lookup from the codes, and compares what
comes close by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import components, cut
from rivulet.llm.tiles import spanning

SAMPLE = 20_000  # vectors that the centroids and codes are fitted on
LIST = 500  # vectors a list is meant to hold
MOST_LISTS = 1024
PARTS = 8  # subspaces
CODES = 64  # code words in each
TILE = 2048  # vectors on either side that are compared at once
ROUNDING = 1e-9  # by which an estimated cosine may be off besides the coding error


def _nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centers.T - (centers ** 2).sum(1) / 2, 1)


def _kmeans(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centers = x[rng.choice(len(x), k, replace=False)].copy()
    for _ in range(rounds):
        home = _nearest(x, centers)
        order = np.argsort(home, kind="stable")
        own, first = np.unique(home[order], return_index=True)
        centers[own] = np.add.reduceat(x[order], first) / np.diff(np.r_[first, len(x)])[:, None]
    return centers


@dataclass
class Index:
    """Coarse centroids, and code words of each subspace for what is left of a vector without its centroid."""

    lists: np.ndarray
    words: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, lists: int, seed: int = 0) -> Index:
        """Fit on unit vectors; subspaces are equal slices, the last padded with zeros."""
        rng = np.random.default_rng(seed)
        coarse = _kmeans(x, min(lists, len(x)), rng)
        rest = Index._parts(x - coarse[_nearest(x, coarse)])
        return Index(coarse, np.array([_kmeans(rest[:, i], min(CODES, len(x)), rng) for i in range(PARTS)]))

    @staticmethod
    def _parts(x: np.ndarray) -> np.ndarray:
        width = -(-x.shape[1] // PARTS)
        return np.pad(x, ((0, 0), (0, width * PARTS - x.shape[1]))).reshape(len(x), PARTS, width)

    def probes(self, x: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each vector, its own first."""
        close = (self.lists ** 2).sum(1) / 2 - x @ self.lists.T
        return np.argsort(close, 1, kind="stable")[:, :n]

    def codes(self, x: np.ndarray, home: int) -> np.ndarray:
        rest = self._parts(x - self.lists[home])
        return np.stack([_nearest(rest[:, i], self.words[i]) for i in range(PARTS)], 1)

    def errors(self, x: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """How far each vector lies from what its codes stand for: no estimated cosine is off by more."""
        rest = self._parts(x - self.lists[home]) - self.words[np.arange(PARTS), codes]
        return np.sqrt((rest ** 2).sum((1, 2)))

    def estimate(self, queries: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """Cosine of each query with each coded vector of a list, by table lookup."""
        tables = np.einsum("qpw,pcw->pqc", self._parts(queries), self.words)
        return (queries @ self.lists[home])[:, None] + sum(table[:, codes[:, i]] for i, table in enumerate(tables))


def _matrix(column: pa.ListScalar | pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype("f8")


def _compare(batches: Iterator[pa.RecordBatch], index: Index, least: float) -> Iterator[pa.RecordBatch]:
    """For each tile: ``a, a, links`` of every vector, and ``a, b, 0`` for links that connect the same vectors as all.

    A pair that is also met with its sides swapped counts only where the query
    has the smaller id, and each pair counts for both its ends.
    """
    width = index.lists.shape[1]
    for batch in batches:
        rows = [np.empty((0, 3), "i8")]
        for home, left, right in zip(batch.column("list").to_pylist(), batch.column("left"), batch.column("right")):
            q, x = left.values, right.values
            ids, own = (v.field("id").to_numpy(zero_copy_only=False) for v in (q, x))
            raw, there = (_matrix(v.field("vector"), width) for v in (q, x))
            queries, stored = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (raw, there))
            codes = index.codes(stored, home)
            near = index.estimate(queries, codes, home) + index.errors(stored, codes, home) >= least - ROUNDING
            some, other = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            exact = queries[some] @ stored[other].T >= least
            near = near[np.ix_(some, other)] & exact & (ids[some][:, None] != own[other])
            homes = q.field("lists").flatten().to_numpy().reshape(len(ids), -1)[some, 0]
            probed = x.field("lists").flatten().to_numpy().reshape(len(own), -1)[other]
            swapped = np.zeros((len(index.lists), len(other)), bool)
            swapped[probed.T, np.arange(len(other))] = True
            near &= ~swapped[homes] | (ids[some][:, None] < own[other])
            for ends, pairs, partners in ((ids[some], near, x.field("copies").to_numpy()[other]),
                                          (own[other], near.T, q.field("copies").to_numpy()[some])):
                links = pairs @ partners
                rows.append(np.stack([ends, ends, links], 1)[links > 0])
            edges = spanning(near, ids[some], own[other])
            rows.append(np.c_[edges, np.zeros(len(edges), "i8")])
        out = np.concatenate(rows)
        yield pa.RecordBatch.from_arrays([pa.array(out[:, i]) for i in range(3)], ["a", "b", "links"])


def _usable(vector: Column) -> Column:
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda v: v != 0), F.lit(False))


def _links(classes: DataFrame, width: int, total: int, least: float, probes: int) -> DataFrame:
    """Links ``a, b, links`` between ``total`` different vectors of length ``width``."""
    spark = classes.sparkSession
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()
    x = np.array([r.vector for r in sample])
    index = Index.fit(x / np.linalg.norm(x, axis=1, keepdims=True), int(min(MOST_LISTS, -(-total // LIST))))
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        v = np.stack(vectors.to_list()).astype("f8") if len(vectors) else np.empty((0, width))
        return pd.Series(list(shared.value.probes(v / np.linalg.norm(v, axis=1, keepdims=True), probes)), dtype=object)

    filed = cut(classes.withColumn("lists", nearest("vector")))
    member = lambda lists: F.struct("id", "vector", "copies", lists.alias("lists")).alias("member")
    stored = filed.select("grp", F.get("lists", F.lit(0)).alias("list"), member(F.col("lists")))
    asking = filed.select("grp", F.explode("lists").alias("list"), member(F.slice("lists", 1, 1)))
    size = lambda side, name: side.groupBy("grp", "list").agg(F.ceil(F.count("*") / TILE).cast("int").alias(name))
    sizes = size(stored, "rows").join(size(asking, "asks"), ["grp", "list"])

    def dealt(side: DataFrame, own: str, other: str, name: str) -> DataFrame:
        """Each member in its chunk, once for every chunk of the other side."""
        chunk = F.pmod(F.xxhash64("member.id"), F.col(own)).cast("int").alias(own)
        return (side.join(sizes, ["grp", "list"])
                    .select("grp", "list", "member", chunk, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))
                    .groupBy("grp", "list", "rows", "asks").agg(F.collect_list("member").alias(name)))

    tiles = dealt(asking, "asks", "rows", "left").join(dealt(stored, "rows", "asks", "right"), ["grp", "list", "rows", "asks"])
    return cut(tiles.select("list", "left", "right").mapInArrow(
        lambda batches: _compare(batches, shared.value, least), "a long, b long, links long"))


def near_vectors(rows: DataFrame, least: float = 0.93, probes: int = 16, vec_id: str = "vec_id",
                 vector: str = "embedding", group: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors of equal, non-null ``group`` link when their cosine is ``least`` or
    more.  ``component_id`` is the smallest id reachable, and that row is kept.
    Rows whose vector or group is null, and zero vectors or such with null or
    infinite parts, link with nothing.  Vectors of different length never link.
    Ids should be distinct.

    Equal vectors are compared once.  Centroids and codes are fitted on at most
    :data:`SAMPLE` vectors, but every vector is filed and every vector is a
    query; links are missed only where a partner lies in none of the ``probes``
    nearest lists.  Large lists are compared tile by tile.
    """
    all_ = rows.select(F.col(vec_id).alias("vec_id"), F.col(group).alias("grp"),
                       F.transform(F.col(vector), lambda v: v.cast("double") + 0.0).alias("vector"))
    good = all_.where(F.col("grp").isNotNull() & F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    classes = cut(good.groupBy("grp", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    # Vectors of different length never link, so each length has an index of its own.
    found = None
    for width, total in sorted(classes.groupBy(F.size("vector")).count().collect()):
        more = _links(classes.where(F.size("vector") == width), width, total, least, probes)
        found = more if found is None else found.union(more)
    if found is None:
        return all_.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "id")
    placed = (classes.join(links, "id", "left").join(components(found.select("a", "b")).withColumnRenamed("node", "id"), "id", "left")
                     .select("grp", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                             F.coalesce("component_id", "id").alias("component_id")))
    usable = F.when(F.col("vec_id").isNotNull() & _usable(F.col("vector")), F.col("vector"))
    return (all_.withColumn("vector", usable).join(placed, ["grp", "vector"], "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id"))
                .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
