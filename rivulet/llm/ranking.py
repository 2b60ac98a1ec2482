"""Ranked lexical search: the best documents of a corpus for each item of a query set.

The corpus is indexed in shards.  A shard holds, for every term that the items
use, the documents with the term (a posting list) and how often it stands there.
A search looks at intervals of a shard's documents: over each posting list a
sparse table answers which posting of a range has the greatest impact, and the
sum of these answers bounds every score in the interval.  The interval with the
highest bound is split at its document of greatest impact, which is scored
exactly, until no interval left can beat the documents found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rivulet.session import run_dir

BLOCK_BYTES = 16 << 20  # item text that is sent to the executors at once; more items take several passes
SHARD_BYTES = 8 << 20   # document text whose postings are searched together
AT_ONCE = 128           # intervals split in one step
SALTS = 256             # groups in which an item's finds are ranked before they meet

# ASCII bytes but letters and digits separate terms; A-Z become a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(_TERM_BYTES).split()


def term_weight(docs: int, having: int) -> int:
    """Weight of a term that ``having`` of ``docs`` documents hold."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * having + 1)))


class Shard:
    """Posting lists with the impact of each posting, and range-maximum tables over them.

    ``terms`` are ascending; the list of the i-th one ends before posting
    ``ends[i]``.  ``places`` are positions of documents, ascending in each list.
    """

    def __init__(self, terms: np.ndarray, ends: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        self.terms, self.ends, self.places, self.impacts = terms, ends, places, impacts
        self.starts = np.r_[0, ends[:-1]] if len(ends) else ends
        lengths = ends - self.starts
        self.docs = int(places.max()) + 1 if len(places) else 0
        self.keys = np.repeat(np.arange(len(terms)), lengths) * self.docs + places
        # tables[k][i]: the posting of greatest impact among the 2**k from i on.
        self.tables = [np.arange(len(places), dtype="i4")]
        while len(places) and 2 << len(self.tables) - 1 <= lengths.max():
            last, step = self.tables[-1], 1 << len(self.tables) - 1
            other = np.r_[last[step:], last[-step:]]
            self.tables.append(np.where(impacts[last] >= impacts[other], last, other))
        self.tables = np.stack(self.tables)

    def greatest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting of greatest impact in each range ``first`` to ``end`` (exclusive, not empty)."""
        level = np.frexp(end - first)[1] - 1
        a, b = self.tables[level, first], self.tables[level, end - (1 << level)]
        return np.where(self.impacts[a] >= self.impacts[b], a, b)

    def best(self, terms: np.ndarray, times: np.ndarray, top: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """``scores, places`` of the ``top`` documents for a query that holds ``terms``, each ``times`` over.

        Highest first, equal ones by place; only scores of ``floor`` or more are looked for.
        """
        row = np.searchsorted(self.terms, terms)
        there = row < len(self.terms)
        there[there] = self.terms[row[there]] == terms[there]
        row, times = row[there], times[there]
        scores = places = np.empty(0, "i8")
        if not len(row):
            return scores, places
        first, end, low = self.starts[row][None], self.ends[row][None], np.zeros(1, "i8")
        bound, split = self._bounds(first, end, times)
        while len(bound):
            pick = np.argpartition(-bound, AT_ONCE - 1)[:AT_ONCE] if len(bound) > AT_ONCE else np.arange(len(bound))
            doc = self.places[split[pick]]
            at = np.searchsorted(self.keys, row * self.docs + doc[:, None])
            held = at < end[pick]
            held[held] = self.places[at[held]] == np.broadcast_to(doc[:, None], at.shape)[held]
            gain = np.where(held, self.impacts[np.minimum(at, len(self.places) - 1)], 0) @ times
            scores, places = np.r_[scores, gain], np.r_[places, doc]
            order = np.lexsort((places, -scores))[:top]
            scores, places = scores[order], places[order]
            parts_first = np.concatenate([first[pick], at + held])
            parts_end = np.concatenate([at, end[pick]])
            new, new_split = self._bounds(parts_first, parts_end, times)
            rest = np.ones(len(bound), bool)
            rest[pick] = False
            first, end = np.concatenate([first[rest], parts_first]), np.concatenate([end[rest], parts_end])
            low = np.r_[low[rest], low[pick], doc + 1]
            bound, split = np.r_[bound[rest], new], np.r_[split[rest], new_split]
            open_ = bound >= floor
            if len(scores) == top:
                open_ &= (bound > scores[-1]) | (bound == scores[-1]) & (low < places[-1])
            first, end, low, bound, split = first[open_], end[open_], low[open_], bound[open_], split[open_]
        enough = scores >= floor
        return scores[enough], places[enough]

    def _bounds(self, first: np.ndarray, end: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum of the greatest impacts of all lists in each interval, and the posting with the greatest of them."""
        most, posting = np.zeros(first.shape, "i8"), np.zeros(first.shape, "i8")
        some = end > first
        posting[some] = self.greatest(first[some], end[some])
        most[some] = self.impacts[posting[some]]
        most *= times
        return most.sum(1), posting[np.arange(len(most)), most.argmax(1)]


def _index(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """One row per shard: its documents and the posting lists of the vocabulary's terms, numbered from 0."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(shared.value)}.get
        ids, sizes, hits, held, schema = [], [], [], 0, None

        def shard() -> pa.RecordBatch:
            order = np.asarray(pc.sort_indices(pa.array(ids, kind_), null_placement="at_start"))
            place = np.empty(len(order), "i8")
            place[order] = np.arange(len(order))
            terms = np.concatenate(hits)
            keys, times = np.unique(terms * len(ids) + np.repeat(place, [len(h) for h in hits]), return_counts=True)
            found, counts = np.unique(keys // len(ids), return_counts=True)
            row = {"doc_ids": [ids[i] for i in order], "sizes": np.array(sizes)[order], "n_docs": np.count_nonzero(sizes),
                   "n_terms": sum(sizes), "terms": found, "counts": counts, "places": keys % len(ids), "times": times}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            kind_ = batch.schema.field("doc_id").type
            longs = pa.list_(pa.int64())
            schema = schema or pa.schema([("doc_ids", pa.list_(kind_)), ("sizes", longs), ("n_docs", pa.int64()), (
                "n_terms", pa.int64()), ("terms", longs), ("counts", longs), ("places", longs), ("times", longs)])
            for one, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                content = text.as_py()
                words = terms_of(content)
                numbers = np.fromiter(map(number, words, repeat(-1)), "i8", len(words))
                ids.append(one)
                sizes.append(len(words))
                hits.append(numbers[numbers >= 0])
                held += len(content or b"")
                if held >= SHARD_BYTES:
                    yield shard()
                    ids, sizes, hits, held = [], [], [], 0
        if ids:
            yield shard()

    return docs.mapInArrow(shards, f"doc_ids array<{kind}>, sizes array<long>, n_docs long, n_terms long, terms array<long>, "
                                   "counts array<long>, places array<long>, times array<long>")


def _search(index: DataFrame, items: list[tuple[object, dict[int, int]]], top: int, item_kind: DataType) -> DataFrame:
    """``item_id, item, doc_id, score``: the best documents of each shard for each item, by its place in ``items``."""
    spark = index.sparkSession
    docs, total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    having = index.select(F.explode(F.map_from_arrays("terms", "counts")).alias("term", "n")).groupBy("term").agg(F.sum("n"))
    weights = {term: term_weight(docs, n) for term, n in having.collect()}  # no more than the items' terms
    queries = [(item, np.array(sorted(terms)), np.array([terms[t] for t in sorted(terms)])) for item, terms in items]
    shared = spark.sparkContext.broadcast((weights, queries))
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        kept = [np.empty(0, "i8")] * len(queries)  # the best scores of this task so far
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1)
                part = lambda name: row.column(name).flatten()
                terms, counts, places, times, sizes = (np.asarray(part(n)) for n in ("terms", "counts", "places", "times", "sizes"))
                length = 100 - 25 + 25 * sizes * docs // max(total, 1)
                weight = np.repeat(np.array([weights[t] for t in terms.tolist()], "i8"), counts)
                shard = Shard(terms, np.cumsum(counts), places,
                              weight * (1_000_000_000 * times // (1000 * times + 12 * length[places])))
                found = []
                for n, (_, wanted, often) in enumerate(queries):
                    floor = max(1, kept[n][-1]) if len(kept[n]) == top else 1
                    scores, where = shard.best(wanted, often, top, floor)
                    kept[n] = -np.sort(-np.r_[kept[n], scores])[:top]
                    found.append((np.full(len(scores), n), where, scores))
                which, where, scores = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([queries[n][0] for n in which], item_type), pa.array(which, pa.int32()),
                     part("doc_ids").take(pa.array(where)), pa.array(scores, pa.int64())],
                    ["item_id", "item", "doc_id", "score"])

    item_type = to_arrow_type(item_kind)
    return index.mapInArrow(find, f"item_id {item_kind.simpleString()}, item int, doc_id {kind}, score long")


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The items and their terms, as many at a time as the executors are to hold."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        terms = terms_of(text)
        if terms:
            block.append((item, terms))
            size += len(text)
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, top: int = 20, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents for each item, with a score above 0.

    A term weighs more the fewer documents hold it; its share of a score grows
    with its occurrences in the document and shrinks with the document's length.
    An item's repeated terms count as often as they stand there.  Equal scores
    are ranked by ascending document id, null ids first.

    Null texts and texts without letters or digits have no terms: such documents
    are never found, such items find nothing.  Rows of equal id are documents,
    or items, of their own.  The items are the query set; blocks of bounded size
    are sent to the executors, one after another.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("binary").alias("text"))
    item_kind, doc_kind = items.schema["item_id"].dataType, docs.schema["doc_id"].dataType
    found = None
    for block in _blocks(items):
        vocabulary = sorted({term for _, terms in block for term in terms})
        number = {term: i for i, term in enumerate(vocabulary)}
        path = run_dir(spark, "ranking")
        _index(docs, vocabulary).write.parquet(f"{path}/index")
        counted = [(item, Counter(number[t] for t in terms)) for item, terms in block]
        hits = _search(spark.read.parquet(f"{path}/index"), counted, top, item_kind)
        # Each task finds up to `top` documents for an item; they are ranked in groups first.
        rank = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id"))
        few = (hits.withColumn("salt", F.spark_partition_id() % SALTS)
                   .withColumn("rank", rank("item", "salt")).where(F.col("rank") <= top)
                   .withColumn("rank", rank("item")).where(F.col("rank") <= top))
        few.select("item_id", "rank", "doc_id", "score").write.parquet(f"{path}/found")
        part = spark.read.parquet(f"{path}/found")
        found = part if found is None else found.union(part)
    return found if found is not None else spark.createDataFrame(
        [], f"item_id {item_kind.simpleString()}, rank int, doc_id {doc_kind.simpleString()}, score long")
