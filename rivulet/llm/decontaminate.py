"""Benchmark contamination: verbatim benchmark passages found through suffix arrays of the documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.suffixes import suffix_array
from rivulet.session import run_dir

# Benchmark text that is sent to the executors at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32 << 20
# Document text whose suffixes are sorted together.
SHARD_BYTES = 8 << 20

# Every ASCII byte but letters and digits separates words; A-Z become a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


class Windows:
    """The word windows of benchmark items, as numbers, by window length."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.names = [name for name, _ in items]
        self.ids: dict[bytes, int] = {}
        found: dict[int, list] = {}
        for item, (_, text) in enumerate(items):
            ids = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            n = min(window, len(ids))
            for at in range(len(ids) - n + 1 if n else 0):
                found.setdefault(n, []).append((item, at, ids[at:at + n]))
        self.by_length = {n: (np.array([i for i, _, _ in rows]), np.array([at for _, at, _ in rows]),
                              np.array([ids for _, _, ids in rows])) for n, rows in found.items()}

    def search(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """``positions, items, item offsets, length`` of every window that occurs in ``symbols``.

        0 in ``symbols`` stands for a word outside the benchmark or the end of a document.
        """
        stops = np.r_[np.flatnonzero(symbols == 0), len(symbols)]
        room = np.repeat(stops, np.diff(np.r_[-1, stops]))[:len(symbols)] - np.arange(len(symbols))
        for n, (items, offsets, windows) in self.by_length.items():
            at = np.flatnonzero(room >= n)
            if not len(at):
                continue
            order, _ = suffix_array(symbols, at, 1, n)
            low = self._bound(symbols, order, windows, False)
            high = self._bound(symbols, order, windows, True)
            times = high - low
            which = np.repeat(np.arange(len(items)), times)
            spot = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + low[which]
            yield order[spot], items[which], offsets[which], n

    @staticmethod
    def _bound(symbols: np.ndarray, order: np.ndarray, windows: np.ndarray, after: bool) -> np.ndarray:
        """For each window, how many suffixes in ``order`` sort before it (or up to it)."""
        low, high = np.zeros(len(windows), "i8"), np.full(len(windows), len(order))
        rows, cols = np.arange(len(windows)), np.arange(windows.shape[1])
        while (open_ := low < high).any():
            middle = (low + high) // 2
            there = symbols[order[np.minimum(middle, len(order) - 1)][:, None] + cols]
            first = np.argmax(there != windows, axis=1)
            a, b = there[rows, first], windows[rows, first]
            left = (a <= b if after else a < b) & open_
            low = np.where(left, middle + 1, low)
            high = np.where(open_ & ~left, middle, high)
        return low


def _maximal(doc: np.ndarray, at: np.ndarray, item: np.ndarray, offset: np.ndarray, n: int) -> np.ndarray:
    """Rows ``doc, start, item, offset, length``: windows that follow each other in both texts become one match."""
    order = np.lexsort((at, at - offset, item, doc))
    doc, at, item, offset = doc[order], at[order], item[order], offset[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1)
                | (offset[1:] != offset[:-1] + 1)]
    first = np.flatnonzero(new)
    length = np.diff(np.r_[first, len(at)]) + n - 1
    return np.stack([doc[first], at[first], item[first], offset[first], length], 1)


def _scan(texts: list[bytes], windows: Windows) -> pd.DataFrame:
    """Word count and matches of each text of one shard."""
    number = windows.ids.get
    symbols, counts = [], []
    for text in texts:
        words = words_of(text)
        counts.append(len(words))
        symbols.append(np.array([*map(number, words, (0,) * len(words)), 0], "i4"))
    starts = np.cumsum([0, *(len(s) for s in symbols)])
    rows = [np.empty((0, 5), "i8")]
    for at, item, offset, n in windows.search(np.concatenate(symbols) if symbols else np.empty(0, "i4")):
        doc = np.searchsorted(starts, at, "right") - 1
        if len(at):
            rows.append(_maximal(doc, at - starts[doc], item, offset, n))
    found = np.concatenate(rows)
    found = found[np.lexsort((found[:, 4], found[:, 2], found[:, 1], found[:, 0]))]
    cut = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
    each = [found[a:b] for a, b in zip(cut, cut[1:])]
    return pd.DataFrame({
        "n_words": np.array(counts, "i8"), "items": [[windows.names[i] for i in m[:, 2]] for m in each],
        "starts": [m[:, 1] for m in each], "offsets": [m[:, 3] for m in each], "lengths": [m[:, 4] for m in each]})


def _shards(texts: pd.Series) -> Iterator[list[bytes]]:
    shard, size = [], 0
    for text in texts:
        if shard and size + len(text) > SHARD_BYTES:
            yield shard
            shard, size = [], 0
        shard.append(text)
        size += len(text)
    if shard:
        yield shard


def _pass(docs: DataFrame, text: Column, items: list, window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf("n_words long, items array<string>, starts array<long>, offsets array<long>, lengths array<long>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = Windows(shared.value, window)
        for texts in batches:
            parts = [_scan(shard, windows) for shard in _shards(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else _scan([], windows)
    return docs.withColumn("_scan", scan(F.coalesce(text.cast("binary"), F.lit(b""))))


def _blocks(benchmark: DataFrame) -> Iterator[list]:
    block, size = [], 0
    for name, text in benchmark.toLocalIterator():
        block.append((name, bytes(text or b"")))
        size += len(text or b"")
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13, doc_id: str = "doc_id",
                      text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, matches`` for every row of ``docs``.

    A match is a run of at least ``window`` words that a benchmark item holds
    too; an item with fewer words matches as a whole.  ``matches`` lists the
    longest ones with their place: ``item`` (its id as text), ``start`` and
    ``offset`` (first word in the document and in the item, from 0) and
    ``length``.  ``n_hit`` counts the document's words inside any match.

    Null and empty texts have no words and match nothing; repeated items match
    each.  The benchmark is the query set: it is read in blocks of bounded
    size, and each block is searched in the suffix arrays of all documents.
    With more than one block, the documents are stored once with a number for each row, by which what the
    blocks find is put together.
    """
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(0).cast("long").alias("row"))
    blocks = list(_blocks(items))
    if len(blocks) > 1:
        path = run_dir(docs.sparkSession, "searched")
        rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
        rows = docs.sparkSession.read.parquet(path)
    scans = [_pass(rows, F.col("text"), block, window)
             .select("row", "doc_id", "_scan.n_words", F.arrays_zip(
                 F.col("_scan.starts").alias("start"), F.col("_scan.lengths").alias("length"),
                 F.col("_scan.items").alias("item"), F.col("_scan.offsets").alias("offset")).alias("matches"))
             for block in blocks]
    found = scans[0]
    if len(scans) > 1:
        for more in scans[1:]:
            found = found.union(more)
        found = found.groupBy("row", "doc_id").agg(F.max("n_words").alias("n_words"), F.array_sort(
            F.flatten(F.collect_list("matches"))).alias("matches"))
    covered = F.aggregate("matches", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
                          lambda seen, m: F.struct(
                              (seen.n + F.greatest(F.lit(0), m.start + m.length - F.greatest(seen.upto, m.start)))
                              .cast("long").alias("n"),
                              F.greatest(seen.upto, m.start + m.length).cast("long").alias("upto")), lambda seen: seen.n)
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "matches")
