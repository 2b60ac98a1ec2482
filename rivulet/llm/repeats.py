"""Removing repeated passages with suffix arrays.

A passage of ``length`` bytes that also starts earlier, in the same document
or in one with a smaller id, is removed.  Every window of that many bytes
belongs to an anchor, the least hash of the 16-byte strings inside it, so equal
windows meet in one shard whatever documents they come from.  In a shard only
stretches whose anchor occurs again are looked at: their suffixes are sorted,
common prefixes of neighbours are taken by Kasai's method, and all but the
earliest of equal windows are marked.

A phrase shorter than a window may be the anchor of very many different
stretches.  Those are cut again by longer strings, at last window by window,
so that only windows that can be equal still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.suffixes import suffix_array

ANCHOR = 16
BATCH_BYTES = 8 << 20  # text that a task cuts into stretches at once
SHARD_BYTES = 24 << 20  # text that one shard is meant to gather the stretches of
ARRAY_BYTES = 1 << 20  # text in one suffix array
HOT_BYTES = 1 << 20  # text of different stretches from which an anchor is cut again
PIECE, SAMPLE = 4096, 64  # one in SAMPLE pieces of PIECE bytes is looked at to find such anchors


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, the first byte highest."""
    word = text.astype("u8")
    for shift in (1, 2, 4):
        word = word[:-shift] << np.uint64(8 * shift) | word[shift:]
    return word


def anchors(text: np.ndarray, length: int, string: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """First window and hash of each stretch: a run of windows that share the place of their anchor.

    The anchor is the string of ``string`` bytes with the least hash.
    """
    if len(text) < length:
        return np.empty(0, int), np.empty(0, "u8")
    own, known = _words(text), 8
    while known < string:
        step = min(known, string - known)
        own = own[:-step] * np.uint64(0x9E3779B97F4A7C15) ^ own[step:] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7)
        own, known = (own ^ own >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9), known + step
    # The upper half of the hash decides, then the place, which the lower half holds.
    low = np.uint64((1 << 31) - 1)
    least = own & ~low | np.arange(len(own), dtype="u8")
    span, width = length - string + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    place = (np.minimum(least[:len(least) - (span - width)], least[span - width:]) & low).astype("i8")
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return first, own[place[first]]


def stretches(text: bytes, length: int, hot: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, end of the windows and anchor of each stretch.

    Stretches with an anchor in ``hot[0]`` are cut again by strings half-way to
    a whole window, and those with one in ``hot[1]`` into single windows.
    """
    strings = [ANCHOR, (ANCHOR + length) // 2, length]
    first, value = anchors(np.frombuffer(text, np.uint8), length)
    end = np.r_[first[1:], max(len(text) - length + 1, 0)][:len(first)]
    for string, again in zip(strings[1:], hot):
        which = np.isin(value, again)
        if not which.any():
            break
        parts = [(first[~which], end[~which], value[~which])]
        for a, b in zip(first[which].tolist(), end[which].tolist()):
            inner, own = anchors(np.frombuffer(text, np.uint8, b - a + length - 1, a), length, string)
            parts.append((inner + a, np.r_[inner[1:], b - a] + a, own))
        first, end, value = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(first)
        first, end, value = first[order], end[order], value[order]
    return first, end, value


def _pack(anchor: list[int], doc: list[int], start: list[int], texts: list[bytes]) -> bytes:
    head = np.array([anchor, doc, start, [len(t) for t in texts]], "u8")
    return zstandard.compress(len(texts).to_bytes(8, "little") + head.tobytes() + b"".join(texts), 3)


def _unpack(blob: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = zstandard.decompress(blob)
    n = int.from_bytes(data[:8], "little")
    return np.frombuffer(data, "u8", 4 * n, 8).reshape(4, n), np.frombuffer(data, np.uint8, offset=8 + 32 * n)


def _stretches(docs: list[tuple[int, bytes]], length: int, shards: int, hot: list[np.ndarray]) -> pa.RecordBatch:
    """The documents' stretches, packed by shard; one that repeats an earlier stretch here goes without its text."""
    seen: set[bytes] = set()
    packs: list[tuple[list, list, list, list]] = [([], [], [], []) for _ in range(shards)]
    done: list[tuple[int, int, int]] = []
    for doc, text in sorted(set(docs)):  # a row that stands twice is one document
        for start, end, value in zip(*(x.tolist() for x in stretches(text, length, hot))):
            part = text[start:end + length - 1]
            if part in seen:
                if done and done[-1][0] == doc and done[-1][2] >= start:
                    done[-1] = (doc, done[-1][1], end + length - 1)
                else:
                    done.append((doc, start, end + length - 1))
                continue
            seen.add(part)
            for column, item in zip(packs[value % shards], (value, doc, start, part)):
                column.append(item)
    full = [i for i, pack in enumerate(packs) if pack[0]]
    marks = np.array(done, "i8").reshape(-1, 3)
    return pa.RecordBatch.from_arrays([
        pa.array([*full, *([-1] if done else [])], pa.int32()),
        pa.array([*(_pack(*packs[i]) for i in full), *([zstandard.compress(marks.tobytes(), 1)] if done else [])], pa.binary())],
        ["shard", "pack"])


def _cut_documents(batches: Iterator[pa.RecordBatch], length: int, shards: int,
                   hot: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    docs, size = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            docs.append((doc, text.as_py()))
            size += len(docs[-1][1])
            if size >= BATCH_BYTES:
                yield _stretches(docs, length, shards, hot)
                docs, size = [], 0
    if docs:
        yield _stretches(docs, length, shards, hot)


def _sampled(batches: Iterator[pa.RecordBatch], length: int, hot: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(value, xxhash.xxh64_intdigest(text[a:b + length - 1]), b - a) for text in batch.column(0).to_pylist()
                for a, b, value in zip(*(x.tolist() for x in stretches(text, length, hot)))]
        columns = np.array(rows, "u8").reshape(-1, 3).view("i8")
        yield pa.RecordBatch.from_arrays([pa.array(columns[:, i]) for i in range(3)], ["anchor", "digest", "windows"])


def hot_anchors(rows: DataFrame, length: int) -> tuple[list[np.ndarray], int]:
    """Anchors to cut again, as :func:`stretches` takes them, and about how many windows will stand alone.

    They are found in a sample of the column ``text``, which decides only where
    windows meet, not which are found.  Equal stretches count once.
    """
    starts = F.sequence(F.lit(0), F.floor((F.octet_length("text") - 1) / PIECE))
    taken = F.filter(starts, lambda i: F.pmod(F.xxhash64("doc_id", i), F.lit(SAMPLE)) == 0)
    pieces = rows.select("text", F.explode(taken).alias("i")).select(
        F.substring("text", (F.col("i") * PIECE + 1).cast("int"), F.lit(PIECE + length - 1)).alias("text"))
    hot: list[np.ndarray] = []
    alone = 0
    for _ in range(2):
        seen = pieces.mapInArrow(lambda batches, hot=tuple(hot): _sampled(batches, length, hot),
                                 "anchor long, digest long, windows long").distinct()
        found = (seen.groupBy("anchor").agg(F.sum("windows").alias("windows"), F.count("*").alias("n"))
                     .where((F.col("windows") + F.col("n") * (length - 1)) * SAMPLE >= HOT_BYTES).collect())
        if not found:
            break
        hot.append(np.array([r.anchor for r in found], "i8").view("u8"))
        alone = sum(r.windows for r in found) * SAMPLE
    return hot, alone if len(hot) == 2 else 0


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in ``order``, how many bytes (up to ``most``) it shares with the one before it.

    Kasai's method: one byte further on in the text, a suffix shares at most one
    byte less with the suffix that follows its old neighbour, if that stands
    before it.  All stretches (``counts`` suffixes from ``starts``) advance side
    by side.
    """
    rank = np.full(len(text) + 1, len(order))  # what is no suffix here stands last
    rank[order] = np.arange(len(order))
    shared = np.zeros(len(text) + 1, int)
    by_length = np.argsort(-counts, kind="stable")
    starts, counts = starts[by_length], counts[by_length]
    now, after = np.zeros(len(starts), int), np.full(len(starts), len(text))
    for step in range(int(counts[0]) if len(counts) else 0):
        live = np.searchsorted(-counts, -step, "left")
        at = starts[:live] + step
        now = np.where(rank[after[:live]] < rank[at], np.maximum(now[:live] - 1, 0), 0)
        other = np.where(rank[at] > 0, order[rank[at] - 1], len(text))
        grow = np.flatnonzero((other < len(text)) & (now < most))
        while len(grow):
            grow = grow[text[at[grow] + now[grow]] == text[other[grow] + now[grow]]]
            now[grow] += 1
            grow = grow[now[grow] < most]
        shared[at] = now
        after = np.minimum(other + 1, len(text))
    return shared[order]


def _again(doc: np.ndarray, start: np.ndarray, sizes: np.ndarray, text: np.ndarray, length: int,
           sorted_before: list[np.ndarray]) -> np.ndarray:
    """``doc, start, end`` of windows that occur before, in these stretches or in arrays sorted before.

    Stretches stand in the order of their places; the array of this one is added to ``sorted_before``.
    """
    begins, counts = np.cumsum(sizes) - sizes, sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[owner]
    order, _ = suffix_array(_words(np.r_[text, np.zeros(7, np.uint8)]), at, 8, length)
    new = common_prefixes(text, order, begins, counts, length) < length
    if len(new):
        new[0] = True
    where = np.searchsorted(begins, order, "right") - 1
    places = np.stack([doc[where], start[where] + order - begins[where]])
    repeat = ~new  # equal suffixes stand by place, so the first of each group is the earliest
    if sorted_before is not None:
        heads = order[new]
        table = np.ones((len(heads), length + 1), np.uint8)  # the last byte keeps zeros at the end
        table[:, :-1] = text[heads[:, None] + np.arange(length)]
        table = table.reshape(-1).view(f"S{length + 1}")
        group = np.cumsum(new) - 1
        for earlier in sorted_before:
            found = np.minimum(np.searchsorted(earlier, table), len(earlier) - 1)
            repeat |= (earlier[found] == table)[group]
        sorted_before.append(table)
    return np.stack([places[0][repeat], places[1][repeat], places[1][repeat] + length], 1)


def _runs(marks: np.ndarray) -> np.ndarray:
    """Join marks that touch or overlap."""
    if not len(marks):
        return marks.reshape(0, 3)
    marks = marks[np.lexsort((marks[:, 1], marks[:, 0]))]
    # Ends only count within their document: lift each document above the one before.
    lift = np.cumsum(np.r_[0, marks[1:, 0] != marks[:-1, 0]]) * (int(marks[:, 2].max()) + 1)
    upto = np.maximum.accumulate(marks[:, 2] + lift)
    first = np.flatnonzero(np.r_[True, marks[1:, 1] + lift[1:] > upto[:-1]])
    last = np.r_[first[1:], len(marks)] - 1
    return np.stack([marks[first, 0], marks[first, 1], upto[last] - lift[last]], 1)


def repeated_in_shard(packs: list[bytes], length: int) -> np.ndarray:
    """``doc, start, end`` of all bytes of a shard's stretches that stand in a window seen before."""
    parts = [_unpack(p) for p in packs]
    heads = np.concatenate([h for h, _ in parts], 1)
    offsets = np.concatenate([np.cumsum(h[3].astype("i8")) - h[3].astype("i8") + base for (h, _), base in
                              zip(parts, np.cumsum([0, *(len(t) for _, t in parts[:-1])]))])
    text = np.concatenate([t for _, t in parts])
    del parts
    order = np.lexsort((heads[2], heads[1].astype("i8"), heads[0]))
    # A row that stands twice brings the same places twice; they are one place, not a repeat.
    order = order[np.r_[True, (heads[:, order[1:]] != heads[:, order[:-1]]).any(0)][:len(order)]]
    value = heads[0][order]
    same = value[1:] == value[:-1]
    order = order[np.r_[False, same] | np.r_[same, False]]
    value, doc, start, size = (heads[i][order].astype("i8" if i else "u8") for i in range(4))
    marks, seen, keep = [], set(), []
    for i, (at, n) in enumerate(zip(offsets[order].tolist(), size.tolist())):
        part = text[at:at + n].tobytes()
        if part in seen:
            marks.append((doc[i], start[i], start[i] + n))
        else:
            seen.add(part)
            keep.append(i)
    out = [np.array(marks, "i8").reshape(-1, 3)]
    del seen
    keep = np.array(keep, int)
    value, doc, start, size, at = value[keep], doc[keep], start[keep], size[keep], offsets[order][keep]
    # Whole anchors go into one array as long as they fit; the arrays of a larger one are merged by binary search.
    groups = np.flatnonzero(np.r_[True, value[1:] != value[:-1]]) if len(value) else np.empty(0, int)
    groups = [(a, b) for a, b in zip(groups, [*groups[1:], len(value)]) if b - a > 1]
    todo: list[np.ndarray] = []
    held = 0

    def sort(rows: np.ndarray, before: list | None) -> None:
        own = np.concatenate([text[at[i]:at[i] + size[i]] for i in rows])
        out.append(_again(doc[rows], start[rows], size[rows], own, length, before))

    for a, b in groups:
        rows, weight = np.arange(a, b), int(size[a:b].sum())
        if weight > ARRAY_BYTES:
            before: list[np.ndarray] = []
            for some in np.split(rows, np.flatnonzero(np.diff(np.cumsum(size[a:b]) // ARRAY_BYTES)) + 1):
                sort(some, before)
            continue
        if held + weight > ARRAY_BYTES and todo:
            sort(np.concatenate(todo), None)
            todo, held = [], 0
        todo.append(rows)
        held += weight
    if todo:
        sort(np.concatenate(todo), None)
    return _runs(np.concatenate(out))


def repeated_passages(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, starts, ends``: the byte ranges of each document that repeat an earlier passage.

    Ranges may touch and overlap; documents without any are not listed, so
    null, empty and short texts are not.  "Earlier" means a smaller id, or the
    same document further up; ids are whole numbers.  Rows equal in id and text are
    one document; different texts should have different ids.  Rows with a null id are left out.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")) \
               .where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    hot, alone = hot_anchors(rows, length)
    # Elsewhere stretches hold about three times the text, a window that stands alone holds all its bytes.
    shards = max(1, -(-(total + alone * length // 3) // SHARD_BYTES))
    packs = rows.mapInArrow(lambda batches: _cut_documents(batches, length, shards, hot), "shard int, pack binary")
    # What a task has settled by itself needs no company: it is spread over the other shards.
    dealt = packs.withColumn("key", F.when(F.col("shard") < 0, -1 - F.pmod(F.xxhash64("pack"), F.lit(shards)).cast("int"))
                             .otherwise(F.col("shard")))

    def find(group: pd.DataFrame) -> pd.DataFrame:
        if group["shard"].iloc[0] < 0:
            marks = np.concatenate([np.frombuffer(zstandard.decompress(p), "i8").reshape(-1, 3) for p in group["pack"]])
        else:
            marks = repeated_in_shard(list(group["pack"]), length)
        return pd.DataFrame(marks, columns=["doc_id", "start", "end"])
    found = dealt.groupBy("key").applyInPandas(find, "doc_id long, start long, end long")
    return found.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def without_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` holds the bytes that are left (a cut may fall inside a character),
    ``n_spans`` counts the gaps.  Null texts count as empty.  A row that stands twice keeps the
    same bytes in both places.
    """
    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def remove(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, starts, ends):
            marks = np.stack([np.zeros(len(first), "i8"), first, last], 1) if first is not None else np.empty((0, 3), "i8")
            runs = _runs(marks)[:, 1:].tolist()
            kept = b"".join(text[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(text)]))
            rows.append((len(text) - len(kept), len(runs), kept))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    return (own.join(repeated_passages(docs, length, doc_id, text), "doc_id", "left")
               .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), remove("text", "starts", "ends").alias("r"))
               .select("doc_id", "n_bytes", "r.n_removed", "r.n_spans", "r.kept"))
