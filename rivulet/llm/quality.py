"""Quality scores from random-indexing word vectors and a small neural network.

A word's vector is the sum of fixed random vectors of the words around it.  A
text is the average of its words' vectors; a network with one hidden layer
turns it into a probability, which a temperature calibrates.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.workers import kept

WIDTH = 64  # numbers in a vector
MARKS = 6  # of them that are not zero in a word's own random vector
AROUND = 2  # words on either side that count as context
KNOWN = 5  # training texts that a word must occur in to have a vector of its own
HIDDEN = 32
AGAIN = " again"  # stands for a repeated word
NEUTRAL = 8  # words without a vector added to each text
BLOCK = 1 << 16  # words whose vectors are added up at once
REMEMBERED = 200_000  # words a Python worker remembers before it starts afresh

_words = re.compile(r"\w+|[^\w\s]+").findall


def shape(word: str) -> str:
    """What stands for a word too rare to have a vector: its letter case, digits or signs, and rough length."""
    kind = "9" if word.isdigit() else "A" if word.isupper() else "Aa" if word[:1].isupper() else \
        "a" if word.isalpha() else "a9" if word.isalnum() else "."
    return f" {kind}{min(len(word) // 4, 4)}"


def _mark(word: str) -> np.ndarray:
    """The word's own random vector: a few ones and minus ones, the same on every machine."""
    rng = np.random.default_rng(crc32(word.encode()))
    vector = np.zeros(WIDTH, "f4")
    vector[rng.permutation(WIDTH)[:MARKS]] = rng.choice([-1, 1], MARKS)
    return vector


class Vectors(dict):
    """Row of each word in a table of vectors; a word without one takes the row of its shape."""

    def __init__(self, rows: dict[str, int], table: np.ndarray):
        super().__init__(rows)
        self.rows, self.table = rows, table

    def __missing__(self, word: str) -> int:
        row = self[word] = self.rows.get(shape(word), len(self.table) - 1)
        return row

    def place(self, words: list[str]) -> np.ndarray:
        """Rows of a text's words; one that repeats the word before it, or the one before that, takes row 0."""
        rows = np.fromiter(map(self.__getitem__, words), "i4", len(words))
        for back in (1, 2):
            rows[back:][np.fromiter(map(eq, words, words[back:]), bool, max(0, len(words) - back))] = 0
        return rows

    def pool(self, text: str) -> np.ndarray:
        """The average vector of a text's words, with some empty ones so that a very short text stays near zero."""
        if len(self) > REMEMBERED:
            self.clear()
            self.update(self.rows)
        rows = self.place(_words(text))
        total = sum(self.table[rows[i:i + BLOCK]].sum(0) for i in range(0, len(rows), BLOCK))
        return total / (len(rows) + NEUTRAL) + np.zeros(WIDTH)


def learn_vectors(texts: list[str]) -> Vectors:
    """Sum up, for each word and each shape, the random vectors of the words around it."""
    split = [_words(t) for t in texts]
    seen = Counter(w for words in split for w in set(words))
    names = [AGAIN, *sorted({shape(w) for w in seen}), *sorted(w for w, n in seen.items() if n >= KNOWN)]
    vectors = Vectors({name: i for i, name in enumerate(names)}, np.zeros((len(names), WIDTH), "f4"))
    marks = np.array([_mark(name) for name in names])
    for words in split:
        rows = vectors.place(words)
        shapes = np.array([vectors.rows[shape(w)] for w in words], "i4")
        for off in range(1, AROUND + 1):
            _add(vectors.table, np.r_[rows[:-off], rows[off:]], marks[np.r_[rows[off:], rows[:-off]]])
        _add(vectors.table, shapes[1:], marks[rows[:-1]])  # a known word tells about its shape, too
    vectors.table /= np.maximum(np.linalg.norm(vectors.table, axis=1, keepdims=True), 1e-6)
    return vectors


def _add(table: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
    """Add each vector to its row of the table."""
    if len(rows):
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(rows[order]) > 0])
        table[rows[order][first]] += np.add.reduceat(vectors[order], first)


class Network:
    """Two layers: pooled vector to hidden units to the logit of good quality."""

    def __init__(self, layers: list[np.ndarray], temperature: float = 1.0):
        self.layers, self.temperature = layers, temperature

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, shift, second, bias = self.layers
        return (np.tanh(pooled @ first + shift) @ second + bias) / self.temperature

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled), -30, 30)))


def learn_network(pooled: np.ndarray, labels: np.ndarray, updates: int = 1500, seed: int = 0) -> Network:
    """Fit the network on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(seed)
    share = float(labels.mean()) if len(labels) else 0.5
    layers = [rng.normal(0, 0.5, (WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if not len(labels) or not 0 < share < 1:
        layers[3] += 6 * (2 * share - 1)
        return Network(layers)
    rest = rng.permutation(len(labels)) % 5 == 0
    x, y = pooled[~rest], labels[~rest]
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    for step in range(1, updates + 1):
        rows = rng.integers(len(x), size=128)
        hidden = np.tanh(x[rows] @ layers[0] + layers[1])
        off = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y[rows]) / len(rows)
        back = off[:, None] * layers[2] * (1 - hidden ** 2)
        for p, (m, v), g in zip(layers, state, (x[rows].T @ back, back.sum(0), hidden.T @ off, off.sum(keepdims=True))):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    network = Network(layers)
    raw, truth = network.logits(pooled[rest]), 2 * labels[rest] - 1
    loss = lambda t: float(np.logaddexp(0, -truth * raw / t).sum())
    network.temperature = min(np.geomspace(0.5, 8, 41), key=loss)
    return network


def train(texts: list[str], labels: list[int]) -> tuple[Vectors, Network]:
    """Word vectors and network from labelled texts; without both labels every text scores alike."""
    vectors = learn_vectors(texts)
    pooled = np.array([vectors.pool(t) for t in texts]).reshape(-1, WIDTH)
    return vectors, learn_network(pooled, np.array(labels, float))


def score(spark: SparkSession, text: Column, model: tuple[Vectors, Network]) -> Column:
    """Quality of a text column from 0 to 1; null and empty texts score as the zero vector."""
    vectors, network = model
    shared = spark.sparkContext.broadcast((vectors.rows, vectors.table, network))
    name = "quality " + hashlib.sha256(vectors.table.tobytes() + network.layers[0].tobytes()).hexdigest()

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows, table, judge = shared.value
        own = kept(name, lambda: Vectors(rows, table))
        for texts in batches:
            pooled = np.array([own.pool(t) for t in texts]).reshape(-1, WIDTH)
            yield pd.Series(judge.score(pooled), dtype="float64")
    return of(F.coalesce(text, F.lit("")))
