"""Toxicity scores from subword embeddings and a linear softmax, trained together.

A word is the bag of its character n-grams, so a misspelled word still shares
most of its vectors with the usual spelling.  The vectors of the words in a
stretch of text are averaged and classified; a text is as toxic as its worst
stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.workers import kept

BUCKETS = 1 << 14  # n-grams share this many vectors
LENGTHS = (3, 4, 5)
WIDTH = 8  # numbers in a vector
STRETCH = 40  # words that are averaged; a repeated word counts once
NEUTRAL = 16  # words without effect added to each stretch, so that one word alone decides little
GAIN = 30.0  # averages are small; this brings them to a scale that trains fast
REMEMBERED = 500_000  # words a Python worker remembers before it starts afresh

# ASCII letters and digits in lower case and all other characters' bytes stay; the rest separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                 for b in range(256))


def stretches(text: bytes) -> list[set[bytes]]:
    """Distinct words of each stretch; stretches overlap by half, so that no passage is cut in two."""
    words, half = text.translate(_LETTERS).split(), STRETCH // 2
    return [set(words[i:i + STRETCH]) for i in range(0, max(1, len(words) - half), half)]


def buckets(word: bytes) -> list[int]:
    """The vectors that a word is made of, one for each n-gram; spaces mark its ends."""
    marked = b" " + word + b" "
    return [crc32(marked[i:i + n]) % BUCKETS for n in LENGTHS for i in range(len(marked) - n + 1)]


class Model(dict):
    """What each word adds to the logit of its stretch: its vector times the softmax weights."""

    def __init__(self, weights: np.ndarray, bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias
        self.of = weights.tolist().__getitem__

    def __missing__(self, word: bytes) -> float:
        own = buckets(word)
        self[word] = mean = sum(map(self.of, own)) / len(own)
        return mean

    def logit(self, stretch: set[bytes]) -> float:
        return GAIN * sum(map(self.__getitem__, stretch)) / (len(stretch) + NEUTRAL) + self.bias

    def score(self, text: bytes) -> float:
        """Probability that the worst stretch is toxic."""
        if len(self) > REMEMBERED:
            self.clear()
        return float(1 / (1 + np.exp(-max(map(self.logit, stretches(text))))))


def train(texts: list[bytes], labels: list[int], updates: int = 300, seed: int = 0) -> Model:
    """Fit vectors and softmax weights together on labelled texts.

    Each update takes one stretch of each of 128 texts: at first any, later,
    for toxic texts always and for clean ones every other time, the one that
    the model finds worst.  Vectors start near zero and decay, so n-grams
    without evidence stay neutral.  Without both labels the model scores every
    text alike.
    """
    rng = np.random.default_rng(seed)
    share = float(np.mean(labels)) if labels else 0.0
    if not 0 < share < 1:
        return Model(np.zeros(BUCKETS), 6.0 * (2 * share - 1))
    numbers: dict[bytes, int] = {}
    parts = [[np.array([numbers.setdefault(w, len(numbers)) for w in sorted(p)], int) for p in stretches(t)] for t in texts]
    codes = [np.array(buckets(w)) for w in numbers]
    sizes = np.array([len(c) for c in codes])
    flat, starts = np.concatenate(codes), np.cumsum(sizes) - sizes
    vectors = rng.normal(0, 0.001, (BUCKETS, WIDTH)).astype("f4")
    softmax = rng.normal(0, 0.5, (WIDTH, 2)).astype("f4")
    bias = np.zeros(2, "f4")
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, softmax, bias)]
    truth = np.eye(2, dtype="f4")[np.array(labels)]

    def bag(own: np.ndarray) -> np.ndarray:
        """The weight of each bucket's vector in the average of a stretch."""
        if not len(own):
            return np.zeros(BUCKETS)
        share = np.repeat(1 / sizes[own], sizes[own]) / (len(own) + NEUTRAL)
        return np.bincount(np.concatenate([codes[w] for w in own]), share, BUCKETS)

    for step in range(1, updates + 1):
        if step % 25 == 1:
            effect = np.add.reduceat((vectors @ (softmax[:, 1] - softmax[:, 0]))[flat], starts) / sizes
            worst = [p[int(np.argmax([effect[own].sum() / (len(own) + NEUTRAL) for own in p]))] for p in parts]
        rows = rng.choice(len(texts), min(len(texts), 128), replace=False)
        chosen = [worst[i] if step > updates // 4 and (labels[i] or rng.random() < 0.5)
                  else parts[i][rng.integers(len(parts[i]))] for i in rows]
        bags = np.array([bag(own) for own in chosen], "f4") * GAIN
        mean = bags @ vectors
        logits = mean @ softmax + bias
        guess = np.exp(logits - logits.max(1, keepdims=True))
        error = (guess / guess.sum(1, keepdims=True) - truth[rows]) / len(rows)
        for p, (m, v), g in zip((vectors, softmax, bias), state,
                                (bags.T @ (error @ softmax.T), mean.T @ error, error.sum(0))):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p *= 0.998
            p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-4)
    # The worst of many stretches scores higher than a single one: set slope and
    # offset so that the scores of whole texts fit their labels.
    model = Model(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))
    top = np.array([max(map(model.logit, stretches(t))) for t in texts])
    slope, offset, target = 1.0, 0.0, np.array(labels)
    for _ in range(500):
        off = 1 / (1 + np.exp(-(slope * top + offset))) - target
        slope -= 0.2 * float((off * top).mean()) / max(1.0, float((top ** 2).mean()))
        offset -= 0.5 * float(off.mean())
    return Model(model.weights * slope, model.bias * slope + offset)


def score(spark: SparkSession, text: Column, model: Model) -> Column:
    """Toxicity of a text column from 0 to 1; null and empty texts have no words and score the bias alone."""
    shared = spark.sparkContext.broadcast((model.weights, model.bias))
    name = "toxicity " + hashlib.sha256(model.weights.tobytes() + str(model.bias).encode()).hexdigest()

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = kept(name, lambda: Model(*shared.value))
        for texts in batches:
            yield pd.Series([own.score(t) for t in texts], dtype="float64")
    return of(F.coalesce(text.cast("binary"), F.lit(b"")))
