"""Token counts of a unigram vocabulary by a Viterbi pass that keeps counts only.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; the pass keeps, for each position, the best score of a path to it
and the number of pieces on that path.  No segmentation is built.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.workers import Remembered, kept

SPACE = "▁"  # stands for a space inside pieces
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the worst piece


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, without control, unknown and byte entries."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class Counter:
    """Number of pieces on the best path; those of words seen lately are remembered."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.seen = Remembered(self.pieces_of)
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        # Where no piece runs on into a following space, a space after another
        # character starts a new word, and words can be counted one by one.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s:.+)").findall

    def pieces_of(self, word: str) -> int:
        n = len(word)
        score, count = [0.0] + [None] * n, [0] * (n + 1)
        ends: list[list] = [[] for _ in range(n)]
        for end, match in self.matches.iter(word):
            ends[end].append(match)
        for end in range(1, n + 1):
            best = None
            length = 0
            for length, gain in ends[end - 1]:  # longest first: it wins a tie
                total = score[end - length] + gain
                if best is None or total > best:
                    best, count[end] = total, count[end - length] + 1
            if length != 1:
                total = score[end - 1] + self.unknown
                if best is None or total > best:
                    best, count[end] = total, count[end - 1] + len(word[end - 1].encode())
            score[end] = best
        return count[n]

    def count(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.seen.__getitem__, self.words(SPACE + text.replace(" ", SPACE))))


def count_tokens(spark: SparkSession, text: Column, pieces: list[tuple[str, float]]) -> Column:
    """Number of tokens of each text under a unigram vocabulary; null and empty texts have none.

    A space is put before the text, as such tokenizers do.  The path with the
    highest sum of scores counts; among equals the one whose last piece is
    longest.  A character outside the vocabulary counts one token per UTF-8
    byte.  ``pieces`` is a fixed vocabulary, sent to every executor once.
    """
    shared = spark.sparkContext.broadcast(pieces)
    name = "unigram " + hashlib.sha256(repr(pieces).encode()).hexdigest()

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = kept(name, lambda: Counter(shared.value))
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")
    return of(F.coalesce(text, F.lit("")))
