"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character. The
Viterbi recursion carries the best score and its number of pieces per position, nothing
else. Scores add up in the same order, and ties go the same way, as in the usual unigram
tokenizers: the piece that starts first wins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakestrata.llm.wordpieces import UnitStore

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: A run of spaces and the word behind it.
SPACED_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


class UnigramCounter:
    """Counts pieces for (piece, score) pairs. With `byte_fallback`, a character outside
    the vocabulary counts as its UTF-8 bytes; else a run of such characters is one piece."""

    def __init__(self, vocabulary: Iterable[tuple[str, float]], byte_fallback: bool = True):
        self.automaton = ahocorasick.Automaton()
        scores = dict(vocabulary)
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.known = {p for p in scores if len(p) == 1}
        self.byte_fallback = byte_fallback
        self.neighbours = {p[i : i + 2] for p in scores for i in range(len(p) - 1)}
        self.words = UnitStore(self._count)
        self.phrases = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in scores)

    def _count(self, word: str) -> int:
        """Counts add up where a word can be cut between characters that no piece holds side
        by side, such as a word and a mark behind it."""
        if self.byte_fallback and len(word) > 1:
            line_end = word.find("\n")
            at = len(word) - 1 if line_end < 0 else max(line_end, 1)
            if word[at - 1 : at + 1] not in self.neighbours:
                return self.words[word[:at]] + self.words[word[at:]]
        return self._best(word)

    def _best(self, word: str) -> int:
        if not self.known.issuperset(word):
            return self._count_with_unknown(word)
        best = [0.0] + [-math.inf] * len(word)
        pieces = [0] * (len(word) + 1)
        for end, (length, score) in self.automaton.iter(word):  # by end, then longest first
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], pieces[end + 1] = total, pieces[end + 1 - length] + 1
        return pieces[-1]

    def _count_with_unknown(self, word: str) -> int:
        best = [0.0] + [-math.inf] * len(word)
        pieces = [0] * (len(word) + 1)
        in_unknown = [False] * (len(word) + 1)
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)
        for end, char in enumerate(word, 1):
            for length, score in ends[end - 1]:
                if (total := best[end - length] + score) > best[end]:
                    best[end], pieces[end], in_unknown[end] = total, pieces[end - length] + 1, False
            if char not in self.known and (total := best[end - 1] + self.unknown) > best[end]:
                new = len(char.encode("utf-8", "surrogatepass")) if self.byte_fallback else int(not in_unknown[end - 1])
                best[end], pieces[end], in_unknown[end] = total, pieces[end - 1] + new, True
        return pieces[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text, which starts with a space if it has none there. Words are
        counted apart with all spaces before them, unless pieces reach from word to word."""
        if not text:
            return 0
        if self.phrases or "  " in text or SPACE in text:
            spaced = text.replace(" ", SPACE)
            spaced = spaced if spaced[0] == SPACE else SPACE + spaced
            return self._best(spaced) if self.phrases else sum([self.words[w] for w in SPACED_WORD.findall(spaced)])
        words = text.split(" ")
        return sum([self.words[SPACE + w] for w in (words if words[0] else words[1:])])


@lru_cache(maxsize=2)
def piece_file_counter(path: str) -> UnigramCounter:
    """Counter for the normal pieces of a sentencepiece file.

    A file of merge ranks has no probabilities; there the r-th piece gets -ln(r + 1), by
    Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    normal = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = all(model.get_score(i).is_integer() for i in normal)
    scores = [-math.log(n + 2) if ranked else model.get_score(i) for n, i in enumerate(normal)]
    return UnigramCounter([(model.id_to_piece(i), s) for i, s in zip(normal, scores)])


def token_count(text: Column, path: str) -> Column:
    """Number of unigram pieces of each whole text, NULL and empty texts 0."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = piece_file_counter(path)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)
