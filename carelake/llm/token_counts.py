"""Token counts of whole texts by merging many words at once.

Words not met before are laid end to end in one array of symbols. In each round
every word finds the lowest rank among its neighbouring pairs, all occurrences of
that pair merge at the same time, and finished words leave the array. What counts
in the end is how many symbols of a word survive.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.llm.vocabulary import Memo, Vocabulary, byte_alphabet, slices, spaced_pieces

_NO_RANK = np.int32(2**31 - 1)


class RaggedMerger:
    """Merge rules as sorted arrays, applied to batches of words."""

    def __init__(self, vocabulary: Vocabulary):
        ids, merges = vocabulary.ids, vocabulary.merges
        left, right = (np.array([ids[m[side]] for m in merges], dtype=np.uint64) for side in (0, 1))
        pairs = left << np.uint64(32) | right
        self._order = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._order]
        self._merged = np.array([ids[a + b] for a, b in merges], dtype=np.uint32)
        alphabet = byte_alphabet()
        self._symbols = np.zeros(512, dtype=np.uint32)
        self._symbols[[ord(char) for char in alphabet]] = [ids[char] for char in alphabet]
        # Two neighbouring characters that no token holds side by side never end up in one token.
        self._touching = np.zeros((512, 512), dtype=bool)
        for a, b in merges:
            self._touching[ord(a[-1]), ord(b[0])] = True

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.uint64) << np.uint64(32) | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._order[at], _NO_RANK)

    def count(self, words: list[str]) -> np.ndarray:
        """How many symbols of each word survive all merges."""
        totals = np.zeros(len(words), dtype=np.int64)
        chars = np.frombuffer("".join(words).encode("utf-16-le"), dtype=np.uint16)
        if not len(chars):
            return totals
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        starts = np.ones(len(chars), dtype=bool)
        starts[1:] = (word[1:] != word[:-1]) | ~self._touching[chars[:-1], chars[1:]]
        symbols, run = self._symbols[chars], np.cumsum(starts) - 1
        owner = word[starts]
        ranks = np.full(len(symbols), _NO_RANK)
        inside = np.flatnonzero(run[:-1] == run[1:])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
            sizes = np.diff(np.r_[first, len(run)])
            lowest = np.minimum.reduceat(ranks, first)
            done = lowest == _NO_RANK
            if done.any():
                totals += np.bincount(owner[run[first[done]]], weights=sizes[done], minlength=len(words)).astype(np.int64)
                stay = np.repeat(~done, sizes)
                symbols, run, ranks = symbols[stay], run[stay], ranks[stay]
                sizes, lowest = sizes[~done], lowest[~done]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # Equal symbols in a row offer overlapping pairs: from the left, every other one merges.
            breaks = np.r_[True, np.diff(at) != 1]
            place = np.arange(len(at)) - np.flatnonzero(breaks)[np.cumsum(breaks) - 1]
            at = at[place % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            stay = np.ones(len(symbols), dtype=bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))
            symbols, run, ranks = symbols[stay], run[stay], ranks[stay]
            near = np.zeros(len(symbols), dtype=bool)
            near[at] = True
            near[at[at > 0] - 1] = True
            changed = np.flatnonzero(near)
            following = np.minimum(changed + 1, len(symbols) - 1)
            paired = (run[changed] == run[following]) & (changed != following)
            ranks[changed] = _NO_RANK
            changed, following = changed[paired], following[paired]
            ranks[changed] = self._ranks(symbols[changed], symbols[following])
        return totals


class TokenCounter:
    """Token counts of texts; pieces of text that come again are looked up."""

    def __init__(self, text: str):
        self._vocabulary = Vocabulary(text)
        merger = RaggedMerger(self._vocabulary)
        self._by_word = Memo(lambda words: merger.count(words).tolist())
        self._by_piece = Memo(lambda pieces: self._count([" " + piece for piece in pieces]), limit=100_000_000)

    def _count(self, pieces: list[str]) -> list[int]:
        split = [self._vocabulary.words(piece) for piece in pieces]
        counts = self._by_word.learn(split)
        return [sum(map(counts.__getitem__, words)) for words in split]

    def __call__(self, texts: list[str]) -> list[int]:
        segments = [self._vocabulary.segments(text) for text in texts]
        pieces = [[spaced_pieces(segment) for segment in parts[::2]] for parts in segments]
        counts = self._by_piece.learn(rest for parts in pieces for _, rest in parts)
        first = iter(self._count([lead for parts in pieces for lead, _ in parts]))
        return [
            len(cut) // 2 + sum(next(first) + sum(map(counts.__getitem__, rest)) for _, rest in parts)
            for cut, parts in zip(segments, pieces, strict=True)
        ]


@functools.lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    """One counter for all tasks of a process, so that they share what it has learnt."""
    return TokenCounter(vocabulary)


def token_count(text: Column, vocabulary: str) -> Column:
    """The number of tokens of each whole text (long), special tokens inside texts included.

    ``vocabulary`` is the JSON text of a byte-level tokenizer. Null and empty texts have 0 tokens.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(vocabulary)
        for batch in batches:
            yield pd.Series([n for texts in slices(batch) for n in counter(texts)], dtype="int64")

    return count(text)
