"""Byte-pair encoding and decoding with a deterministic automaton over tokens.

The automaton reads tokens and accepts exactly the token sequences that the merge
rules produce. It starts with one state per base symbol and every arc present. The
gadget of a merge ``(u, v) -> w`` removes the arc ``v`` from the state of ``u`` and
adds a state for ``w``: arcs into it lie wherever ``u`` could be read at that moment,
arcs out of it are those that ``v`` had. Copying arcs would take the square of the
vocabulary, so a state keeps a reference to the state it was copied from and the time
of the copy; an arc is settled by following these once, then kept in a table.

Every prefix of a word has one accepted path, so encoding walks the word once from
left to right. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.llm.vocabulary import Memo, Vocabulary, byte_alphabet, slices

_START = -1
_NEVER = 2**62


class MergeAutomaton:
    def __init__(self, vocabulary: Vocabulary):
        ids, suffix = vocabulary.ids, vocabulary.suffix
        size = max(ids.values()) + 1
        self._made, self._left, self._right = [-1] * size, [-1] * size, [-1] * size
        self._removed: dict[tuple[int, int], int] = {}
        self._arcs: dict[tuple[int, int], bool] = {}
        # Labels of the states in the text, apart for tokens inside and at the end of a word.
        inner = {char: ids[char] for char in byte_alphabet() if char in ids}
        final = {char: ids[char + suffix] for char in byte_alphabet() if char + suffix in ids} if suffix else inner
        text = {state: char for labels in (inner, final) for char, state in labels.items()}
        ends = set(final.values()) if suffix else set()
        for time, (a, b) in enumerate(vocabulary.merges):
            u, v, w = ids[a], ids[b], ids[a + b]
            if u in ends or not self._open(u, v, 2 * time):
                continue  # no text leads to this pair
            self._removed[u, v] = time
            self._made[w], self._left[w], self._right[w] = time, u, v
            text[w] = text[u] + text[v]
            (final if v in ends else inner)[text[w]] = w
            if v in ends:
                ends.add(w)
        self._inner, self._final = inner, final
        # How far the tokens with the same first two characters reach.
        self._reach: dict[str, int] = {}
        for label in text.values():
            self._reach[label[:2]] = max(len(label), self._reach.get(label[:2], 1))
        self._arcs.clear()

    def _open(self, state: int, token: int, until: int = _NEVER) -> bool:
        """Whether the token can be read in the state, by the gadgets made before ``until``."""
        made, removed = self._made, self._removed
        while True:
            time = removed.get((state, token))
            if time is not None and 2 * time < until:
                return False
            if made[state] > made[token]:
                until, state = min(until, 2 * made[state]), self._right[state]
            elif made[token] >= 0:
                # The gadget removes its arc before it copies the arcs into the new state.
                until, token = min(until, 2 * made[token] + 1), self._left[token]
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """The tokens on the accepted path that spells the word.

        Long arcs are tried first. Each place in the word has one state at most, so a
        place from which no path leads on is never tried again.
        """
        size, inner, final, reach, arcs = len(word), self._inner, self._final, self._reach, self._arcs
        path, starts, dead = [], [], set()
        here, i = _START, 0
        j = min(size, reach.get(word[:2], 1))
        while i < size:
            while j > i:
                token = (inner if j < size else final).get(word[i:j])
                if token is not None and j not in dead:
                    if here == _START:
                        break
                    arc = arcs.get((here, token))
                    if arc is None:
                        arc = arcs[here, token] = self._open(here, token)
                    if arc:
                        break
                j -= 1
            if j > i:
                path.append(token)
                starts.append(i)
                here, i = token, j
                j = min(size, i + reach.get(word[i : i + 2], 1))
            else:
                dead.add(i)
                path.pop()
                j, i = i - 1, starts.pop()
                here = path[-1] if path else _START
        if len(arcs) > 200_000:
            arcs.clear()
        return path


class Coder:
    """Ids and decoded text of whole texts; pieces that come again are looked up."""

    def __init__(self, text: str):
        self._vocabulary = Vocabulary(text)
        if not self._vocabulary.decodes_plainly or not self._vocabulary.suffix:
            raise ValueError("the vocabulary must mark word ends and have no decoder of its own")
        automaton = MergeAutomaton(self._vocabulary)
        self._labels = {i: label for label, i in (self._vocabulary.ids | self._vocabulary.special).items()}
        self._by_word = Memo(lambda words: [self._packed(automaton.encode(word)) for word in words])
        self._by_piece = Memo(self._pieces)

    @staticmethod
    def _packed(path: list[int]) -> bytes:
        return np.array(path, dtype=np.int32).tobytes()

    def _pieces(self, pieces: list[str]) -> Iterator[bytes]:
        split = [self._vocabulary.words(piece) for piece in pieces]
        coded = self._by_word.learn(split)
        return (b"".join(map(coded.__getitem__, words)) for words in split)

    def __call__(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
        # Words never hold white space; cutting at spaces and line ends leaves the rest to the splitter.
        cut = [
            [segment if i % 2 else segment.replace("\n", " ").split(" ") for i, segment in enumerate(parts)]
            for parts in map(self._vocabulary.segments, texts)
        ]
        known = self._by_piece.learn(pieces for parts in cut for pieces in parts[::2])
        for parts in cut:
            coded = []
            for i, pieces in enumerate(parts):
                coded += [self._packed([self._vocabulary.special[pieces]])] if i % 2 else map(known.__getitem__, pieces)
            ids = np.frombuffer(b"".join(coded), dtype=np.int32)
            yield ids, " ".join(map(self._labels.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=1)
def _coder(vocabulary: str) -> Coder:
    """One coder for all tasks of a process, so that they share what it has learnt."""
    return Coder(vocabulary)


def encode_and_decode(text: Column, vocabulary: str) -> Column:
    """Each whole text's token ids and the text decoded from them: struct<ids: array<int>, decoded: string>.

    ``vocabulary`` is the JSON text of a tokenizer whose tokens mark word ends. Null and
    empty texts, and texts of white space alone, have no ids and decode to the empty text.
    """

    @F.pandas_udf("ids array<int>, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _coder(vocabulary)
        for batch in batches:
            for texts in slices(batch):  # results leave in small batches, which bounds the memory for long texts
                ids, decoded = zip(*coder(texts), strict=True)
                yield pd.DataFrame({"ids": ids, "decoded": decoded})

    return code(text)
