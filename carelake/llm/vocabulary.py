"""Tokenizer files: splitting texts the way the tokenizer's own library does.

A vocabulary is the JSON text of a byte-pair tokenizer. It travels to the tasks
as text, so executors need no file of it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

from tokenizers import Tokenizer

# A single space between two visible characters always starts a new word, so texts can be cut there.
_CUT = re.compile(r" (?<=\S )(?=\S)")

# Texts of ASCII characters and the accented letters of Latin-1 are split here, by the patterns of the two
# supported families. No Unicode version or normal form treats these characters differently.
_PLAIN = re.compile(r"[\x00-\x7FÀ-ÖØ-öø-ÿ]*")
_SPACED_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\sA-Za-z0-9À-ÖØ-öø-ÿ]+|\s+(?!\S)|\s+", re.ASCII
)
_BARE_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+", re.ASCII)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the code points from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = iter(range(256, 512))
    return [chr(byte if byte in visible else next(moved)) for byte in range(256)]


class Vocabulary:
    """A tokenizer file, with the splitting into words that comes before the merges.

    Words are strings over the byte alphabet. Pieces with other than plain Latin characters
    go through the library's own normaliser and splitter, so its Unicode tables decide.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        self.library = Tokenizer.from_str(text)
        self.library.no_truncation()
        self.library.no_padding()
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.suffix: str = spec["model"]["end_of_word_suffix"] or ""
        self.decodes_plainly = spec["decoder"] is None
        added = spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.special = {t["content"]: t["id"] for t in added}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if added else None
        self._lower = self.library.normalizer is not None
        self._pattern = _BARE_WORDS if self._lower else _SPACED_WORDS
        self._to_alphabet = dict(enumerate(byte_alphabet()))

    def segments(self, text: str) -> list[str]:
        """The text cut at special tokens, which stand at the odd places."""
        return self._special.split(text) if self._special and "<" in text else [text]

    def plain_words(self, text: str) -> list[str] | None:
        """The words of a text of plain Latin characters as they stand there; None for other texts."""
        if _PLAIN.fullmatch(text):
            return self._pattern.findall(text.lower() if self._lower else text)
        return None

    def in_alphabet(self, word: str) -> str:
        """A plain word over the byte alphabet."""
        return (word if word.isascii() else word.encode().decode("latin-1")).translate(self._to_alphabet)

    def words(self, piece: str) -> list[str]:
        """The words of a piece of text, over the byte alphabet."""
        if (found := self.plain_words(piece)) is not None:
            return [self.in_alphabet(word) for word in found]
        if self._lower:
            piece = self.library.normalizer.normalize_str(piece)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(piece)]


def spaced_pieces(segment: str) -> tuple[str, list[str]]:
    """The first piece of a segment, and the later ones without the space that leads each."""
    first, *rest = _CUT.split(segment)
    return first, rest


class Memo:
    """Results by key, worked out for many new keys at once.

    A result is taken to need some 150 bytes and a few more for each character of its key. When the results
    hold ``limit`` bytes they become the older half: those asked for again move on, and the rest goes the next time.
    """

    def __init__(self, solve: Callable[[list], Iterable], limit: int = 48_000_000):
        self._solve, self._limit = solve, limit
        self._known: dict = {}
        self._older: dict = {}
        self._held = 0

    def learn(self, lists: Iterable[list]) -> dict:
        """A dictionary with the results of at least all keys in the lists."""
        wanted = set().union(*lists)
        if self._held > self._limit:
            self._older, self._known, self._held = self._known, {}, 0
        missing = wanted.difference(self._known)
        new = [key for key in missing if key not in self._older]
        # A set's intersection with a dictionary would go through all of the dictionary.
        self._known.update([(key, self._older[key]) for key in missing if key in self._older])
        self._known.update(zip(new, self._solve(new), strict=True))
        self._held += 150 * len(missing) + 3 * sum(map(len, missing))
        return self._known


def slices(texts: Iterable[str | None], size: int = 1_000_000) -> Iterator[list[str]]:
    """Whole texts in turn, in lists of about ``size`` characters; null counts as empty."""
    held, length = [], 0
    for text in texts:
        held.append(text or "")
        length += len(held[-1])
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held
