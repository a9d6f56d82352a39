"""Finding benchmark passages in a corpus, reworded ones included, by latent semantic retrieval.

Passages are weighted by how rare their words are and projected on the leading singular directions of the
corpus and the benchmark together. Corpus passages that lie close to a benchmark item there, or to a passage
of a long one, are candidates. The longest common subsequence of words, and a check that the item's answer is
there, decide. Word-for-word copies are looked up by hash and need neither.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.repeats import RollingHash, mixed
from carelake.llm.sums import summed

_CHUNK = 16
#: An item of which this share is there in order is a copy, with or without its answer.
_COMPLETE = 0.9
_SLICE = 64
_PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(), (string.ascii_lowercase + " " * len(string.punctuation)).encode()
)
#: Scripts without spaces between words: Han and kana; Thai, Lao, Burmese and Khmer letters with their signs; East Asian punctuation.
_UNSPACED = re.compile(
    r"([\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
    r"|[\u0e40-\u0e44\u0ec0-\u0ec4]?[\u0e01-\u0e2e\u0e81-\u0eae\u1000-\u102a\u1780-\u17b3]"
    r"[\u0e2f-\u0e3a\u0e45-\u0e4e\u0eaf-\u0ebd\u0ec8-\u0ece\u102b-\u103e\u17b4-\u17d3]*)"
    r"|[\u3000-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
)


def _spaced(text: str) -> str:
    """The text with spaces around the letters of scripts that have none between words."""
    try:
        text.encode("latin-1")  # much faster than the pattern, which has nothing to split here
    except UnicodeEncodeError:
        return _UNSPACED.sub(r" \1 ", text)
    return text


def plain_words(text: str | None) -> list[bytes]:
    """Words in ASCII lower case without punctuation, letters in scripts without spaces; null counts as empty."""
    return _spaced(text or "").encode().translate(_PLAIN).split()


def _letters(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """Where each text begins and the last ends, and all texts in UTF-8; a slice of an array keeps the others in its buffers."""
    _, offsets, letters = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return ends - ends[0], bytes(letters[ends[0] : ends[-1]] if letters else b"")


def word_numbers(texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The place in ``known`` of every word that :func:`plain_words` finds, and where each text's words begin and the last end.

    Words that aren't known share the number after the last.
    """
    texts = texts.cast(pa.string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    ends, letters = _letters(texts)
    if (np.frombuffer(letters, np.uint8) > 0xC3).any():  # beyond Latin-1
        ends, letters = _letters(pa.array(map(_spaced, texts.to_pylist()), pa.string()))
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(letters.translate(_PLAIN))]
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), buffers))
    found = pc.index_in(split.values, value_set=known).fill_null(len(known)).to_numpy().astype(np.int64)
    filled = pc.binary_length(split.values).to_numpy() > 0  # spaces at either end leave empty words
    return found[filled], np.r_[0, np.cumsum(filled)][split.offsets.to_numpy()]


def common_subsequence(a: list, b: list) -> int:
    """The length of the longest common subsequence; one whole-number addition handles a row of the table."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        if match := row & places.get(word, 0):
            row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def _runs(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The numbers in runs of ``many`` that begin at ``first``, run after run."""
    return np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)


@dataclass
class Passages:
    """Words of many texts by number, in chunks that never cross texts; a passage is two chunks in a row."""

    number: np.ndarray  # of every word; unknown ones share the number after the last
    bounds: np.ndarray  # where each text's words begin, and where the last ones end
    place: np.ndarray  # of every word, if all chunks were full
    text: np.ndarray  # text of each chunk
    first: np.ndarray  # the first chunk of each text
    unknown: int

    @classmethod
    def of(cls, texts: pa.Array, known: pa.Array) -> Iterator[Passages]:
        """The passages of a few texts at a time, so that their vectors stay in the processor's cache."""
        for begin in range(0, len(texts), 16 * _SLICE):
            numbers, ends = word_numbers(texts.slice(begin, 16 * _SLICE), known)
            for start in range(0, len(ends) - 1, _SLICE):
                bounds = ends[start : start + _SLICE + 1]
                sizes = np.diff(bounds)
                chunks = np.maximum(1, -(-sizes // _CHUNK))
                first = np.cumsum(chunks) - chunks
                text, place = np.repeat(np.arange(len(sizes)), chunks), _runs(first * _CHUNK, sizes)
                yield cls(numbers[bounds[0] : bounds[-1]], bounds - bounds[0], place, text, first, len(known))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the words' values in each passage; the last row of ``values`` is that of unknown words, all zero."""
        chunks = np.full(len(self.text) * _CHUNK, self.unknown)
        chunks[self.place] = self.number
        total = np.zeros((len(self.text), values.shape[1]))
        for nth in chunks.reshape(-1, _CHUNK).T:  # much faster than sums of runs of different lengths
            total += values.take(nth, axis=0)
        total[:-1] += total[1:] * (self.text[1:] == self.text[:-1])[:, None]
        return total


class Copies:
    """Finds items word for word: wherever an item's rarest word stands, the words around it are compared by hash."""

    def __init__(self, items: list[np.ndarray], counts: np.ndarray):
        self._before = np.array([np.argmin(counts[item]) for item in items])
        self._size = np.array([len(item) for item in items])
        self._hash = np.array([RollingHash(mixed(item.astype(np.uint64)))(slice(0, 1), slice(len(item), None))[0] for item in items])
        rarest = np.array([item[at] for item, at in zip(items, self._before, strict=True)])
        self._items = np.argsort(rarest, kind="stable")
        self._many = np.bincount(rarest, minlength=len(counts) + 1)  # the last place is that of unknown words
        self._first = np.cumsum(self._many) - self._many

    def __call__(self, passages: Passages) -> set[tuple[int, int]]:
        """Pairs of text and item."""
        number = passages.number
        at = np.flatnonzero(self._many[number])
        many = self._many[number[at]]
        item = self._items[_runs(self._first[number[at]], many)]
        at = np.repeat(at, many)
        bounds = passages.bounds
        text = np.searchsorted(bounds, at, side="right") - 1
        start = at - self._before[item]
        end = start + self._size[item]
        inside = (start >= bounds[text]) & (end <= bounds[text + 1])
        text, item, start, end = text[inside], item[inside], start[inside], end[inside]
        same = RollingHash(mixed(number.astype(np.uint64)))(start, end) == self._hash[item]
        return set(zip(text[same].tolist(), item[same].tolist(), strict=True))


def _spread(batches: Iterable[pa.Array], known: pa.Array, weighted: np.ndarray) -> np.ndarray:
    """B'B times a random matrix, where B counts the words of each passage.

    ``weighted`` is the random matrix with each word's row times its weight.
    """
    total = np.zeros(weighted.shape[::-1])
    for passages in chain.from_iterable(Passages.of(texts, known) for texts in batches):
        at = np.flatnonzero(passages.number < passages.unknown)
        number, chunk = passages.number[at], passages.place[at] // _CHUNK
        for row, values in zip(total, np.ascontiguousarray(passages.sums(weighted).T), strict=True):
            row += np.bincount(number, values.take(chunk), len(row))
    return total.T


def _search_block(
    docs: DataFrame, items: list, rank: int, cosine: float, overlap: float, answer_share: float, min_words: int
) -> DataFrame:
    asked = [plain_words(item.text) for item in items]
    numbers = {word: i for i, word in enumerate(sorted({w for words in asked for w in words}))}
    size, known = len(numbers), pa.array(numbers, pa.string())
    coded = [np.array([numbers[w] for w in words]) for words in asked]
    searched = [i for i, words in enumerate(asked) if len(words) >= min_words]

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size + 1)
        for passages in chain.from_iterable(Passages.of(batch.column("text"), known) for batch in batches):
            total += np.r_[np.bincount(passages.number, minlength=size + 1)[:-1], len(passages.text)]
        return total

    counts = summed(docs.select("text"), count)
    # Frequent words say little about where a passage comes from, but an item may consist of nothing else.
    weight = np.r_[np.log(1 + (counts[-1] + 1) / (counts[:-1] + 1)), 0]  # unknown words come last
    weight[np.setdiff1d(np.arange(size), np.concatenate([coded[i] for i in searched] or [[]]))] = 0
    weighted = weight[:, None] * np.random.default_rng(0).normal(size=(size + 1, min(size, rank + 16)))
    corpus = weight[:, None] * summed(docs.select("text"), lambda batches: _spread((b.column("text") for b in batches), known, weighted))
    own = weight[:, None] * _spread([pa.array([items[i].text for i in searched], pa.string())], known, weighted)
    # Both sides weigh alike, so a large corpus can't push the benchmark's directions out.
    joint = corpus / max(np.linalg.norm(corpus), 1e-12) + own / max(np.linalg.norm(own), 1e-12)
    latent = weight[:, None] * np.linalg.svd(joint, full_matrices=False)[0][:, :rank]
    copies = Copies(coded, counts[:-1])
    # A passage holds little of a long item, so those are also searched by their own passages.
    parts, first_part = [], []
    for item in (coded[i] for i in searched):
        first_part.append(len(parts))
        parts.append(item)
        if len(item) > 2 * _CHUNK:
            parts += [item[i : i + 2 * _CHUNK] for i in range(0, len(item) - _CHUNK, _CHUNK)]
    vectors = np.array([latent[part].sum(axis=0) for part in parts]).reshape(len(parts), latent.shape[1])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    rough = vectors.T.astype(np.float32)
    owner = np.repeat(np.arange(len(searched)), np.diff([*first_part, len(parts)]))
    kinds = [np.unique(coded[i]) for i in searched]
    many_kinds = np.array([len(kind) for kind in kinds], dtype=np.int64)
    first_kind, all_kinds = np.cumsum(many_kinds) - many_kinds, np.concatenate(kinds or [[]])
    least_kinds = many_kinds - (1 - overlap) * np.array([len(asked[i]) for i in searched]) - 1e-9
    answers = []
    for item, words in zip(items, asked, strict=True):
        rare = sorted(set(words), key=lambda w: (-weight[numbers[w]], w))[: max(1, len(words) // 2)]
        answers.append(set(plain_words(item.answer)) or set(rare))
    ids = [item.item_id for item in items]
    distinct = [set(words) for words in asked]
    missing = [(1 - overlap) * len(words) + 1e-9 for words in asked]  # so many kinds of words at most

    def least(item: int, held: set[bytes]) -> float:
        """The share of the item that must be there in order; infinite if a stretch with these words can't hold it."""
        answered = len(answers[item] & held) >= answer_share * len(answers[item])
        share = overlap if answered else max(overlap, _COMPLETE)
        return share if len(distinct[item] - held) <= (1 - share) * len(asked[item]) + 1e-9 else np.inf

    def candidates(passages: Passages, place: np.ndarray) -> Iterator[tuple[int, int]]:
        """Texts with a passage near an item and, anywhere, enough of its words."""
        close = np.zeros((len(passages.first), len(searched)), dtype=bool)
        # Half the precision takes half the time; the margin exceeds its error, and what is found is compared again.
        near = place.astype(np.float32) @ rough >= np.float32(cosine - 1e-5)
        chunk, part = np.divmod(np.flatnonzero(near), len(parts))
        close[passages.text[chunk], owner[part]] = True
        text, column = np.nonzero(close)
        if len(text):
            holds = np.zeros((len(close), size + 1), dtype=bool)
            holds[np.repeat(np.arange(len(close)), np.diff(passages.bounds)), passages.number] = True
            many = many_kinds[column]
            held = holds[np.repeat(text, many), all_kinds[_runs(first_kind[column], many)]]
            enough = np.add.reduceat(held, np.cumsum(many) - many, dtype=np.int64) >= least_kinds[column]
            yield from zip(text[enough].tolist(), column[enough].tolist(), strict=True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, int], tuple[float, float]] = {}
            texts = batch.column("text")
            for nth, passages in enumerate(Passages.of(texts, known)):
                offset = nth * _SLICE
                place = passages.sums(latent)
                place /= np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-12)
                exact = copies(passages)
                found |= {(offset + text, item): (1.0, 1.0) for text, item in exact}
                if not searched:
                    continue
                words_of: dict[int, list[bytes]] = {}
                held: dict[int, set[bytes]] = {}
                for text, column in candidates(passages, place):
                    item = searched[column]
                    if (text, item) in exact:
                        continue
                    if text not in held:
                        words_of[text] = plain_words(texts[offset + text].as_py())
                        held[text] = set(words_of[text])
                    if least(item, held[text]) > 1:
                        continue
                    words, wanted = words_of[text], asked[item]
                    begin = int(passages.first[text])
                    end = begin + max(1, -(-len(words) // _CHUNK))
                    nearest = (place[begin:end] @ vectors[owner == column].T).max(axis=1)
                    for at in np.flatnonzero(nearest >= cosine).tolist():
                        region = words[max(0, at * _CHUNK - len(wanted)) : (at + 2) * _CHUNK + len(wanted)]
                        if len(distinct[item].difference(region)) > missing[item]:
                            continue
                        needed = least(item, set(region))
                        if needed > 1:
                            continue
                        share = common_subsequence(wanted, region) / len(wanted)
                        if share >= needed:
                            key = (offset + text, item)
                            found[key] = max(found.get(key, (0.0, 0.0)), (share, float(nearest[at])))
            rows = pa.array([row for row, _ in found], pa.int64())
            columns = [
                batch.column("doc_id").take(rows),
                pa.array([ids[item] for _, item in found], pa.int64()),
                pa.array([cos for _, cos in found.values()], pa.float64()),
                pa.array([share for share, _ in found.values()], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "cosine", "overlap"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, item_id long, cosine double, overlap double")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rank: int = 48,
    cosine: float = 0.4,
    overlap: float = 0.6,
    answer_share: float = 0.5,
    min_words: int = 8,
    block: int = 2000,
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``cosine``, ``overlap``.

    An item is found where a passage has at least ``cosine`` with it in a latent space of ``rank`` directions,
    holds at least the share ``overlap`` of its words in order, and ``answer_share`` of its answer: the words of
    ``benchmark.answer`` if there is such a column, else the rarer half of the item's words. Complete or nearly
    complete copies need no answer. Word-for-word copies are always found and have 1 as ``cosine`` and ``overlap``.
    Items of fewer than ``min_words`` words are found word for word only, as reworded ones can't be told from chance.
    Null texts and those without a word hold nothing and are held nowhere.

    The benchmark is the query set: its items go through the corpus in blocks of ``block``, so tasks and the
    driver hold one block at a time.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text", answer.alias("answer")).distinct()
    blocks = max(1, -(-items.count() // block))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    result = docs.select("doc_id").where("false").selectExpr("doc_id", "0L item_id", "0D cosine", "0D overlap")
    for i in range(blocks):
        asked = [row for row in items.where(number == i).orderBy("item_id", "text").collect() if plain_words(row.text)]
        if asked:
            result = result.unionByName(_search_block(docs, asked, rank, cosine, overlap, answer_share, min_words))
    return result
