"""Token ids of a corpus in compressed files, written in order and read in parallel.

A file set is a folder with the Parquet tables ``blocks`` and ``frequencies``, from which any later session can decode. A block holds the ids of
whole documents, coded by a range asymmetric numeral system with one static table for the corpus.
Its ids are cut into segments of equal length. Each segment has its own final states and place in the
block's words, its checkpoint, so decoding can start at any segment; within one, several lanes take
turns. Each block carries a checksum of its ids.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.sources.tables import stored
from carelake.llm.sums import summed
from carelake.llm.vocabulary import Vocabulary, spaced_pieces

_BITS = 20
_LEAST = np.uint64(1 << 31)
_LANES, _STEPS = 32, 256
_BLOCK_TOKENS = 1 << 18


class _Codes(dict):
    """Ids of words or longer pieces of text, each worked out when first asked for.

    When ``limit`` of them are held, they become the older half; those asked for again move on, the rest is let go.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__()
        self._encode, self._limit = encode, limit
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._encode(piece)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class Encoder:
    """Ids of texts by the tokenizers library; pieces of text that come again are looked up."""

    def __init__(self, text: str, width: int):
        self._letter = {2: "H", 4: "I"}[width]
        self._vocabulary = Vocabulary(text)
        self._model = self._vocabulary.library.model
        # Plain Latin texts are split as a whole and looked up word by word, others in pieces between spaces.
        self._by_word = _Codes(lambda word: self._encode_words([self._vocabulary.in_alphabet(word)]), 400_000)
        self._by_piece = _Codes(lambda piece: self._encode(" " + piece), 200_000)

    def _encode_words(self, words: list[str]) -> bytes:
        return self.packed(*[token.id for word in words for token in self._model.tokenize(word)])

    def _encode(self, piece: str) -> bytes:
        return self._encode_words(self._vocabulary.words(piece))

    def packed(self, *ids: int) -> bytes:
        return struct.pack(f"<{len(ids)}{self._letter}", *ids)

    def __call__(self, text: str) -> bytes:
        coded = []
        for i, segment in enumerate(self._vocabulary.segments(text)):
            if i % 2:
                coded.append(self.packed(self._vocabulary.special[segment]))
            elif (words := self._vocabulary.plain_words(segment)) is not None:
                coded += map(self._by_word.__getitem__, words)
            else:
                first, rest = spaced_pieces(segment)
                coded += [self._encode(first), *map(self._by_piece.__getitem__, rest)]
        return b"".join(coded)


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: str, width: int) -> Encoder:
    return Encoder(vocabulary, width)


def token_ids(text: Column, vocabulary: str, end: int, width: int = 4) -> Column:
    """Each whole text's ids and then the id ``end``, as little-endian unsigned integers of ``width`` bytes (2 or 4)."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            encoder = _encoder(vocabulary, width)
            last = encoder.packed(end)
            yield pd.Series([encoder(text or "") + last for text in batch], dtype=object)

    return encode(text)


class RangeCoder:
    """Interleaved coding of ids with static frequencies that add up to 2^20."""

    def __init__(self, counts: np.ndarray):
        size, total = 1 << _BITS, max(float(counts.sum()), 1.0)
        frequency = np.where(counts > 0, np.maximum(1, np.floor(counts / total * (size - (counts > 0).sum()))), 0).astype(np.int64)
        frequency[np.argmax(frequency)] += size - frequency.sum()
        self._frequency = frequency.astype(np.uint64)
        self._below = (np.cumsum(frequency) - frequency).astype(np.uint64)
        self._symbol = np.repeat(np.arange(len(counts), dtype=np.uint32), frequency)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes, np.ndarray]:
        """The words, the states and where each segment's words start."""
        segments = -(-len(ids) // (_LANES * _STEPS))
        filler = self._symbol[0]
        grid = np.full(segments * _LANES * _STEPS, filler, dtype=np.uint32)
        grid[: len(ids)] = ids
        grid = grid.reshape(segments, _STEPS, _LANES)
        state = np.full((segments, _LANES), _LEAST)
        words, full = np.zeros(grid.shape, dtype="<u4"), np.zeros(grid.shape, dtype=bool)
        for step in range(_STEPS - 1, -1, -1):
            frequency, below = self._frequency[grid[:, step]], self._below[grid[:, step]]
            # Above this bound the next state would leave 63 bits: its low half goes out first.
            over = state >= frequency << np.uint64(63 - _BITS)
            full[:, step], words[:, step] = over, state.astype(np.uint32)
            state = np.where(over, state >> np.uint64(32), state)
            state = (state // frequency << np.uint64(_BITS)) + state % frequency + below
        sizes = full.sum(axis=(1, 2))
        return words[full].tobytes(), state.astype("<u8").tobytes(), np.cumsum(sizes) - sizes

    def decode(self, words: bytes, states: bytes, starts: np.ndarray, size: int) -> np.ndarray:
        """The first ``size`` ids of the segments whose checkpoints are given; all are decoded side by side."""
        words = np.r_[np.frombuffer(words, dtype="<u4"), np.uint32(0)].astype(np.uint64)
        state = np.frombuffer(states, dtype="<u8").reshape(-1, _LANES)
        at, grid = np.array(starts, dtype=np.int64), np.empty((len(state), _STEPS, _LANES), dtype=np.uint32)
        for step in range(_STEPS):
            slot = state & np.uint64((1 << _BITS) - 1)
            symbol = self._symbol[slot.astype(np.int64)]
            grid[:, step] = symbol
            state = self._frequency[symbol] * (state >> np.uint64(_BITS)) + slot - self._below[symbol]
            short = state < _LEAST
            place = at[:, None] + np.cumsum(short, axis=1) - 1
            state = np.where(short, state << np.uint64(32) | words[np.where(short, place, -1)], state)
            at += short.sum(axis=1)
        return grid.reshape(-1)[:size]


_BLOCKS = "part int, block int, doc_ids array<{id}>, sizes array<long>, words binary, states binary, starts array<long>, crc32 long"


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to ``folder`` as a new file set, in ascending order of id.

    Null and empty texts hold the end id alone. Rows with one id follow each other in the order of their ids' bytes.
    """
    known = Vocabulary(vocabulary)
    size = 1 + max([end, *known.ids.values(), *known.special.values()])
    width = 2 if size <= 1 << 16 else 4  # ids on their way to the blocks take no more room than they need
    coded = stored(docs.select(F.col(id_col).alias("doc_id"), token_ids(F.col(text_col), vocabulary, end, width).alias("ids")))

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size)
        for batch in batches:
            ids = b"".join(batch.column("ids").to_pylist())
            total += np.bincount(np.frombuffer(ids, dtype=f"<u{width}"), minlength=size)
        return total

    counts = summed(coded, count)
    kind = dict(coded.dtypes)["doc_id"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, block = RangeCoder(counts), TaskContext.get().partitionId(), 0
        schema = pa.schema(
            [("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(id_type)), ("sizes", pa.list_(pa.int64()))]
            + [("words", pa.binary()), ("states", pa.binary()), ("starts", pa.list_(pa.int64())), ("crc32", pa.int64())]
        )

        def packed(ids: list, texts: list[bytes]) -> pa.RecordBatch:
            data = np.frombuffer(b"".join(texts), dtype=f"<u{width}").astype("<u4")
            words, states, starts = coder.encode(data)
            row = [part, block, ids, [len(t) // width for t in texts], words, states, starts.tolist(), zlib.crc32(data)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, data in zip(batch.column("doc_id"), batch.column("ids"), strict=True):
                ids.append(doc_id.as_py())
                texts.append(data.as_py())
                held += len(texts[-1]) // width
                if held >= _BLOCK_TOKENS:
                    yield packed(ids, texts)
                    ids, texts, held, block = [], [], 0, block + 1
        if ids:
            yield packed(ids, texts)

    id_type = pa.int32() if kind == "int" else pa.string() if kind == "string" else pa.int64()
    ordered = coded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(blocks, _BLOCKS.format(id=kind)).write.parquet(f"{folder}/blocks")
    # One row for each id of the vocabulary. It comes last, so an unfinished file set can't be read.
    frequencies = docs.sparkSession.createDataFrame([(counts.astype(np.int64).tolist(),)], "counts array<long>")
    frequencies.select(F.posexplode("counts").alias("id", "n")).write.parquet(f"{folder}/frequencies")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the file set in ``folder``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary, 32 bits each).

    A block whose ids don't have the stored checksum raises an error.
    """
    counts = np.array([row.n for row in spark.read.parquet(f"{folder}/frequencies").orderBy("id").collect()], dtype=np.float64)
    blocks = spark.read.parquet(f"{folder}/blocks")
    kind = dict(blocks.dtypes)["doc_ids"].removeprefix("array<").removesuffix(">")
    sizes = blocks.select("part", "block", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))  # one row for each task that wrote
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("block_start")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(counts)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes = row["sizes"].values.to_numpy()
                ids = coder.decode(row["words"].as_py(), row["states"].as_py(), row["starts"].values.to_numpy(), sizes.sum())
                if zlib.crc32(ids.tobytes()) != row["crc32"].as_py():
                    raise ValueError(f"block {row['part']}/{row['block']} is damaged")
                ends = np.cumsum(sizes)
                data = [ids[end - size : end].tobytes() for size, end in zip(sizes, ends, strict=True)]
                start = pa.array(row["block_start"].as_py() + ends - sizes)
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, start, pa.array(data, pa.binary())], ["doc_id", "start", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(decode, f"doc_id {kind}, start long, ids binary")
