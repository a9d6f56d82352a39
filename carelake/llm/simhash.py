"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.tiles import tile_pairs
from carelake.operators.components import connected_components
from carelake.sources.tables import stored

_TILE = 8192


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The unsigned 64-bit fingerprint: a bit is 1 if more than half of the shingles' hashes have it."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else iter([words])
    counts, total = np.zeros(64, dtype=np.int64), 0
    while part := [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in itertools.islice(runs, 50_000)]:
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little")


def simhash(text: Column, shingle: int = 4) -> Column:
    """The SimHash fingerprint of each whole text, as the long with the same 64 bits."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint_of(t, shingle) for t in batch], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def _planes(prints: np.ndarray) -> list[int]:
    """64 integers; bit i of the n-th is bit n of the i-th fingerprint."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1)
    return [int.from_bytes(plane.tobytes(), "little") for plane in np.packbits(bits.T, axis=1, bitorder="little")]


def spanning_links(buckets: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all rows of a bucket which chains of near fingerprints connect.

    Rows are sorted by bucket. Step ``lag`` compares every row with the one ``lag`` places on, all at
    once: the differing bits of one plane after another go into vertical carry-save counters, which start
    so high that they overflow when a distance passes ``radius``. A step ends early once all have.
    Of the near pairs, only those that join two separate parts are returned.
    """
    planes, size = _planes(prints), len(prints)
    width = (radius + 1).bit_length()
    offset = (1 << width) - (radius + 1)
    part, links = np.arange(size), []
    for lag in range(1, size):
        together = buckets[lag:] == buckets[:-lag]
        if not together.any():
            break
        near = int.from_bytes(np.packbits(together, bitorder="little").tobytes(), "little")
        every = (1 << (size - lag)) - 1
        counters = [every if offset >> i & 1 else 0 for i in range(width)]
        for plane in planes:
            carry = (plane ^ (plane >> lag)) & near
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            near &= ~carry
            if not near:
                break
        if near:
            packed = np.frombuffer(near.to_bytes(size // 8 + 1, "little"), dtype=np.uint8)
            found = np.flatnonzero(np.unpackbits(packed, bitorder="little", count=size))
            found = found[part[found] != part[found + lag]]
            for i in found.tolist():
                a, b = i, i + lag
                while part[a] != a:
                    a = part[a]
                while part[b] != b:
                    b = part[b]
                if a != b:
                    part[max(a, b)] = min(a, b)
                    links.append((i, i + lag))
            while len(found) and not np.array_equal(part, up := part[part]):
                part = up
    return links


def _near_in_buckets(radius: int):
    """A task's rows arrive sorted by bucket; buckets are compared as soon as they are complete."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        waiting = 0

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            buckets, prints = rows[0], rows[1]
            again = np.r_[False, buckets[1:] == buckets[:-1]]
            crowded = again | np.r_[again[1:], False]  # a fingerprint alone in its bucket has no partner there
            buckets, prints = buckets[crowded], np.ascontiguousarray(prints[crowded])
            if len(prints):
                pairs = np.array(spanning_links(buckets, prints, radius), dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, side]]) for side in (0, 1)], ["a", "b"])

        for batch in batches:
            held.append(np.stack([batch.column(i).to_numpy() for i in (0, 1)]))
            waiting += batch.num_rows
            if waiting >= _TILE:
                rows = np.concatenate(held, axis=1)
                complete = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
                if complete:
                    yield from links(rows[:, :complete])
                held, waiting = [rows[:, complete:]], 0 if complete else waiting
        if held:
            yield from links(np.concatenate(held, axis=1))

    return compare


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct fingerprints in ``prints.print`` within ``radius`` bits.

    The 64 bits are cut into ``radius + 2`` blocks. Two fingerprints within the radius agree in two blocks
    at least, so every fingerprint goes into one bucket for each pair of blocks. Large buckets are split.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in itertools.pairwise(edges)]
    pairs = [a | b for a, b in itertools.combinations(masks, 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in pairs]
    keys = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)]
    dealt = tile_pairs(prints.select("print", F.explode(F.array(*keys)).alias("key")), ["key"], "print", _TILE)
    return (
        dealt.select(F.xxhash64("key", "low", "high").alias("bucket"), "print")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_near_in_buckets(radius), "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints chains of at most ``radius`` differing bits connect.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id
    that can be reached, the document's own included. Texts without words (null, empty) have fingerprint 0
    and link like any other. Rows with a null id link too; their component's id is the smallest id that isn't null.
    """
    marked = stored(docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle).alias("fingerprint")))
    prints = marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first"))
    components = connected_components(near_links(prints.select("print"), radius))
    member = F.coalesce("component", "print").alias("component")
    grouped = stored(prints.join(components, prints["print"] == components["node"], "left").select("print", "first", member))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(smallest, "component").select(F.col("print").alias("fingerprint"), "component_id")
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
