"""Removing long byte strings that occur more than once.

Positions are named twice, by the bytes of half the length and then, where the first name repeats, by a pair
of half-length names that covers the whole length. The names are 64-bit hashes, equal for equal strings, not
ranks from a sort: sorting a rank for every byte of a corpus would shuffle many times its size. In the first
step one sampled position stands for all around it (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.repeats import RollingHash, covered, mixed, repeated_windows, versioned, with_ranges

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def byte_symbols(text: str) -> np.ndarray:
    """One 64-bit number for each byte of the text in UTF-8."""
    return _BYTES[np.frombuffer(text.encode(), dtype=np.uint8)]


def name_pairs(rolling: RollingHash, place: np.ndarray, length: int) -> np.ndarray:
    """The name of each position at the whole length: its name at half the length paired with the name that ends the length."""
    half = (length + 1) // 2
    second = place + length - half
    return mixed(rolling(place, place + half) + np.uint64(3) * rolling(second, second + half))


def drop_repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    All occurrences go, the first included; strings never cross documents. Returns one row per input
    row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed runs, as struct<first, last> counted
    from 0) and ``kept``, the bytes left, which may cut a character in two. Null and empty texts have 0
    bytes. Rows that agree in id and text are one document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                gone = covered(ranges, length, len(data))
                bounds = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
                sizes.append(len(data))
                removed.append([{"first": a, "last": b - 1} for a, b in bounds.tolist()])
                kept.append(data[~gone].tobytes())
            spans = pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    rows = versioned(docs, id_col, text_col)
    again = repeated_windows(rows, byte_symbols, length, (length + 1) // 2, keep_first=False, name=name_pairs)
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, n_bytes long, removed array<struct<first int, last int>>, kept binary"
    return with_ranges(rows, again).mapInArrow(cut, schema)
