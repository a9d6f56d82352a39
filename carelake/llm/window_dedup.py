"""Removing word sequences that the corpus already held, wherever they lie in a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.repeats import RollingHash, covered, mixed, repeated_windows, versioned, with_ranges

_RUN = 8
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BLOCK = 500_000


def word_symbols(text: str) -> np.ndarray:
    """One 64-bit number for each word; words are what ASCII white space separates."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[data], True]))
    start, end = edges[::2], edges[1::2]
    symbols = np.empty(len(start), dtype=np.uint64)
    for first in range(0, len(start), _BLOCK):
        block = slice(first, first + _BLOCK)
        left, right = start[first], end[block][-1]
        symbols[block] = RollingHash(_BYTES[data[left:right]])(start[block] - left, end[block] - left)
    return symbols


def drop_repeated_windows(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further left in the same document. Returns one row
    per input row: ``doc_id``, ``n_words``, ``removed`` (the maximal intervals of removed words, as
    struct<first, last> counted from 0) and ``text``, the words left joined by single spaces. Texts without
    words (null, empty) give an empty text. A null id comes before all others; rows that agree in id and
    text are one document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
                words = (text.as_py() or "").encode().split()
                gone = covered(ranges, window, len(words))
                bounds = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
                sizes.append(len(words))
                removed.append([{"first": a, "last": b - 1} for a, b in bounds.tolist()])
                kept = [words[i] for i in np.flatnonzero(~gone)] if len(bounds) else words
                texts.append(b" ".join(kept).decode())
            spans = pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), spans, pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "removed", "text"])

    rows = versioned(docs, id_col, text_col)
    again = repeated_windows(rows, word_symbols, window, min(_RUN, window), keep_first=True)
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, removed array<struct<first int, last int>>, text string"
    return with_ranges(rows, again).mapInArrow(cut, schema)
