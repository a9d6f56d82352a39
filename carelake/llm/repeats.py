"""Finding every window of a fixed length that occurs more than once in a corpus.

Hashing each window of each text into Spark would shuffle many times the corpus. Two facts keep
it small without missing a window:

1. The smallest hash among the short runs inside a window, its anchor, depends on the window's
   symbols alone. Windows whose anchor occurs once in the corpus occur once themselves. Neighbouring
   windows share their anchor, so one row stands for a range of them.
2. Where two ranges with the same anchor cover the same symbols, all their windows repeat.

Only windows of ranges that share an anchor but differ somewhere are hashed one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.tables import stored

_BASE = 0xD6E8FEB86659FD93
_POSITION = np.uint64(0xFFFFFF)
_BLOCK = 4_000_000

#: Names the windows that start at the given places; equal names mean equal windows.
Names = Callable[["RollingHash", np.ndarray, int], np.ndarray]

#: Turns a text into 64-bit numbers, one for each word, byte or other unit.
Symbols = Callable[[str], np.ndarray]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Rabin-Karp hashes modulo 2^64 of any stretch of a sequence, from prefix sums."""

    _powers = np.ones(1, dtype=np.uint64)
    _inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, symbols: np.ndarray):
        size = len(symbols) + 1
        if size > len(RollingHash._powers):
            for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 2**64))):
                steps = np.full(max(size, 2 * len(RollingHash._powers)), base, dtype=np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(steps))
        self._sums = np.zeros(size, dtype=np.uint64)
        np.cumsum(symbols * self._inverse[: size - 1], out=self._sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._powers[: len(self._sums)][start])

    def windows(self, length: int) -> np.ndarray:
        return self(slice(0, len(self._sums) - length), slice(length, None))


def _anchors(symbols: np.ndarray, window: int, run: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges of window starts with one anchor: first start, number of starts, anchor, hash of all they cover."""
    for first in range(0, len(symbols) - window + 1, _BLOCK):
        rolling = RollingHash(symbols[first : first + _BLOCK + window - 1])
        runs = rolling.windows(run)
        # The place in the low bits makes the leftmost of equal runs the anchor.
        lowest = (runs & ~_POSITION) | np.arange(len(runs), dtype=np.uint64)
        reach, needed = 1, window - run + 1
        while reach < needed:
            step = min(reach, needed - reach)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            reach += step
        start = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
        count = np.diff(np.r_[start, len(lowest)])
        cover = mixed(rolling(start, start + count + window - 1) ^ count.astype(np.uint64))
        yield start + first, count, runs[(lowest[start] & _POSITION).astype(np.int64)], cover


def _batch(columns: dict[str, list[np.ndarray]], kinds: dict[str, type]) -> pa.RecordBatch:
    joined = {k: np.concatenate(v).astype(kinds[k], copy=False) if v else np.empty(0, kinds[k]) for k, v in columns.items()}
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in joined.items()})


def _ranges_task(symbols: Symbols, window: int, run: int, places: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, counts, anchors, covers = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                for start, count, anchor, cover in _anchors(symbols(text.as_py() or ""), window, run):
                    rows.append(np.full(len(start), i))
                    starts.append(start)
                    counts.append(count)
                    anchors.append(anchor.view(np.int64))
                    covers.append(cover.view(np.int64))
            anchor = pa.array(np.concatenate(anchors) if anchors else np.empty(0, np.int64))
            if not places:
                yield pa.RecordBatch.from_arrays([anchor], ["anchor"])
                continue
            own = pa.array(np.concatenate(rows) if rows else np.empty(0, np.int64))
            found = _batch({"start": starts, "count": counts}, {"start": np.int32, "count": np.int32})
            cover = pa.array(np.concatenate(covers) if covers else np.empty(0, np.int64))
            names = ["anchor", "cover", "doc_id", "version", "start", "count"]
            ids, versions = batch.column("doc_id").take(own), batch.column("version").take(own)
            yield pa.RecordBatch.from_arrays([anchor, cover, ids, versions, *found.columns], names)

    return scan


def _windows_task(symbols: Symbols, window: int, name: Names, places: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, hashes = [], [], []
            for i, (text, ranges) in enumerate(zip(batch.column("text"), batch.column("ranges"), strict=True)):
                if ranges.is_valid:
                    start, count = (ranges.values.field(k).to_numpy() for k in (0, 1))
                    place = np.repeat(start - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
                    rolling = RollingHash(symbols(text.as_py() or ""))
                    rows.append(np.full(len(place), i))
                    starts.append(place)
                    hashes.append(name(rolling, place, window).view(np.int64))
            hashed = pa.array(np.concatenate(hashes) if hashes else np.empty(0, np.int64))
            if not places:
                yield pa.RecordBatch.from_arrays([hashed], ["hash"])
                continue
            own = pa.array(np.concatenate(rows) if rows else np.empty(0, np.int64))
            place = pa.array((np.concatenate(starts) if starts else np.empty(0)).astype(np.int32))
            ids, versions = batch.column("doc_id").take(own), batch.column("version").take(own)
            yield pa.RecordBatch.from_arrays([hashed, ids, versions, place], ["hash", "doc_id", "version", "start"])

    return scan


def versioned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``version`` and ``text``; the version tells rows with one id and different texts apart."""
    version = F.hash(text_col).alias("version")
    return docs.select(F.col(id_col).alias("doc_id"), version, F.col(text_col).alias("text"))


def with_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add each document's ranges (``start``, ``count``) as an array, null if it has none."""
    lists = ranges.groupBy(F.col("doc_id").alias("range_id"), F.col("version").alias("range_version")).agg(
        F.collect_list(F.struct("start", "count")).alias("ranges")
    )
    same = F.col("doc_id").eqNullSafe(F.col("range_id")) & F.col("version").eqNullSafe(F.col("range_version"))
    return rows.join(lists, same, "left").select("doc_id", "version", "text", "ranges")


def covered(ranges: pa.Scalar, window: int, size: int) -> np.ndarray:
    """Which of a text's symbols the windows that start in its ranges cover."""
    if not ranges.is_valid:
        return np.zeros(size, dtype=bool)
    start, count = (ranges.values.field(k).to_numpy() for k in (0, 1))
    change = np.bincount(start, minlength=size + 1) - np.bincount(start + count + window - 1, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def hashed_window(rolling: RollingHash, place: np.ndarray, window: int) -> np.ndarray:
    return rolling(place, place + window)


def repeated_windows(
    rows: DataFrame, symbols: Symbols, window: int, run: int, keep_first: bool, name: Names = hashed_window
) -> DataFrame:
    """Where windows of ``window`` symbols start that occur elsewhere: ``doc_id``, ``version``, ``start``, ``count``.

    ``rows`` come from :func:`versioned`. With ``keep_first``, the first occurrence by id and place is left
    out. Rows equal in id and text are one document. Windows are told apart by 64-bit hashes.
    """
    kind = dict(rows.dtypes)["doc_id"]
    place = F.struct("doc_id", "version", "start")

    def elsewhere(first: Column, last: Column) -> Column:
        return place != first if keep_first else first != last

    spots = f"doc_id {kind}, version int, start int"
    anchors = rows.mapInArrow(_ranges_task(symbols, window, run, False), "anchor long")
    again = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    ranges = rows.mapInArrow(_ranges_task(symbols, window, run, True), f"anchor long, cover long, {spots}, count int")
    shared = stored(ranges.join(again, "anchor"))

    # Ranges alike in all they cover.
    alike = stored(shared.groupBy("anchor", "cover").agg(F.min(place).alias("first"), F.max(place).alias("last")))
    whole = (
        shared.join(alike.where("first <> last"), ["anchor", "cover"])
        .where(elsewhere(F.col("first"), F.col("last")))
        .select("doc_id", "version", "start", "count")
    )

    # Ranges that differ: one of each kind stands for all, and its windows are compared singly.
    mixed_anchors = alike.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    differing = (
        shared.join(alike.join(mixed_anchors, "anchor").select("anchor", "cover", "first"), ["anchor", "cover"])
        .where(place == F.col("first"))
        .select("doc_id", "version", "start", "count")
        .distinct()
    )
    texts = stored(with_ranges(rows, differing).where("ranges is not null").dropDuplicates(["doc_id", "version"]))
    hashes = texts.mapInArrow(_windows_task(symbols, window, name, False), "hash long")
    twice = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    single = texts.mapInArrow(_windows_task(symbols, window, name, True), f"hash long, {spots}").join(twice, "hash")
    if keep_first:
        single = stored(single)
        earliest = single.groupBy("hash").agg(F.min(place).alias("first"))
        single = single.join(earliest, "hash").where(place != F.col("first"))
    return whole.unionByName(single.select("doc_id", "version", "start", F.lit(1).alias("count")))
