"""Near-duplicate vectors within a label: tiled comparison along principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tiles import tile_pairs
from carelake.operators.components import connected_components
from carelake.sources.tables import stored
from carelake.llm.sums import summed

_TILE = 4096
_BLOCK = 512
_STEP = 8
#: Rounding in the rotated products may not hide a pair; pairs found are checked on the vectors as given.
_SLACK = 1e-6


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The axes of all unit vectors of ``width`` components as columns, largest spread first."""

    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            total += x.T @ x
        return total

    return np.linalg.eigh(summed(vectors.where(F.size("vector") == width).select("vector"), products))[1][:, ::-1]


def close_pairs(x: np.ndarray, turned: np.ndarray, rest: np.ndarray, a: slice, b: slice, threshold: float) -> tuple:
    """Pairs of rows from two blocks whose cosine reaches the threshold.

    Products grow by a few leading components at a time. What the other components can add is at most
    the product of their norms (``rest``), so the pairs that can't reach the threshold any more drop out, and the
    blocks are given up once none is left.
    """
    width = x.shape[1]
    product = np.zeros((a.stop - a.start, b.stop - b.start))
    for k, first in enumerate(range(0, width, _STEP)):
        part = slice(first, first + _STEP)
        product += turned[a, part] @ turned[b, part].T
        i, j = np.nonzero(product + np.outer(rest[a, k], rest[b, k]) >= threshold - _SLACK)
        if len(i) * 16 < product.size:
            break
    i, j = i + a.start, j + b.start
    norms = np.sqrt(np.einsum("ij,ij->i", x, x))
    found = []
    for s in range(0, len(i), 100_000):
        p, q = i[s : s + 100_000], j[s : s + 100_000]
        found.append(np.einsum("ij,ij->i", x[p], x[q]) / (norms[p] * norms[q]) >= threshold)
    near = np.concatenate(found) if found else np.zeros(0, dtype=bool)
    return i[near], j[near]


def _compare_task(axes: np.ndarray, threshold: float):
    def group(rows: pa.Table) -> pa.RecordBatch:
        width = rows.column("width")[0].as_py()
        x = _matrix(rows.column("vector").combine_chunks(), width)
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        turned = unit @ (axes if width == len(axes) else np.eye(width))
        order = np.argsort(turned[:, 0])
        x, turned = x[order], turned[order]
        ids, copies, cell, own = (rows.column(c).to_numpy()[order] for c in ("vec_id", "copies", "cell", "own"))
        squares = np.cumsum((turned**2)[:, ::-1], axis=1)[:, ::-1]
        rest = np.sqrt(np.c_[squares[:, _STEP::_STEP], np.zeros(len(x))])
        shifted, split = rows.column("shift")[0].as_py(), rows.column("low")[0].as_py() != rows.column("high")[0].as_py()
        links, part = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + _SLACK
        starts = range(0, len(x), _BLOCK)
        for s in starts:
            a = slice(s, min(s + _BLOCK, len(x)))
            for t in starts[s // _BLOCK :]:
                b = slice(t, min(t + _BLOCK, len(x)))
                if turned[b.start, 0] - turned[a.stop - 1, 0] > reach:
                    break
                i, j = close_pairs(x, turned, rest, a, b, threshold)
                # Each pair counts once: in the first grid if both lie in one of its cells, and in one pair of tiles.
                once = (i < j) & ~(shifted & (cell[i] == cell[j])) & ~(split & (own[i] == own[j]))
                i, j = i[once], j[once]
                links += np.bincount(i, copies[j], len(x)).astype(np.int64) + np.bincount(j, copies[i], len(x)).astype(np.int64)
                while len(i):
                    low, high = np.minimum(part[i], part[j]), np.maximum(part[i], part[j])
                    if np.array_equal(low, high):
                        break
                    np.minimum.at(part, high, low)
                    while not np.array_equal(part, up := part[part]):
                        part = up
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[part]), pa.array(links)], ["a", "b", "links"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = rows.column("bucket").to_numpy()
            bounds = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, end in zip(np.r_[0, bounds[:-1]], bounds, strict=True) if len(bounds) else ():
                if end - start > 1:
                    yield group(rows.slice(start, end - start))
            held = rows.slice(bounds[-1]) if len(bounds) else rows
        if held is not None and held.num_rows > 1:
            yield group(held)

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of one label whose cosine reaches ``threshold``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id that links reach, its own included) and ``kept`` (whether that is the row itself). Vectors
    that are null, zero or hold null or non-finite components, and rows with a null label or id, link
    with nothing. Vectors of different lengths don't link.

    Equal vectors are compared once and counted with their copies. Unit vectors within the threshold lie
    close along the first axis, so they meet in a cell of one of two shifted grids; large cells are split.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda v: v + F.lit(0.0))))
    distinct = stored(
        rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    )
    common = distinct.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = common["n"] if common else 1
    axes = principal_axes(distinct, width)

    lengths = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    lead = F.aggregate(
        F.zip_with("vector", F.array(*[F.lit(float(v)) for v in axes[:, 0]]), lambda v, w: v * w), F.lit(0.0), lambda s, v: s + v
    )
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + _SLACK
    along = F.when(F.size("vector") == width, lead / lengths).otherwise(F.lit(0.0))
    placed = distinct.withColumn("width", F.size("vector")).withColumn("along", along).withColumn("cell", F.floor(F.col("along") / (2 * reach)))
    shifts = F.explode(F.array(F.lit(False), F.lit(True))).alias("shift")
    grid = placed.select("*", shifts).withColumn(
        "place", F.when(F.col("shift"), F.floor(F.col("along") / (2 * reach) + 0.5)).otherwise(F.col("cell"))
    )
    dealt = tile_pairs(grid, ["label", "width", "shift", "place"], "vec_id", _TILE)
    bucket = F.xxhash64("label", "width", "shift", "place", "low", "high")
    found = stored(
        dealt.select(bucket.alias("bucket"), "vec_id", "copies", "cell", "own", "low", "high", "shift", "width", "vector")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_compare_task(axes, threshold), "a long, b long, links long")
    )
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b"))
    described = (
        distinct.join(links, "vec_id", "left")
        .join(components, F.col("vec_id") == F.col("node"), "left")
        .select(
            F.col("label").alias("of_label"),
            F.col("vector").alias("of_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    same = (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(described, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
