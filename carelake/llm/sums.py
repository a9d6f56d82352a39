"""Adding up one numpy array per task without gathering them all in one place."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def summed(df: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of ``partial(batches)``, an array of one fixed shape, also for no batches.

    Tasks send one array each; a first layer of tasks adds them one by one, a second adds those, and a
    handful reach the driver.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.asarray(partial(batches), dtype=np.float64)
        yield pa.RecordBatch.from_pydict({"part": [total.tobytes()], "shape": [list(total.shape)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, shape = None, None
        for batch in batches:
            for part, form in zip(batch.column("part"), batch.column("shape"), strict=True):
                value = np.frombuffer(part.as_py())
                total, shape = value if total is None else total + value, form.as_py()
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()], "shape": [shape]})

    parts = df.mapInArrow(first, "part binary, shape array<long>")
    for tasks in (48, 4):
        parts = parts.repartition(tasks).mapInArrow(add, parts.schema)
    found = parts.collect()
    if not found:  # a table without partitions has no tasks
        return np.asarray(partial(iter(())), dtype=np.float64)
    return sum(np.frombuffer(bytes(row.part)) for row in found).reshape(found[0]["shape"])
