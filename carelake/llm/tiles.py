"""Splitting large groups for comparisons of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tile_pairs(rows: DataFrame, keys: list[str], spread_by: str, limit: int) -> DataFrame:
    """Split large groups so that tasks stay bounded and any two rows of a group still meet.

    A group of more than ``limit`` rows is dealt into tiles by the hash of ``spread_by``. Its rows are
    repeated once per tile, so that each pair of tiles forms a group (``low``, ``high``) of its own; ``own``
    is a row's tile. All other groups keep their rows once, with zeros.
    """
    tiles = (
        rows.groupBy(*keys)
        .agg(F.ceil(F.count(F.lit(1)) / limit).cast("int").alias("tiles"))
        .where("tiles > 1")
    )
    count = F.coalesce("tiles", F.lit(1))
    return (
        rows.join(tiles, keys, "left")
        .withColumn("own", F.pmod(F.xxhash64(F.lit("tile"), spread_by), count).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("tiles", "other")
    )
