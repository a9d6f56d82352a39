"""Hash-based upsert and type-2 history, as whole-table DataFrame transforms.

The daily rules are simple to state: on each load day, every resource id's
*pick* is its latest fetch of the day (ties to the larger content hash); the
bronze row of an id is replaced only when the pick's hash differs from the
stored one; silver opens a new version at the day's run time whenever the
stored hash changes, and closes the previous version at that instant.

Because the stored hash after a day always equals that day's pick hash, the
whole sequence of daily runs has a closed form: a version opens at every pick
whose hash differs from the previous pick of the same id. That lets a backlog of
any number of days be applied in one pass -- one shuffle on the id, then
`lag`/`lead` windows inside each id -- and gives exactly the rows a day-by-day
run would give. A single day is the same operation with a one-day backlog.

Stored state enters through ``prior``: the current version of each id
(hash, version number, load day). Picks older than the stored row are ignored,
which makes re-running a finished day a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.clinical import run_instant

KEY = "fhir_id"
DAY = "load_date"
# Order of preference inside a day: latest extraction, then larger hash, then larger
# request URL (equal hashes mean equal payloads; the URL only makes the pick total).
PICK_ORDER = ("extraction_timestamp", "row_hash", "api_url_or_params")
# So many rows with payloads can be sorted in the memory that a task of a small executor gets.
ROWS_PER_TASK = 100_000


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the latest extraction, ties to the larger row_hash (all columns from that row).

    Implemented as an aggregate of one struct, so copies of a hot key collapse in
    the map-side partial aggregation before anything is shuffled.
    """
    order = [c for c in PICK_ORDER if c in rows.columns]
    rest = [c for c in rows.columns if c not in order and c not in keys]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def gathered(rows: DataFrame, key: str = KEY, count: int = 0) -> DataFrame:
    """Rows with all of an id in one task.

    The adaptive planner sizes tasks by compressed bytes. Payloads take many times that when they are sorted, so where
    ``count``, the number of rows, is known and large, it sets the number of tasks, up to that of the session's shuffles.
    """
    spark = rows.sparkSession
    tasks = min(-(-count // ROWS_PER_TASK), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, key) if tasks > spark.sparkContext.defaultParallelism else rows.repartition(key)


def day_picks(rows: DataFrame, key: str = KEY, count: int = 0) -> DataFrame:
    """Each id's pick of each load day, chosen as in ``latest_per_key``. ``count`` is the number of rows, if known.

    Payloads are large, so the rows move and are sorted once: by id, then day, as the windows over versions need them, too.
    """
    order = [F.desc(c) for c in (*PICK_ORDER, "resource_type") if c in rows.columns]
    place = F.row_number().over(Window.partitionBy(key, DAY).orderBy(*order))
    return gathered(rows, key, count).withColumn("_place", place).where("_place = 1").drop("_place")


def version_openings(picks: DataFrame, prior: DataFrame | None = None, key: str = KEY, run_hour: int = 6) -> DataFrame:
    """The picks that open a version, numbered and timed, from a backlog of day picks.

    ``prior`` (optional) holds the stored current version of each id with columns
    ``key, _prior_hash, _prior_version, _prior_day``. A pick opens a version when its
    hash differs from the id's previous pick (or from the stored hash for the
    first pick of the backlog). Output: the opening picks with ``scd_version``,
    ``scd_start_date`` (the run time of its day), ``scd_end_date`` (the next
    opening's start, NULL for the last) and ``scd_is_current``.
    """
    seq = picks
    if prior is not None:
        seq = seq.join(prior, key, "left").where(F.col("_prior_day").isNull() | (F.col(DAY) >= F.col("_prior_day")))
    else:
        seq = seq.withColumns(
            {
                "_prior_hash": F.lit(None).cast("string"),
                "_prior_version": F.lit(None).cast("int"),
                "_prior_day": F.lit(None).cast("date"),
            }
        )
    by_day = Window.partitionBy(key).orderBy(DAY)
    previous = F.coalesce(F.lag("row_hash").over(by_day), F.col("_prior_hash"))
    opened = seq.withColumn("_opens", previous.isNull() | (previous != F.col("row_hash"))).where("_opens")
    start = run_instant(DAY, run_hour)
    return (
        opened.withColumn("scd_start_date", start)
        .withColumn("scd_version", (F.coalesce(F.col("_prior_version"), F.lit(0)) + F.row_number().over(by_day)).cast("int"))
        .withColumn("scd_end_date", F.lead("scd_start_date").over(by_day))
        .withColumn("scd_is_current", F.col("scd_end_date").isNull())
        .drop("_opens")
    )


def replay_bronze(picks: DataFrame, openings: DataFrame | None = None, key: str = KEY) -> DataFrame:
    """Bronze rows after all days of a backlog without stored state: the last opening pick of each id."""
    openings = openings if openings is not None else version_openings(picks, key=key)
    return openings.where("scd_is_current").drop(*[c for c in openings.columns if c.startswith("_") or c.startswith("scd_")])


def prior_state(current_silver: DataFrame, key: str = KEY) -> DataFrame:
    """The stored current versions in the shape ``version_openings`` takes as ``prior``."""
    return current_silver.select(
        key,
        F.col("row_hash").alias("_prior_hash"),
        F.col("scd_version").alias("_prior_version"),
        F.col(DAY).alias("_prior_day"),
    )


def change_counts(history: DataFrame, run_ts_col: str = "scd_start_date") -> DataFrame:
    """Versions opened per run: for new keys (version 1) and for changed keys (later versions)."""
    return history.groupBy(F.col(run_ts_col).alias("run_ts")).agg(
        F.count_if(F.col("scd_version") == 1).alias("inserted"),
        F.count_if(F.col("scd_version") > 1).alias("changed"),
    )
