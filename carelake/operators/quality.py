"""Data-quality checks over every layer, as one result table.

Each readable table is scanned once: one aggregate computes all of its metrics,
which are then reshaped into rows of (layer, target, check, value, passed). A
table that cannot be read yields its checks with value NULL and passed false,
never an exception.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "layer string, target string, check string, value bigint, passed boolean"

# check name -> test of its value
PASS_RULES: dict[str, Callable[[Column], Column]] = {
    "has_load_dates": lambda v: v >= 1,
    "non_empty": lambda v: v > 0,
    "null_fhir_id": lambda v: v == 0,
    "null_row_hash": lambda v: v == 0,
    "null_extraction_timestamp": lambda v: v == 0,
    "duplicate_id_day": lambda v: v == 0,
    "has_current": lambda v: v > 0,
    "history_rows": lambda v: F.lit(True),
    "not_single_current": lambda v: v == 0,
    "version_below_one": lambda v: v == 0,
    "error_events": lambda v: v == 0,
}

RAW_CHECKS = ("has_load_dates",)
BRONZE_CHECKS = ("non_empty", "null_fhir_id", "null_row_hash", "null_extraction_timestamp", "duplicate_id_day")
SILVER_CHECKS = ("non_empty", "has_current", "history_rows", "not_single_current", "version_below_one")
GOLD_CHECKS = ("non_empty",)
LOG_CHECKS = ("non_empty", "error_events")


def _rows(metrics: DataFrame, layer: str, target: str) -> DataFrame:
    """A one-row frame of named metrics -> one result row per metric."""
    names = metrics.columns
    stacked = metrics.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("value")) for n in names])).alias("_m")
    ).select("_m.*")
    passed = F.lit(None).cast("boolean")
    for n in names:
        passed = F.when(F.col("check") == n, PASS_RULES[n](F.col("value"))).otherwise(passed)
    return stacked.select(F.lit(layer).alias("layer"), F.lit(target).alias("target"), "check", "value", F.coalesce(passed, F.lit(False)).alias("passed"))


def unreadable(spark: SparkSession, layer: str, target: str, checks) -> DataFrame:
    """Failed checks for a table that could not be read."""
    return spark.createDataFrame([(layer, target, c, None, False) for c in checks], RESULT_SCHEMA)


def raw_checks(raw: DataFrame, target: str) -> DataFrame:
    return _rows(raw.agg(F.count_distinct("load_date").alias("has_load_dates")), "raw", target)


def bronze_checks(bronze: DataFrame, target: str) -> DataFrame:
    metrics = bronze.agg(
        F.count(F.lit(1)).alias("non_empty"),
        F.count_if(F.col("fhir_id").isNull()).alias("null_fhir_id"),
        F.count_if(F.col("row_hash").isNull()).alias("null_row_hash"),
        F.count_if(F.col("extraction_timestamp").isNull()).alias("null_extraction_timestamp"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("fhir_id", "load_date"))).alias("duplicate_id_day"),
    )
    return _rows(metrics, "bronze", target)


def silver_checks(silver: DataFrame, target: str) -> DataFrame:
    metrics = silver.agg(
        F.count(F.lit(1)).alias("non_empty"),
        F.count_if(F.col("scd_is_current")).alias("has_current"),
        F.count(F.lit(1)).alias("history_rows"),
        F.count_if(F.col("scd_version") < 1).alias("version_below_one"),
    )
    per_key = silver.groupBy("fhir_id").agg(F.count_if(F.col("scd_is_current")).alias("_current"))
    single = per_key.agg(F.count_if(F.col("_current") != 1).alias("not_single_current"))
    rows = _rows(metrics, "silver", target).unionByName(_rows(single, "silver", target))
    return rows


def gold_checks(gold: DataFrame, target: str) -> DataFrame:
    return _rows(gold.agg(F.count(F.lit(1)).alias("non_empty")), "gold", target)


def log_checks(log: DataFrame, target: str = "run_log") -> DataFrame:
    metrics = log.agg(
        F.count(F.lit(1)).alias("non_empty"),
        F.count_if(F.col("status") == "ERROR").alias("error_events"),
    )
    return _rows(metrics, "log", target)


def guarded(spark: SparkSession, load: Callable[[], DataFrame | None], check: Callable[[DataFrame, str], DataFrame], layer: str, target: str, names) -> DataFrame:
    """Runs a table's checks, or reports them failed when the table cannot be read.

    The checks, a few rows, are worked out here, so that damage inside the files shows up too.
    """
    try:
        df = load()
        if df is None:
            return unreadable(spark, layer, target, names)
        return spark.createDataFrame(check(df, target).collect(), RESULT_SCHEMA)
    except Exception:
        return unreadable(spark, layer, target, names)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def summarize(report: DataFrame) -> DataFrame:
    """One row: total, passed and failed checks of a report, and the failed ones in order."""
    failed = ~F.coalesce(F.col("passed"), F.lit(False))
    return report.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~failed).alias("passed"),
        F.count_if(failed).alias("failed"),
        F.array_sort(F.collect_list(F.when(failed, F.struct("layer", "target", "check", "value")))).alias("failures"),
    )
