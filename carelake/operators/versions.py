"""Reports over type-2 histories: point-in-time views, version counts and what each version changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.clinical import run_instant

PATIENT_COMPARED_FIELDS = ("active", "birth_date", "family_name", "gender", "given_names", "language")


def as_of(history: DataFrame, at, columns: list[str]) -> DataFrame:
    """The version of each key valid at instant ``at`` (half-open intervals: start <= at < end)."""
    t = F.lit(at).cast("timestamp")
    valid = (F.col("scd_start_date") <= t) & (F.col("scd_end_date").isNull() | (F.col("scd_end_date") > t))
    return history.where(valid).select(*columns)


def version_census(history: DataFrame, resource: str) -> DataFrame:
    """How many keys have exactly n versions, for each n that occurs."""
    per_key = history.groupBy("fhir_id").agg(F.count(F.lit(1)).alias("versions"))
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("key_count")).select(
        F.lit(resource).alias("resource_type"), "versions", "key_count"
    )


def change_counts_per_day(history: DataFrame, load_days: DataFrame, resource: str, run_hour: int = 6) -> DataFrame:
    """Per load day of the raw table: versions opened for new and for changed keys, and history size after the run."""
    opened = history.groupBy(F.col("scd_start_date").alias("_run")).agg(
        F.count_if(F.col("scd_version") == 1).cast("bigint").alias("inserted"),
        F.count_if(F.col("scd_version") > 1).cast("bigint").alias("changed"),
    )
    days = load_days.select("load_date").distinct().withColumn("_run", run_instant("load_date", run_hour))
    # all opened runs take part in the running total, also runs without raw rows
    timeline = days.join(opened, "_run", "full_outer").select(
        "_run", "load_date", F.coalesce("inserted", F.lit(0)).alias("inserted"), F.coalesce("changed", F.lit(0)).alias("changed")
    )
    running = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        timeline.withColumn("total_rows", F.sum(F.col("inserted") + F.col("changed")).over(running).cast("bigint"))
        .where(F.col("load_date").isNotNull())
        .select(F.lit(resource).alias("resource_type"), "load_date", "inserted", "changed", "total_rows")
    )


def field_changes(history: DataFrame, fields=PATIENT_COMPARED_FIELDS) -> DataFrame:
    """For each version after the first, the names of the listed fields that differ from the version before."""
    by_version = Window.partitionBy("fhir_id").orderBy("scd_version")
    with_prev = history.select(
        "fhir_id",
        "scd_version",
        *[F.col(f) for f in fields],
        *[F.lag(f).over(by_version).alias(f"_prev_{f}") for f in fields],
        F.lag("scd_version").over(by_version).alias("_prev_version"),
    )
    names = F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"_prev_{f}")), F.lit(f)) for f in fields])
    return (
        with_prev.where((F.col("scd_version") > 1) & (F.col("_prev_version") == F.col("scd_version") - 1))
        .select("fhir_id", "scd_version", F.filter(names, lambda n: n.isNotNull()).alias("changed_fields"))
    )


def comparable_payload(text: Column) -> Column:
    """A JSON object's text without its top-level `meta`, the same for payloads that are equal as JSON values.

    Members are sorted and spacing goes; 72, 72.0 and 7.2e1 meet, while 72 and "72", or null and a missing member,
    stay apart. Text that names a member twice is compared as it stands. Numbers with an exponent that reach
    ten million differ from the same number written out.
    """
    members = F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")
    plain = F.to_json(F.map_filter(members, lambda name, _: name != "meta"))
    # Strings are matched first and put back, so only numbers lose a trailing ".0".
    return F.coalesce(F.regexp_replace(plain, r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<=\d)\.0(?=[,}\]])', "$1"), text)


def cosmetic_versions(history: DataFrame, resource: str) -> DataFrame:
    """Versions whose payload equals the previous version's apart from `meta`, member order, spacing and number form."""
    by_version = Window.partitionBy("fhir_id").orderBy("scd_version")
    canon = history.select("fhir_id", "scd_version", F.sha2(comparable_payload(F.col("raw_json")), 256).alias("_canon"))
    with_prev = canon.withColumn("_prev_canon", F.lag("_canon").over(by_version)).withColumn(
        "_prev_version", F.lag("scd_version").over(by_version)
    )
    return with_prev.where(
        (F.col("scd_version") > 1) & (F.col("_prev_version") == F.col("scd_version") - 1) & (F.col("_canon") == F.col("_prev_canon"))
    ).select(F.lit(resource).alias("resource_type"), "fhir_id", "scd_version")
