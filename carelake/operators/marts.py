"""The reporting model: a patient dimension, three facts, two rollups and three reports.

All builders take current silver rows (or other gold tables) and return a
DataFrame; nothing is collected. Rollups are aggregated per patient *before*
they are joined to the dimension, so a patient with very many facts never
fans out a join, and the aggregation's map-side partial step absorbs the skew
of a hot patient.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.clinical import age_years, duration_hours, join_key

GOLD_TABLES = (
    "gold_patient_profile",
    "gold_encounter_fact",
    "gold_observation_fact",
    "gold_condition_fact",
    "gold_patient_summary",
    "gold_condition_prevalence",
)

DEFAULT_AS_OF = dt.date(2026, 12, 1)


def current_rows(history: DataFrame) -> DataFrame:
    """The current version of each key."""
    return history.where(F.col("scd_is_current"))


def patient_profile(current_patients: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per current patient with demographics and age in whole years at ``as_of``."""
    return current_patients.select(
        F.col("fhir_id").alias("patient_id"),
        "family_name",
        "given_names",
        "gender",
        F.col("birth_date").alias("date_of_birth"),
        age_years("birth_date", as_of).alias("age_years"),
        "active",
        "language",
        "extraction_timestamp",
        "load_date",
        "scd_version",
    )


def encounter_fact(current_encounters: DataFrame, profile: DataFrame) -> DataFrame:
    """One row per current encounter with its duration and the patient's gender, age and family name.

    Encounters of unknown patients stay, with NULL patient attributes.
    """
    enc = current_encounters.select(
        "patient_id",
        F.col("fhir_id").alias("encounter_id"),
        F.col("status").alias("encounter_status"),
        F.col("class_code").alias("encounter_class"),
        F.col("type_display").alias("encounter_type"),
        F.col("period_start").alias("encounter_start"),
        F.col("period_end").alias("encounter_end"),
        duration_hours("period_start", "period_end").alias("duration_hours"),
        "load_date",
    )
    attrs = profile.select(F.col("patient_id").alias("known_id"), "gender", "age_years", "family_name")
    return enc.join(attrs, join_key("patient_id", "encounter_id") == F.col("known_id"), "left").select(
        "patient_id",
        "encounter_id",
        "encounter_status",
        "encounter_class",
        "encounter_type",
        "encounter_start",
        "encounter_end",
        "duration_hours",
        "load_date",
        "gender",
        "age_years",
        "family_name",
    )


def observation_fact(current_observations: DataFrame) -> DataFrame:
    """One row per current observation, columns renamed."""
    return current_observations.select(
        F.col("fhir_id").alias("observation_id"),
        "patient_id",
        "encounter_id",
        F.col("status").alias("obs_status"),
        F.col("code_system").alias("obs_code_system"),
        F.col("code_value").alias("obs_code"),
        F.col("code_display").alias("obs_name"),
        F.col("effective_dt").alias("obs_datetime"),
        F.col("value_quantity").alias("numeric_value"),
        F.col("value_unit").alias("unit"),
        F.col("value_string").alias("string_value"),
        "load_date",
    )


def condition_fact(current_conditions: DataFrame) -> DataFrame:
    """One row per current condition, columns renamed."""
    return current_conditions.select(
        F.col("fhir_id").alias("condition_id"),
        "patient_id",
        "encounter_id",
        "clinical_status",
        "verification_status",
        F.col("code_system").alias("condition_code_system"),
        F.col("code_value").alias("condition_code"),
        F.col("code_display").alias("condition_name"),
        "onset_datetime",
        "recorded_date",
        "load_date",
    )


def encounter_rollup(enc_fact: DataFrame) -> DataFrame:
    """Per patient: encounter count and first and latest start."""
    return (
        enc_fact.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.min("encounter_start").alias("first_encounter_date"),
            F.max("encounter_start").alias("latest_encounter_date"),
        )
    )


def observation_rollup(obs_fact: DataFrame) -> DataFrame:
    """Per patient: observation count."""
    return obs_fact.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.count(F.lit(1)).alias("total_observations"))


def active_condition_rollup(cond_fact: DataFrame) -> DataFrame:
    """Per patient, active conditions only: their count and sorted names (duplicates kept, NULLs skipped)."""
    return (
        cond_fact.where((F.col("clinical_status") == "active") & F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("active_conditions"),
            F.sort_array(F.collect_list("condition_name")).alias("condition_list"),
        )
    )


def patient_summary(profile: DataFrame, enc_fact: DataFrame, obs_fact: DataFrame, cond_fact: DataFrame) -> DataFrame:
    """One row per profile row with encounter, observation and active-condition rollups.

    Counts default to 0; dates and the condition list stay NULL without facts.
    Facts of unknown patients drop out.
    """
    joined = (
        profile.join(encounter_rollup(enc_fact), "patient_id", "left")
        .join(observation_rollup(obs_fact), "patient_id", "left")
        .join(active_condition_rollup(cond_fact), "patient_id", "left")
    )
    return joined.select(
        *profile.columns,
        F.coalesce("total_encounters", F.lit(0)).cast("bigint").alias("total_encounters"),
        "first_encounter_date",
        "latest_encounter_date",
        F.coalesce("total_observations", F.lit(0)).cast("bigint").alias("total_observations"),
        F.coalesce("active_conditions", F.lit(0)).cast("bigint").alias("active_conditions"),
        "condition_list",
    )


def condition_prevalence(cond_fact: DataFrame) -> DataFrame:
    """Per (code, name, system): cases, distinct patients, active cases and the onset range."""
    return cond_fact.groupBy("condition_code", "condition_name", "condition_code_system").agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count_if(F.col("clinical_status") == "active").cast("bigint").alias("active_cases"),
        F.min("onset_datetime").alias("earliest_onset"),
        F.max("onset_datetime").alias("latest_onset"),
    )


def summary_delta(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """The rows of a later patient summary that are new or differ in any column from the earlier one, with the kind of ``change``."""
    before = earlier.select("patient_id", F.struct(*later.columns).alias("_before"))
    joined = later.join(before, "patient_id", "left")
    change = F.when(F.col("_before").isNull(), "new").when(~F.struct(*later.columns).eqNullSafe(F.col("_before")), "changed")
    rest = [c for c in later.columns if c != "patient_id"]
    return joined.withColumn("change", change).where("change is not null").select("patient_id", "change", *rest)


def research_extract(profile: DataFrame, encounters: DataFrame, observations: DataFrame, conditions: DataFrame, secret: str) -> DataFrame:
    """All facts of known patients without names, ids or real dates, yet linked by keyed hashes.

    A patient's events move back together by 1 to 365 days, so the times between them stay. Ages above 89 become 90.
    """

    def key(kind: str, value: str) -> Column:
        return F.when(F.col(value).isNotNull(), F.sha2(F.concat(F.lit(f"{secret}{kind}/"), F.col(value)), 256))

    def facts(rows: DataFrame, name: str, fact_id: str, encounter_id: str, time: str, status: str, code: str, value=None, unit=None) -> DataFrame:
        return rows.where("patient_id is not null").select(
            "patient_id",
            key(name.capitalize(), fact_id).alias("fact_key"),
            key("Encounter", encounter_id).alias("encounter_key"),
            F.lit(name).alias("fact"),
            F.col(time).alias("real_time"),
            F.col(status).alias("status"),
            F.col(code).alias("code"),
            (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
            (F.col(unit) if unit else F.lit(None)).cast("string").alias("unit"),
        )

    all_facts = (
        facts(encounters, "encounter", "encounter_id", "encounter_id", "encounter_start", "encounter_status", "encounter_class", "duration_hours")
        .unionByName(facts(observations, "observation", "observation_id", "encounter_id", "obs_datetime", "obs_status", "obs_code", "numeric_value", "unit"))
        .unionByName(facts(conditions, "condition", "condition_id", "encounter_id", "onset_datetime", "clinical_status", "condition_code"))
    )
    shift = F.conv(F.substring(key("shift", "patient_id"), 1, 8), 16, 10).cast("long") % 365 + 1
    people = profile.select("patient_id", "gender", "date_of_birth", key("Patient", "patient_id").alias("patient_key"), shift.alias("shift"))
    age = F.least(F.floor(F.datediff(F.to_date("real_time"), "date_of_birth") / F.lit(365.25)), F.lit(90)).cast("bigint")
    age = F.when(F.col("real_time").isNotNull() & F.col("date_of_birth").isNotNull(), age)
    moved = F.timestamp_micros(F.unix_micros("real_time") - F.col("shift") * 86_400_000_000)
    return all_facts.join(people, "patient_id").select(
        "patient_key", "fact_key", "encounter_key", "fact", moved.alias("event_time"), age.alias("age_years"), "gender", "status", "code", "value", "unit"
    )


# --- reports over the gold tables ---------------------------------------------------------------


def top_conditions(prevalence: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent conditions, ties broken by code, name and system (NULLs first)."""
    return (
        prevalence.orderBy(
            F.desc("total_cases"),
            F.asc_nulls_first("condition_code"),
            F.asc_nulls_first("condition_name"),
            F.asc_nulls_first("condition_code_system"),
        )
        .limit(n)
        .select("condition_name", "total_cases", "unique_patients", "active_cases")
    )


def gender_distribution(summary: DataFrame) -> DataFrame:
    """Per gender: patients, their mean age (unrounded) and their total encounters; largest first."""
    return (
        summary.groupBy("gender")
        .agg(
            F.count(F.lit(1)).alias("patient_count"),
            F.avg("age_years").alias("avg_age"),
            F.sum("total_encounters").cast("bigint").alias("total_encounters"),
        )
        .orderBy(F.desc("patient_count"), F.asc_nulls_first("gender"))
    )


def encounter_duration_stats(enc_fact: DataFrame) -> DataFrame:
    """Per encounter class: encounters with a duration, mean (2 decimals) and longest duration."""
    return (
        enc_fact.where(F.col("duration_hours").isNotNull())
        .groupBy("encounter_class")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.round(F.avg("duration_hours"), 2).alias("avg_hours"),
            F.max("duration_hours").alias("max_hours"),
        )
        .orderBy(F.desc("total"), F.asc_nulls_first("encounter_class"))
    )
