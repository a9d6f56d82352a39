"""Clinical analytics over the gold facts, exact and approximate.

Aggregations run with Spark's partial (map-side) aggregation, so a patient or
code holding a large share of the rows is pre-reduced in every task before the
shuffle. Joins are between pre-aggregated or key-distinct sides only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def observation_value_stats(obs_fact: DataFrame) -> DataFrame:
    """Per (code system, code, unit): count, range, mean and sample standard deviation of numeric values."""
    return (
        obs_fact.where(F.col("numeric_value").isNotNull())
        .groupBy("obs_code_system", "obs_code", "unit")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("numeric_value").alias("min_value"),
            F.max("numeric_value").alias("max_value"),
            F.avg("numeric_value").alias("mean_value"),
            F.stddev_samp("numeric_value").alias("stddev_value"),
        )
    )


def latest_observation_per_patient_code(obs_fact: DataFrame) -> DataFrame:
    """Each patient's most recent observation of each code (ties to the greater observation id)."""
    rows = obs_fact.where(F.col("patient_id").isNotNull() & F.col("obs_code").isNotNull() & F.col("obs_datetime").isNotNull())
    best = F.max(F.struct("obs_datetime", "observation_id", "numeric_value", "unit", "string_value")).alias("_b")
    return rows.groupBy("patient_id", "obs_code").agg(best).select(
        "patient_id", "obs_code", "_b.observation_id", "_b.obs_datetime", "_b.numeric_value", "_b.unit", "_b.string_value"
    )


def encounter_monthly_volume(enc_fact: DataFrame) -> DataFrame:
    """Encounters and distinct patients per UTC calendar month of start and encounter class."""
    return (
        enc_fact.where(F.col("encounter_start").isNotNull())
        .groupBy(F.trunc(F.to_date("encounter_start"), "month").alias("month"), "encounter_class")
        .agg(F.count(F.lit(1)).alias("encounters"), F.count_distinct("patient_id").alias("patients"))
    )


def observations_per_encounter(obs_fact: DataFrame, enc_fact: DataFrame) -> DataFrame:
    """Per referenced encounter: observations, distinct codes, first and last time, and whether it exists."""
    per_encounter = (
        obs_fact.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(
            F.count(F.lit(1)).alias("observation_count"),
            F.count_distinct("obs_code").alias("distinct_codes"),
            F.min("obs_datetime").alias("first_obs"),
            F.max("obs_datetime").alias("last_obs"),
        )
    )
    known = enc_fact.select("encounter_id").where(F.col("encounter_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    return per_encounter.join(known, "encounter_id", "left").select(
        "encounter_id",
        "observation_count",
        "distinct_codes",
        "first_obs",
        "last_obs",
        F.coalesce("_known", F.lit(False)).alias("known_encounter"),
    )


def condition_cooccurrence(cond_fact: DataFrame) -> DataFrame:
    """Patients holding each unordered pair of distinct active condition codes.

    Patients are first grouped by their exact set of codes, so pairs are expanded
    once per distinct set (weighted by its patients) rather than once per patient,
    and each set's expansion is spread over tasks by the position of its first code.
    """
    active = cond_fact.where(
        (F.col("clinical_status") == "active") & F.col("patient_id").isNotNull() & F.col("condition_code").isNotNull()
    )
    code_sets = active.groupBy("patient_id").agg(F.sort_array(F.collect_set("condition_code")).alias("codes"))
    weighted = code_sets.where(F.size("codes") >= 2).groupBy("codes").agg(F.count(F.lit(1)).alias("weight"))
    firsts = weighted.select("codes", "weight", F.posexplode("codes").alias("i", "code_a"))
    pairs = firsts.select(
        "code_a", "weight", F.explode(F.slice("codes", F.col("i") + 2, F.size("codes"))).alias("code_b")
    )
    return pairs.groupBy("code_a", "code_b").agg(F.sum("weight").cast("bigint").alias("patients"))


def negative_duration_encounters(enc_fact: DataFrame) -> DataFrame:
    """Current encounters that end before they start."""
    return enc_fact.where(F.col("duration_hours") < 0).select(
        "encounter_id", "patient_id", "encounter_start", "encounter_end", "duration_hours"
    )


def code_display_variants(cond_fact: DataFrame) -> DataFrame:
    """Per (code system, code): facts, distinct display texts and those texts sorted."""
    grouped = cond_fact.groupBy("condition_code_system", "condition_code").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sort_array(F.collect_set("condition_name")).alias("displays"),
    )
    return grouped.select(
        "condition_code_system", "condition_code", "facts", F.size("displays").cast("bigint").alias("display_count"), "displays"
    )


def orphan_encounters(enc_fact: DataFrame, profile: DataFrame) -> DataFrame:
    """Current encounters whose resolved patient id names no current patient."""
    return (
        enc_fact.where(F.col("patient_id").isNotNull())
        .join(profile.select("patient_id"), "patient_id", "left_anti")
        .select("encounter_id", "patient_id", "encounter_start", "encounter_status")
    )


def referential_integrity(profile: DataFrame, enc_fact: DataFrame, obs_fact: DataFrame, cond_fact: DataFrame) -> DataFrame:
    """For each fact and reference: rows, NULL references, dangling references and matched rows."""
    patients = profile.select(F.col("patient_id").alias("_ref")).distinct().withColumn("_hit", F.lit(True))
    encounters = enc_fact.select(F.col("encounter_id").alias("_ref")).where(F.col("_ref").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    parts = []
    for fact, df, reference, column, targets in (
        ("encounter", enc_fact, "patient", "patient_id", patients),
        ("observation", obs_fact, "patient", "patient_id", patients),
        ("observation", obs_fact, "encounter", "encounter_id", encounters),
        ("condition", cond_fact, "patient", "patient_id", patients),
        ("condition", cond_fact, "encounter", "encounter_id", encounters),
    ):
        refs = df.select(F.col(column).alias("_ref")).join(targets, "_ref", "left")
        parts.append(
            refs.agg(
                F.count(F.lit(1)).alias("fact_rows"),
                F.count_if(F.col("_ref").isNull()).cast("bigint").alias("null_refs"),
                F.count_if(F.col("_ref").isNotNull() & F.col("_hit").isNull()).cast("bigint").alias("dangling"),
            ).select(F.lit(fact).alias("fact"), F.lit(reference).alias("reference"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("matched", F.col("fact_rows") - F.col("null_refs") - F.col("dangling"))


# --- approximate ----------------------------------------------------------------------------


def approx_condition_patients(cond_fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per condition code: exact cases and a HyperLogLog++ estimate of distinct patients."""
    return cond_fact.groupBy("condition_code").agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients"),
    )


def approx_observation_quantiles(obs_fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per code: exact count and approximate 50th, 90th and 99th percentiles (rank error about n / accuracy)."""
    q = F.percentile_approx("numeric_value", [0.5, 0.9, 0.99], accuracy)
    return (
        obs_fact.where(F.col("numeric_value").isNotNull())
        .groupBy("obs_code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("obs_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_daily_patients(kept_observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per load day: kept observation rows and an estimate of the distinct patients they refer to."""
    return kept_observations.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients"),
    )
