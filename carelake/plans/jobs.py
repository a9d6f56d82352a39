"""Runnable jobs: each takes a Spark session and the folder of landed tables and returns a DataFrame.

Jobs that maintain stored layers (bronze, silver, gold, raw landing, quarantine)
write to a fresh folder under the session's shared storage folder and return
the stored result. Analytical jobs build their inputs lazily from the raw
tables with the same operators (`Layers`), so each runs as one Spark plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.clinical import reference_id
from carelake.operators import analytics as A
from carelake.operators import care as K
from carelake.operators import diagnostics as D
from carelake.operators import landing as L
from carelake.operators import marts as M
from carelake.operators import quality as Q
from carelake.operators import versions as V
from carelake.operators.history import latest_per_key
from carelake.operators.resources import RESOURCE_TYPES, cleanse, parse_resources, spec_for
from carelake.plans.pipeline import LAYER_PARTITIONS, Pipeline, bronze_rows, replay, side_by_side, silver_needed
from carelake.sources.tables import RAW_SCHEMA, RAW_TABLES, ensure_utc, fresh_location, read_all_raw, read_raw, read_table

# Parameters of the standard runs.
AS_OF = M.DEFAULT_AS_OF  # age reference day of the patient profile
BACKFILL_RUN_TS = dt.datetime(2026, 12, 1, 6, 0, 0)  # run time of a first-time history load
HISTORY_AT = dt.datetime(2026, 9, 15, 12, 0, 0)  # instant reconstructed by history_as_of
RESUME_STOP_DAY = dt.date(2026, 9, 15)  # day the interrupted run stops on
WINDOW_START, WINDOW_END = dt.date(2026, 9, 1), dt.date(2026, 9, 3)  # updated_window bounds, inclusive
CENSUS_DAYS = dt.date(2026, 6, 1), dt.date(2026, 11, 30)  # first and last day of the inpatient census
TREND_MONTHS = dt.date(2026, 6, 1), dt.date(2026, 11, 1)  # first and last month of the condition trend
SUMMARY_INSTANTS = dt.datetime(2026, 11, 1), dt.datetime(2026, 12, 1)  # instants that summary_delta compares
RESEARCH_SECRET = "study-1/"  # goes into every hash of the research extract
BARE_SOURCE = "file:bare/condition"


class Layers:
    """Bronze, silver and gold of all load days, built lazily from the raw tables without storage."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=AS_OF):
        ensure_utc(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self._replayed: dict[str, tuple[DataFrame, DataFrame]] = {}

    def _replay(self, resource: str) -> tuple[DataFrame, DataFrame]:
        name = spec_for(resource).name
        if name not in self._replayed:
            self._replayed[name] = replay(bronze_rows(self.spark, self.source_dir, name), name)
        return self._replayed[name]

    def bronze(self, resource: str) -> DataFrame:
        return self._replay(resource)[0]

    def silver(self, resource: str) -> DataFrame:
        return self._replay(resource)[1]

    def current(self, resource: str) -> DataFrame:
        return M.current_rows(self.silver(resource))

    def gold(self, table: str) -> DataFrame:
        """One gold table; only the resource types that it is made of are read."""
        build = {
            "gold_patient_profile": lambda: M.patient_profile(self.current("Patient"), self.as_of),
            "gold_encounter_fact": lambda: M.encounter_fact(self.current("Encounter"), self.gold("gold_patient_profile")),
            "gold_observation_fact": lambda: M.observation_fact(self.current("Observation")),
            "gold_condition_fact": lambda: M.condition_fact(self.current("Condition")),
            "gold_patient_summary": lambda: M.patient_summary(
                self.gold("gold_patient_profile"),
                self.gold("gold_encounter_fact"),
                self.gold("gold_observation_fact"),
                self.gold("gold_condition_fact"),
            ),
            "gold_condition_prevalence": lambda: M.condition_prevalence(self.gold("gold_condition_fact")),
        }
        return build[table]()


def _pipeline(spark: SparkSession, source_dir: str, label: str) -> Pipeline:
    return Pipeline(spark, source_dir, fresh_location(spark, label), as_of=AS_OF)


# --- bronze and silver ----------------------------------------------------------------------


def run_bronze(spark: SparkSession, source_dir: str, resource: str) -> DataFrame:
    """Upserts every load day of a type's raw envelopes into its bronze table; returns the stored table."""
    p = _pipeline(spark, source_dir, f"bronze-{resource.lower()}")
    p.advance(resource, layers=("bronze",))
    return p.bronze(resource)


def run_silver(spark: SparkSession, source_dir: str, resource: str) -> DataFrame:
    """Runs bronze and the type-2 history of every load day of a type; returns the stored history."""
    p = _pipeline(spark, source_dir, f"silver-{resource.lower()}")
    p.advance(resource)
    return p.silver(resource)


def bronze_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_bronze(spark, source_dir, "Patient")


def bronze_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_bronze(spark, source_dir, "Encounter")


def bronze_observation(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_bronze(spark, source_dir, "Observation")


def bronze_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_bronze(spark, source_dir, "Condition")


def silver_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver(spark, source_dir, "Patient")


def silver_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver(spark, source_dir, "Encounter")


def silver_observation(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver(spark, source_dir, "Observation")


def silver_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver(spark, source_dir, "Condition")


HISTORY_KEY_COLUMNS = ["resource_type", "fhir_id", "scd_version", "row_hash", "scd_start_date", "scd_end_date", "scd_is_current"]


def history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-time history load: every raw row of each type as one batch, version 1 of each resource.

    Writes one silver table per type; returns (type, id, hash, provenance, validity) per resource.
    """
    ensure_utc(spark)
    p = _pipeline(spark, source_dir, "backfill")
    spec_cols = ["resource_type", "fhir_id", "row_hash", "extraction_timestamp", "load_date",
                 "scd_start_date", "scd_end_date", "scd_is_current", "scd_version"]
    out = []
    for r in RESOURCE_TYPES:
        spec = spec_for(r)
        latest = latest_per_key(bronze_rows(spark, source_dir, r), ["fhir_id"])
        history = cleanse(latest, r).withColumns(
            {
                "scd_start_date": F.lit(BACKFILL_RUN_TS).cast("timestamp"),
                "scd_end_date": F.lit(None).cast("timestamp"),
                "scd_is_current": F.lit(True),
                "scd_version": F.lit(1),
            }
        ).select(*spec.silver_columns)
        p.wh.overwrite(history, "silver", spec.key, by=LAYER_PARTITIONS["silver"])
        out.append(p.silver(r).select(*spec_cols))
    return Q.union_all(out)


def incremental_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops the daily loads on a day (bronze of that day stored, part of silver not), restarts from storage.

    The restarted run finds each layer's finished days in the progress record and
    applies only the rest; the final histories equal an uninterrupted run's.
    """
    root = fresh_location(spark, "resume")
    first = Pipeline(spark, source_dir, root, as_of=AS_OF)

    def until_the_stop(r: str) -> None:
        first.advance(r, until=RESUME_STOP_DAY, layers=("bronze",))
        # the stop comes midway through the day: half of the types have their silver run of it
        silver_until = RESUME_STOP_DAY if RESOURCE_TYPES.index(r) % 2 == 0 else RESUME_STOP_DAY - dt.timedelta(days=1)
        first.advance(r, until=silver_until, layers=("silver",))

    side_by_side(until_the_stop)
    restarted = Pipeline(spark, source_dir, root, as_of=AS_OF)
    side_by_side(restarted.advance)
    return Q.union_all([restarted.silver(r).select(*HISTORY_KEY_COLUMNS) for r in RESOURCE_TYPES])


# --- gold -----------------------------------------------------------------------------------


def publish_gold_tables(spark: SparkSession, source_dir: str, tables: list[str] | None = None) -> Pipeline:
    """Loads the silver tables the requested gold tables need, then publishes those gold tables."""
    p = _pipeline(spark, source_dir, "gold")
    side_by_side(p.advance, silver_needed(tables or M.GOLD_TABLES))
    p.publish_gold(tables)
    return p


def gold_patient_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_gold_tables(spark, source_dir, ["gold_patient_profile"]).gold("gold_patient_profile")


def gold_encounter_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_gold_tables(spark, source_dir, ["gold_encounter_fact"]).gold("gold_encounter_fact")


def gold_observation_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_gold_tables(spark, source_dir, ["gold_observation_fact"]).gold("gold_observation_fact")


def gold_condition_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_gold_tables(spark, source_dir, ["gold_condition_fact"]).gold("gold_condition_fact")


def gold_patient_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_gold_tables(spark, source_dir, ["gold_patient_summary"]).gold("gold_patient_summary")


def gold_condition_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_gold_tables(spark, source_dir, ["gold_condition_prevalence"]).gold("gold_condition_prevalence")


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads all silver tables, rebuilds the six gold tables and returns their stored row counts."""
    p = _pipeline(spark, source_dir, "publish")
    side_by_side(p.advance)
    return p.publish_gold()


def refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every load day through raw, bronze, silver and gold; the stored tables' sizes."""
    return _pipeline(spark, source_dir, "refresh").refresh_all()


def top_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.top_conditions(Layers(spark, source_dir).gold("gold_condition_prevalence"))


def gender_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.gender_distribution(Layers(spark, source_dir).gold("gold_patient_summary"))


def encounter_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.encounter_duration_stats(Layers(spark, source_dir).gold("gold_encounter_fact"))


def summary_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a dashboard with the patient summary of one instant needs to show that of a later one."""
    layers = Layers(spark, source_dir)

    def summary_at(instant: dt.datetime) -> DataFrame:
        stood = {r: V.as_of(layers.silver(r), instant, spec_for(r).silver_columns) for r in RESOURCE_TYPES}
        profile = M.patient_profile(stood["Patient"], AS_OF)
        encounters = M.encounter_fact(stood["Encounter"], profile)
        return M.patient_summary(profile, encounters, M.observation_fact(stood["Observation"]), M.condition_fact(stood["Condition"]))

    earlier, later = map(summary_at, SUMMARY_INSTANTS)
    return M.summary_delta(later, earlier)


def research_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts of known patients without names, ids or real dates, stored as a table of their own."""
    p = _pipeline(spark, source_dir, "research")
    g = Layers(spark, source_dir).gold
    facts = [g(t) for t in ("gold_encounter_fact", "gold_observation_fact", "gold_condition_fact")]
    p.wh.overwrite(M.research_extract(g("gold_patient_profile"), *facts, secret=RESEARCH_SECRET), "research", "extract", by=())
    return p.wh.read("research", "extract")


# --- analytics over gold ----------------------------------------------------------------------


def observation_value_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.observation_value_stats(Layers(spark, source_dir).gold("gold_observation_fact"))


def latest_observation_per_patient_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.latest_observation_per_patient_code(Layers(spark, source_dir).gold("gold_observation_fact"))


def encounter_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.encounter_monthly_volume(Layers(spark, source_dir).gold("gold_encounter_fact"))


def observations_per_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    g = Layers(spark, source_dir).gold
    return A.observations_per_encounter(g("gold_observation_fact"), g("gold_encounter_fact"))


def condition_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.condition_cooccurrence(Layers(spark, source_dir).gold("gold_condition_fact"))


def negative_duration_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.negative_duration_encounters(Layers(spark, source_dir).gold("gold_encounter_fact"))


def code_display_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.code_display_variants(Layers(spark, source_dir).gold("gold_condition_fact"))


def orphan_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    g = Layers(spark, source_dir).gold
    return A.orphan_encounters(g("gold_encounter_fact"), g("gold_patient_profile"))


def referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    g = Layers(spark, source_dir).gold
    return A.referential_integrity(
        g("gold_patient_profile"), g("gold_encounter_fact"), g("gold_observation_fact"), g("gold_condition_fact")
    )


def approx_condition_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_condition_patients(Layers(spark, source_dir).gold("gold_condition_fact"))


def approx_observation_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_observation_quantiles(Layers(spark, source_dir).gold("gold_observation_fact"))


def approx_daily_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    kept = bronze_rows(spark, source_dir, "Observation").withColumn("patient_id", reference_id("patient_ref", "Patient"))
    return A.approx_daily_patients(kept)


# --- courses of care --------------------------------------------------------------------------


def patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    current = Layers(spark, source_dir).current
    return K.patient_timeline(current("Encounter"), current("Observation"), current("Condition"))


def inpatient_readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.inpatient_readmissions(Layers(spark, source_dir).current("Encounter"))


def encounter_length_of_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.encounter_length_of_stay(Layers(spark, source_dir).current("Encounter"))


def inpatient_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.inpatient_census(Layers(spark, source_dir).current("Encounter"), *CENSUS_DAYS)


def condition_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.condition_trend(Layers(spark, source_dir).silver("Condition"), *TREND_MONTHS)


def observation_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    current = Layers(spark, source_dir).current
    return K.observation_visits(current("Observation"), current("Encounter"))


def condition_onset_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    current = Layers(spark, source_dir).current
    return K.condition_onset_cohorts(current("Condition"), current("Encounter"))


# --- histories ------------------------------------------------------------------------------


def history_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["fhir_id", "scd_version", "row_hash", "gender", "birth_date", "active", "family_name"]
    return V.as_of(Layers(spark, source_dir).silver("Patient"), HISTORY_AT, cols)


def version_census(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return Q.union_all([V.version_census(layers.silver(r), r) for r in RESOURCE_TYPES])


def scd2_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    parts = []
    for r in RESOURCE_TYPES:
        days = read_raw(spark, source_dir, r).select(F.col("load_date").try_cast("date").alias("load_date"))
        parts.append(V.change_counts_per_day(layers.silver(r), days, r))
    return Q.union_all(parts)


def patient_field_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.field_changes(Layers(spark, source_dir).silver("Patient"))


def cosmetic_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """History versions that only reorder, respace or restamp the previous version's payload."""
    layers = Layers(spark, source_dir)
    return Q.union_all([V.cosmetic_versions(layers.silver(r), r) for r in RESOURCE_TYPES])


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per type from raw to gold; the stages should agree where no loss is intended."""
    layers = Layers(spark, source_dir)
    gold_of = {
        "Patient": "gold_patient_profile",
        "Encounter": "gold_encounter_fact",
        "Observation": "gold_observation_fact",
        "Condition": "gold_condition_fact",
    }
    parts = []
    for r in RESOURCE_TYPES:
        key = F.lit(r).alias("resource_type")
        raw = read_raw(spark, source_dir, r).agg(F.count(F.lit(1)).alias("raw_rows")).select(key, "*")
        kept = bronze_rows(spark, source_dir, r).agg(
            F.count(F.lit(1)).alias("kept_rows"), F.count_distinct("fhir_id").alias("distinct_ids")
        ).select(key, "*")
        bronze = layers.bronze(r).agg(F.count(F.lit(1)).alias("bronze_rows")).select(key, "*")
        silver = layers.silver(r).agg(
            F.count(F.lit(1)).alias("silver_rows"), F.count_if("scd_is_current").cast("bigint").alias("silver_current_rows")
        ).select(key, "*")
        gold = layers.gold(gold_of[r]).agg(F.count(F.lit(1)).alias("gold_rows")).select(key, "*")
        row = raw
        for other in (kept, bronze, silver, gold):
            row = row.join(other, "resource_type")
        parts.append(row)
    return Q.union_all(parts)


# --- bronze diagnostics ----------------------------------------------------------------------


def unparseable_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return Q.union_all([D.unparseable_dates(layers.bronze(r), r) for r in RESOURCE_TYPES])


def field_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return Q.union_all([D.field_completeness(layers.bronze(r), r) for r in RESOURCE_TYPES])


def status_census(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return Q.union_all([D.status_census(layers.bronze(r), r) for r in RESOURCE_TYPES])


# --- raw diagnostics -------------------------------------------------------------------------


def _all_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_all_raw(spark, source_dir)


def ingest_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.ingest_counts(_all_raw(spark, source_dir))


def member_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.member_census(_all_raw(spark, source_dir))


def malformed_resources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantines the raw rows parsing drops into their own table and returns it."""
    p = _pipeline(spark, source_dir, "quarantine")
    p.wh.overwrite(D.malformed_resources(_all_raw(spark, source_dir)), "quarantine", "malformed_resources", by=())
    return p.wh.read("quarantine", "malformed_resources")


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.late_arrivals(_all_raw(spark, source_dir))


def same_day_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.same_day_duplicates(_all_raw(spark, source_dir))


def refetch_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.refetch_stats(_all_raw(spark, source_dir))


def updated_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.updated_window(_all_raw(spark, source_dir), WINDOW_START, WINDOW_END)


def bare_resource_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takes the condition payloads as bare documents and gives each the envelope the bronze jobs read."""
    ensure_utc(spark)
    docs = read_raw(spark, source_dir, "Condition").select("raw_json")
    return L.bare_envelopes(docs, BACKFILL_RUN_TS, BARE_SOURCE)


# --- landing --------------------------------------------------------------------------------


def land_pages(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Explodes landed pages into raw envelope rows and stores them as JSON Lines per type and day.

    A rerun replaces only the days it writes. Empty input writes nothing and logs
    a WARNING. One audit row per type: entries written and pages read.
    """
    from carelake.sources.warehouse import Warehouse

    wh = Warehouse(spark, root)
    rows = L.explode_bundles(pages).checkpoint(eager=True)
    path = wh.path("raw", "envelopes")
    per_type = {r["resource_type"]: r["n"] for r in rows.groupBy("resource_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    page_counts = {r["resource_type"]: r["n"] for r in pages.groupBy("resource_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not per_type:
        wh.log([("all", "raw", 0, "WARNING", "no entries to land")])
        return rows
    (
        rows.hint("rebalance", "resource_type", "load_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("resource_type", "load_date")
        .json(path)
    )
    types = sorted({*page_counts, *per_type} - {None})
    wh.log([(t, "raw", per_type.get(t, 0), "SUCCESS", f"pages={page_counts.get(t, 0)}") for t in types])
    return rows


def raw_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the search-result pages as raw envelopes; returns the stored rows, typed."""
    from carelake.sources.tables import read_raw_jsonl
    from carelake.sources.warehouse import Warehouse

    ensure_utc(spark)
    root = fresh_location(spark, "landing")
    landed = land_pages(spark, read_table(spark, source_dir, "bundle_pages"), root)
    if landed.isEmpty():
        return L.typed_envelopes(landed)
    stored = read_raw_jsonl(spark, Warehouse(spark, root).path("raw", "envelopes"))
    return L.typed_envelopes(stored)


def landed_pipeline(spark: SparkSession, source_dir: str, root: str) -> Pipeline:
    """Lands the search-result pages under ``root``; returns a pipeline that reads the stored JSON Lines and nothing else."""
    from carelake.sources.tables import read_raw_jsonl

    ensure_utc(spark)
    landed = land_pages(spark, read_table(spark, source_dir, "bundle_pages"), root)
    path = f"{root}/raw/envelopes"
    lines = spark.createDataFrame([], RAW_SCHEMA) if landed.isEmpty() else read_raw_jsonl(spark, path)
    return Pipeline(spark, lambda resource: lines.where(F.col("resource_type") == resource), root, as_of=AS_OF)


def landed_condition_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the search-result pages, then builds the condition history from the stored JSON Lines."""
    p = landed_pipeline(spark, source_dir, fresh_location(spark, "landed-history"))
    return replay(parse_resources(p.raw("Condition"), "Condition"), "Condition")[1]


def landed_pages_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takes landed pages through all stored layers of all types; returns the versions with the landed row that opened each."""
    p = landed_pipeline(spark, source_dir, fresh_location(spark, "landed-refresh"))
    p.refresh_all()
    columns = ["fhir_id", "scd_version", "extraction_timestamp", "api_url_or_params", "load_date", "scd_start_date", "scd_end_date", "scd_is_current"]
    return Q.union_all([p.silver(r).select(F.lit(r).alias("resource_type"), *columns) for r in RESOURCE_TYPES])


ERASED_PATIENT = "1000017"


def erase_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads all layers, then erases one patient from them; the rows of each stored table before and after."""
    p = _pipeline(spark, source_dir, "erasure")
    p.keep_raw()
    p.refresh_all()
    return p.erase_patient(ERASED_PATIENT)


def bundle_paging(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.bundle_paging(read_table(spark, source_dir, "bundle_pages"))


# --- quality and the audit log -----------------------------------------------------------------


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes all layers, then runs the 52 checks over raw, bronze, silver, gold and the run log."""
    p = _pipeline(spark, source_dir, "quality")
    try:
        p.refresh_all()
    except RuntimeError:
        pass  # failed tables show up as failed checks below
    return quality_checks(spark, source_dir, p)


def quality_checks(spark: SparkSession, source_dir: str, p: Pipeline) -> DataFrame:
    frames = []
    for r in RESOURCE_TYPES:
        frames.append(Q.guarded(spark, lambda r=r: read_table(spark, source_dir, RAW_TABLES[r]), Q.raw_checks, "raw", r, Q.RAW_CHECKS))
    for r in RESOURCE_TYPES:
        frames.append(Q.guarded(spark, lambda r=r: p.bronze(r), Q.bronze_checks, "bronze", r, Q.BRONZE_CHECKS))
    for r in RESOURCE_TYPES:
        frames.append(Q.guarded(spark, lambda r=r: p.silver(r), Q.silver_checks, "silver", r, Q.SILVER_CHECKS))
    for t in M.GOLD_TABLES:
        frames.append(Q.guarded(spark, lambda t=t: p.gold(t), Q.gold_checks, "gold", t, Q.GOLD_CHECKS))
    frames.append(Q.guarded(spark, lambda: read_table(spark, source_dir, "run_log"), Q.log_checks, "log", "run_log", Q.LOG_CHECKS))
    return Q.union_all(frames)


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many checks of the quality report passed and failed, with the list of the failed ones."""
    return Q.summarize(quality_report(spark, source_dir))


def recent_log_events(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` newest audit-log events (newest first, then by layer and resource)."""
    ensure_utc(spark)
    log = read_table(spark, source_dir, "run_log").withColumn("log_ts", F.col("log_ts").cast("timestamp"))
    return log.orderBy(F.desc("log_ts"), F.asc("layer"), F.asc("resource")).limit(n).select(
        "log_ts", "resource", "layer", "records_count", "status", "message"
    )


def loads_to_repeat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily loads of the audit log that failed or never ran and weren't made good the same day."""
    ensure_utc(spark)
    expected = [(layer, r) for layer in ("raw", "bronze", "silver") for r in RESOURCE_TYPES] + [("gold", t) for t in M.GOLD_TABLES]
    return D.loads_to_repeat(read_table(spark, source_dir, "run_log"), expected)


# --- schema drift -------------------------------------------------------------------------------


def flatten_all_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every nested member of each stored resource as a column, so unextracted fields can be queried.

    The payload schema of each type is inferred by Spark's JSON reader over all
    stored payloads; nested objects become ``<type>__<path>`` columns, arrays stay arrays.
    """
    from carelake.operators.flatten import flatten_payloads

    layers = Layers(spark, source_dir)
    root = fresh_location(spark, "flatten")
    frames = side_by_side(lambda r: flatten_payloads(spark, layers.bronze(r), r, f"{root}/{r.lower()}"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
