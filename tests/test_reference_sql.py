"""Jobs against the DuckDB SQL that states what they return, on the smallest and the odd tables."""

import os

import pytest

from carelake.plans import jobs
from carelake.plans.reference_sql import ORACLES
from carelake.streaming import jobs as stream_jobs
from compare import compare

LAZY = [
    "ingest_counts", "member_census", "same_day_duplicates", "late_arrivals", "updated_window", "recent_log_events",
    "top_conditions", "gender_distribution", "encounter_duration_stats", "observation_value_stats",
    "encounter_monthly_volume", "negative_duration_encounters", "orphan_encounters", "code_display_variants",
    "latest_observation_per_patient_code", "observations_per_encounter", "condition_cooccurrence", "history_as_of",
    "refetch_stats", "status_census", "field_completeness", "unparseable_dates", "scd2_change_counts",
    "bare_resource_scan", "version_census",
    "patient_timeline", "inpatient_readmissions", "encounter_length_of_stay", "inpatient_census", "condition_trend",
    "condition_onset_cohorts", "observation_visits", "loads_to_repeat", "research_extract",
]
STORED = ["bronze_condition", "silver_patient", "gold_condition_prevalence", "malformed_resources", "log_alert_windows", "stream_ingest_counts"]


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", LAZY)
def test_lazy_jobs_match_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    ok, message = compare(job(name)(spark, source), source, ORACLES[name])
    assert ok, message


@pytest.mark.parametrize("name", STORED)
def test_stored_jobs_match_sql(spark, data_dir, name):
    source = os.path.join(data_dir, "odd")
    ok, message = compare(job(name)(spark, source), source, ORACLES[name])
    assert ok, message
