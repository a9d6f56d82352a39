"""Courses of care on small cases; all encounters and conditions are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carelake.operators import care, marts

SCHEMA = "fhir_id string, patient_id string, class_code string, status string, type_display string, period_start timestamp, period_end timestamp"


def at(text):
    return dt.datetime.fromisoformat(text) if text else None


def stays(spark, *rows):
    made = [(f"e{i}", patient, " imp ", status, None, at(start), at(end)) for i, (patient, status, start, end) in enumerate(rows)]
    return spark.createDataFrame(made, SCHEMA)


def test_quantiles_of_stays_are_interpolated(spark):
    rows = [(None, "finished", "2026-06-01", f"2026-06-01T{hours:02d}:00:00") for hours in (2, 4, 6, 12)]
    assert [tuple(r) for r in care.encounter_length_of_stay(stays(spark, *rows)).collect()] == [("IMP", dt.date(2026, 6, 1), 4, 5.0, pytest.approx(10.2))]


def test_readmissions_count_once_and_at_their_limits(spark):
    rows = [
        ("a", "finished", "2026-06-01", "2026-06-02"),
        ("a", "finished", "2026-07-02", "2026-07-03"),  # exactly 30 days later
        ("a", "in-progress", "2026-07-20", None),
        ("a", "planned", "2026-07-04", None),
        ("b", "finished", "2026-06-01", "2026-06-02"),
        ("b", "finished", "2026-06-02", "2026-06-02"),  # starts when the first ends
        ("b", "finished", "2026-07-02T00:00:01", "2026-07-04"),
    ]
    found = {r.month.month: (r.discharges, r.readmitted, r.rate) for r in care.inpatient_readmissions(stays(spark, *rows)).collect()}
    assert found == {6: (3, 1, pytest.approx(1 / 3)), 7: (2, 1, 0.5)}


def test_gaps_count_from_the_latest_end(spark):
    rows = [
        ("a", "finished", "2026-06-01", "2026-08-10"),
        ("a", "finished", "2026-06-02", "2026-06-03"),
        ("a", "finished", "2026-08-11T12:00:00", "2026-08-01"),
        ("a", "finished", "2026-08-12T12:00:00", None),
        ("a", "finished", None, "2026-08-01"),
    ]
    encounters = stays(spark, *rows)
    none = encounters.where("false").select("fhir_id", "patient_id", F.col("type_display").alias("code_display"), F.col("period_start").alias("effective_dt"), F.col("period_start").alias("onset_datetime"))
    timeline = care.patient_timeline(encounters, none, none)
    assert [(r.position, r.event_id, r.gap_days) for r in timeline.orderBy("position").collect()] == [
        (1, "e0", None), (2, "e1", 0.0), (3, "e2", 1.5), (4, "e3", 1.0), (5, "e4", None),
    ]


def test_census_of_stays_over_midnight(spark):
    rows = [
        (None, "in-progress", "2026-05-01", "2026-05-02"),
        ("a", "finished", "2026-06-01T10:00:00", "2026-06-02"),
        ("b", "finished", "2026-06-01T09:00:00", "2026-06-01T10:00:00"),
        ("c", "finished", "2026-06-02", "2026-06-02"),
    ]
    census = care.inpatient_census(stays(spark, *rows), dt.date(2026, 6, 1), dt.date(2026, 6, 3))
    assert [tuple(r)[1:] for r in census.orderBy("day").collect()] == [(2, 1, 2, 2), (1, 2, 1, 1), (0, 0, 1, 1)]


def test_a_summary_delta_leads_from_one_summary_to_the_next(spark):
    schema = "patient_id string, gender string, total int, condition_list array<string>"
    earlier = [("a", None, 1, None), ("b", "male", 1, ["x"]), ("c", "male", 2, ["x", None])]
    later = [("a", None, 1, None), ("b", "male", 1, ["x", "y"]), ("c", "male", 2, ["x", None]), ("d", None, 0, None)]
    delta = marts.summary_delta(spark.createDataFrame(later, schema), spark.createDataFrame(earlier, schema))
    assert sorted(map(tuple, delta.collect())) == [("b", "changed", "male", 1, ["x", "y"]), ("d", "new", None, 0, None)]


def test_inferred_visits_equal_a_search_of_all_encounters(spark):
    rng = random.Random(3)
    start = dt.datetime(1969, 12, 25)

    def moment(most):
        return dt.timedelta(seconds=rng.randrange(most), microseconds=rng.choice([0, 0, 1, 999_999]))

    encounters, observations = [], []
    for i in range(300):
        begin = start + moment(20 * 86_400)
        length = rng.choice([dt.timedelta(0), moment(60), moment(90_000), moment(900_000), dt.timedelta(days=4000), dt.timedelta(days=-1)])
        encounters.append((f"e{i}", rng.choice("ab"), None, rng.choice(["finished", None, "planned"]), None, begin, begin + length))
    times = [t for e in encounters for t in e[5:]]
    for i in range(600):
        near = rng.choice(times) + dt.timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
        observations.append((f"o{i}", rng.choice(["a", "b", None]), "e0" if i % 50 == 0 else None, near if i % 70 else None))
    found = care.observation_visits(
        spark.createDataFrame(observations, "fhir_id string, patient_id string, encounter_id string, effective_dt timestamp"),
        spark.createDataFrame(encounters, SCHEMA),
    )
    expected = {}
    for name, patient, stated, time in observations:
        held = [(e[5], e[0]) for e in encounters if time and e[1] == patient and e[3] != "planned" and e[5] <= time <= e[6]]
        expected[name] = (stated, "stated") if stated else (max(held)[1], "inferred") if held else (None, "none")
    assert {r.observation_id: (r.visit_id, r.visit_source) for r in found.collect()} == expected
    assert {source for _, source in expected.values()} == {"stated", "inferred", "none"}
