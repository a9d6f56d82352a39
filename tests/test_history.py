import datetime as dt
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from carelake.operators import history as H
from carelake.operators.resources import parse_resources
from carelake.plans.pipeline import Pipeline, bronze_rows, replay
from carelake.sources.tables import read_raw


def envelope(doc, day, hour=6, page=1, bundle="b1"):
    text = doc if isinstance(doc, str) else json.dumps(doc, separators=(",", ":"))
    return (text, bundle, page, f"{day}T{hour:02d}:05:00", f"https://server.test/Patient?p={page}", day, "Patient")


RAW_COLUMNS = "raw_json string, bundle_id string, page_number int, extraction_timestamp string, api_url_or_params string, load_date string, resource_type string"


def patient(pid, **members):
    # made-up patient payloads for the test
    return {"resourceType": "Patient", "id": pid, **members}


A, B = {"gender": "female"}, {"gender": "male"}
X, Y = {"birthDate": "1980-01-01"}, {"birthDate": "1990-01-01"}

FOUR_LOADS = [
    envelope(patient("k1", **A), "2026-06-01"),
    envelope(patient("k2", **X), "2026-06-01"),
    envelope(patient("k1", **B), "2026-06-02"),
    envelope(patient("k2", **X), "2026-06-02"),
    envelope(patient("k3", **Y), "2026-06-02"),
    envelope(patient("k1", **A), "2026-06-03"),
    envelope(patient("k1", **A), "2026-06-04"),
    # odd rows: a broken payload, a foreign type, a missing id, a same-day repeat with an earlier fetch
    envelope('{"resourceType":"Patient","id":"k9"', "2026-06-02"),
    envelope({"resourceType": "OperationOutcome", "id": "oo"}, "2026-06-02"),
    envelope({"resourceType": "Patient", "gender": "other"}, "2026-06-02"),
    envelope(patient("k3", **X), "2026-06-02", hour=5),
]


def t(day):
    return dt.datetime.fromisoformat(f"{day}T06:00:00")


def test_four_loads_history(spark):
    rows = parse_resources(spark.createDataFrame(FOUR_LOADS, RAW_COLUMNS), "Patient")
    bronze, silver = replay(rows, "Patient")
    got = sorted(
        (r.fhir_id, r.gender, r.scd_version, r.scd_start_date, r.scd_end_date, r.scd_is_current)
        for r in silver.collect()
    )
    assert got == sorted([
        ("k1", "female", 1, t("2026-06-01"), t("2026-06-02"), False),
        ("k1", "male", 2, t("2026-06-02"), t("2026-06-03"), False),
        ("k1", "female", 3, t("2026-06-03"), None, True),
        ("k2", None, 1, t("2026-06-01"), None, True),
        ("k3", None, 1, t("2026-06-02"), None, True),
    ])
    stored = {r.fhir_id: (r.load_date, r.birth_date) for r in bronze.collect()}
    # an unchanged re-fetch keeps the stored row and its provenance
    assert stored == {
        "k1": (dt.date(2026, 6, 3), None),
        "k2": (dt.date(2026, 6, 1), "1980-01-01"),
        "k3": (dt.date(2026, 6, 2), "1990-01-01"),
    }


def simulate_daily(rows):
    """The daily rules run literally, one load day after another, in plain Python."""
    by_day = {}
    for r in rows:
        by_day.setdefault(r["load_date"], []).append(r)
    bronze, history = {}, {}
    for day in sorted(by_day):
        picks = {}
        for r in by_day[day]:
            rank = (r["extraction_timestamp"], r["row_hash"], r["api_url_or_params"])
            if r["fhir_id"] not in picks or rank > picks[r["fhir_id"]][0]:
                picks[r["fhir_id"]] = (rank, r)
        run = dt.datetime.combine(day, dt.time(6))
        for key, (_, r) in picks.items():
            if key not in bronze or bronze[key]["row_hash"] != r["row_hash"]:
                bronze[key] = r
        for key, r in bronze.items():
            versions = history.setdefault(key, [])
            if not versions or versions[-1]["row_hash"] != r["row_hash"]:
                if versions:
                    versions[-1]["end"] = run
                versions.append({"row_hash": r["row_hash"], "start": run, "end": None})
    return bronze, history


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_day_by_day_run(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    rows = bronze_rows(spark, source, "Condition")
    local = [r.asDict() for r in rows.select("fhir_id", "load_date", "extraction_timestamp", "row_hash", "api_url_or_params").collect()]
    expected_bronze, expected_history = simulate_daily(local)
    bronze, silver = replay(rows, "Condition")
    assert {r.fhir_id: (r.row_hash, r.load_date) for r in bronze.collect()} == {
        k: (v["row_hash"], v["load_date"]) for k, v in expected_bronze.items()
    }
    got = sorted((r.fhir_id, r.scd_version, r.row_hash, r.scd_start_date, r.scd_end_date, r.scd_is_current) for r in silver.collect())
    want = sorted(
        (k, i + 1, v["row_hash"], v["start"], v["end"], v["end"] is None)
        for k, versions in expected_history.items()
        for i, v in enumerate(versions)
    )
    assert got == want


def test_hash_covers_payload_text(spark):
    rows = spark.createDataFrame([envelope('{"id":"k","a":1}', "2026-06-01"), envelope('{"a":1,"id":"k"}', "2026-06-02")], RAW_COLUMNS)
    _, silver = replay(parse_resources(rows, "Patient"), "Patient")
    assert silver.count() == 2
    assert rows.select(F.sha2("raw_json", 256)).first()[0] == hashlib.sha256(b'{"id":"k","a":1}').hexdigest()


def test_incremental_runs_match_one_pass_and_reruns_change_nothing(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    p = Pipeline(spark, source, str(tmp_path / "lake"))
    p.advance("Encounter", until=dt.date(2026, 7, 15))
    p.advance("Encounter", until=dt.date(2026, 9, 30), layers=("bronze",))
    p.advance("Encounter", until=dt.date(2026, 8, 31), layers=("silver",))
    resumed = Pipeline(spark, source, str(tmp_path / "lake"))
    resumed.advance("Encounter")
    bronze, silver = replay(bronze_rows(spark, source, "Encounter"), "Encounter")
    assert resumed.bronze("Encounter").exceptAll(bronze).count() == 0
    assert bronze.exceptAll(resumed.bronze("Encounter")).count() == 0
    stored = resumed.silver("Encounter")
    assert stored.exceptAll(silver).count() == 0 and silver.exceptAll(stored).count() == 0

    before = sorted(map(tuple, stored.collect()))
    resumed.advance("Encounter")
    assert sorted(map(tuple, resumed.silver("Encounter").collect())) == before


def test_reapplying_a_finished_day_opens_nothing(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    rows = bronze_rows(spark, source, "Observation")
    _, silver = replay(rows, "Observation")
    last_day = rows.agg(F.max("load_date")).first()[0]
    prior = H.prior_state(silver.where("scd_is_current"))
    again = H.version_openings(H.day_picks(rows.where(F.col("load_date") == last_day)), prior)
    assert again.count() == 0


def test_each_key_has_one_current_row_and_abutting_intervals(spark, data_dir):
    _, silver = replay(bronze_rows(spark, os.path.join(data_dir, "odd"), "Patient"), "Patient")
    per_key = silver.groupBy("fhir_id").agg(F.count_if("scd_is_current").alias("c"), F.count("*").alias("n"), F.max("scd_version").alias("v"))
    assert per_key.where("c != 1 or n != v").count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy("fhir_id").orderBy("scd_version")
    gaps = silver.withColumn("next_start", F.lead("scd_start_date").over(w)).where(
        F.col("next_start").isNotNull() & (F.col("next_start") != F.col("scd_end_date"))
    )
    assert gaps.count() == 0


def test_raw_reader_keeps_declared_columns(spark, data_dir):
    raw = read_raw(spark, os.path.join(data_dir, "odd"), "Patient")
    assert raw.columns == ["raw_json", "bundle_id", "page_number", "extraction_timestamp", "api_url_or_params", "load_date", "resource_type"]


def test_payloads_are_shuffled_once_on_the_way_to_versions(spark):
    columns = "fhir_id string, load_date date, extraction_timestamp timestamp, row_hash string, api_url_or_params string, raw_json string"
    openings = H.version_openings(H.day_picks(spark.createDataFrame([], columns).union(spark.sql("SELECT 'a', current_date(), now(), 'h', 'u', '{}'"))))
    assert openings._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_many_payloads_are_sorted_in_small_tasks(spark, monkeypatch):
    rows = spark.range(1000).selectExpr("string(id % 500) fhir_id", "string(id) raw_json")
    monkeypatch.setattr(H, "ROWS_PER_TASK", 150)
    moved = H.gathered(rows, count=1000)
    assert moved.rdd.getNumPartitions() == 7
    assert moved.select("fhir_id", F.spark_partition_id()).distinct().count() == 500
