"""Erasing a patient from stored layers; all resources are made up for the test."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.operators.resources import RESOURCE_TYPES, concerns_patient
from carelake.plans import jobs
from carelake.plans.pipeline import Pipeline
from carelake.sources.tables import RAW_SCHEMA, RAW_TABLES
from carelake.sources.warehouse import Warehouse


def row(resource, day, doc):
    text = doc if isinstance(doc, str) else json.dumps({"resourceType": resource, **doc})
    return (text, "b", 1, f"2026-06-{day:02d}T06:05:00", "url", f"2026-06-{day:02d}", resource)


def subject(key, patient, **members):
    return {"id": key, "subject": {"reference": patient}, **members}


ROWS = {
    "Patient": [row("Patient", 1, {"id": "77"}), row("Patient", 1, {"id": "78"}), row("Patient", 2, {"id": "77", "gender": "male"})],
    "Encounter": [row("Encounter", 1, subject("e1", "Patient/77")), row("Encounter", 1, subject("e2", "https://h/Patient/78/_history/77"))],
    "Observation": [
        row("Observation", 1, subject("o1", "Patient/78")),
        row("Observation", 2, subject("o1", "Patient/77/_history/2")),
        row("Observation", 3, subject("o1", "Patient/78", status="final")),
        row("Observation", 2, '{"id": "o9", "subject": {"reference": "Patient/77"'),
        row("Observation", 2, '{"id": "o8", '),
    ],
    "Condition": [row("Condition", 2, subject("c1", "Patient/770"))],
}
GONE = {"Patient": 2, "Encounter": 1, "Observation": 2, "Condition": 0}


@pytest.fixture
def source(spark, tmp_path):
    for resource, rows in ROWS.items():
        spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(str(tmp_path / f"{RAW_TABLES[resource]}.parquet"))
    return str(tmp_path)


def contents(p, layer, resource):
    rows = p.wh.read(layer, resource.lower())
    return sorted(str(sorted(r.asDict().items(), key=lambda kv: kv[0])) for r in rows.collect())


def test_all_layers_end_as_if_the_patient_had_never_landed(spark, source, tmp_path):
    p = Pipeline(spark, source, str(tmp_path / "store"))
    p.keep_raw()
    p.refresh_all()
    sizes = {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in p.erase_patient("77").collect()}
    assert len(sizes) == 18
    assert {r: len(ROWS[r]) - GONE[r] for r in ROWS} == {r: sizes["raw", r.lower()][1] for r in ROWS}
    assert sizes["gold", "gold_patient_profile"] == (2, 1)

    def others(resource):
        raw = jobs.read_raw(spark, source, resource)
        return raw.where(~concerns_patient(F.lit(resource), "77"))

    clean = Pipeline(spark, others, str(tmp_path / "clean"))
    clean.keep_raw()
    clean.refresh_all()
    for layer in ("raw", "bronze", "silver"):
        for resource in RESOURCE_TYPES:
            assert contents(p, layer, resource) == contents(clean, layer, resource)
    for file in (tmp_path / "store").rglob("*.parquet"):
        text = str(pq.ParquetFile(file).read().to_pylist())
        assert 'Patient/77"' not in text and '"id": "77"' not in text
    again = p.erase_patient("77")
    assert again.where("rows_before <> rows_after").count() == 0


def test_later_sessions_name_the_files_that_they_cannot_remove(spark, source, tmp_path):
    first = Pipeline(spark, source, str(tmp_path / "store"))
    first.keep_raw()
    first.refresh_all()
    later = Pipeline(spark, lambda r: first.wh.read("raw", r.lower(), RAW_SCHEMA.names), str(tmp_path / "store"))
    later.erase_patient("77")
    warning = later.wh.audit_log().where("status = 'WARNING'").first()
    assert warning.records_count > 0 and "/raw/patient/run=" in warning.message


def test_days_filtered_from_a_table_are_written_as_they_lie(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.overwrite(spark.sql("SELECT * FROM VALUES ('a', '1'), ('b', '1'), ('c', '2') AS t(k, load_date)"), "raw", "t")
    wh.update(wh.read("raw", "t").where("k <> 'a' AND load_date = '1'"), "raw", "t", [("1",)], gathered=True)
    assert sorted(r.k for r in wh.read("raw", "t").collect()) == ["b", "c"]


def test_ids_with_escaped_characters_are_found(spark):
    texts = ['{"id": "e", "subject": {"reference": "Patient/\\u00377"}}', '{"id": "e", "subject": {"reference": "Patient/78"}}']
    rows = spark.createDataFrame([(t,) for t in texts], "raw_json string").select(concerns_patient(F.lit("Encounter"), "77"))
    assert [r[0] for r in rows.collect()] == [True, False]
