"""Flattening payloads of any layout."""

from carelake.operators.flatten import flatten_payloads


def test_members_of_payloads_on_several_lines_get_columns(spark, tmp_path):
    rows = [("a", "Patient", '{"id": "a"}'), ("b", "Patient", '{\n  "id": "b",\r\n  "name": {\n    "family": "Moss"\n  }\n}')]
    bronze = spark.createDataFrame(rows, "fhir_id string, resource_type string, raw_json string")
    flat = flatten_payloads(spark, bronze, "Patient", f"{tmp_path}/staging")
    assert {(r.fhir_id, r.patient__id, r.patient__name__family) for r in flat.collect()} == {("a", "a", None), ("b", "b", "Moss")}


def test_the_rows_come_from_a_stored_copy(spark, tmp_path):
    bronze = spark.createDataFrame([("a", "Patient", '{"id": "a"}')], "fhir_id string, resource_type string, raw_json string")
    assert flatten_payloads(spark, bronze, "Patient", f"{tmp_path}/staging").inputFiles()
