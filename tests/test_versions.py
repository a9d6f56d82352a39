import pytest
from pyspark.sql import functions as F

from carelake.operators.versions import comparable_payload, cosmetic_versions
from carelake.plans import jobs


@pytest.mark.parametrize(
    ("before", "after", "same"),
    [
        ('{"id":"1","v":72,"meta":{"v":1}}', '{ "v": 72.0, "id": "1" }', True),
        ('{"v":72}', '{"v":7.2e1}', True),
        ('{"a":{"x":1,"y":[1,2]}}', '{"a":{"y":[1.0,2],"x":1}}', True),
        ('{"a":[1,2]}', '{"a":[2,1]}', False),
        ('{"v":72}', '{"v":"72"}', False),
        ('{"v":null}', "{}", False),
        ('{"v":"a,1.0,b"}', '{"v":"a,1,b"}', False),
        ('{"v":"say \\"1.0\\",1.0]"}', '{"v":"say \\"1.0\\",1]"}', False),
        ('{"a":{"meta":1}}', '{"a":{"meta":2}}', False),
        ('{"v":true}', '{"v":"true"}', False),
    ],
)
def test_payloads_compare_as_json_values(spark, before, after, same):
    rows = spark.createDataFrame([(before, after)], "a string, b string")
    assert rows.select(comparable_payload(F.col("a")) == comparable_payload(F.col("b"))).first()[0] is same


def test_only_versions_without_a_change_are_cosmetic(spark):
    rows = [("p", 1, '{"v":1}'), ("p", 2, '{"v":1.0,"meta":{}}'), ("p", 3, '{"v":2}'), ("q", 1, '{"v":2}')]
    history = spark.createDataFrame(rows, "fhir_id string, scd_version int, raw_json string")
    assert [tuple(r) for r in cosmetic_versions(history, "Patient").collect()] == [("Patient", "p", 2)]


def test_condition_reports_read_conditions_only(spark, data_dir, tmp_path):
    (tmp_path / "raw_condition.parquet").symlink_to(f"{data_dir}/sf0.001/raw_condition.parquet")
    assert jobs.top_conditions(spark, str(tmp_path)).count() == 10
