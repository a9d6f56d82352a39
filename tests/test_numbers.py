"""Numbers in payloads keep their digits and spelling; all payloads are made up for the test."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from carelake.functions.json import numbers_marked, numbers_restored
from carelake.operators.resources import parse_resources
from carelake.sources.tables import RAW_SCHEMA


def bronze(spark, resource, *payloads):
    rows = [(text, "", 1, "2026-06-01T06:00:00", "url", "2026-06-01", resource) for text in payloads]
    return parse_resources(spark.createDataFrame(rows, RAW_SCHEMA), resource).orderBy("fhir_id").collect()


def test_numbers_in_text_fields_are_spelt_as_stored(spark):
    rows = bronze(
        spark,
        "Observation",
        '{"id": "1", "valueString": 7.10, "status": "7.10", "valueQuantity": {"value": 7.10, "unit": 1e2}}',
        '{"id": "2", "valueString": {"a": [1.50, "2.50", -0, true]}, "status": 12345678901234567890.12345678901234567890}',
        '{"id": "3", "valueString": "\\"1.0\\" and \\\\", "status": 1e999, "valueQuantity": {"value": "7.10"}}',
    )
    assert [(r.value_string, r.status, r.value_quantity, r.value_unit) for r in rows] == [
        ("7.10", "7.10", 7.1, "1e2"),
        ('{"a":[1.50,"2.50",-0,true]}', "12345678901234567890.12345678901234567890", None, None),
        ('"1.0" and \\', "1e999", None, None),
    ]


def test_long_texts_can_be_marked(spark):
    text = '{"a": [' + ", ".join(['"x\\\\ 1"', "2.50", "null"] * 100_000) + "]}"
    found = spark.createDataFrame([(text,)], "text string").select(numbers_restored(F.get_json_object(numbers_marked(F.col("text")), "$.a")))
    assert found.first()[0] == text[6:-1].replace(", ", ",")
