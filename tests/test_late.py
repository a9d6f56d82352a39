"""Late rows, damaged payloads and streams over folder tables; all payloads are made up for the tests."""

import json

from pyspark.sql import functions as F

from carelake.functions.json import is_json_object
from carelake.operators.resources import parse_resources, with_payload_columns, without_payload_columns
from carelake.plans.pipeline import Pipeline, bronze_rows
from carelake.sources.tables import RAW_SCHEMA
from carelake.streaming.jobs import maintain_layers


def row(doc, day):
    return (json.dumps(doc), "b", 1, f"2026-06-{day:02d}T06:05:00", "url", f"2026-06-{day:02d}", "Condition")


def condition(key, status):
    return {"resourceType": "Condition", "id": key, "clinicalStatus": {"coding": [{"code": status}]}}


ON_TIME = [row(condition("a", "x"), 1), row(condition("a", "x"), 3), row(condition("b", "x"), 2), row(condition("c", "x"), 3)]
LATE = [row(condition("a", "y"), 2), row(condition("d", "x"), 1)]


def tables(p):
    kept = ["fhir_id", "scd_version", "row_hash", "scd_start_date", "scd_end_date", "scd_is_current", "load_date"]
    silver = sorted(map(tuple, p.silver("Condition").select(kept).collect()), key=str)
    return silver, sorted(map(tuple, p.bronze("Condition").select("fhir_id", "row_hash", "load_date").collect()))


def test_late_rows_end_as_if_they_had_come_in_time(spark, tmp_path):
    source, raw = str(tmp_path / "source"), str(tmp_path / "source" / "raw_condition.parquet")
    spark.createDataFrame(ON_TIME, RAW_SCHEMA).write.parquet(raw)
    late = Pipeline(spark, source, str(tmp_path / "late"))
    late.advance("Condition")
    before = tables(late)
    spark.createDataFrame(LATE, RAW_SCHEMA).write.mode("append").parquet(raw)
    rows = parse_resources(spark.createDataFrame(LATE, RAW_SCHEMA), "Condition")
    whole = Pipeline(spark, source, str(tmp_path / "whole"))
    whole.advance("Condition")
    for _ in range(2):  # merging again changes nothing
        assert late.merge_late("Condition", rows) == 2
        assert tables(late) == tables(whole) != before


def test_an_ordinary_run_finds_late_rows(spark, tmp_path):
    source, raw = str(tmp_path / "source"), str(tmp_path / "source" / "raw_condition.parquet")
    spark.createDataFrame(ON_TIME, RAW_SCHEMA).write.parquet(raw)
    Pipeline(spark, source, str(tmp_path / "late")).advance("Condition")
    more = [*LATE, row(condition("b", "z"), 4), ("broken", *row({}, 1)[1:])]
    spark.createDataFrame(more, RAW_SCHEMA).write.mode("append").parquet(raw)
    late = Pipeline(spark, source, str(tmp_path / "late"))
    run = late.advance("Condition")
    assert (run.arrived, run.late) == (4, 3)
    whole = Pipeline(spark, source, str(tmp_path / "whole"))
    whole.advance("Condition")
    assert tables(late) == tables(whole)
    spark.createDataFrame([row(condition("a", "w"), 1)], RAW_SCHEMA).write.mode("append").parquet(raw)
    only_late = late.advance("Condition")
    assert (only_late.arrived, only_late.late) == (1, 1)
    again = late.advance("Condition")
    assert (again.arrived, again.late) == (0, 0)
    whole = Pipeline(spark, source, str(tmp_path / "whole again"))
    whole.advance("Condition")
    assert tables(late) == tables(whole)


def test_a_stream_over_a_folder_table_merges_a_second_batch_of_a_day(spark, tmp_path):
    source, raw = str(tmp_path / "source"), str(tmp_path / "source" / "raw_condition.parquet")
    spark.createDataFrame(ON_TIME, RAW_SCHEMA).repartition(3).write.parquet(raw)
    maintain_layers(spark, source, "Condition", str(tmp_path / "stream"))
    spark.createDataFrame(LATE, RAW_SCHEMA).write.mode("append").parquet(raw)
    streamed = maintain_layers(spark, source, "Condition", str(tmp_path / "stream"))
    whole = Pipeline(spark, source, str(tmp_path / "whole"))
    whole.advance("Condition")
    assert tables(streamed) == tables(whole)
    assert bronze_rows(spark, source, "Condition").count() == 6


def test_only_whole_json_objects_count(spark):
    texts = ['{"id":"3"}', ' {"id":"3"}\n', "{}", '{"id":"3"} junk', '{"id":"3"} {"a":1}', "[1]", '{"id"', "", None, '{"a":1},{"b":2}']
    texts += ['{"id":"3"}] junk', "{'id':'3'}", '{"id":"3"}}', '{"a":[{"b":null}],"a":1}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object("t")).collect()
    assert [r[0] for r in rows] == [True, True, True] + [False] * 10 + [True]


def test_text_never_becomes_a_number_that_is_not_finite(spark):
    values = ['"NaN"', '"Infinity"', "7.5"]
    docs = [f'{{"resourceType":"Observation","id":"{i}","valueQuantity":{{"value":{v}}}}}' for i, v in enumerate(values)]
    raw = spark.createDataFrame([(d, *row({}, 1)[1:6], "Observation") for d in docs], RAW_SCHEMA)
    got = parse_resources(raw, "Observation").orderBy("fhir_id").select(F.col("value_quantity")).collect()
    assert [r[0] for r in got] == [None, None, 7.5]


def test_payload_columns_are_read_again_from_the_payload(spark):
    raw = spark.createDataFrame(ON_TIME + LATE, RAW_SCHEMA)
    rows = parse_resources(raw, "Condition")
    slim = without_payload_columns(rows)
    assert "row_hash" not in slim.columns and "clinical_status" not in slim.columns
    assert sorted(with_payload_columns(slim, "Condition").select(rows.columns).collect(), key=str) == sorted(rows.collect(), key=str)


def test_late_rows_are_merged_into_both_layers_at_once(spark, tmp_path, monkeypatch):
    raw = spark.createDataFrame(ON_TIME, RAW_SCHEMA)
    p = Pipeline(spark, lambda resource: raw, str(tmp_path))
    p.advance("Condition")
    rebuilt = []
    monkeypatch.setattr(p, "rebuild", lambda resource, ids, rows, layers: rebuilt.append(layers))
    p.merge_late("Condition", parse_resources(spark.createDataFrame(LATE, RAW_SCHEMA), "Condition"))
    assert rebuilt == [("bronze", "silver")]


def test_stored_versions_are_read_once_to_close_and_to_keep_them(spark, tmp_path, monkeypatch):
    landed = [spark.createDataFrame(ON_TIME, RAW_SCHEMA)]
    p = Pipeline(spark, lambda resource: landed[-1], str(tmp_path))
    p.advance("Condition")
    landed.append(spark.createDataFrame([*ON_TIME, row(condition("a", "z"), 4)], RAW_SCHEMA))
    plans, update = {}, p.wh.update

    def watched(df, layer, *rest):
        plans[layer] = df._jdf.queryExecution().analyzed().toString().splitlines()
        update(df, layer, *rest)

    monkeypatch.setattr(p.wh, "update", watched)
    p.advance("Condition")
    assert sum("Relation [" in line and "onset_datetime" in line for line in plans["silver"]) == 1
    ends = [(v.scd_version, v.scd_is_current, str(v.scd_end_date)) for v in p.silver("Condition").where("fhir_id = 'a'").orderBy("scd_version").collect()]
    assert ends == [(1, False, "2026-06-04 06:00:00"), (2, True, "None")]
