"""Stored tables after stops, damage and restarts; all resources and pages are made up for the tests."""

import datetime as dt
import json
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.operators import quality as Q
from carelake.plans import jobs
from carelake.plans.pipeline import Pipeline, side_by_side
from carelake.sources.tables import RAW_SCHEMA, RAW_TABLES
from carelake.sources.warehouse import Warehouse
from carelake.streaming import jobs as streams


def condition(key, code):
    return {"resourceType": "Condition", "id": key, "code": {"coding": [{"system": "s", "code": code, "display": code}]}}


def envelopes(spark, rows):
    made = [(json.dumps(condition(k, c)), "b", 1, f"2026-06-{d:02d}T06:05:00", "url", f"2026-06-{d:02d}", "Condition") for k, c, d in rows]
    return spark.createDataFrame(made, RAW_SCHEMA)


def pages(spark, first, keys):
    made = [
        (first + i, "Condition", "https://server.test/r4/Condition", dt.datetime(2026, 6, 1, 6), json.dumps({"id": k, "entry": [{"resource": condition(k, "x")}]}))
        for i, k in enumerate(keys)
    ]
    return spark.createDataFrame(made, streams.PAGES_SCHEMA)


def files(df):
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.overwrite(spark.range(3), "gold", "t", by=())
    with pytest.raises(Exception, match="stopped"):
        wh.overwrite(spark.range(9).select(F.raise_error(F.lit("stopped")).alias("id")), "gold", "t", by=())
    assert wh.count("gold", "t") == 3
    wh.overwrite(spark.range(5), "gold", "t", by=())
    assert Warehouse(spark, str(tmp_path)).count("gold", "t") == 5


def test_days_are_replaced_in_one_step(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    days = [dt.date(2026, 6, d) for d in (1, 2, 3)]
    schema = "k string, load_date date"
    wh.overwrite(spark.createDataFrame(list(zip("abc", days)), schema), "bronze", "t")
    untouched = files(wh.read("bronze", "t").where(F.col("load_date") == days[1]))
    update = spark.createDataFrame([("d", days[0])], schema)
    replaced = [(days[0],), (days[2],)]

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "_switch", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            wh.update(update, "bronze", "t", replaced)
    assert sorted(r.k for r in wh.read("bronze", "t").collect()) == ["a", "b", "c"]
    wh.update(update, "bronze", "t", replaced)
    left = Warehouse(spark, str(tmp_path)).read("bronze", "t")
    assert sorted(map(tuple, left.collect())) == [("b", days[1]), ("d", days[0])]
    assert untouched < files(left)


def test_a_daily_load_leaves_the_files_of_closed_versions(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    raw = f"{source}/raw_condition.parquet"
    envelopes(spark, [("a", "x", 1), ("a", "y", 2), ("b", "x", 1), ("c", "x", 2), ("a", "y", 3)]).write.parquet(raw)
    p = Pipeline(spark, source, root)
    p.advance("Condition")
    closed = files(p.silver("Condition").where("not scd_is_current"))
    envelopes(spark, [("a", "z", 4), ("b", "y", 4)]).write.mode("append").parquet(raw)
    Pipeline(spark, source, root).advance("Condition")
    history = p.silver("Condition")
    assert closed and closed < files(history.where("not scd_is_current"))
    assert sorted(map(tuple, history.select("fhir_id", "code_value", "scd_version", "scd_is_current").collect())) == [
        ("a", "x", 1, False), ("a", "y", 2, False), ("a", "z", 3, True), ("b", "x", 1, False), ("b", "y", 2, True), ("c", "x", 1, True),
    ]


def test_types_without_rows_have_empty_tables(spark, tmp_path):
    for resource, table in RAW_TABLES.items():
        rows = envelopes(spark, [("a", "x", 1)] if resource == "Condition" else [])
        rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    sizes = {(r.layer, r.table_name): r.row_count for r in jobs.refresh_all(spark, str(tmp_path)).collect()}
    filled = {("bronze", "condition"), ("silver", "condition"), ("gold", "gold_condition_fact"), ("gold", "gold_condition_prevalence")}
    assert {table for table, n in sizes.items() if n} == filled and len(sizes) == 14
    for resource in RAW_TABLES:
        assert jobs.run_silver(spark, str(tmp_path), resource).count() == (resource == "Condition")


def test_a_failed_load_is_logged_for_its_layers(spark, tmp_path):
    for table in RAW_TABLES.values():
        envelopes(spark, []).write.parquet(str(tmp_path / f"{table}.parquet"))
    spark.range(1).write.mode("overwrite").parquet(str(tmp_path / "raw_patient.parquet"))
    p = Pipeline(spark, str(tmp_path), str(tmp_path / "root"))
    with pytest.raises(RuntimeError, match="Patient"):
        p.refresh_all()
    errors = p.wh.audit_log().where("status = 'ERROR' and resource = 'Patient'")
    assert sorted(r.layer for r in errors.collect()) == ["bronze", "silver"]


def test_damaged_pages_are_failed_checks(spark, tmp_path):
    spark.range(50_000).select(F.sha2(F.col("id").cast("string"), 256).alias("load_date")).coalesce(1).write.parquet(str(tmp_path / "t"))
    file = next((tmp_path / "t").glob("*.parquet"))
    data = bytearray(file.read_bytes())
    data[100:50_000] = b"\x00" * 49_900
    file.write_bytes(data)
    (tmp_path / "t" / f".{file.name}.crc").unlink()
    out = Q.guarded(spark, lambda: spark.read.parquet(str(tmp_path / "t")), Q.raw_checks, "raw", "Patient", Q.RAW_CHECKS)
    assert [tuple(r) for r in out.collect()] == [("raw", "Patient", "has_load_dates", None, False)]


def test_history_from_landed_pages(spark, tmp_path):
    pages(spark, 1, ["a", "b", "c"]).write.parquet(str(tmp_path / "bundle_pages.parquet"))
    history = jobs.landed_condition_history(spark, str(tmp_path)).select("fhir_id", "code_value", "scd_version", "scd_is_current")
    assert sorted(map(tuple, history.collect())) == [(k, "x", 1, True) for k in "abc"]


def test_history_from_no_pages(spark, tmp_path):
    pages(spark, 1, []).write.parquet(str(tmp_path / "bundle_pages.parquet"))
    assert jobs.landed_condition_history(spark, str(tmp_path)).count() == 0


def test_prevalence_after_a_stop_between_history_and_result(spark, tmp_path, monkeypatch):
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    raw = f"{source}/raw_condition.parquet"
    envelopes(spark, [("a", "x", 1), ("b", "x", 1), ("c", "y", 1)]).write.parquet(raw)
    streams.stream_condition_prevalence(spark, source, root)
    envelopes(spark, [("a", "y", 2), ("d", "z", 2)]).write.mode("append").parquet(raw)

    def stop(facts):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(streams.M, "condition_prevalence", stop)
        with pytest.raises(Exception, match="stopped"):
            streams.stream_condition_prevalence(spark, source, root)
    resumed = streams.stream_condition_prevalence(spark, source, root)
    whole = streams.stream_condition_prevalence(spark, source, str(tmp_path / "whole"))
    assert resumed.count() == 3
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.select(*resumed.columns).collect()))


def test_landing_after_a_stop_before_its_record(spark, tmp_path, monkeypatch):
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    pages(spark, 1, ["a", "b"]).write.parquet(f"{source}/bundle_pages.parquet")

    def stop(self, events):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "log", stop)
        with pytest.raises(Exception, match="stopped"):
            streams.stream_raw_landing(spark, source, root)
    assert streams.stream_raw_landing(spark, source, root).count() == 2
    pages(spark, 3, ["c"]).write.mode("append").parquet(f"{source}/bundle_pages.parquet")
    assert streams.stream_raw_landing(spark, source, root).count() == 3


def test_streamed_counts_take_late_rows_after_a_restart(spark, tmp_path):
    # Made-up envelopes: one page comes again in the second delivery, with a row of an earlier day.
    source, root = str(tmp_path / "landed"), str(tmp_path / "root")

    def deliver(*rows):
        made = [("{}", bundle, 1, "2026-06-02T06:00:00", "url", day, "Patient") for bundle, day in rows]
        spark.createDataFrame(made, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{source}/raw_patient.parquet")
        return sorted((str(r.load_date), r.entry_count, r.page_count) for r in streams.stream_ingest_counts(spark, source, root).collect())

    assert deliver(("a", "2026-06-02"), ("a", "2026-06-02"), ("b", "2026-06-02")) == [("2026-06-02", 3, 2)]
    assert deliver(("b", "2026-06-02"), ("c", "2026-06-01")) == [("2026-06-01", 1, 1), ("2026-06-02", 4, 2)]


def test_types_load_side_by_side_and_lose_no_log_rows(spark, tmp_path):
    wh, together = Warehouse(spark, str(tmp_path)), threading.Barrier(len(RAW_TABLES), timeout=60)

    def load(resource):
        together.wait()
        wh.log([(resource, "bronze", 1, "SUCCESS", "")])
        return resource

    assert side_by_side(load) == list(RAW_TABLES)
    assert {r.resource for r in wh.audit_log().collect()} == set(RAW_TABLES)


def test_stored_payloads_are_well_compressed(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.overwrite(spark.range(0, 3, 1, 1), "gold", "t", by=())
    file = next((tmp_path / "gold").rglob("*.parquet"))
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"


def test_few_partitions_are_written_without_sorting_payloads(spark, tmp_path):
    Warehouse(spark, str(tmp_path))
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0


def test_a_first_load_writes_current_and_closed_versions_in_tasks_of_their_own(spark, tmp_path):
    raw = envelopes(spark, [(f"k{i}", f"c{day}", day) for i in range(20) for day in (1, 2, 3)])
    p = Pipeline(spark, lambda resource: raw, str(tmp_path))
    p.advance("Condition")
    tasks = {
        current: {file.rpartition("/")[2].split("-")[1] for file in files(p.silver("Condition").where(F.col("scd_is_current") == current))}
        for current in (True, False)
    }
    assert tasks[True] and tasks[False] and not tasks[True] & tasks[False]
    assert dict(p.silver("Condition").groupBy("scd_is_current").count().collect()) == {True: 20, False: 40}
