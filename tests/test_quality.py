import datetime as dt

from carelake.operators import quality as Q

SILVER = "fhir_id string, scd_version int, scd_is_current boolean, load_date date"
BRONZE = "fhir_id string, row_hash string, extraction_timestamp timestamp, load_date date"


def checks(df):
    return {r.check: (r.value, r.passed) for r in df.collect()}


def test_silver_checks_catch_double_and_missing_current_rows(spark):
    d = dt.date(2026, 6, 1)
    rows = [("a", 1, True, d), ("b", 1, True, d), ("b", 2, True, d), ("c", 1, False, d), ("e", 0, True, d)]
    got = checks(Q.silver_checks(spark.createDataFrame(rows, SILVER), "Patient"))
    assert got["not_single_current"] == (2, False)
    assert got["version_below_one"] == (1, False)
    assert got["history_rows"] == (5, True)
    assert got["has_current"] == (4, True)


def test_bronze_checks_catch_nulls_and_same_day_duplicates(spark):
    d = dt.date(2026, 6, 1)
    rows = [("a", "h", dt.datetime(2026, 6, 1), d), ("a", "h", dt.datetime(2026, 6, 1), d), (None, None, None, d)]
    got = checks(Q.bronze_checks(spark.createDataFrame(rows, BRONZE), "Patient"))
    assert got["duplicate_id_day"] == (1, False)
    assert got["null_fhir_id"] == (1, False)
    assert got["null_row_hash"] == (1, False)
    assert got["null_extraction_timestamp"] == (1, False)
    assert got["non_empty"] == (3, True)


def test_unreadable_table_is_a_failed_check(spark):
    def missing():
        raise FileNotFoundError("gone")

    out = Q.guarded(spark, missing, Q.gold_checks, "gold", "gold_patient_profile", Q.GOLD_CHECKS).collect()
    assert [(r.check, r.value, r.passed) for r in out] == [("non_empty", None, False)]


def test_log_checks_count_exact_error_status(spark):
    rows = [(dt.datetime(2026, 6, 1), "Patient", "raw", 1, s, "") for s in ("SUCCESS", "ERROR", "error")]
    df = spark.createDataFrame(rows, "log_ts timestamp, resource string, layer string, records_count bigint, status string, message string")
    got = checks(Q.log_checks(df))
    assert got == {"non_empty": (3, True), "error_events": (1, False)}
    summary = Q.summarize(Q.log_checks(df)).first()
    assert (summary.passed, summary.failed, summary.total) == (1, 1, 2)
