import datetime as dt
import hashlib

from pyspark.sql import functions as F

from carelake.functions import clinical as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_reference_id_rules(spark):
    cases = {
        "Patient/7": "7",
        "Patient/7/_history/2": "7",
        "https://h/r4/Patient/7": "7",
        "urn:uuid:abc": None,
        "Group/g": None,
        "": None,
        "Patient/": None,
        "XPatient/7": None,
        None: None,
    }
    for ref, expected in cases.items():
        assert one(spark, C.reference_id("v", "Patient"), ref) == expected, ref


def test_parse_instant_offsets_partials_and_junk(spark):
    cases = {
        "2024-03-01T23:30:00-05:00": dt.datetime(2024, 3, 2, 4, 30),
        "2024-03-01T10:00:00Z": dt.datetime(2024, 3, 1, 10, 0),
        "2024-03-01T10:00:00.123+02:00": dt.datetime(2024, 3, 1, 8, 0, 0, 123000),
        "2024-03-01T10:00:00": dt.datetime(2024, 3, 1, 10, 0),
        "2024": dt.datetime(2024, 1, 1),
        "2024-03": dt.datetime(2024, 3, 1),
        "2024-03-01": dt.datetime(2024, 3, 1),
        "1985-02-30": None,
        "unknown": None,
        "not recorded": None,
        " 2024-03-01": None,
        "03/01/2024": None,
        "": None,
    }
    for text, expected in cases.items():
        assert one(spark, C.parse_instant("v"), text) == expected, text


def test_parse_leading_date(spark):
    cases = {
        "2024-03-01T23:30:00-05:00": dt.date(2024, 3, 1),
        "1980-05-17": dt.date(1980, 5, 17),
        "1975": None,
        "2020-03": None,
        "1985-02-30": None,
        "00/00/0000": None,
        "": None,
    }
    for text, expected in cases.items():
        assert one(spark, C.parse_leading_date("v"), text) == expected, text


def test_name_and_code_normalisation(spark):
    assert one(spark, C.normalize_name("v"), " o'BRIEN-smith ") == "O'brien-smith"
    assert one(spark, C.normalize_name("v"), "van der BERG") == "Van Der Berg"
    assert one(spark, C.normalize_code("v"), " Female ") == "female"
    assert one(spark, C.normalize_code("v"), "FINISHED") == "finished"


def test_age_floors_on_birthday(spark):
    age = one(spark, C.age_years("v", dt.date(2002, 1, 1)), dt.date(2001, 1, 1), "v date")
    assert age == 0
    assert one(spark, C.age_years("v", dt.date(2026, 12, 1)), None, "v date") is None


def test_duration_rounds_half_away_from_zero(spark):
    start = dt.datetime(2025, 1, 1, 0, 0, 0)
    rows = [(start, start + dt.timedelta(seconds=3618)), (start + dt.timedelta(seconds=3618), start), (start, None)]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    got = [r[0] for r in df.select(C.duration_hours("s", "e")).collect()]
    assert got == [1.01, -1.01, None]


def test_content_hash_matches_sha256_of_utf8(spark):
    text = '{"id":"é安"}'
    assert one(spark, C.content_hash("v"), text) == hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_run_instant(spark):
    assert one(spark, C.run_instant("v"), dt.date(2026, 6, 1), "v date") == dt.datetime(2026, 6, 1, 6, 0)
    assert one(spark, F.col("v"), "x") == "x"
