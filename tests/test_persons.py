"""Persons found in patient records; all records are made up for the test."""

import datetime as dt
import random

from carelake.operators.persons import person_index

SCHEMA = "record_id string, date_of_birth date, family_name string, given_names string"
BORN = dt.date(1980, 2, 29)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_index(records):
    """Compare every record with every other one."""
    person = {r[0]: r[0] for r in records}
    names = {r[0]: "".join(c for c in (r[2] + r[3]).lower() if c.isalpha()) if r[1] and r[2] is not None and r[3] is not None else "" for r in records}
    for a in records:
        for b in records:
            x, y = names[a[0]], names[b[0]]
            if x and y and a[1] == b[1] and distance(x, y) <= max(len(x), len(y)) // 5:
                old, new = sorted((person[a[0]], person[b[0]]), reverse=True)
                person = {k: new if v == old else v for k, v in person.items()}
    return sorted((k, v, list(person.values()).count(v)) for k, v in person.items())


def found(spark, records):
    return sorted(map(tuple, person_index(spark.createDataFrame(records, SCHEMA)).collect()))


def test_persons_equal_a_comparison_of_all_records(spark):
    rng = random.Random(5)
    bases = ["abcabcabcabc", "annabanana", "lee", "müllerová", "王小明王小", "aaaaaaaaaaaaaaaaaaaa", "vanderberghe-castellanos"]
    records = []
    for i in range(250):
        name = list(rng.choice(bases))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(name))
            name[at : at + rng.randrange(2)] = rng.choice(["", "a", "b", "z"])
            name = name or ["x"]
        records.append((f"r{i:03d}", BORN.replace(day=rng.choice([1, 2])), "".join(name), rng.choice(["", " A.", "a", "bo"])))
    assert found(spark, records) == plain_index(records)


def test_records_without_a_name_or_date_match_none(spark):
    records = [("a", None, "Garcia", "Ana"), ("b", None, "Garcia", "Ana"), ("c", BORN, None, "Ana"), ("d", BORN, None, "Ana"), ("e", BORN, "-", "1"), ("f", BORN, "-", "1")]
    assert found(spark, records) == [(r[0], r[0], 1) for r in records]
    assert found(spark, []) == []
