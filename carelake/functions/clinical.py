"""Column expressions for cleansing clinical resource fields.

Every function maps Columns to a Column built from Spark's own functions, so
it stays inside whole-stage code generation and never raises on dirty input:
what cannot be read becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 shapes accepted as clinical instants: a year, a year-month, a date,
# or a date-time with optional fraction and optional offset (Z or +hh:mm).
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?$"
)
# Partial dates: a year alone, or a year and month.
PARTIAL_DATE_PATTERN = r"^[0-9]{4}(-[0-9]{2})?$"
FULL_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c: Column | str) -> Column:
    """Trim spaces, then lower-case: ' Active ' -> 'active'."""
    return F.lower(F.trim(_col(c)))


def normalize_name(c: Column | str) -> Column:
    """Trim spaces, lower-case, then upper-case the first letter of each space-separated word."""
    return F.initcap(F.trim(_col(c)))


def reference_id(ref: Column | str, resource: str) -> Column:
    """Id inside a reference such as 'Patient/7', 'Patient/7/_history/2' or 'https://h/r4/Patient/7'.

    The type name must start the text or follow a '/'; the id runs to the next '/'.
    No match, or an empty id, gives NULL ('urn:uuid:...' and 'Group/g' do not resolve).
    """
    pattern = rf"(^|/){resource}/([^/]*)"
    return F.nullif(F.regexp_extract(_col(ref), pattern, 2), F.lit(""))


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; partial dates floor to the start of their period.

    An offset is applied; no offset means UTC (the session time zone is UTC).
    Text that is not ISO-8601, or names an impossible date, gives NULL.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def parse_leading_date(text: Column | str) -> Column:
    """The date written in the first ten characters when they form a valid yyyy-MM-dd, else NULL."""
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(FULL_DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def is_partial_date(text: Column | str) -> Column:
    """True for a year alone or a year-month alone."""
    return _col(text).rlike(PARTIAL_DATE_PATTERN)


def content_hash(text: Column | str) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(_col(text), 256)


def age_years(birth_date: Column | str, as_of) -> Column:
    """Whole years between a birth date and ``as_of``: floor(days / 365.25), bigint; NULL without a birth date."""
    return F.floor(F.datediff(F.lit(as_of).cast("date"), _col(birth_date)) / F.lit(365.25)).cast("bigint")


def epoch_seconds(ts: Column | str) -> Column:
    """Epoch seconds of a timestamp, floored to the whole second (also before 1970)."""
    micros = F.unix_micros(_col(ts))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours from whole epoch seconds, rounded to 2 decimals, halves away from zero.

    NULL when either bound is NULL; negative durations are kept.
    """
    seconds = epoch_seconds(end) - epoch_seconds(start)
    return F.round(seconds / F.lit(3600.0), 2)


def run_instant(day: Column | str, hour: int = 6) -> Column:
    """The run time of a load day: that day at ``hour``:00:00 UTC."""
    return F.to_timestamp(F.concat(_col(day).cast("string"), F.lit(f" {hour:02d}:00:00")))


def join_key(key: Column | str, row: Column | str) -> Column:
    """A key for left joins: rows without one get a key of their own, made from ``row``, that matches nothing.

    Without it, all of them would meet in one task.
    """
    return F.coalesce(key, F.concat(F.lit("\0"), row))
