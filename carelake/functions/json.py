"""Column expressions over JSON text.

Payloads are kept whole as text and read on demand. These helpers work on
that text without Python: `json_object_keys` recognises a JSON object and
lists its top-level members, `from_json` reads many paths in one parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_level_members(text: Column | str) -> Column:
    """Top-level member names of a JSON object, each once; NULL when the text is not a JSON object."""
    return F.array_distinct(F.json_object_keys(_col(text)))


def is_json_object(text: Column | str) -> Column:
    """True when the whole text is one JSON object (empty objects included); false otherwise, never NULL.

    Spark's JSON functions stop at the end of the first value. Read as the only element of an array, and as the only member
    of an object, no text with anything after its first value parses both times. Names and texts in single quotes don't count.
    """
    text = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
    member = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "broken string", strict)  # skips over the value
    starts = text.rlike(r"\A[ \t\r\n]*+\{")
    return F.coalesce(starts & alone & member["broken"].isNull(), F.lit(False))


def json_text(text: Column | str, path: str) -> Column:
    """Value at a JSON path as text: strings verbatim, other values as compact JSON, NULL when absent or null."""
    return F.get_json_object(_col(text), path)


# Strings and all else up to the next number, and the number. Possessive, so that long texts take no deep recursion.
_TO_NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_MARKED = r'"\\u0001(-?[0-9][0-9.eE+-]*)"'


def numbers_marked(text: Column) -> Column:
    """JSON text with each number as a string that starts with the control character U+0001.

    Spark's JSON functions read numbers with a fraction or exponent as doubles. Marked ones keep all digits and their
    spelling; `numbers_restored` turns them back in what was read. The text must be valid JSON.
    """
    return F.regexp_replace(text, _TO_NUMBER, r'$1"\\u0001$2"')


def numbers_restored(value: Column) -> Column:
    """A value read from text with marked numbers, as text with the numbers as they were."""
    return F.regexp_replace(F.regexp_replace(value, _MARKED, "$1"), "^\u0001(?=-?[0-9])", "")


def first(array: Column) -> Column:
    """First element of an array, NULL when the array is NULL or empty (never raises)."""
    return F.get(array, 0)
