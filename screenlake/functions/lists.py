"""Parsers for lists stored as strings: comma-separated values and JSON arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenlake.functions import ColumnOrName, as_column
from screenlake.functions.values import MISSING

# Matches an RFC 8259 JSON array of strings. Spark's parser alone would also accept numbers,
# single quotes and trailing text. Possessive quantifiers avoid a stack overflow on long values.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_ELEMENT = _SPACE + _STRING + _SPACE
_STRING_ARRAY = rf"\A{_SPACE}\[(?:{_ELEMENT}(?:,{_ELEMENT})*+|{_SPACE})\]{_SPACE}\z"


def pieces(text: ColumnOrName) -> Column:
    """Split on commas without trimming, keeping empty and duplicate elements."""
    return F.split(text, ",")


def known_pieces(text: ColumnOrName) -> Column:
    """Split on commas, dropping empty and ``MISSING`` elements but keeping duplicates."""
    return F.array_remove(F.array_remove(pieces(text), ""), MISSING)


def distinct_pieces(text: ColumnOrName) -> Column:
    """Split on commas, drop missing elements and deduplicate, keeping first occurrences."""
    return F.array_distinct(known_pieces(text))


def is_json_string_array(text: ColumnOrName) -> Column:
    """Check whether the text is a valid JSON array containing only strings."""
    return as_column(text).rlike(_STRING_ARRAY)


def json_strings(text: ColumnOrName) -> Column:
    """Parse a JSON array of strings, returning null for any other input."""
    return F.when(is_json_string_array(text), F.from_json(text, "array<string>"))
