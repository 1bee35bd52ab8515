"""Normalization and tokenization of names for matching and search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenlake.functions import ColumnOrName

_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name, preserving accents and Unicode normalization form."""
    return F.lower(F.trim(name))


def words(name: ColumnOrName) -> Column:
    """Tokenize a name into distinct lowercase runs of letters, marks and digits, in any script.

    Greek final sigma is normalized to regular sigma, so matching does not depend on whether the
    letter ends a word.
    """
    normalized = F.replace(F.lower(name), F.lit("ς"), F.lit("σ"))
    return F.array_distinct(F.regexp_extract_all(normalized, F.lit(_WORD), 0))
