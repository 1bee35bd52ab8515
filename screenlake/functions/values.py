r"""Parsers that convert raw string columns to typed values.

Dumps encode missing values as ``\N`` or an empty string, and may contain malformed numbers.
All of these become null without raising an error, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "\\N"

# Stricter than a cast, which would also accept exponents, "NaN" or surrounding tabs.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def known_text(name: str) -> Column:
    """Return column ``name`` with empty strings and ``MISSING`` replaced by null."""
    return F.expr(
        f"CASE WHEN {quoted(name)} NOT IN ('', r'{MISSING}') THEN {quoted(name)} END"
    )


def whole_number(name: str) -> Column:
    """Parse column ``name`` as a 32-bit integer, returning null for invalid values."""
    return _parse_number(name, _INTEGER_PATTERN, "int")


def decimal_number(name: str) -> Column:
    """Parse column ``name`` as a double, returning null unless it is in plain decimal notation."""
    return _parse_number(name, _DECIMAL_PATTERN, "double")


def parse_as(name: str, data_type: str) -> Column:
    """Parse column ``name`` as ``data_type``, returning null for missing or invalid values."""
    parsers = {"string": known_text, "int": whole_number, "double": decimal_number}
    if data_type in parsers:
        return parsers[data_type](name)
    return known_text(name).try_cast(data_type)


def _parse_number(name: str, pattern: str, data_type: str) -> Column:
    quoted_name = quoted(name)
    return F.expr(
        f"CASE WHEN {quoted_name} RLIKE r'{pattern}' THEN try_cast({quoted_name} AS {data_type}) END"
    )
