"""Bucketing by decade, day and week. Days and weeks use UTC regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenlake.functions import ColumnOrName, as_column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def floor_to(column: ColumnOrName, width: int) -> Column:
    """Round an integer down to a multiple of ``width``, returning a bigint."""
    if width < 1:
        raise ValueError(f"width must be at least 1, not {width}")
    value = as_column(column).cast("bigint")
    return value - F.pmod(value, F.lit(width))


def decade(year: ColumnOrName) -> Column:
    """Return the first year of the decade, such as 1990 for 1994."""
    return floor_to(year, 10)


def period_label(year: ColumnOrName, width: int = 10) -> Column:
    """Label a year with its ``width``-year period, such as ``1990 - 1999``; null stays null."""
    start_year = floor_to(year, width)
    return F.concat(
        start_year.cast("string"),
        F.lit(" - "),
        (start_year + (width - 1)).cast("string"),
    )


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    midnight_micros = floor_to(F.unix_micros(instant), MICROS_PER_DAY)
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def utc_week_start(instant: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's week, in UTC."""
    day = utc_day(instant)
    return F.date_sub(day, F.weekday(day))
