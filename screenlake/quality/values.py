"""Column profiling and numeric validation. Both read the raw text."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.functions.values import known_text, parse_as
from screenlake.operators.inspection import profile
from screenlake.operators.joins import union_all
from screenlake.sources.catalog import Catalog
from screenlake.sources.schemas import DUMP_TABLES, PEOPLE, RATINGS, TITLES, Table

# Checks applied after parsing: column -> (problem label, failure condition on the typed row).
_VALIDATION_RULES = {
    "isAdult": ("out_of_range", "isAdult NOT IN (0, 1)"),
    "endYear": ("before_start", "endYear < startYear"),
    "runtimeMinutes": ("out_of_range", "runtimeMinutes < 1"),
    "deathYear": ("before_start", "deathYear < birthYear"),
    "averageRating": ("out_of_range", "averageRating NOT BETWEEN 1 AND 10"),
    "numVotes": ("out_of_range", "numVotes < 0"),
}


def profile_catalog(
    catalog: Catalog, tables: Iterable[Table] = DUMP_TABLES
) -> DataFrame:
    """Return each column's type and exact counts of missing, malformed and distinct values."""
    profiles = {
        table.name: profile(catalog.raw(table), table.columns) for table in tables
    }
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in profiles.items()
    )


def invalid_values(
    catalog: Catalog, tables: Iterable[Table] = (TITLES, PEOPLE, RATINGS)
) -> DataFrame:
    """Return one row per malformed or invalid number, with its raw text and problem label."""
    return union_all(
        _find_invalid_numbers(catalog.raw(table), table) for table in tables
    )


def _find_invalid_numbers(raw_df: DataFrame, table: Table) -> DataFrame:
    numeric_columns = {
        name: dtype
        for name, dtype in table.columns.items()
        if dtype in ("int", "double")
    }
    text_df = raw_df.select(
        *(F.col(name).cast("string") for name in (table.key, *numeric_columns))
    )
    parsed_df = text_df.select(
        F.col(table.key).alias("row_key"),
        F.struct(*(known_text(name).alias(name) for name in numeric_columns)).alias(
            "raw"
        ),
        *(parse_as(name, dtype).alias(name) for name, dtype in numeric_columns.items()),
    )
    checks = F.inline(F.array(*(_validate_column(name) for name in numeric_columns)))
    results = parsed_df.select(F.lit(table.name).alias("table_name"), "row_key", checks)
    return results.filter(F.col("problem").isNotNull())


def _validate_column(name: str) -> Column:
    raw_value = F.col("raw")[name]
    problem = F.when(raw_value.isNotNull() & F.col(name).isNull(), "malformed")
    if name in _VALIDATION_RULES:
        label, condition = _VALIDATION_RULES[name]
        problem = problem.when(F.expr(condition), label)
    return F.struct(
        F.lit(name).alias("column_name"),
        raw_value.alias("raw_value"),
        problem.alias("problem"),
    )
