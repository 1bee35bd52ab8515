"""Recipes for inspecting tables, registering SQL views and writing output."""

from pyspark.sql import DataFrame, SparkSession

from screenlake.analyses.views import run_sql
from screenlake.operators.inspection import preview, profile
from screenlake.sources.catalog import Catalog
from screenlake.sources.schemas import DUMP_TABLES, get_table
from screenlake.sources.scratch import new_scratch_path
from screenlake.sources.sinks import overwrite_csv


def first_rows(
    spark: SparkSession, folder: str, table: str = "title_basics", n: int = 10
) -> DataFrame:
    """Return a table's first ``n`` rows, sorted by all columns for a deterministic result."""
    df = Catalog.open(spark, folder).typed(get_table(table))
    return preview(df, n, df.columns)


def table_profile(
    spark: SparkSession, folder: str, table: str = "title_ratings"
) -> DataFrame:
    """Profile a table: each column's type and counts of missing, malformed and distinct values."""
    table_schema = get_table(table)
    return profile(Catalog.open(spark, folder).raw(table_schema), table_schema.columns)


def view_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Register every table in the dump as a view and count its rows with SQL."""
    count_queries = [
        f"SELECT '{table.name}' AS view_name, count(*) AS row_count FROM {table.name}"
        for table in DUMP_TABLES
    ]
    return run_sql(
        spark, Catalog.open(spark, folder), " UNION ALL ".join(count_queries)
    )


def table_as_csv(
    spark: SparkSession,
    folder: str,
    table: str = "title_basics",
    output: str | None = None,
) -> DataFrame:
    """Write a typed table to a CSV folder, overwriting existing output, and read it back."""
    df = Catalog.open(spark, folder).typed(get_table(table))
    return overwrite_csv(df, output or new_scratch_path(spark, "output"))
