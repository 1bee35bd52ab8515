"""Entry points that run the data quality checks on the catalog in a folder."""

from pyspark.sql import DataFrame, SparkSession

from screenlake.quality import changes, consistency, duplicates, values
from screenlake.sources.catalog import Catalog


def profile_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's type and its counts of missing, malformed and distinct values."""
    return values.profile_catalog(Catalog.open(spark, folder))


def invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return malformed and invalid numeric values in titles, people and ratings."""
    return values.invalid_values(Catalog.open(spark, folder))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign key values with no matching record in the catalog."""
    return consistency.broken_links(Catalog.open(spark, folder))


def crew_credit_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return directors and writers found in the crew or the credits, but not both."""
    catalog = Catalog.open(spark, folder)
    credits = catalog.credits(category=list(consistency.CREW_COLUMN_BY_CATEGORY))
    return consistency.crew_credit_mismatches(catalog.crew(), credits)


def episode_numbering_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of episode numbers missing from each season."""
    return consistency.episode_numbering_gaps(Catalog.open(spark, folder).episodes())


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return titles duplicated under different keys, and the canonical record to keep."""
    catalog = Catalog.open(spark, folder)
    return duplicates.duplicate_titles(catalog.titles(), catalog.ratings())


def likely_duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of people with the same birth year and names within edit distance 1."""
    return duplicates.likely_duplicate_people(Catalog.open(spark, folder).people())


def title_dump_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles added, removed or changed in the next dump."""
    catalog = Catalog.open(spark, folder)
    return changes.title_dump_diff(catalog.titles(), catalog.next_titles())
