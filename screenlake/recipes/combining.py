"""Recipes for joins, aggregations and ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.analyses.standard import join_title_and_person_names
from screenlake.operators.joins import skew_join
from screenlake.operators.ordered import with_window_measures, position
from screenlake.operators.ranking import top_k, top_n_per_group
from screenlake.sources.catalog import Catalog


def rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Join titles to their rating and vote count, dropping titles with no ratings row."""
    catalog = Catalog.open(spark, folder)
    titles = catalog.titles()
    ratings = catalog.ratings()
    return titles.join(ratings, titles.tconst == ratings.tconst).select(
        titles.tconst,
        "titleType",
        "primaryTitle",
        "startYear",
        "averageRating",
        "numVotes",
    )


def episodes_with_series(spark: SparkSession, folder: str) -> DataFrame:
    """Join each episode to its series name, handling skew from series with many episodes."""
    catalog = Catalog.open(spark, folder)
    series = catalog.titles().selectExpr(
        "tconst AS parentTconst", "primaryTitle AS series_title"
    )
    return skew_join(catalog.episodes(), series, "parentTconst").select(
        "tconst", "series_title", "seasonNumber", "episodeNumber"
    )


def titles_with_crew(spark: SparkSession, folder: str) -> DataFrame:
    """Join titles to their director and writer lists, keeping one copy of the join key."""
    catalog = Catalog.open(spark, folder)
    return (
        catalog.titles().select("tconst", "primaryTitle").join(catalog.crew(), "tconst")
    )


def named_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each credit with its person and title keys resolved to names."""
    catalog = Catalog.open(spark, folder)
    joined = join_title_and_person_names(
        catalog.credits(), catalog.titles(), catalog.people()
    )
    return joined.select("primaryName", "category", "primaryTitle")


def region_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of region and language."""
    return Catalog.open(spark, folder).aliases().select("region", "language").distinct()


def credits_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count all credits, and those with non-null ``characters``, per category."""
    grouped = Catalog.open(spark, folder).credits().groupBy("category")
    return grouped.agg(
        F.count("*").alias("credits"), F.count("characters").alias("with_roles")
    )


def places_within_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rank titles by rating within each type, handling skew: one type holds half the rows."""
    rated = rated_titles(spark, folder).select("titleType", "tconst", "averageRating")
    order_by = [F.desc_nulls_last("averageRating"), "tconst"]
    return with_window_measures(rated, ["titleType"], order_by, row_num=position())


def most_voted_by_type(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most-voted titles of each type, breaking ties by ``tconst``."""
    rated = rated_titles(spark, folder).select(
        "titleType", "tconst", "primaryTitle", "numVotes"
    )
    return top_n_per_group(
        rated, ["titleType"], [F.desc_nulls_last("numVotes"), "tconst"], n
    )


def newest_and_best_first(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all rated titles by year and then rating, both descending with nulls last."""
    rated = rated_titles(spark, folder).select("tconst", "startYear", "averageRating")
    return rated.orderBy(F.desc("startYear"), F.desc("averageRating"), "tconst")


def most_credited_people(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Return the ``k`` people with the most credits."""
    grouped = Catalog.open(spark, folder).credits().groupBy("nconst")
    return top_k(
        grouped.agg(F.count("*").alias("credits")), [F.desc("credits"), "nconst"], k
    )
