"""Column projection and row filtering recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.functions.periods import decade
from screenlake.sources.catalog import Catalog
from screenlake.sources.schemas import ACTING_CATEGORIES


def title_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key, type and name of every title. Only these columns are read."""
    titles = Catalog.open(spark, folder).titles().alias("title")
    return titles.select("tconst", "title.titleType", "title.primaryTitle")


def lifespans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's name and lifespan, which is null unless both years are known."""
    years_lived = F.col("deathYear").cast("bigint") - F.col("birthYear")
    people = Catalog.open(spark, folder).people()
    return people.select(
        "nconst", F.col("primaryName").alias("name"), years_lived.alias("years_lived")
    )


def long_running_titles(
    spark: SparkSession, folder: str, min_years: int = 10
) -> DataFrame:
    """Return titles that ran for at least ``min_years``, using a SQL subquery."""
    return spark.sql(
        """
        SELECT * FROM (
            SELECT tconst, primaryTitle, bigint(endYear) - startYear + 1 AS years FROM {titles}
        ) WHERE years >= :min_years
        """,
        args={"min_years": min_years},
        titles=Catalog.open(spark, folder).titles(),
    )


def adult_titles_of_type(
    spark: SparkSession, folder: str, title_type: str = "movie"
) -> DataFrame:
    """Return adult titles matching ``title_type`` exactly. ``isAdult`` is parsed as a number."""
    titles = Catalog.open(spark, folder).titles(titleType=title_type)
    return titles.filter(F.col("isAdult") == 1).select("tconst", "primaryTitle")


def titles_released_between(
    spark: SparkSession, folder: str, first: int = 1990, last: int = 1999
) -> DataFrame:
    """Return titles released between the years ``first`` and ``last``, inclusive."""
    titles = (
        Catalog.open(spark, folder)
        .titles()
        .select("tconst", "primaryTitle", "startYear")
    )
    return titles.filter(F.col("startYear").between(first, last))


def little_known_gems(
    spark: SparkSession, folder: str, above_rating: float = 8.0, max_votes: int = 100
) -> DataFrame:
    """Return ratings strictly above ``above_rating`` with at most ``max_votes`` votes."""
    high_ratings = (
        Catalog.open(spark, folder)
        .ratings()
        .filter(F.col("averageRating") > above_rating)
    )
    return high_ratings.filter(F.col("numVotes") <= max_votes)


def acting_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credits of actors and actresses."""
    credits = Catalog.open(spark, folder).credits(category=ACTING_CATEGORIES)
    return credits.select("tconst", "nconst", "category")


def regional_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Return aliases with a known region, treating all missing-value markers as null."""
    aliases = Catalog.open(spark, folder).aliases()
    return aliases.filter(F.col("region").isNotNull()).select(
        "titleId", "title", "region"
    )


def titles_with_a_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Return titles with their decade label, excluding rows where the label is empty."""
    decade_label = F.concat_ws(" - ", decade("startYear"), decade("startYear") + 9)
    labeled_titles = (
        Catalog.open(spark, folder)
        .titles()
        .select("tconst", decade_label.alias("decade"))
    )
    return labeled_titles.filter(F.col("decade") != "")


def series_openers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first episode of the first season of each series."""
    is_premiere = (F.col("seasonNumber") == 1) & (F.col("episodeNumber") == 1)
    return (
        Catalog.open(spark, folder)
        .episodes()
        .filter(is_premiere)
        .select("tconst", "parentTconst")
    )


def original_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return aliases flagged as the original title, omitting the flag column from the result."""
    aliases = Catalog.open(spark, folder).aliases()
    return aliases.filter(F.col("isOriginalTitle") == 1).select("titleId", "title")
