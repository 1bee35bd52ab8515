"""Recipes for deriving numeric, string and array columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.functions.lists import pieces
from screenlake.functions.periods import floor_to, period_label
from screenlake.functions.values import decimal_number, whole_number
from screenlake.sources.catalog import Catalog
from screenlake.sources.schemas import RATINGS


def ratings_as_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw ratings and votes alongside their parsed values, which are null if malformed."""
    parsed_columns = {
        "rating": decimal_number("averageRating"),
        "votes": whole_number("numVotes"),
    }
    return Catalog.open(spark, folder).raw(RATINGS).withColumns(parsed_columns)


def broadcast_slots(
    spark: SparkSession, folder: str, breaks_per_hour: int = 12, lead_in: int = 2
) -> DataFrame:
    """Compute each title's runtime in hours and its slot in minutes, with breaks and a lead-in."""
    hours = F.col("runtimeMinutes") / 60
    slot_minutes = hours * (60 + breaks_per_hour) + lead_in
    titles = Catalog.open(spark, folder).titles()
    return titles.select(
        "tconst", hours.alias("hours"), slot_minutes.alias("slot_minutes")
    )


def runtime_bands(spark: SparkSession, folder: str, width: int = 30) -> DataFrame:
    """Count the titles in each runtime bucket of ``width`` minutes."""
    bucket = floor_to("runtimeMinutes", width).alias("from_minutes")
    return (
        Catalog.open(spark, folder)
        .titles()
        .groupBy(bucket)
        .agg(F.count("*").alias("titles"))
    )


def title_captions(spark: SparkSession, folder: str) -> DataFrame:
    """Build a caption such as ``Harbor (1990)``, or null if the name or year is null."""
    caption = F.concat(
        "primaryTitle", F.lit(" ("), F.col("startYear").cast("string"), F.lit(")")
    )
    return (
        Catalog.open(spark, folder).titles().select("tconst", caption.alias("caption"))
    )


def title_years(spark: SparkSession, folder: str) -> DataFrame:
    """Format each title's year range, such as ``1990 - 1995``, omitting null years."""
    years = F.concat_ws(" - ", "startYear", "endYear")
    return Catalog.open(spark, folder).titles().select("tconst", years.alias("years"))


def title_periods(spark: SparkSession, folder: str, width: int = 10) -> DataFrame:
    """Label each title with its period of ``width`` years, such as ``1990 - 1999``."""
    label = period_label("startYear", width).alias("decade")
    return Catalog.open(spark, folder).titles().select("tconst", "startYear", label)


def profession_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Split each person's professions into an array, without trimming or deduplicating."""
    professions = pieces("primaryProfession").alias("professions")
    return Catalog.open(spark, folder).people().select("nconst", professions)


def profession_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode professions into one row per person and profession, with its zero-based index."""
    exploded = F.posexplode("professions").alias("pos", "profession")
    return profession_lists(spark, folder).select("nconst", exploded)
