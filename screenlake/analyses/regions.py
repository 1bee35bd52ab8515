"""Regional title availability and localization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlake.operators.ordered import add_global_row_number
from screenlake.operators.ranking import top_n_excluding, top_n_per_group

_NAME_SOURCES = ["region_and_language", "region", "language"]


def localized_titles(
    titles: DataFrame, aliases: DataFrame, region: str = "UA", language: str = "uk"
) -> DataFrame:
    """Select one display name per title for a region and language, and report its ``source``.

    Aliases matching both region and language take priority, then region only, then language only.
    Ties are broken by ``ordering``. Falls back to the primary title if no alias matches.
    """
    in_region = F.col("region") == region
    in_language = F.col("language") == language
    tier = F.when(in_region & in_language, 0).when(in_region, 1).when(in_language, 2)
    candidates = aliases.select(
        F.col("titleId").alias("tconst"), tier.alias("tier"), "ordering", "title"
    ).dropna(subset=["tier", "title"])
    order_by = ["tier", F.asc_nulls_last("ordering"), "title"]
    best_aliases = top_n_per_group(candidates, ["tconst"], order_by, 1)
    source = F.get(F.lit(_NAME_SOURCES), "tier")
    return titles.join(best_aliases, "tconst", "left").select(
        "tconst",
        F.coalesce("title", "primaryTitle").alias("display_title"),
        F.coalesce(source, F.lit("primary")).alias("source"),
    )


def localization_gaps(
    titles: DataFrame, aliases: DataFrame, ratings: DataFrame, n: int = 10
) -> DataFrame:
    """Return, for each region, the ``n`` most-voted movies with no alias in that region."""
    movies = (
        titles.filter(F.col("titleType") == "movie")
        .join(ratings.filter(F.col("numVotes").isNotNull()), "tconst")
        .select("tconst", "primaryTitle", "numVotes")
    )
    ranked = add_global_row_number(movies, [F.desc("numVotes"), "tconst"])
    releases = aliases.filter(F.col("region").isNotNull()).select(
        "region", F.col("titleId").alias("tconst")
    )
    gaps = top_n_excluding(
        releases.select("region").distinct(), releases.distinct(), ranked, n
    )
    return gaps.select("region", "row_num", *movies.columns)


def region_profiles(
    titles: DataFrame, aliases: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute title counts, catalog coverage and mean rating per region.

    ``aliases`` counts alias rows. All other metrics count a title once per region, and
    ``exclusive_titles`` counts titles available in no other region.
    """
    title_regions = (
        aliases.filter(F.col("region").isNotNull())
        .groupBy(F.col("titleId").alias("tconst"), "region")
        .agg(F.count("*").alias("aliases"))
        .withColumn("regions", F.count("*").over(Window.partitionBy("tconst")))
    )
    total_titles = titles.agg(F.count("*")).scalar()
    profiles = (
        title_regions.join(titles, "tconst")
        .join(ratings, "tconst", "left")
        .groupBy("region")
        .agg(
            F.sum("aliases").alias("aliases"),
            F.count("*").alias("titles"),
            F.count_if(F.col("isAdult") == 1).alias("adult_titles"),
            F.count_if(F.col("regions") == 1).alias("exclusive_titles"),
            F.avg("averageRating").alias("mean_rating"),
        )
    )
    coverage = (F.col("titles") / total_titles).alias("coverage")
    return profiles.select(
        "region",
        "aliases",
        "titles",
        coverage,
        "adult_titles",
        "exclusive_titles",
        "mean_rating",
    )
