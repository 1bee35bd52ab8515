"""Standard reports, written for every dump by a report run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.functions.lists import pieces
from screenlake.functions.periods import decade, period_label
from screenlake.functions.values import MISSING, known_text, whole_number
from screenlake.operators.joins import skew_join
from screenlake.operators.ranking import top_k, top_n_per_group
from screenlake.sources.schemas import ACTING_CATEGORIES


def titles_in_region(aliases: DataFrame, region: str = "UA") -> DataFrame:
    """Return the distinct names under which titles are available in a region."""
    return aliases.filter(F.col("region") == region).select("title").distinct()


def people_born_between(
    people: DataFrame, first: int = 1801, last: int = 1900
) -> DataFrame:
    """Return the names of people born from ``first`` to ``last`` inclusive, keeping duplicates."""
    return people.filter(F.col("birthYear").between(first, last)).select("primaryName")


def long_titles(
    titles: DataFrame, over_minutes: int = 120, title_type: str = "movie"
) -> DataFrame:
    """Return the names of titles of the given type that run longer than ``over_minutes``."""
    is_long = (F.col("titleType") == title_type) & (
        F.col("runtimeMinutes") > over_minutes
    )
    return titles.filter(is_long).select("primaryTitle")


def played_roles(
    credits: DataFrame, categories: Sequence[str] = ACTING_CATEGORIES
) -> DataFrame:
    """Filter credits to those in the given categories with non-null ``characters``."""
    return credits.filter(
        F.col("category").isin(*categories) & F.col("characters").isNotNull()
    )


def join_title_and_person_names(
    credits: DataFrame, titles: DataFrame, people: DataFrame
) -> DataFrame:
    """Inner join credits to titles and people to add ``primaryTitle`` and ``primaryName``."""
    credits_with_titles = skew_join(
        credits, titles.select("tconst", "primaryTitle"), "tconst"
    )
    return skew_join(
        credits_with_titles, people.select("nconst", "primaryName"), "nconst"
    )


def cast_roles(
    titles: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    categories: Sequence[str] = ACTING_CATEGORIES,
) -> DataFrame:
    """Return the person name, title and unparsed characters, with one row per credit."""
    roles = join_title_and_person_names(
        played_roles(credits, categories), titles, people
    )
    return roles.select("primaryName", "primaryTitle", "characters")


def adult_release_totals(titles: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count adult title releases per region as ``total``. Each alias row counts as a release."""
    adult_ids = titles.filter(F.col("isAdult") == 1).select(
        F.col("tconst").alias("titleId")
    )
    releases = aliases.select("titleId", "region").dropna()
    return (
        skew_join(releases, adult_ids, "titleId")
        .groupBy("region")
        .agg(F.count("*").alias("total"))
    )


def top_regions(totals: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` regions by ``total``, breaking ties by region."""
    return top_k(totals, [F.desc("total"), "region"], k)


def adult_titles_by_region(
    titles: DataFrame, aliases: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` regions by number of adult title releases, in descending order."""
    return top_regions(adult_release_totals(titles, aliases), k)


def series_by_episodes(
    titles: DataFrame, episodes: DataFrame, k: int = 50
) -> DataFrame:
    """Return the top ``k`` series by episode count, combining series with the same name."""
    episode_counts = (
        episodes.groupBy("parentTconst")
        .agg(F.count("tconst").alias("episodes"))
        .join(titles, F.col("parentTconst") == F.col("tconst"))
        .groupBy("primaryTitle")
        .agg(F.sum("episodes").alias("episodes"))
    )
    return top_k(
        episode_counts, [F.desc("episodes"), F.asc_nulls_last("primaryTitle")], k
    )


def top_titles_by_decade(
    titles: DataFrame,
    ratings: DataFrame,
    n: int = 10,
    keep_unknown: bool = True,
    rating_order: str = "numeric",
) -> DataFrame:
    """Return the ``n`` highest-rated titles per decade, latest decade first.

    Titles with no start year come last, under a null decade, unless ``keep_unknown`` is false.
    With ``rating_order="text"``, ratings are compared as strings, so 10.0 ranks below 2.0.
    """
    eligible_titles = (
        titles if keep_unknown else titles.filter(F.col("startYear").isNotNull())
    )
    rated_titles = eligible_titles.join(ratings, "tconst").withColumn(
        "decade", decade("startYear")
    )
    top_titles = _top_rated_per_group(rated_titles, "decade", n, rating_order)
    labelled = top_titles.withColumn("decade", period_label("decade"))
    return labelled.orderBy(F.desc_nulls_last("decade"), "row_num")


def top_titles_by_genre(
    titles: DataFrame, ratings: DataFrame, n: int = 10, rating_order: str = "numeric"
) -> DataFrame:
    """Return the ``n`` highest-rated titles per genre, ranking a title once per ``genres`` item."""
    genre = F.explode(F.array_remove(pieces("genres"), MISSING))
    rated_titles = titles.join(ratings, "tconst").withColumn("genre", genre)
    return _top_rated_per_group(rated_titles, "genre", n, rating_order).orderBy(
        F.desc("genre"), "row_num"
    )


def top_titles_text_order(
    raw_titles: DataFrame, raw_ratings: DataFrame, n: int = 10
) -> DataFrame:
    r"""Return the decade and genre rankings with ratings sorted as raw strings.

    Lexicographic order ranks ``\N`` above 9.9 and 2.0 above 10.0. Use this to compare against
    rankings built from untyped tables.
    """

    def empty_to_null(name: str) -> Column:
        return F.nullif(F.col(name).cast("string"), F.lit("")).alias(name)

    join_key = known_text("tconst").alias("tconst")
    titles = raw_titles.select(
        join_key,
        empty_to_null("primaryTitle"),
        empty_to_null("genres"),
        whole_number("startYear").alias("startYear"),
    )
    ratings = raw_ratings.select(join_key, empty_to_null("averageRating"))
    by_decade = top_titles_by_decade(titles, ratings, n, rating_order="text")
    by_genre = top_titles_by_genre(titles, ratings, n, rating_order="text")
    return (
        by_decade.select(F.lit("decade").alias("chart"), "*")
        .union(by_genre.select(F.lit("genre"), "*"))
        .withColumnRenamed("decade", "label")
    )


def _top_rated_per_group(
    rated_titles: DataFrame, group_col: str, n: int, rating_order: str
) -> DataFrame:
    sort_types = {"numeric": "double", "text": "string"}
    if rating_order not in sort_types:
        raise ValueError(
            f"rating_order must be 'numeric' or 'text', not {rating_order!r}"
        )
    rating = F.col("averageRating").cast(sort_types[rating_order])
    top_titles = top_n_per_group(
        rated_titles, [group_col], [rating.desc_nulls_last(), "tconst"], n
    )
    return top_titles.select(group_col, "primaryTitle", "averageRating", "row_num")
