"""Per-person career analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.functions.aggregates import argmax_key, sum_or_zero
from screenlake.functions.lists import distinct_pieces
from screenlake.functions.periods import decade
from screenlake.operators.joins import skew_join
from screenlake.operators.ordered import (
    with_window_measures,
    position,
    lag,
    running_max,
)
from screenlake.operators.quantiles import histogram, quantile
from screenlake.sources.schemas import ACTING_CATEGORIES


def title_person_pairs(credits: DataFrame) -> DataFrame:
    """Return distinct (title, person) pairs across all credit categories."""
    return credits.select("tconst", "nconst").dropna().distinct()


def title_performer_pairs(credits: DataFrame) -> DataFrame:
    """Return distinct (title, performer) pairs from acting credits."""
    return title_person_pairs(
        credits.filter(F.col("category").isin(*ACTING_CATEGORIES))
    )


def title_director_pairs(crew: DataFrame) -> DataFrame:
    """Explode the crew table's director lists into distinct (title, ``director``) pairs."""
    return crew.select(
        "tconst", F.explode(distinct_pieces("directors")).alias("director")
    )


def _join_years_and_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    return titles.join(ratings, "tconst", "left").select(
        "tconst", "startYear", "averageRating"
    )


def person_careers(
    people: DataFrame, credits: DataFrame, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute each person's title count, active years, mean rating and main credit category."""
    person_titles = credits.groupBy("tconst", "nconst").agg(
        F.collect_set("category").alias("categories")
    )
    # Count each title once per credited category, and once under null for the person's total.
    category = F.explode(F.array_append("categories", F.lit(None).cast("string")))
    by_category = (
        skew_join(person_titles, _join_years_and_ratings(titles, ratings), "tconst")
        .withColumn("category", category)
        .groupBy("nconst", "category")
        .agg(
            F.count("*").alias("titles"),
            F.min("startYear").alias("first_year"),
            F.max("startYear").alias("last_year"),
            F.avg("averageRating").alias("mean_rating"),
        )
    )
    is_total = F.col("category").isNull()
    careers = by_category.groupBy("nconst").agg(
        *(
            F.max(F.when(is_total, F.col(name))).alias(name)
            for name in by_category.columns[2:]
        ),
        argmax_key("category", F.when(~is_total, F.col("titles"))).alias(
            "main_category"
        ),
    )
    person_names = people.select("nconst", "primaryName")
    return person_names.join(careers, "nconst", "left").fillna({"titles": 0})


def filmographies(
    credits: DataFrame, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Number each person's dated titles by year, with the year gap and running maximum rating."""
    dated_titles = _join_years_and_ratings(
        titles.filter(F.col("startYear").isNotNull()), ratings
    )
    person_titles = with_window_measures(
        skew_join(title_person_pairs(credits), dated_titles, "tconst"),
        ["nconst"],
        ["startYear", "tconst"],
        position=position(),
        previous_year=lag("startYear"),
        best_rating_so_far=running_max("averageRating"),
    )
    gap_years = F.col("startYear").cast("bigint") - F.col("previous_year")
    return person_titles.select(
        "nconst",
        "tconst",
        "startYear",
        "position",
        gap_years.alias("years_since_previous"),
        "best_rating_so_far",
    )


def known_for_titles(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Resolve each person's ``knownForTitles`` keys to title names, preserving list order.

    ``unresolved`` counts the keys that match no title or whose title has a null name.
    """
    title_keys = people.select(
        "nconst", F.posexplode(distinct_pieces("knownForTitles")).alias("pos", "tconst")
    )
    has_name = F.col("primaryTitle").isNotNull()
    ordered_titles = F.sort_array(
        F.collect_list(F.when(has_name, F.struct("pos", "primaryTitle")))
    )
    resolved = (
        skew_join(title_keys, titles.select("tconst", "primaryTitle"), "tconst", "left")
        .groupBy("nconst")
        .agg(
            ordered_titles["primaryTitle"].alias("names"),
            F.count_if(~has_name).alias("others"),
        )
    )
    return people.join(resolved, "nconst", "left").select(
        "nconst",
        "primaryName",
        F.coalesce("names", F.array()).alias("known_for"),
        F.coalesce("others", F.lit(0)).cast("int").alias("unresolved"),
    )


def director_track_records(
    crew: DataFrame, ratings: DataFrame, people: DataFrame, min_titles: int = 3
) -> DataFrame:
    """Aggregate ratings and votes for each director with at least ``min_titles`` rated titles."""
    valid_ratings = ratings.filter(F.col("averageRating").isNotNull())
    director_stats = (
        skew_join(title_director_pairs(crew), valid_ratings, "tconst")
        .groupBy(F.col("director").alias("nconst"))
        .agg(
            F.count("*").alias("rated_titles"),
            F.avg("averageRating").alias("mean_rating"),
            sum_or_zero("numVotes").alias("votes"),
            argmax_key("tconst", "averageRating").alias("best_tconst"),
        )
        .filter(F.col("rated_titles") >= min_titles)
    )
    return director_stats.join(people, "nconst", "left").select(
        "nconst", "primaryName", "rated_titles", "mean_rating", "votes", "best_tconst"
    )


def cast_age_by_decade(
    credits: DataFrame, titles: DataFrame, people: DataFrame, max_age: int = 100
) -> DataFrame:
    """Compute the mean and exact median cast age per decade and acting category.

    Ages below 0 or above ``max_age`` are treated as data errors and excluded.
    """
    group_cols = ["decade", "category"]
    roles = credits.filter(F.col("category").isin(*ACTING_CATEGORIES)).select(
        "tconst", "nconst", "category"
    )
    dated_roles = skew_join(
        roles.distinct(), titles.select("tconst", "startYear"), "tconst"
    )
    age = F.col("startYear").cast("bigint") - F.col("birthYear")
    # Pre-aggregate by person and age to feed both the distinct count and the age histogram.
    person_age_counts = (
        skew_join(dated_roles, people.select("nconst", "birthYear"), "nconst")
        .filter(age.between(0, max_age))
        .groupBy(
            decade("startYear").alias("decade"), "category", "nconst", age.alias("age")
        )
        .count()
    )
    cast_stats = person_age_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("appearances"),
        F.count_distinct("nconst").alias("people"),
        (F.sum(F.col("age") * F.col("count")) / F.sum("count")).alias("mean_age"),
    )
    medians = (
        histogram(person_age_counts, group_cols, "age", weight="count")
        .groupBy(*group_cols)
        .agg(quantile("age", 0.5).alias("median_age"))
    )
    return cast_stats.join(medians, group_cols)
