"""Rankings and summaries of titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.functions.aggregates import sum_or_zero
from screenlake.functions.periods import decade, period_label
from screenlake.operators.joins import skew_join
from screenlake.operators.ordered import with_window_measures, position
from screenlake.operators.quantiles import histogram, quantile
from screenlake.operators.ranking import top_k


def rank_titles_within_period(
    titles: DataFrame, ratings: DataFrame, width: int = 10
) -> DataFrame:
    """Rank rated titles by rating within each period of ``width`` years.

    ``row_num`` breaks ties by ``tconst``, ``shared_rank`` is the same for equal ratings, and
    ``percentile`` is the fraction of the period's titles rated the same or lower.
    """
    rated_titles = titles.join(
        ratings.filter(F.col("averageRating").isNotNull()), "tconst"
    ).select(
        "tconst", period_label("startYear", width).alias("period"), "averageRating"
    )
    order_by = [F.desc("averageRating"), "tconst"]
    ranked = with_window_measures(
        rated_titles, ["period"], order_by, row_num=position()
    )

    # A struct join key is null-safe, so rows with a null period also match.
    join_key = F.struct("period", "averageRating").alias("level")
    cumulative_count = F.col("below") + F.col("frequency")
    rating_ranks = histogram(ranked, ["period"], "averageRating").select(
        join_key,
        (F.col("total") - cumulative_count + 1).alias("shared_rank"),
        (cumulative_count / F.col("total")).alias("percentile"),
    )
    return skew_join(ranked.select("*", join_key), rating_ranks, "level").drop("level")


def weighted_top_movies(
    titles: DataFrame, ratings: DataFrame, k: int = 250, prior_votes: int = 1000
) -> DataFrame:
    """Return the top ``k`` movies by Bayesian average rating.

    Each rating is blended with ``prior_votes`` votes at the mean of all movies, so a movie with
    only a few votes cannot rank at the top.
    """
    valid_ratings = ratings.filter(
        F.col("averageRating").isNotNull() & (F.col("numVotes") > 0)
    )
    movies = titles.filter(F.col("titleType") == "movie").join(valid_ratings, "tconst")
    overall_mean = movies.agg(F.avg("averageRating")).scalar()
    votes = F.col("numVotes").cast("double")
    score = (votes * F.col("averageRating") + overall_mean * prior_votes) / (
        votes + prior_votes
    )
    scored = movies.select(
        "tconst", "primaryTitle", "averageRating", "numVotes", score.alias("score")
    )
    top_movies = top_k(scored, [F.desc("score"), "tconst"], k, rank="row_num")
    return top_movies.select("row_num", *scored.columns)


def catalog_cube(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate titles, ratings and votes by type, decade and adult flag, with all subtotals.

    ``rolled_up`` is the grouping ID, with one bit per rolled-up dimension (4, 2 and 1 in that
    order). It distinguishes a subtotal from a null dimension value.
    """
    dimensions = ["titleType", "decade", "adult"]
    # Pre-aggregate to the finest grain, because the cube expands each input row eight times.
    pre_aggregated = (
        titles.join(ratings, "tconst", "left")
        .withColumns(
            {"decade": decade("startYear"), "adult": F.col("isAdult").eqNullSafe(1)}
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("titles"),
            F.count("averageRating").alias("rated_titles"),
            F.sum("averageRating").alias("rating_sum"),
            sum_or_zero("numVotes").alias("votes"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("titles").alias("titles"),
        F.sum("rated_titles").alias("rated_titles"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated_titles")).alias("mean_rating"),
        F.sum("votes").alias("votes"),
    )
    return cube.select(
        "rolled_up", *dimensions, "titles", "rated_titles", "mean_rating", "votes"
    )


def runtime_quartiles(titles: DataFrame, long_minutes: int = 120) -> DataFrame:
    """Compute exact runtime quartiles and the share above ``long_minutes`` per type and decade."""
    group_cols = ["titleType", "decade"]
    titles_with_runtime = titles.filter(F.col("runtimeMinutes") > 0).withColumn(
        "decade", decade("startYear")
    )
    long_title_count = sum_or_zero(
        F.when(F.col("runtimeMinutes") > long_minutes, F.col("frequency"))
    )
    return (
        histogram(titles_with_runtime, group_cols, "runtimeMinutes")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("titles"),
            quantile("runtimeMinutes", 0.25).alias("q1"),
            quantile("runtimeMinutes", 0.5).alias("median"),
            quantile("runtimeMinutes", 0.75).alias("q3"),
            (long_title_count / F.sum("frequency")).alias("long_share"),
        )
    )
