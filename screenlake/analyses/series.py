"""Series, season and episode analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlake.analyses.people import title_performer_pairs
from screenlake.functions.aggregates import argmax_key, sum_or_zero
from screenlake.operators.joins import skew_join
from screenlake.operators.ordered import (
    lead,
    with_window_measures,
    position,
    trailing_values,
)


def _filter_episodes_with_parent(episodes: DataFrame) -> DataFrame:
    return episodes.filter(F.col("parentTconst").isNotNull())


def series_summary(
    episodes: DataFrame, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute each series' episode and season counts, years, runtime and top-rated episode.

    Groups by series key so that series with the same name are not merged.
    """
    minutes = F.when(F.col("runtimeMinutes") > 0, F.col("runtimeMinutes"))
    summaries = (
        _filter_episodes_with_parent(episodes)
        .join(
            titles.select("tconst", "startYear", minutes.alias("minutes")),
            "tconst",
            "left",
        )
        .join(ratings, "tconst", "left")
        .groupBy("parentTconst")
        .agg(
            F.count("*").alias("episodes"),
            F.count_distinct("seasonNumber").alias("seasons"),
            F.min("startYear").alias("first_year"),
            F.max("startYear").alias("last_year"),
            F.sum("minutes").alias("total_minutes"),
            argmax_key("tconst", "averageRating").alias("best_episode"),
        )
        .withColumnRenamed("parentTconst", "tconst")
    )
    return titles.select("tconst", "primaryTitle").join(summaries, "tconst")


def season_ratings(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each season's mean rating and votes, alongside those of the previous rated season."""
    seasons = (
        episodes.dropna(subset=["parentTconst", "seasonNumber"])
        .join(ratings.filter(F.col("averageRating").isNotNull()), "tconst")
        .groupBy("parentTconst", "seasonNumber")
        .agg(
            F.count("*").alias("rated_episodes"),
            F.avg("averageRating").alias("mean_rating"),
            sum_or_zero("numVotes").alias("votes"),
        )
    )
    season_window = Window.partitionBy("parentTconst").orderBy("seasonNumber")
    return seasons.select(
        "*",
        F.lag("mean_rating").over(season_window).alias("previous_mean"),
        F.lag("votes").over(season_window).alias("previous_votes"),
    )


def episode_running_order(
    episodes: DataFrame, ratings: DataFrame, span: int = 5
) -> DataFrame:
    """Number each series' episodes in viewing order, with a ``span``-episode moving mean rating."""
    ordered = with_window_measures(
        _filter_episodes_with_parent(episodes).join(
            ratings.select("tconst", "averageRating"), "tconst", "left"
        ),
        ["parentTconst"],
        [F.asc_nulls_last("seasonNumber"), F.asc_nulls_last("episodeNumber"), "tconst"],
        position=position(),
        next_tconst=lead("tconst"),
        recent=trailing_values("averageRating", span),
    )
    recent_ratings = F.array_compact("recent")
    mean = F.try_divide(
        F.aggregate(recent_ratings, F.lit(0.0), lambda acc, x: acc + x),
        F.size(recent_ratings),
    )
    return ordered.select(
        "tconst", "parentTconst", "position", "next_tconst", mean.alias("recent_rating")
    )


def series_regulars(
    episodes: DataFrame,
    credits: DataFrame,
    min_episodes: int = 2,
    min_share: float = 0.5,
) -> DataFrame:
    """Return performers in at least ``min_episodes`` and ``min_share`` of a series' episodes."""
    episodes = _filter_episodes_with_parent(episodes)
    appearances = (
        skew_join(title_performer_pairs(credits), episodes, "tconst")
        .groupBy("parentTconst", "nconst")
        .agg(
            F.count("*").alias("episodes"),
            F.min("seasonNumber").alias("first_season"),
            F.max("seasonNumber").alias("last_season"),
        )
        .filter(F.col("episodes") >= min_episodes)
    )
    share = (F.col("episodes") / F.col("count")).alias("share")
    return (
        skew_join(appearances, episodes.groupBy("parentTconst").count(), "parentTconst")
        .select(
            "parentTconst", "nconst", "episodes", share, "first_season", "last_season"
        )
        .filter(F.col("share") >= min_share)
    )


def series_on_air(titles: DataFrame, first: int = 1900, last: int = 2025) -> DataFrame:
    """Count the series that started, ended and were on air each year from ``first`` to ``last``.

    A series with a null end year is treated as still running. Uses a cumulative sum of start (+1)
    and end (-1) events to avoid exploding each series into one row per year.
    """
    events = (
        titles.filter(
            (F.col("titleType") == "tvSeries") & F.col("startYear").isNotNull()
        )
        .filter(F.col("endYear").isNull() | (F.col("endYear") >= F.col("startYear")))
        .selectExpr(
            "stack(2, startYear, 1L, 0L, endYear, 0L, 1L) AS (year, started, ended)"
        )
        .filter(F.col("year") <= last)
        .withColumn("year", F.greatest("year", F.lit(first - 1)))
    )
    year_spine = titles.sparkSession.range(first, last + 1, numPartitions=1).selectExpr(
        "int(id) AS year", "0L AS started", "0L AS ended"
    )
    yearly_counts = (
        events.unionByName(year_spine)
        .groupBy("year")
        .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    )
    # The unpartitioned window is small: one row per requested year, plus one for all earlier years.
    still_running = F.sum(F.col("started") - F.col("ended")).over(
        Window.orderBy("year")
    )
    return yearly_counts.withColumn("on_air", still_running + F.col("ended")).filter(
        F.col("year") >= first
    )
