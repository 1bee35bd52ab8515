"""Rating time series from the readings feed. Duplicates and arrival order do not affect results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlake.functions.periods import utc_week_start
from screenlake.operators.ordered import (
    lead,
    group_size,
    with_window_measures,
    position,
    lag,
)
from screenlake.operators.ranking import top_n_per_group


def reading_rejection_reason() -> Column:
    """Return a column with the reason a reading fails validation, or null if it is valid."""
    return (
        F.when(F.col("tconst").isNull(), "no_title")
        .when(F.col("observedAt").isNull(), "no_time")
        .when(F.col("averageRating").isNull(), "no_rating")
        .when(~F.col("averageRating").between(1, 10), "rating_out_of_range")
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings that have a title key, a timestamp and a rating between 1 and 10."""
    return readings.filter(reading_rejection_reason().isNull())


def latest_readings(
    readings: DataFrame, group_cols: list[str], value_cols: list[str]
) -> DataFrame:
    """Return each group's latest reading by (``observedAt``, ``updateId``), with ``value_cols``."""
    fields = [
        name
        for name in ("observedAt", "updateId", *value_cols)
        if name not in group_cols
    ]
    latest = readings.groupBy(*group_cols).agg(F.max(F.struct(*fields)).alias("latest"))
    return latest.select(*group_cols, "latest.*")


def rating_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each title's rating. The current row has a null ``valid_to``.

    Readings with the same title and timestamp are deduplicated, keeping the highest ``updateId``.
    """
    valid_readings = filter_valid_readings(readings)
    deduplicated = latest_readings(
        valid_readings, ["tconst", "observedAt"], ["averageRating"]
    )
    numbered = with_window_measures(
        deduplicated.select(
            "tconst", F.col("observedAt").alias("valid_from"), "averageRating"
        ),
        ["tconst"],
        ["valid_from"],
        place=position(),
        last_place=group_size(),
        rating_before=lag("averageRating"),
    )
    changes = numbered.filter(
        ~F.col("averageRating").eqNullSafe(F.col("rating_before"))
    )
    periods = with_window_measures(
        changes.drop("rating_before"),
        ["tconst"],
        ["valid_from"],
        valid_to=lead("valid_from"),
        next_place=lead("place"),
    )
    reading_count = F.coalesce("next_place", F.col("last_place") + 1) - F.col("place")
    return periods.select(
        "tconst",
        "valid_from",
        "valid_to",
        "averageRating",
        reading_count.alias("readings"),
    )


def weekly_trending_titles(
    readings: DataFrame, ratings: DataFrame, n: int = 20
) -> DataFrame:
    """Return the top ``n`` titles by votes gained each week, with their previous week's rank.

    The baseline is the title's most recent earlier week with readings, falling back to the
    ``ratings`` snapshot.
    """
    vote_readings = readings.filter(
        F.col("observedAt").isNotNull() & (F.col("numVotes") >= 0)
    )
    weekly = vote_readings.withColumn("week_start", utc_week_start("observedAt"))
    latest_per_week = latest_readings(weekly, ["tconst", "week_start"], ["numVotes"])

    week_window = Window.partitionBy("tconst").orderBy("week_start")
    baseline = F.coalesce(
        F.lag("numVotes").over(week_window), F.col("dump_votes"), F.lit(0)
    )
    gains = latest_per_week.join(
        ratings.select("tconst", F.col("numVotes").alias("dump_votes")),
        "tconst",
        "left",
    ).select(
        "week_start",
        "tconst",
        (F.col("numVotes").cast("bigint") - baseline).alias("gain"),
    )

    top_titles = top_n_per_group(gains, ["week_start"], [F.desc("gain"), "tconst"], n)
    was_ranked_last_week = F.lag("week_start").over(week_window) == F.date_sub(
        "week_start", 7
    )
    previous_rank = F.when(was_ranked_last_week, F.lag("row_num").over(week_window))
    return top_titles.select(
        "week_start",
        "row_num",
        "tconst",
        "gain",
        previous_rank.alias("previous_row_num"),
    )
