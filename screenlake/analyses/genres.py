"""Genre parsing, trends and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlake.functions.lists import distinct_pieces, pieces
from screenlake.functions.periods import decade
from screenlake.functions.values import MISSING


def title_genre_rows(titles: DataFrame) -> DataFrame:
    """Explode each title's genre list into one row per entry, with its zero-based index ``pos``."""
    exploded = titles.select(
        "tconst", F.posexplode(pieces("genres")).alias("pos", "genre")
    )
    return exploded.filter(F.col("genre") != MISSING)


def with_genre_sets(titles: DataFrame) -> DataFrame:
    """Parse ``genres`` into an array of distinct values and drop titles with no genre."""
    return titles.withColumn("genres", distinct_pieces("genres")).filter(
        F.size("genres") > 0
    )


def genre_trends(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each genre's share of titles and vote-weighted rating per decade."""
    dated_titles = with_genre_sets(titles.filter(F.col("startYear").isNotNull()))
    valid_ratings = ratings.filter(
        F.col("averageRating").isNotNull() & (F.col("numVotes") > 0)
    )
    rating_points = F.col("averageRating") * F.col("numVotes")
    totals = (
        dated_titles.join(valid_ratings, "tconst", "left")
        .select("*", F.posexplode("genres").alias("pos", "genre"))
        .groupBy(decade("startYear").alias("decade"), "genre")
        .agg(
            F.count("*").alias("titles"),
            F.count_if(F.col("pos") == 0).alias("listed_first"),
            (F.sum(rating_points) / F.sum("numVotes")).alias("weighted_rating"),
        )
    )
    # Every title has exactly one first genre, so listed_first sums to the decade's title count.
    share = F.col("titles") / F.sum("listed_first").over(Window.partitionBy("decade"))
    return totals.select(
        "decade", "genre", "titles", share.alias("share"), "weighted_rating"
    )


def genre_pairs(titles: DataFrame) -> DataFrame:
    """Count co-occurring genre pairs. A ``lift`` above 1 means more frequent than by chance."""
    # Generate pairs once per distinct genre combination rather than once per title.
    combinations = (
        with_genre_sets(titles).groupBy(F.sort_array("genres").alias("genres")).count()
    )
    exploded = combinations.select("*", F.posexplode("genres").alias("pos", "genre_a"))
    remaining_genres = F.slice("genres", F.col("pos") + 2, F.size("genres"))
    pair_counts = (
        exploded.withColumn("genre_b", F.explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("titles"))
    )
    genre_counts = exploded.groupBy("genre_a").agg(F.sum("count").cast("double"))
    total_titles = combinations.agg(F.sum("count").cast("double")).scalar()
    lift = F.col("titles") * total_titles / (F.col("size_a") * F.col("size_b"))
    return (
        pair_counts.join(genre_counts.toDF("genre_a", "size_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "size_b"), "genre_b")
        .select("genre_a", "genre_b", "titles", lift.alias("lift"))
    )
