"""Genre prediction for unlabelled titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.functions.aggregates import argmax_key
from screenlake.functions.lists import distinct_pieces
from screenlake.functions.text import words
from screenlake.models import HOLDOUT_YEAR, time_split
from screenlake.models.features import FEATURE, features_from, person_features
from screenlake.operators.joins import union_all
from screenlake.operators.spread import KeyPartitioner
from screenlake.sources.scratch import materialize


def predict_title_genres(
    titles: DataFrame,
    credits: DataFrame,
    holdout_year: int = HOLDOUT_YEAR,
    prior_titles: float = 3.0,
) -> DataFrame:
    """Predict a genre for every title from its credits, title tokens, type and adult flag.

    Each feature votes for the most common genre among its training titles. The vote is weighted
    by the cube of that genre's share, so one strong feature outweighs many weak ones.
    ``prior_titles`` is added to the denominator to avoid overconfidence in rare features.
    """
    split = time_split(F.size("genres") > 0, "unlabelled", holdout_year)
    normalized = titles.withColumn("genres", distinct_pieces("genres"))
    examples = materialize(normalized.select("tconst", split.alias("split"), "genres"))
    features = materialize(
        union_all(
            [
                person_features(credits),
                features_from(titles, "word", F.explode_outer(words("primaryTitle"))),
                features_from(titles, "type", "titleType"),
                features_from(titles, "adult", "isAdult"),
            ]
        )
    )
    train_df = examples.filter(F.col("split") == "train")
    by_title = KeyPartitioner(features, ["tconst"])
    by_feature = KeyPartitioner(features, FEATURE)
    labelled = by_title.join(features, train_df).select(
        "tconst", *FEATURE, F.posexplode("genres").alias("pos", "genre")
    )
    # Every training title has exactly one genre at position 0, so those rows count its title once.
    count_aggs = {"titles": F.count("*"), "listed_first": F.count_if(F.col("pos") == 0)}
    confidence = F.max("titles") / (F.sum("listed_first") + prior_titles)
    feature_votes = (
        by_feature.sums(labelled, "genre", **count_aggs)
        .groupBy(*FEATURE)
        .agg(
            argmax_key("genre", "titles").alias("genre"),
            # Integer sums do not depend on row order, which keeps tie-breaking deterministic.
            (confidence**3 * 1e6).cast("bigint").alias("weight"),
        )
    )
    top_genres = (
        by_title.sums(
            by_feature.join(features, feature_votes), "genre", weight=F.sum("weight")
        )
        .groupBy("tconst")
        .agg(argmax_key("genre", "weight").alias("genre"))
    )
    prediction = F.coalesce("genre", _most_common_genre(train_df).scalar())
    with_top_genre = by_title.by_key(examples).join(top_genres, "tconst", "left")
    return with_top_genre.select("tconst", "split", prediction.alias("predicted_genre"))


def _most_common_genre(examples: DataFrame) -> DataFrame:
    genre_counts = (
        examples.select(F.explode("genres").alias("genre")).groupBy("genre").count()
    )
    return genre_counts.agg(argmax_key("genre", "count"))


def genre_hit_rates(predictions: DataFrame, titles: DataFrame) -> DataFrame:
    """Return one row with the test hit rates of the model and a most-common-genre baseline."""
    with_actuals = predictions.join(titles, "tconst").withColumn(
        "genres", distinct_pieces("genres")
    )
    baseline_genre = _most_common_genre(
        with_actuals.filter(F.col("split") == "train")
    ).scalar()
    test_df = with_actuals.filter(F.col("split") == "test").withColumn(
        "baseline", baseline_genre
    )
    return test_df.selectExpr(
        "count(*) AS test_titles",
        "avg(int(array_contains(genres, predicted_genre))) AS model_hit_rate",
        "avg(int(array_contains(genres, baseline))) AS baseline_hit_rate",
    )
