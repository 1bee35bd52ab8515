"""Predicting the rating of new and unrated titles."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.models import HOLDOUT_YEAR, time_split
from screenlake.models.features import (
    FEATURE,
    features_from,
    genre_features,
    person_features,
)
from screenlake.operators.joins import skew_join, union_all
from screenlake.sources.scratch import ScratchTable, materialize

_FEATURE_KINDS = ["person", "genre", "type", "length"]


def predict_title_ratings(
    titles: DataFrame,
    ratings: DataFrame,
    credits: DataFrame,
    holdout_year: int = HOLDOUT_YEAR,
    prior_titles: float = 2.0,
) -> DataFrame:
    """Predict a rating from 1 to 10 for every title from its credits, genres, type and runtime.

    Each feature is target-encoded as its training titles' mean offset from the global mean,
    smoothed with a pseudo-count of ``prior_titles``. A linear regression is then fitted on each
    title's mean encoding per feature kind. The encoding is leave-one-out to avoid target leakage,
    so training features resemble those of an unseen title.
    """
    split = time_split(F.col("averageRating").between(1, 10), "unrated", holdout_year)
    label = F.when(split == "train", F.col("averageRating"))
    examples = ScratchTable(
        titles.join(ratings, "tconst", "left").select(
            "tconst", split.alias("split"), label.alias("label")
        ),
        mean=F.avg("label"),
        varies=F.min("label") < F.max("label"),
    )
    mean = F.lit(examples.measured["mean"]).cast("double")
    if not examples.measured["varies"]:
        return examples.rows.select("tconst", "split", _clip_rating(mean))

    runtime_bucket = F.floor(
        2 * F.log2(F.when(F.col("runtimeMinutes") > 0, F.col("runtimeMinutes")))
    )
    features = union_all(
        [
            person_features(credits),
            genre_features(titles),
            features_from(titles, "type", "titleType"),
            features_from(titles, "length", runtime_bucket),
        ]
    )
    offsets = examples.rows.select("tconst", (F.col("label") - mean).alias("offset"))
    encodings = _target_encode_features(
        materialize(skew_join(features, offsets, "tconst")), prior_titles
    )
    encoded = materialize(
        examples.rows.join(encodings, "tconst", "left").fillna(0.0, _FEATURE_KINDS)
    )

    vectors = VectorAssembler(inputCols=_FEATURE_KINDS, outputCol="features").transform(
        encoded
    )
    regression = LinearRegression(regParam=0.001, solver="normal")
    model = regression.fit(vectors.filter(F.col("label").isNotNull()))
    return model.transform(vectors).select(
        "tconst", "split", _clip_rating(F.col("prediction"))
    )


def _target_encode_features(features: DataFrame, prior_titles: float) -> DataFrame:
    """Return each title's mean leave-one-out target encoding, with one column per feature kind."""
    totals = (
        features.filter(F.col("offset").isNotNull())
        .groupBy(*FEATURE)
        .agg(F.sum("offset").alias("total"), F.count("*").alias("titles"))
    )
    leave_one_out_sum = F.expr("coalesce(total, 0) - coalesce(offset, 0)")
    leave_one_out_count = F.expr("coalesce(titles, 0) - int(offset IS NOT NULL)")
    encoding = leave_one_out_sum / (leave_one_out_count + prior_titles)
    return (
        skew_join(features, totals, FEATURE, "left")
        .groupBy("tconst")
        .agg(
            *(
                F.avg(F.when(F.col("kind") == kind, encoding)).alias(kind)
                for kind in _FEATURE_KINDS
            )
        )
    )


def _clip_rating(rating: Column) -> Column:
    clipped = F.when(rating < 1, 1.0).when(rating > 10, 10.0).otherwise(rating)
    return F.round(clipped, 3).alias("predicted_rating")


def rating_errors(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the model and of a training-mean baseline."""
    with_actuals = predictions.join(ratings, "tconst")
    training_mean = (
        with_actuals.filter(F.col("split") == "train")
        .agg(F.avg("averageRating"))
        .scalar()
    )
    test_df = with_actuals.filter(F.col("split") == "test").withColumn(
        "baseline", training_mean
    )
    return test_df.selectExpr(
        "count(*) AS test_titles",
        "sqrt(avg(pow(predicted_rating - averageRating, 2))) AS model_error",
        "sqrt(avg(pow(baseline - averageRating, 2))) AS baseline_error",
    )
