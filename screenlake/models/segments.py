"""Clustering people into career segments."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.operators.joins import skew_join
from screenlake.session import run_concurrently
from screenlake.sources.schemas import ACTING_CATEGORIES
from screenlake.sources.scratch import ScratchTable

FEATURES = ["log_titles", "acting_share", "movie_share", "episode_share"]

_MAX_STEPS = 1000


def career_features(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute each person's title count and their shares of acting roles, movies and episodes."""

    def share(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    person_titles = credits.groupBy("tconst", "nconst").agg(
        F.bool_or(F.col("category").isin(*ACTING_CATEGORIES)).alias("acted")
    )
    return (
        skew_join(person_titles, titles.select("tconst", "titleType"), "tconst")
        .groupBy("nconst")
        .agg(
            F.count("*").alias("titles"),
            F.ln(F.count("*")).alias("log_titles"),
            share(F.col("acted")).alias("acting_share"),
            share(F.col("titleType") == "movie").alias("movie_share"),
            share(F.col("titleType") == "tvEpisode").alias("episode_share"),
        )
    )


def career_segments(
    credits: DataFrame, titles: DataFrame, segments: int = 8, starts: int = 4
) -> DataFrame:
    """Return ``career_features`` with a ``segment`` from k-means on the standardized features.

    K-means can converge to a poor local optimum, so it is run with ``starts`` different seeds and
    the model with the lowest training cost is kept.
    """
    careers = ScratchTable(
        career_features(credits, titles),
        **{name: F.stddev_pop(name) for name in FEATURES},
    )
    # Centering does not affect distances, so only scale by the standard deviation.
    stddevs = {
        name: round(stddev or 0.0, 9) for name, stddev in careers.measured.items()
    }
    if not any(stddevs.values()):
        return careers.rows.withColumn("segment", F.lit(0))
    scaled = [F.col(name) / stddev for name, stddev in stddevs.items() if stddev]
    vectors = careers.rows.withColumn("features", array_to_vector(F.array(*scaled)))

    def fit(seed: int) -> KMeansModel:
        model = KMeans(k=segments, seed=seed, maxIter=_MAX_STEPS, tol=0.01).fit(vectors)
        if model.summary.numIter == _MAX_STEPS:
            raise RuntimeError(f"the centres still move after {_MAX_STEPS} steps")
        return model.setPredictionCol("segment")

    models = run_concurrently(vectors.sparkSession, fit, range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the number of people and the mean feature values for each segment."""
    means = [F.avg(name).alias(name) for name in FEATURES]
    return (
        segmented.groupBy("segment")
        .agg(F.count("*").alias("people"), *means)
        .orderBy("segment")
    )
