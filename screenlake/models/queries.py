"""Entry points that run each model on the catalog in a folder.

Each prints an evaluation summary and writes it as a small table to ``report``, or by default to
a scratch directory that lasts until the application ends.
"""

from pyspark.sql import DataFrame, SparkSession

from screenlake.models import casting, genres, ratings, runtimes, segments
from screenlake.sources.catalog import Catalog
from screenlake.sources.schemas import ACTING_CATEGORIES
from screenlake.sources.scratch import materialize, new_scratch_path
from screenlake.sources.sinks import overwrite_parquet


def _write_report(subject: str, summary: DataFrame, path: str | None) -> None:
    path = path or new_scratch_path(summary.sparkSession, "report")
    report_df = overwrite_parquet(summary, path)
    print(f"Report on the {subject}, written to {path}")
    report_df.show(truncate=False)


def predict_title_ratings(
    spark: SparkSession, folder: str, report: str | None = None, **options
) -> DataFrame:
    """Predict a rating for every title."""
    catalog = Catalog.open(spark, folder)
    actuals = catalog.ratings()
    predictions = ratings.predict_title_ratings(
        catalog.titles(), actuals, catalog.credits(), **options
    )
    _write_report(
        "rating predictions", ratings.rating_errors(predictions, actuals), report
    )
    return predictions


def predict_title_genres(
    spark: SparkSession, folder: str, report: str | None = None, **options
) -> DataFrame:
    """Predict a genre for every title."""
    catalog = Catalog.open(spark, folder)
    titles = catalog.titles()
    predictions = materialize(
        genres.predict_title_genres(titles, catalog.credits(), **options)
    )
    _write_report(
        "genre predictions", genres.genre_hit_rates(predictions, titles), report
    )
    return predictions


def impute_runtimes(
    spark: SparkSession, folder: str, report: str | None = None, **options
) -> DataFrame:
    """Estimate a runtime for every title."""
    catalog = Catalog.open(spark, folder)
    titles = catalog.titles()
    estimates = materialize(
        runtimes.impute_runtimes(titles, catalog.episodes(), **options)
    )
    _write_report(
        "runtime estimates", runtimes.runtime_errors(estimates, titles), report
    )
    return estimates


def career_segments(
    spark: SparkSession, folder: str, report: str | None = None, **options
) -> DataFrame:
    """Assign each person to a career segment."""
    catalog = Catalog.open(spark, folder)
    segmented = segments.career_segments(catalog.credits(), catalog.titles(), **options)
    _write_report("career segments", segments.segment_profiles(segmented), report)
    return segmented.select("nconst", "titles", "segment")


def recommend_cast(
    spark: SparkSession, folder: str, report: str | None = None, **options
) -> DataFrame:
    """Recommend performers that each director has not yet worked with."""
    catalog = Catalog.open(spark, folder)
    credits = catalog.credits(category=["director", *ACTING_CATEGORIES])
    model = casting.CastingModel(credits, catalog.titles(), **options)
    recommendations = materialize(model.recommend())
    _write_report("cast recommendations", model.hits(recommendations), report)
    return recommendations
