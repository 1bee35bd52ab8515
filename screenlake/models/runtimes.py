"""Imputation of missing runtimes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.models import HOLDOUT_YEAR, time_split
from screenlake.operators.joins import skew_join
from screenlake.operators.quantiles import histogram, quantile
from screenlake.sources.scratch import materialize


def impute_runtimes(
    titles: DataFrame, episodes: DataFrame, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Estimate every title's runtime as the training median of its series, type or all titles.

    The first available median is used, in that order. Medians suit runtimes because error is
    measured as a ratio and the data contains extreme outliers.
    """
    split = time_split(F.col("runtimeMinutes") > 0, "missing", holdout_year)
    examples = materialize(
        titles.join(episodes, "tconst", "left").select(
            "tconst",
            "titleType",
            "parentTconst",
            "runtimeMinutes",
            split.alias("split"),
        )
    )
    train_df = examples.filter(F.col("split") == "train")
    series_medians = _median_runtimes(
        train_df.dropna(subset="parentTconst"), ["parentTconst"], "of_series"
    )
    # Materialize so the planner knows this is small enough to broadcast, avoiding a shuffle by type.
    type_medians = materialize(_median_runtimes(train_df, ["titleType"], "of_type"))
    estimate = F.coalesce(
        "of_series", "of_type", _median_runtimes(train_df, [], "of_all").scalar()
    )
    in_series = F.col("parentTconst").isNotNull()
    with_series = skew_join(
        examples.filter(in_series), series_medians, "parentTconst", "left"
    )
    all_titles = with_series.unionByName(
        examples.filter(~in_series), allowMissingColumns=True
    )
    return skew_join(all_titles, type_medians, "titleType", "left").select(
        "tconst", "split", estimate.alias("estimated_minutes")
    )


def _median_runtimes(
    train_df: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    counts = histogram(train_df, group_cols, "runtimeMinutes")
    return counts.groupBy(*group_cols).agg(
        quantile("runtimeMinutes", 0.5).alias(output_col)
    )


def runtime_errors(estimates: DataFrame, titles: DataFrame) -> DataFrame:
    """Return one row with the test mean absolute log error of the model and the training median."""
    with_actuals = estimates.join(titles, "tconst")
    median = _median_runtimes(
        with_actuals.filter(F.col("split") == "train"), [], "of_all"
    ).scalar()
    test_df = with_actuals.filter(F.col("split") == "test").withColumn(
        "baseline", median
    )
    return test_df.selectExpr(
        "count(*) AS test_titles",
        "avg(abs(ln(estimated_minutes / runtimeMinutes))) AS model_error",
        "avg(abs(ln(baseline / runtimeMinutes))) AS baseline_error",
    )
