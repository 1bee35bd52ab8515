"""Pairs of directors and performers who have worked together."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.functions.aggregates import set_digest
from screenlake.operators.joins import fan_out_join, skew_join
from screenlake.sources.scratch import materialize

LARGE_TITLE_PAIRINGS_THRESHOLD = 10_000


@dataclass(frozen=True)
class Pairings:
    """All director-performer pairs, compressed to avoid a cross product on large titles.

    A *large title* has multiple directors, multiple performers and more pairs than a threshold.
    Directors of exactly the same large titles form a *cohort*, which is paired with the casts of
    those titles as a unit. Directors with no large title have the empty string as their cohort.

    ``implied``: each ``cohort`` and ``performer``, and their shared large titles as a count,
    ``crowds``.
    ``listed``: each ``director``, with ``cohort``, and ``performer`` who share any other title,
    their total number of shared ``titles``, and whether the pair is ``also_implied``.
    ``directors``: ``director``, ``cohort`` and their number of ``performers``.
    ``performers``: ``performer`` and their number of ``directors``.

    ``implied`` and ``listed`` include self-pairs (people who direct themselves). ``directors`` and
    ``performers`` exclude self-pairs and omit rows with a count of zero.
    """

    implied: DataFrame
    listed: DataFrame
    directors: DataFrame
    performers: DataFrame


def find_pairings(
    title_directors: DataFrame,
    cast: DataFrame,
    large_title_threshold: int = LARGE_TITLE_PAIRINGS_THRESHOLD,
) -> Pairings:
    """Pair distinct (``tconst``, ``director``) rows with distinct (``tconst``, ``performer``) rows.

    A large title has more than ``large_title_threshold`` pairs. The threshold affects only the
    representation, not the resulting counts.
    """
    title_sizes = title_directors.groupBy("tconst").agg(F.count("*").alias("directors"))
    title_sizes = title_sizes.filter("directors > 1").join(
        cast.groupBy("tconst").count(), "tconst"
    )
    is_large = (F.col("count") > 1) & (
        F.col("count") > large_title_threshold / F.col("directors")
    )
    large_titles = materialize(title_sizes.filter(is_large).select("tconst"))
    large_title_directors = skew_join(
        title_directors, large_titles, "tconst", "left_semi"
    )

    by_director = large_title_directors.groupBy("director")
    cohorts = materialize(by_director.agg(set_digest("tconst").alias("cohort")))
    title_cohorts = (
        skew_join(large_title_directors, cohorts, "director")
        .groupBy("tconst", "cohort")
        .count()
    )
    implicit_pairs = materialize(
        fan_out_join(
            cast, title_cohorts.withColumnRenamed("count", "members"), ["tconst"]
        )
        .groupBy("cohort", "performer", "members")
        .agg(F.count("*").alias("crowds"))
    )

    small_title_directors = skew_join(
        title_directors, large_titles, "tconst", "left_anti"
    )
    with_cohorts = skew_join(small_title_directors, cohorts, "director", "left").fillna(
        {"cohort": ""}
    )
    pair_counts = (
        skew_join(cast, with_cohorts, "tconst")
        .groupBy("director", "cohort", "performer")
        .count()
    )
    explicit_pairs = materialize(
        skew_join(
            pair_counts, implicit_pairs, ["cohort", "performer"], "left"
        ).selectExpr(
            "director",
            "cohort",
            "performer",
            "count + coalesce(crowds, 0) AS titles",
            "crowds IS NOT NULL AS also_implied",
        )
    )

    explicit_only_pairs = explicit_pairs.filter(
        "NOT also_implied AND director <> performer"
    )
    implicit_self_pairs = implicit_pairs.join(
        cohorts.toDF("performer", "cohort"), ["performer", "cohort"]
    )
    implicit_counts = skew_join(
        cohorts, implicit_pairs.groupBy("cohort").count(), "cohort"
    )
    directors = _positive_sums(
        implicit_counts.selectExpr("director", "cohort", "count AS performers")
        .union(implicit_self_pairs.selectExpr("performer", "cohort", "-1"))
        .union(explicit_only_pairs.selectExpr("director", "cohort", "1"))
    )
    performers = _positive_sums(
        implicit_pairs.selectExpr("performer", "members AS directors")
        .union(implicit_self_pairs.selectExpr("performer", "-1"))
        .union(explicit_only_pairs.selectExpr("performer", "1"))
    )
    return Pairings(
        implicit_pairs.drop("members"), explicit_pairs, directors, performers
    )


def _positive_sums(df: DataFrame) -> DataFrame:
    *keys, value_col = df.columns
    return materialize(
        df.groupBy(*keys)
        .agg(F.sum(value_col).alias(value_col))
        .filter(F.col(value_col) > 0)
    )
