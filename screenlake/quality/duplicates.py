"""Duplicate detection for titles and people."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlake.functions.aggregates import argmax_key
from screenlake.functions.text import normalize_name
from screenlake.operators.joins import fan_out_join, skew_join
from screenlake.operators.pairs import generate_candidate_pairs
from screenlake.operators.spread import KeyPartitioner
from screenlake.sources.scratch import materialize

# Each half of a name expands to about eight wildcard patterns.
_HALVES_PER_TASK = 125_000


def duplicate_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return titles with the same type, year and name, and the most-voted record to keep.

    Case and surrounding spaces are ignored. Episodes are excluded because their names often repeat.
    """
    match_keys = ["titleType", "startYear", "name"]
    candidates = (
        titles.filter(F.col("titleType") != "tvEpisode")
        .select(
            "tconst",
            "titleType",
            "startYear",
            normalize_name("primaryTitle").alias("name"),
        )
        .dropna()
    )
    canonical_id = F.coalesce(argmax_key("tconst", "numVotes"), F.min("tconst"))
    groups = (
        candidates.join(ratings, "tconst", "left")
        .groupBy(*match_keys)
        .agg(canonical_id.alias("kept_tconst"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return skew_join(candidates, groups, match_keys).select(
        "tconst", "kept_tconst", "group_size"
    )


def likely_duplicate_people(people: DataFrame) -> DataFrame:
    """Return all pairs of people with the same birth year and names within edit distance 1.

    The blocking keys are patterns made by replacing one character of a name with a wildcard or
    inserting one. Distinct names share a pattern only when they are one edit apart, so the cost
    scales with the number of matching pairs rather than the number of people born in a year.
    """
    valid = people.dropna(subset=["nconst", "birthYear", "primaryName"])
    normalized = materialize(
        valid.select("nconst", "birthYear", normalize_name("primaryName").alias("name"))
    )
    patterns = materialize(
        _get_shared_name_patterns(normalized.select("birthYear", "name").distinct())
    )
    similar_names = (
        generate_candidate_pairs(patterns, ["pattern", "birthYear"], "name")
        .select(
            "birthYear",
            F.col("a.name").alias("name"),
            F.col("b.name").alias("other_name"),
        )
        .distinct()
        .filter(F.levenshtein("name", "other_name", 1) == 1)
    )

    right_df = normalized.toDF("other", "birthYear", "other_name")
    left_df = materialize(skew_join(normalized, similar_names, ["birthYear", "name"]))
    fuzzy_matches = fan_out_join(left_df, right_df, ["birthYear", "other_name"]).select(
        F.least("nconst", "other"), F.greatest("nconst", "other"), "birthYear", F.lit(1)
    )
    exact_matches = generate_candidate_pairs(
        normalized, ["birthYear", "name"], "nconst"
    ).select("a.nconst", "b.nconst", "birthYear", F.lit(0))
    return fuzzy_matches.union(exact_matches).toDF(
        "nconst_a", "nconst_b", "birthYear", "distance"
    )


def _get_shared_name_patterns(distinct_names: DataFrame) -> DataFrame:
    """Return ``birthYear``, ``pattern`` and ``name`` rows, pruning patterns unique to one name.

    A wildcard leaves one half of its pattern intact. Names are shuffled by those halves (four per
    name), and the far more numerous patterns are then generated and counted within each task.
    If a half is a hot key too large for one task, all of its patterns are kept.
    """
    # The wildcard ``replaces`` zero or one characters, at a position from ``first`` to ``last``.
    halves = (
        materialize(distinct_names)
        .selectExpr("*", "explode(array(0, 1)) AS replaces")
        .selectExpr(
            "*", "length(name) + 1 - replaces AS size", "shiftright(size, 1) AS middle"
        )
        .selectExpr(
            "*",
            "stack(2, left(name, middle), middle, size - 1,"
            " right(name, size - middle), 0, middle - 1) AS (intact, first, last)",
        )
        .filter("first <= last")
        .withColumn("half", F.xxhash64("birthYear", "intact", "first", "last"))
    )

    def generate_patterns(df: DataFrame) -> DataFrame:
        pattern = F.expr(
            "xxhash64(left(name, place), substr(name, place + replaces + 1))"
        )
        positions = df.withColumn("place", F.explode(F.sequence("first", "last")))
        return positions.select("half", "birthYear", pattern.alias("pattern"), "name")

    hot_df, regular_df = map(
        generate_patterns,
        KeyPartitioner(halves, ["half"], _HALVES_PER_TASK).split(halves),
    )
    counted = regular_df.withColumn(
        "names", F.count("*").over(Window.partitionBy("pattern", "half"))
    )
    return counted.filter("names > 1").drop("names").union(hot_df).drop("half")
