"""Analyses of recurring collaborations. All results are exact, regardless of cast size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.analyses.people import (
    title_performer_pairs,
    title_director_pairs,
    title_person_pairs,
)
from screenlake.functions.lists import distinct_pieces
from screenlake.operators.joins import fan_out_join, skew_join
from screenlake.operators.pairs import generate_candidate_pairs, set_similarity_join
from screenlake.operators.ranking import top_n_per_group
from screenlake.sources.scratch import materialize

# Up to this many directors, joining them all to a title's cast is cheaper than pruning the join.
_SMALL_DIRECTOR_COUNT = 16


def co_star_pairs(credits: DataFrame, min_titles: int = 2) -> DataFrame:
    """Return pairs of performers with at least ``min_titles`` titles in common.

    ``overlap`` is the Jaccard similarity of the two performers' sets of titles.
    """
    pairs = set_similarity_join(
        materialize(title_performer_pairs(credits)), "nconst", "tconst", min_titles
    )
    return pairs.selectExpr(
        "a AS nconst_a",
        "b AS nconst_b",
        "shared AS shared_titles",
        "jaccard AS overlap",
    )


def _movie_teams(credits: DataFrame, titles: DataFrame) -> DataFrame:
    movies = titles.filter(F.col("titleType") == "movie").select("tconst")
    return materialize(
        title_person_pairs(skew_join(credits, movies, "tconst", "left_semi"))
    )


def similar_movies_by_team(
    credits: DataFrame,
    titles: DataFrame,
    min_people: int = 3,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return pairs of movies with similar cast and crew, such as sequels and duplicate records."""
    teams = _movie_teams(credits, titles)
    return set_similarity_join(
        teams, "tconst", "nconst", min_people, min_similarity
    ).selectExpr(
        "a AS tconst_a",
        "b AS tconst_b",
        "int(shared) AS shared_people",
        "jaccard AS similarity",
    )


def recurring_trios(
    credits: DataFrame, titles: DataFrame, min_movies: int = 3
) -> DataFrame:
    """Return sets of three people credited together on at least ``min_movies`` movies.

    Every pair within a frequent trio is also frequent, so only frequent pairs are extended. Each
    pair is keyed by its member with fewer movies (the anchor), so only those movies are checked.
    """
    teams = _movie_teams(credits, titles)
    frequent_pairs = materialize(
        set_similarity_join(teams, "nconst", "tconst", min_movies)
    )
    a_is_anchor = F.col("size_a") <= F.col("size_b")
    partners = frequent_pairs.select(
        F.when(a_is_anchor, F.col("a")).otherwise(F.col("b")).alias("anchor"),
        F.when(a_is_anchor, F.col("b")).otherwise(F.col("a")).alias("nconst"),
    )
    anchor_movies = fan_out_join(
        teams.withColumnRenamed("nconst", "anchor"), partners, ["anchor"]
    )
    shared_movies = materialize(
        skew_join(anchor_movies, teams, ["tconst", "nconst"], "left_semi")
    )
    trio = F.sort_array(F.array("anchor", "a.nconst", "b.nconst"))
    return (
        generate_candidate_pairs(shared_movies, ["anchor", "tconst"], "nconst")
        .groupBy(
            trio[0].alias("nconst_a"),
            trio[1].alias("nconst_b"),
            trio[2].alias("nconst_c"),
        )
        .agg(F.count("*").alias("movies"))
        .filter(F.col("movies") >= min_movies)
    )


def director_favourite_performers(
    crew: DataFrame, credits: DataFrame, ratings: DataFrame, n: int = 3
) -> DataFrame:
    """Return each director's ``n`` most-cast performers and their shared titles' mean rating."""
    title_ratings = ratings.select("tconst", "averageRating")
    pair_stats = (
        skew_join(
            _candidate_pairings(crew, credits, n), title_ratings, "tconst", "left"
        )
        .filter(F.col("director") != F.col("performer"))
        .groupBy("director", "performer")
        .agg(
            F.count("*").alias("shared_titles"),
            F.avg("averageRating").alias("mean_rating"),
        )
    )
    top_performers = top_n_per_group(
        pair_stats, ["director"], [F.desc("shared_titles"), "performer"], n
    )
    return top_performers.select(
        "director", "row_num", "performer", "shared_titles", "mean_rating"
    )


def _candidate_pairings(crew: DataFrame, credits: DataFrame, n: int) -> DataFrame:
    """Return all shared titles of each director and their candidate top ``n`` performers.

    A series can have hundreds of directors and a huge cast. To limit join fan-out, each
    performer's title with the most directors is deferred, then looked up only for pairs that
    share another title. This misses pairs whose only shared title is the deferred one. Those
    pairs tie and are ranked by performer ID, so only the lowest IDs in a cast can reach the top
    ``n`` that way, and those are never deferred.
    """
    directors = title_director_pairs(crew)
    cast = materialize(
        title_performer_pairs(credits).withColumnRenamed("nconst", "performer")
    )
    director_counts = crew.select(
        "tconst", F.size(distinct_pieces("directors")).alias("size")
    )
    high_fan_out = skew_join(
        cast,
        materialize(director_counts.filter(F.col("size") > _SMALL_DIRECTOR_COUNT)),
        "tconst",
    )
    highest_fan_out = top_n_per_group(
        high_fan_out, ["performer"], [F.desc("size"), "tconst"], 1
    )
    # Keep n + 1 performers, because one of them may be the director.
    lowest_id_performers = top_n_per_group(
        high_fan_out, ["tconst"], ["performer"], n + 1
    )
    deferred_cast = materialize(
        highest_fan_out.join(lowest_id_performers, cast.columns, "left_anti").select(
            *cast.columns
        )
    )

    remaining_cast = cast.join(deferred_cast, cast.columns, "left_anti")
    pairings = materialize(fan_out_join(remaining_cast, directors, ["tconst"]))
    deferred_candidates = skew_join(
        pairings.drop("tconst"), deferred_cast, "performer"
    ).distinct()
    return pairings.unionByName(
        skew_join(deferred_candidates, directors, ["tconst", "director"], "left_semi")
    )
