"""Recommending performers to directors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.graph.pairings import (
    LARGE_TITLE_PAIRINGS_THRESHOLD,
    Pairings,
    find_pairings,
)
from screenlake.models import HOLDOUT_YEAR
from screenlake.operators.joins import skew_join, union_all
from screenlake.operators.ordered import (
    with_window_measures,
    add_global_row_number,
    position,
)
from screenlake.operators.ranking import explode_range, top_n_excluding, top_n_per_group
from screenlake.sources.schemas import ACTING_CATEGORIES
from screenlake.sources.scratch import materialize

_PAIR_KEYS = ["director", "performer"]
_ROSTER_KEYS = ["cohort", "circle"]

# Additive smoothing, so that circles a director has never cast from still get a nonzero score.
_AFFINITY_PRIOR = 0.2


def _score(affinity: Column) -> Column:
    return ((affinity + _AFFINITY_PRIOR) * F.sqrt("directors")).alias("score")


def _popularity_order() -> list[Column | str]:
    return [F.desc("directors"), "performer"]


class CastingModel:
    """Recommends performers based on a director's past casting and on performer popularity.

    Performers are grouped into circles by primary director, the one they share the most titles
    with. A director's affinity for a circle is the number of its members they have cast. A
    candidate's score is the smoothed affinity times the square root of the candidate's director
    count. A director who also acts ranks last among their own candidates.

    The top ``n`` is exact without scoring every pair: within a circle, and across all circles
    with zero affinity, candidates rank by popularity alone. Results shared by a ``Pairings``
    cohort are computed once per cohort, so ``crowd_above`` affects only performance.
    """

    def __init__(
        self,
        credits: DataFrame,
        titles: DataFrame,
        n: int = 10,
        holdout_year: int = HOLDOUT_YEAR,
        crowd_above: int = LARGE_TITLE_PAIRINGS_THRESHOLD,
    ):
        held_out = F.coalesce(F.col("startYear") >= holdout_year, F.lit(False)).alias(
            "held_out"
        )
        roles = credits.filter(
            F.col("category").isin("director", *ACTING_CATEGORIES)
        ).select("tconst", "nconst", (F.col("category") == "director").alias("directs"))
        self._jobs = materialize(
            skew_join(
                roles.dropna(), titles.select("tconst", held_out), "tconst"
            ).distinct()
        )
        self._n = n
        self._history = find_pairings(
            *self._directed_and_cast(held_out=False), crowd_above
        )
        self._performers = materialize(_with_primary_director(self._history))
        self._most_popular = materialize(self._most_popular_candidates())

    def recommend(self) -> DataFrame:
        """Return each director's top ``n`` performers among those they have not worked with."""
        affinities = self._ties()
        candidate_pool = materialize(self._open_seats(affinities))
        self_pairs = self._history.directors.join(
            self._performers, F.expr("director = performer")
        )
        candidate_dfs = [
            self._most_popular.select(*_PAIR_KEYS, _score(F.lit(0))),
            self._from_own_circles(affinities, candidate_pool),
            self._from_cohorts_circles(candidate_pool),
            self_pairs.select(*_PAIR_KEYS, F.lit(0.0).alias("score")),
        ]
        scored = (
            union_all(candidate_dfs)
            .groupBy(*_PAIR_KEYS)
            .agg(F.max("score").alias("score"))
        )
        top_n = top_n_per_group(
            scored, ["director"], [F.desc("score"), "performer"], self._n
        )
        return top_n.select("director", "row_num", "performer")

    def hits(self, recommendations: DataFrame) -> DataFrame:
        """Return one row with the holdout hit counts of the model and the popularity baseline."""
        directed, cast = self._directed_and_cast(held_out=True)
        predictions = recommendations.select(
            *_PAIR_KEYS, F.lit(True).alias("ours")
        ).union(self._most_popular.select(*_PAIR_KEYS, F.lit(False)))
        matched = skew_join(directed, predictions, "director").join(
            cast, cast.columns, "left_semi"
        )
        return (
            matched.select(predictions.columns)
            .distinct()
            .selectExpr(
                "count_if(ours) AS model_hits", "count_if(NOT ours) AS baseline_hits"
            )
        )

    def _directed_and_cast(self, held_out: bool) -> tuple[DataFrame, DataFrame]:
        roles = self._jobs.filter(F.col("held_out") == held_out)
        return (
            roles.filter("directs").selectExpr("tconst", "nconst AS director"),
            roles.filter("NOT directs").selectExpr("tconst", "nconst AS performer"),
        )

    def _ties(self) -> DataFrame:
        """Compute each director's ``own`` affinity per circle, excluding cohort-level pairings."""
        only_listed = self._history.listed.filter("NOT also_implied")
        pairs = skew_join(only_listed, self._performers, "performer")
        return materialize(
            pairs.groupBy("director", *_ROSTER_KEYS).agg(F.count("*").alias("own"))
        )

    def _open_seats(self, affinities: DataFrame) -> DataFrame:
        """Rank the most popular candidates per cohort and previously cast circle.

        Performers already paired with the whole cohort are excluded. Enough are kept to leave
        ``n`` for each director. ``shared`` is the cohort-level affinity.
        """
        cohort_pairs = skew_join(self._history.implied, self._performers, "performer")
        exclusion_counts = (
            affinities.select(*_ROSTER_KEYS, "own", F.lit(0).alias("shared"))
            .union(cohort_pairs.select(*_ROSTER_KEYS, F.lit(0), F.lit(1)))
            .groupBy(*_ROSTER_KEYS)
            .agg(F.max("own").alias("own"), F.sum("shared").alias("shared"))
        )
        ranked = with_window_measures(
            self._performers, ["circle"], _popularity_order(), place=position()
        )
        ranks = explode_range(
            exclusion_counts, F.expr("own + shared + 1") + self._n, "place"
        )
        eligible = skew_join(ranks, ranked, ["circle", "place"]).join(
            self._history.implied, ["cohort", "performer"], "left_anti"
        )
        candidates = materialize(eligible.drop("own", "place"))
        return with_window_measures(
            candidates, _ROSTER_KEYS, _popularity_order(), seat=position()
        )

    def _from_own_circles(
        self, affinities: DataFrame, candidate_pool: DataFrame
    ) -> DataFrame:
        ranks = explode_range(affinities, F.col("own") + self._n + 1, "seat")
        return (
            skew_join(ranks, candidate_pool, [*_ROSTER_KEYS, "seat"])
            .filter("director <> performer")
            .join(self._history.listed, _PAIR_KEYS, "left_anti")
            .select(*_PAIR_KEYS, _score(F.col("own") + F.col("shared")))
        )

    def _from_cohorts_circles(self, candidate_pool: DataFrame) -> DataFrame:
        scored = candidate_pool.filter("shared > 0").select(
            "cohort", "performer", _score(F.col("shared"))
        )
        top_n = self._first_unknown(scored, [F.desc("score"), "performer"])
        return top_n.select(*_PAIR_KEYS, "score")

    def _most_popular_candidates(self) -> DataFrame:
        """Rank by popularity, excluding existing pairings per cohort and then per director."""
        ranked = add_global_row_number(
            self._performers.drop("circle"), _popularity_order()
        )
        cohorts = self._history.directors.groupBy("cohort").agg(
            F.max("performers").alias("known")
        )
        ranks = explode_range(cohorts, F.col("known") + self._n + 1, "position")
        eligible = skew_join(ranks, ranked, "position").join(
            self._history.implied, ["cohort", "performer"], "left_anti"
        )
        return self._first_unknown(
            eligible.drop("known", "position"), _popularity_order()
        )

    def _first_unknown(
        self, candidates: DataFrame, order: list[Column | str]
    ) -> DataFrame:
        """Return each director's top ``n`` cohort candidates, excluding those already cast."""
        ranked = with_window_measures(
            candidates, ["cohort"], order, position=position()
        )
        directors = self._history.directors.select("director", "cohort")
        existing_pairs = self._history.listed.filter("director <> performer")
        exclusions = existing_pairs.select(*directors.columns, "performer").union(
            directors.select("*", "director")
        )
        return top_n_excluding(directors, exclusions, ranked, self._n)


def _with_primary_director(history: Pairings) -> DataFrame:
    """Add each performer's primary director, chosen by shared titles, performer count, then ID."""
    # Keep two directors per cohort, since one of them may be the performer.
    top_directors = top_n_per_group(
        history.directors, ["cohort"], [F.desc("performers"), F.desc("director")], 2
    )
    candidate_dfs = [
        skew_join(history.listed, history.directors.drop("cohort"), "director"),
        skew_join(history.implied, top_directors, "cohort").withColumnRenamed(
            "crowds", "titles"
        ),
    ]
    primary_directors = (
        union_all(
            df.select(*_PAIR_KEYS, "titles", "performers") for df in candidate_dfs
        )
        .filter("director <> performer")
        .groupBy("performer")
        .agg(
            F.max(F.struct("titles", "performers", "director"))["director"].alias(
                "circle"
            )
        )
    )
    return history.performers.join(primary_directors, "performer")
