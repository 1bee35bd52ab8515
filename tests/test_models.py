"""Check that models beat naive baselines on held-out titles without data leakage."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenlake import Catalog
from screenlake.models import genres, queries, ratings, runtimes, segments
from screenlake.models.casting import CastingModel
from screenlake.sources.schemas import ALIASES, CREDITS, EPISODES, RATINGS, TITLES
from screenlake.sources.scratch import materialize
from tests.catalogs import make_studio_tables, typed, write_catalog
from tests.comparing import assert_rows, collect_rows


@pytest.fixture(scope="module", params=["studios", "medium"])
def catalog(request, spark, medium_folder, tmp_path_factory):
    if request.param == "medium":
        return Catalog.open(spark, medium_folder)
    return Catalog.open(
        spark, write_catalog(tmp_path_factory.mktemp("studios"), make_studio_tables())
    )


def replace_held_out_values(df, column: str, has_label_expr: str, value):
    held_out = F.expr(f"startYear >= 2015 AND {has_label_expr}")
    return df.withColumn(column, F.when(held_out, value).otherwise(F.col(column)))


def test_rating_predictions_beat_baseline_without_leakage(catalog):
    titles = catalog.titles()
    ratings_df = catalog.ratings()
    credits = catalog.credits()
    predicted = ratings.predict_title_ratings(titles, ratings_df, credits)
    pdf = predicted.join(ratings_df, "tconst", "left").toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    rmse = sqrt(((test.predicted_rating - test.averageRating) ** 2).mean())
    baseline = sqrt(((train.averageRating.mean() - test.averageRating) ** 2).mean())
    assert len(pdf) == titles.count() and pdf.predicted_rating.between(1, 10).all()
    assert rmse < 0.9 * baseline
    assert_rows(
        ratings.rating_errors(predicted, ratings_df), [(len(test), rmse, baseline)]
    )

    with_year = ratings_df.join(titles.select("tconst", "startYear"), "tconst")
    altered = replace_held_out_values(
        with_year, "averageRating", "averageRating BETWEEN 1 AND 10", 1.0
    )
    altered_predictions = ratings.predict_title_ratings(
        titles, altered.drop("startYear"), credits
    )
    assert_rows(altered_predictions, collect_rows(predicted))


def test_genre_predictions_beat_baseline_without_leakage(catalog):
    titles = catalog.titles()
    credits = catalog.credits()
    predicted = genres.predict_title_genres(titles, credits)
    rows = predicted.join(titles, "tconst").collect()
    test = [
        (row.predicted_genre, row.genres.split(","))
        for row in rows
        if row.split == "test"
    ]
    counts = Counter(
        g for row in rows if row.split == "train" for g in set(row.genres.split(","))
    )
    hit_rate = sum(prediction in labels for prediction, labels in test) / len(test)
    baseline = sum(counts.most_common(1)[0][0] in labels for _, labels in test) / len(
        test
    )
    assert len(rows) == titles.count() and all(
        row.predicted_genre in counts for row in rows
    )
    assert hit_rate > baseline + 0.2
    assert_rows(
        genres.genre_hit_rates(predicted, titles), [(len(test), hit_rate, baseline)]
    )

    altered = replace_held_out_values(
        titles, "genres", "genres RLIKE '[a-z]'", "Unheard-of"
    )
    assert_rows(
        genres.predict_title_genres(altered, credits), [row[:3] for row in rows]
    )


def test_runtime_imputation_beats_baseline_without_leakage(catalog):
    titles = catalog.titles()
    episodes = catalog.episodes()
    imputed = runtimes.impute_runtimes(titles, episodes)
    pdf = imputed.join(titles, "tconst").toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    error = np.log(test.estimated_minutes / test.runtimeMinutes).abs().mean()
    baseline = np.log(train.runtimeMinutes.median() / test.runtimeMinutes).abs().mean()
    assert len(pdf) == titles.count() and (pdf.estimated_minutes > 0).all()
    assert error < 0.5 * baseline
    assert_rows(
        runtimes.runtime_errors(imputed, titles), [(len(test), error, baseline)]
    )

    altered = replace_held_out_values(
        titles, "runtimeMinutes", "runtimeMinutes > 0", 9999
    )
    assert_rows(runtimes.impute_runtimes(altered, episodes), collect_rows(imputed))


@pytest.mark.parametrize(
    ("year", "split", "guesses"),
    [("\\N", "train", (7.0, "Drama", 90.0)), ("2015", "test", (None, None, None))],
)
def test_models_handle_one_or_zero_training_titles(spark, year, split, guesses):
    rows = [("t1", year, "90", "Drama"), ("t2", "1990", "-5", ",\\N")]
    titles = typed(spark, TITLES, "tconst startYear runtimeMinutes genres", rows)
    ratings_df = typed(
        spark, RATINGS, "tconst averageRating", [("t1", "7"), ("t2", "84")]
    )
    credits = typed(spark, CREDITS, "", [])
    episodes = typed(spark, EPISODES, "", [])
    results = {
        "unrated": ratings.predict_title_ratings(titles, ratings_df, credits),
        "unlabelled": genres.predict_title_genres(titles, credits),
        "missing": runtimes.impute_runtimes(titles, episodes),
    }
    for (unlabelled_split, result), expected in zip(results.items(), guesses):
        assert_rows(
            result, [("t1", split, expected), ("t2", unlabelled_split, expected)]
        )


def test_career_features_count_distinct_titles(spark):
    rows = [
        ("t1", "n1", "actor"),
        ("t1", "n1", "writer"),
        ("t2", "n1", ""),
        ("t9", "n2", "actor"),
    ]
    credits = typed(spark, CREDITS, "tconst nconst category", rows)
    titles = typed(spark, TITLES, "tconst titleType", [("t1", "movie"), ("t2", "\\N")])
    expected = [("n1", 2, np.log(2), 0.5, 0.5, 0.0, 0)]
    assert_rows(segments.career_segments(credits, titles), expected)


def test_career_clusters_are_compact_and_converged(catalog):
    segmented = segments.career_segments(catalog.credits(), catalog.titles())
    people = segmented.toPandas()
    features = people[segments.FEATURES]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(people.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(8))
    assert (
        sq_distances[people.index, people.segment].sum()
        <= 0.3 * (scaled**2).sum().sum()
    )
    assert (sq_distances.argmin(axis=1) == people.segment).mean() >= 0.98
    sizes = segments.segment_profiles(segmented).select("segment", "people")
    assert_rows(sizes, Counter(people.segment).items())


def collect_teams(catalog, held_out: bool) -> list[tuple[set, set]]:
    """Return (directors, cast) for each title in the held-out or training split."""
    credited = defaultdict(set)
    for credit in catalog.credits().collect():
        credited[credit.tconst, credit.category].add(credit.nconst)
    return [
        (
            credited[title, "director"],
            credited[title, "actor"] | credited[title, "actress"],
        )
        for title, year in collect_rows(catalog.titles().select("tconst", "startYear"))
        if ((year or 0) >= 2015) == held_out
    ]


def count_director_cast_pairs(teams) -> Counter:
    return Counter(
        (d, p) for directors, cast in teams for d in directors for p in cast - {d}
    )


@pytest.mark.parametrize("crowd_above", [10_000, 20, 3])
def test_recommendations_match_brute_force_ranking(spark, awkward_folder, crowd_above):
    catalog = Catalog.open(spark, awkward_folder)
    teams = collect_teams(catalog, held_out=False)
    assert any(min(len(d), len(c)) > 1 and len(d) * len(c) > 20 for d, c in teams)
    train = count_director_cast_pairs(teams)
    degree = Counter(d for d, _ in train)
    popularity = Counter(p for _, p in train)
    cluster = {
        p: d
        for d, p in sorted(train, key=lambda pair: (train[pair], degree[pair[0]], pair))
    }
    observed_pairs = {
        (d, p) for directors, cast in teams for d in directors for p in cast
    }
    affinity = Counter((d, cluster.get(p)) for d, p in observed_pairs)
    expected = []
    for d in degree:
        scores = {
            p: (affinity[d, cluster[p]] + 0.2) * sqrt(popularity[p]) * (p != d)
            for p in popularity
            if (d, p) not in train
        }
        top_candidates = sorted(scores, key=lambda p: (-scores[p], p))[:10]
        expected += [(d, rank, p) for rank, p in enumerate(top_candidates, 1)]
    model = CastingModel(catalog.credits(), catalog.titles(), crowd_above=crowd_above)
    assert_rows(model.recommend(), expected)


def test_director_ranks_last_in_own_recommendations(spark):
    rows = [("t1", "d", "director"), ("t1", "a", "actor"), ("t2", "e", "director")]
    rows += [("t2", "d", "actor"), ("t2", "z", "actor")]
    credits = typed(spark, CREDITS, "tconst nconst category", rows)
    model = CastingModel(credits, typed(spark, TITLES, "tconst", [("t1",), ("t2",)]))
    assert_rows(model.recommend(), [("d", 1, "z"), ("d", 2, "d"), ("e", 1, "a")])


def test_recommendations_beat_popularity_baseline(catalog):
    train, test = (
        count_director_cast_pairs(collect_teams(catalog, held_out))
        for held_out in (False, True)
    )
    popularity = Counter(p for _, p in train)
    popularity_ranking = sorted(popularity, key=lambda p: (-popularity[p], p))
    baseline = sum(
        (d, p) in test
        for d in {d for d, _ in train}
        for p in [p for p in popularity_ranking if p != d and (d, p) not in train][:10]
    )
    model = CastingModel(catalog.credits(), catalog.titles())
    recommendations = model.recommend()
    hits = sum((d, p) in test for d, _, p in collect_rows(recommendations))
    assert hits >= 3 * baseline > 0
    assert_rows(model.hits(recommendations), [(hits, baseline)])


def test_each_model_writes_and_prints_its_report(spark, small_folder, tmp_path, capsys):
    # Map each query to a column of its report and the expected row count.
    reports = {
        queries.predict_title_ratings: ("baseline", 1),
        queries.predict_title_genres: ("baseline", 1),
        queries.impute_runtimes: ("baseline_error", 1),
        queries.recommend_cast: ("baseline_hits", 1),
        queries.career_segments: ("people", 8),
    }
    with ThreadPoolExecutor(5) as pool:
        list(
            pool.map(
                lambda fn: fn(spark, small_folder, str(tmp_path / fn.__name__)), reports
            )
        )
    assert capsys.readouterr().out.count("Report on") == 5
    for query, (column, row_count) in reports.items():
        metrics = (
            spark.read.parquet(str(tmp_path / query.__name__))
            .toPandas()
            .filter(like=column)
        )
        assert metrics.shape == (row_count, 1) and (metrics >= 0).all(axis=None)
