"""Test queries against hand-computed results on a small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from screenlake.registry import QUERIES
from tests.catalogs import START, to_records, write_catalog
from tests.comparing import assert_rows


def day(offset: float):
    return START + timedelta(days=offset)


TABLES = {
    "title_basics": to_records(
        "tconst titleType primaryTitle isAdult startYear endYear runtimeMinutes genres",
        [
            ("m1", "movie", "Harbor", "0", "1990", "\\N", "90", "Drama,Drama,Comedy"),
            ("m2", "movie", "Lantern", "01", "1999", "", "100", "Drama"),
            ("m3", "movie ", "Pebble", "1", "19??", None, "80", "Comedy"),
            ("s1", "tvSeries", "Road", "0", "2000", "2009", "\\N", "Comedy"),
            ("e1", "tvEpisode", "Pilot", "0", "2000", None, "20", "Comedy"),
            ("e2", "tvEpisode", "", "0", "2001", None, "25", "Western"),
        ],
    ),
    "title_ratings": to_records(
        "tconst averageRating numVotes",
        [
            ("m1", "8.0", "100"),
            ("m2", "6.0", "300"),
            ("e1", "9.0", "100"),
            ("e2", "9.0", "101"),
            ("absent", "7,5", "5"),
        ],
    ),
    "name_basics": to_records(
        "nconst primaryName birthYear deathYear",
        [
            ("n1", "Ada", "1900", "1980"),
            ("n2", "Bo", "1950", "\\N"),
            ("n3", "Cy", "", ""),
        ],
    ),
    "title_principals": to_records(
        "tconst ordering nconst category characters",
        [
            ("m1", "10", "n1", "writer", "\\N"),
            ("m1", "2", "n1", "actress", '["Cook"]'),
            ("m1", "2", "n1", "actress", '["Cook"]'),
            ("m2", "1", "n1", "writer", None),
            ("m3", "1", "n2", "writer", ""),
            ("m3", "x", "n2", "director", None),
            ("e1", "1", "n9", "Actor", None),
            ("absent", "1", "n3", "actor", None),
        ],
    ),
    "title_akas": to_records(
        "titleId title region language isOriginalTitle",
        [
            ("m1", "Гавань", "UA", "uk", "0"),
            ("m1", "Harbour", "GB", "\\N", "0"),
            ("m1", "Port", "GB", "", "0"),
            ("m2", "Lamp", "GB", None, "0"),
            ("m2", "Lantern", "\\N", None, "1"),
        ],
    ),
    "title_episode": to_records(
        "tconst parentTconst seasonNumber episodeNumber",
        [("e1", "s1", "1", "1"), ("e2", "s1", "2", "1")],
    ),
    "title_crew": to_records(
        "tconst directors writers", [("m3", "n2", "\\N"), ("absent", "n1", "")]
    ),
    "rating_updates": to_records(
        "updateId tconst averageRating numVotes observedAt",
        [
            (1, "m1", "8.0", "150", day(0)),
            (1, "m1", "8.0", "150", day(0)),
            (2, "m1", "8.0", "160", day(1)),
            (4, "m1", "7.0", "165", day(7)),
            (3, "m1", "5.0", "900", day(7)),
            (5, "m2", "84", "310", day(2)),
            (6, "m2", "6.5", "400", day(8)),
            (7, "m3", "5.0", "7", None),
        ],
    ),
}

ADA_CREDITS = [(2, "n1", "actress", "Ada"), (10, "n1", "writer", "Ada")]
BO_CREDITS = [(1, "n2", "writer", "Bo"), (None, "n2", "director", "Bo")]
EXPECTED_RESULTS = {
    "lifespans": [("n1", "Ada", 80), ("n2", "Bo", None), ("n3", "Cy", None)],
    "long_running_titles": [("s1", "Road", 10)],
    "adult_titles_of_type": [("m2", "Lantern")],
    "titles_released_between": [("m1", "Harbor", 1990), ("m2", "Lantern", 1999)],
    "little_known_gems": [("e1", 9.0, 100)],
    "acting_credits": [
        ("m1", "n1", "actress"),
        ("m1", "n1", "actress"),
        ("absent", "n3", "actor"),
    ],
    "regional_aliases": [
        ("m1", "Гавань", "UA"),
        ("m1", "Harbour", "GB"),
        ("m1", "Port", "GB"),
        ("m2", "Lamp", "GB"),
    ],
    "titles_with_a_decade": [
        *((key, "1990 - 1999") for key in ("m1", "m2")),
        *((key, "2000 - 2009") for key in ("s1", "e1", "e2")),
    ],
    "series_openers": [("e1", "s1")],
    "original_names": [("m2", "Lantern")],
    "rated_titles": [
        ("m1", "movie", "Harbor", 1990, 8.0, 100),
        ("m2", "movie", "Lantern", 1999, 6.0, 300),
        ("e1", "tvEpisode", "Pilot", 2000, 9.0, 100),
        ("e2", "tvEpisode", None, 2001, 9.0, 101),
    ],
    "episodes_with_series": [("e1", "Road", 1, 1), ("e2", "Road", 2, 1)],
    "titles_with_crew": [("m3", "Pebble", "n2", None)],
    "named_credits": [
        *[("Ada", "actress", "Harbor")] * 2,
        ("Ada", "writer", "Harbor"),
        ("Ada", "writer", "Lantern"),
        ("Bo", "writer", "Pebble"),
        ("Bo", "director", "Pebble"),
    ],
    "region_languages": [("UA", "uk"), ("GB", None), (None, None)],
    "credits_by_category": [
        ("writer", 3, 0),
        ("actress", 2, 2),
        ("director", 1, 0),
        ("Actor", 1, 0),
        ("actor", 1, 0),
    ],
    # Ada's title with three credits counts once, Bo's category tie is broken alphabetically,
    # and Cy's title has no match in title_basics.
    "person_careers": [
        ("n1", "Ada", 2, 1990, 1999, 7.0, "writer"),
        ("n2", "Bo", 1, None, None, None, "director"),
        ("n3", "Cy", 0, None, None, None, None),
    ],
    "genre_trends": [
        (1990, "Drama", 2, 1.0, 6.5),
        (1990, "Comedy", 1, 0.5, 8.0),
        (2000, "Comedy", 2, 2 / 3, 9.0),
        (2000, "Western", 1, 1 / 3, 9.0),
    ],
    "region_profiles": [("GB", 3, 2, 2 / 6, 1, 1, 7.0), ("UA", 1, 1, 1 / 6, 0, 0, 8.0)],
    "series_summary": [("s1", "Road", 2, 2, 2000, 2001, 45, "e1")],
    # Votes count even if the rating is invalid. First-week deltas use the dump as the baseline.
    "weekly_trending_titles": [
        (date(2025, 1, 6), 1, "m1", 60, None),
        (date(2025, 1, 6), 2, "m2", 10, None),
        (date(2025, 1, 13), 1, "m2", 90, 2),
        (date(2025, 1, 13), 2, "m1", 5, 1),
    ],
    "rating_history": [
        ("m1", day(0), day(7), 8.0, 2),
        ("m1", day(7), None, 7.0, 1),
        ("m2", day(8), None, 6.5, 1),
    ],
    "title_records": [
        ("m1", "Harbor", 1990, 8.0, None, ["GB", "UA"], ADA_CREDITS),
        ("m2", "Lantern", 1999, 6.0, None, ["GB"], [(1, "n1", "writer", "Ada")]),
        ("m3", "Pebble", None, None, None, [], BO_CREDITS),
        ("s1", "Road", 2000, None, None, [], []),
        ("e1", "Pilot", 2000, 9.0, "Road", [], [(1, "n9", "Actor", None)]),
        ("e2", None, 2001, 9.0, "Road", [], []),
    ],
    "sql_over_views": [("n1", "Ada", 2, 1990)],
}


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory):
    catalog_dir = write_catalog(tmp_path_factory.mktemp("worked"), TABLES)

    def check_query(name: str) -> None:
        assert_rows(QUERIES[name](spark, catalog_dir), EXPECTED_RESULTS[name])

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(comparisons, name):
    comparisons[name].result()
