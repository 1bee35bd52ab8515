"""Tests for full-catalog rewrite jobs and batch search on small synthetic datasets."""

import pytest

from screenlake import Catalog
from screenlake.plans import queries
from screenlake.plans.report_run import run_reports
from screenlake.plans.warehouse import StarSchema
from tests.catalogs import to_records, write_catalog, write_tsv
from tests.comparing import assert_rows, collect_rows


@pytest.fixture
def catalog_of(tmp_path_factory):
    def write_tables(**tables) -> str:
        records = {
            name: to_records(columns, rows) for name, (columns, *rows) in tables.items()
        }
        return write_catalog(tmp_path_factory.mktemp("catalog"), records)

    return write_tables


def test_adult_title_removal_cascades_and_output_supports_reports(
    spark, catalog_of, tmp_path
):
    episode_chain = [(f"e{depth + 1}", f"e{depth}") for depth in range(6)]
    folder = catalog_of(
        title_basics=["tconst isAdult", ("e0", " 01"), ("t1", "1.0")],
        title_episode=[
            "tconst parentTconst",
            *episode_chain,
            ("e0", "e6"),
            ("loop", "loop"),
        ],
        title_principals=["tconst nconst", ("e6", "n1"), ("e0", "n2")],
        title_crew=[
            "tconst directors writers",
            ("t1", "", "n2, n1"),
            ("e3", "n4", None),
        ],
        name_basics=[
            "nconst primaryName birthYear knownForTitles",
            ("n1", "Gone", "1850", "t1"),
            ("n2", '"Tab\there', "1850", "e5,t1,, e5,t1"),
            ("n3", "Uncredited", "19??", "e0"),
            ("n4", "Gone too", None, None),
        ],
    )
    write_tsv(tmp_path / "dump" / "title.akas.tsv.gz" / "stale.gz", "titleId\nt9")
    lines = queries.publish_dump_without_adult_titles(
        spark, folder, str(tmp_path / "dump")
    )
    expected = [
        ("title_basics", "t1|-|-|-|1.0|-|-|-|-"),
        ("title_episode", "loop|loop|-|-"),
        ("title_crew", "t1|-|n2, n1"),
        ("name_basics", 'n2|"Tab here|1850|-|-|t1,, e5,t1'),
        ("name_basics", "n3|Uncredited|19??|-|-|-"),
    ]
    assert_rows(
        lines,
        [(t, line.replace("|", "\t").replace("-", "\\N")) for t, line in expected],
    )
    names = ["people_born_between"]
    output = str(tmp_path / "reports")
    (report,) = run_reports(
        spark, str(tmp_path / "dump"), output, names, preview_rows=0
    )
    assert_rows(report.rows, [('"Tab here',)])


def test_consolidation_merges_duplicate_titles_and_related_records(
    spark, catalog_of, tmp_path
):
    folder = catalog_of(
        title_basics=[
            "tconst titleType primaryTitle startYear",
            ("t1", "tvSeries", "Road", "1990"),
            ("t2", "tvSeries", " ROAD", "1990"),
            ("t3", "movie", "Road", "1990"),
        ],
        title_ratings=[
            "tconst averageRating numVotes",
            ("t1", "4", "1"),
            ("t2", "8", "3"),
        ],
        title_principals=[
            "tconst ordering nconst",
            ("t1", "1", "a"),
            ("t1", "2", "b"),
            ("t2", "1", "b"),
        ],
        title_akas=["titleId ordering title", ("t1", "1", "Weg"), ("t2", "5", "Weg")],
        title_crew=[
            "tconst directors writers",
            ("t1", "a,b", "\\N"),
            ("t2", "b,", "c"),
        ],
        title_episode=["tconst parentTconst", ("e1", "t1"), ("e2", "t2")],
        name_basics=["nconst knownForTitles", ("a", "t1,t3,\\N,t2")],
    )
    summary = queries.consolidate_catalog(spark, folder, str(tmp_path))
    assert_rows(
        summary,
        [("t2", 2, 2, 1, 3, 2, 1, 7.0, 4), ("t3", 1, 0, 0, 0, 0, 1, None, None)],
    )
    consolidated = Catalog.open(spark, str(tmp_path))
    credits = consolidated.credits().select("tconst", "ordering", "nconst")
    assert_rows(credits, [("t2", 1, "b"), ("t2", 2, "a")])
    assert_rows(consolidated.crew(), [("t2", "b,a", "c")])
    assert_rows(consolidated.people().select("knownForTitles"), [("t2,t3",)])


def test_surrogate_keys_are_stable_across_loads(spark, catalog_of, tmp_path):
    first_dump = catalog_of(
        title_basics=["tconst genres", ("t5", "Western,Drama,Drama"), ("t7", "\\N")],
        title_principals=[
            "tconst ordering nconst",
            ("t5", "01", "n5"),
            ("t5", "01", "n5"),
        ],
    )
    second_dump = catalog_of(
        title_basics=["tconst genres", ("t1", "Comedy"), ("t5", "Western")],
        name_basics=["nconst", ("n1",), ("n5",)],
        title_principals=["tconst ordering nconst", ("t5", "01", "n5")],
    )
    columns = ["ordering", "title_id", "person_id", "genres", "placeholder"]
    resolved = queries.build_star_schema(spark, first_dump, str(tmp_path))
    assert_rows(resolved.select(columns), [("01", 1, 1, ["Drama", "Western"], True)])
    for _ in range(2):
        resolved = queries.build_star_schema(spark, second_dump, str(tmp_path))
        assert_rows(resolved.select(columns), [("01", 1, 1, ["Western"], False)])
        schema = StarSchema(spark, str(tmp_path))
        titles = schema.titles.read().select("tconst", "title_id", "placeholder")
        assert_rows(titles, [("t5", 1, False), ("t7", 2, True), ("t1", 3, False)])
        assert_rows(schema.title_genres.read(), [(1, 2), (3, 3)])


def test_search_matches_tokens_across_primary_titles_and_aliases(spark, catalog_of):
    search_texts = [
        "road",
        "ROAD road",
        "οδος, the open road!",
        "the shut road",
        "open end",
        "...",
        None,
    ]
    folder = catalog_of(
        title_basics=[
            "tconst primaryTitle",
            ("t1", "The Open Road"),
            ("t2", "Road"),
            ("t3", "End"),
        ],
        title_akas=[
            "titleId title",
            ("t1", "ΟΔΟΣ"),
            ("t3", "road"),
            ("absent", "Road"),
        ],
        title_ratings=["tconst numVotes", ("t3", "0")],
        title_searches=["searchId searchText", *enumerate(search_texts)],
    )
    results = queries.search_titles(spark, folder, n=2).drop("primaryTitle", "numVotes")
    top_two = [
        (search_id, *hit, 3) for search_id in (0, 1) for hit in [(1, "t3"), (2, "t1")]
    ]
    assert sorted(collect_rows(results)) == [*top_two, (2, 1, "t1", 1)]
