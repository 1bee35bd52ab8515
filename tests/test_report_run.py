"""End-to-end tests from dump files to report output, checked against hand-computed results."""

import csv
from pathlib import Path

import pytest

from screenlake import Catalog, CatalogError
from screenlake.analyses import standard
from screenlake.analyses.views import run_sql
from screenlake.plans import conversion
from screenlake.plans.report_run import DEFAULT_REPORTS, REPORTS, run_reports
from screenlake.registry import QUERIES
from screenlake.sources.files import data_files
from screenlake.sources.schemas import CREW, RATINGS, TITLES
from screenlake.sources.sinks import LOSSLESS_CSV, CsvFormat
from tests import sample_dump
from tests.catalogs import write_tsv
from tests.comparing import assert_rows


@pytest.fixture
def dump(tmp_path):
    return sample_dump.write_dump(tmp_path / "the dump")


def read_csv_rows(directory: str) -> list[list[str]]:
    files = sorted(Path(directory).glob("*.csv"))
    return [
        row
        for file in files
        for row in list(csv.reader(file.read_text().splitlines()))[1:]
    ]


def test_full_run_writes_reports_prints_previews_and_registers_views(
    spark, dump, tmp_path, capsys
):
    stale_file = tmp_path / "out" / "cast_roles" / "part-stale.csv"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("a,b,c\nleft,from,before\n")

    reports = run_reports(spark, dump, tmp_path / "out")

    assert [report.name for report in reports] == list(DEFAULT_REPORTS)
    for report in reports:
        assert_rows(report.rows, sample_dump.REPORTS[report.name])
    assert_rows(
        spark.sql("SELECT note FROM title_crew"), [("passed through",), (None,)]
    )
    stdout = capsys.readouterr().out
    assert stdout.count("root\n") == 7 and stdout.count("Report ") == 8
    assert "averageRating: double" in stdout and "Ліхтар" in stdout


@pytest.mark.usefixtures("many_partitions")
def test_ranked_reports_preserve_order_across_part_files(spark, dump, tmp_path):
    ranked_names = [name for name in sample_dump.REPORTS if REPORTS[name].order]
    for report in run_reports(
        spark, dump, tmp_path / "out", ranked_names, preview_rows=0
    ):
        rows = sample_dump.REPORTS[report.name]
        expected = [
            ["\\N" if value is None else str(value) for value in row] for row in rows
        ]
        assert read_csv_rows(report.path) == expected


def test_selected_reports_require_only_their_own_inputs(spark, tmp_path):
    missing_files = ("title.akas.tsv.gz", "title.crew.tsv.gz", "title.episode.tsv.gz")
    dump = sample_dump.write_dump(tmp_path / "dump", without=missing_files)
    selected = ["people_born_between", "cast_roles", "top_titles_by_known_decade"]
    with pytest.raises(CatalogError, match="title.akas.tsv.gz"):
        run_reports(spark, dump, tmp_path / "out")
    assert not (tmp_path / "out").exists()

    for report in run_reports(spark, dump, tmp_path / "out", selected, preview_rows=0):
        assert_rows(report.rows, sample_dump.REPORTS[report.name])
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == sorted(
        selected
    )


def test_run_raises_on_missing_column_or_unknown_report(spark, dump, tmp_path):
    write_tsv(Path(dump, "name.basics.tsv.gz"), "nconst|primaryName\nn1|Ada Vale")
    with pytest.raises(
        CatalogError, match="name.basics.tsv.gz lacks the column.* birthYear"
    ):
        run_reports(spark, dump, tmp_path / "out")
    with pytest.raises(ValueError, match="best_of_all"):
        run_reports(spark, dump, tmp_path / "out", ["best_of_all"])


class CrashingFormat(CsvFormat):
    def write(self, df, path):
        if path.endswith(DEFAULT_REPORTS[4]):
            super().write(df.limit(1), path)
            raise InterruptedError
        super().write(df, path)


def test_interrupted_run_resumes_and_reuses_completed_reports(spark, dump, tmp_path):
    def resume(**options):
        return run_reports(
            spark, dump, tmp_path / "out", resume=True, preview_rows=0, **options
        )

    with pytest.raises(InterruptedError):
        resume(at_once=1, csv=CrashingFormat(LOSSLESS_CSV.options))
    complete = {
        file
        for name in DEFAULT_REPORTS[:4]
        for file in tmp_path.glob(f"out/{name}/*.csv")
    }

    reports = resume()
    assert [report.reused for report in reports] == [True] * 4 + [False] * 4
    assert all(file.exists() for file in complete)
    for report in reports:
        assert_rows(report.rows, sample_dump.REPORTS[report.name])

    # Changed input and corrupted output each invalidate only the affected reports.
    write_tsv(Path(dump, "title.episode.tsv.gz"), "tconst|parentTconst\ne1|t7")
    next(tmp_path.glob("out/long_titles/*.csv")).write_text("")
    rewritten = {report.name: report.rows for report in resume() if not report.reused}
    assert list(rewritten) == ["long_titles", "series_by_episodes"]
    assert_rows(rewritten["series_by_episodes"], [("Pebble", 1)])


def test_lexicographic_order_ranks_perfect_rating_last(spark, dump):
    catalog = Catalog.open(spark, dump)
    titles = catalog.titles()
    ratings = catalog.ratings()
    ranked_df = standard.top_titles_by_genre(titles, ratings, rating_order="text")
    expected = ["Lantern", "Evening", "Harbor", '"Open Road', "Harbor"]
    assert [row.primaryTitle for row in ranked_df.collect()] == expected
    with pytest.raises(ValueError, match="rating_order"):
        standard.top_titles_by_decade(titles, ratings, rating_order="votes")


def test_report_parameters(spark, dump):
    catalog = Catalog.open(spark, dump)
    titles = catalog.titles()
    people = catalog.people()
    aliases = catalog.aliases()
    assert_rows(standard.titles_in_region(aliases, "ua"), [("Lamp",)])
    assert_rows(standard.people_born_between(people, 1901, 1901), [("Di Frost",)])
    assert_rows(standard.long_titles(titles, 30, "series"), [("Evening",)])
    director_roles = standard.cast_roles(
        titles, catalog.credits(), people, ["director"]
    )
    assert_rows(director_roles, [("Di Frost", "Lantern", "Self")])
    assert_rows(standard.adult_titles_by_region(titles, aliases, k=1), [("US", 3)])
    assert_rows(
        standard.series_by_episodes(titles, catalog.episodes(), k=1), [("Evening", 3)]
    )
    assert standard.top_titles_by_decade(titles, catalog.ratings(), n=1).count() == 3


def test_run_sql_replaces_existing_views_and_binds_parameters(spark, dump):
    spark.range(1).createOrReplaceTempView("title_basics")
    spark.range(1).createOrReplaceTempView("movies")

    def query_by_title(name: str):
        views = {"movies": "SELECT * FROM title_basics WHERE titleType = 'movie'"}
        statement = "SELECT startYear + 1 FROM movies WHERE primaryTitle = :name"
        return run_sql(
            spark, Catalog.open(spark, dump), statement, {"name": name}, views, [TITLES]
        )

    assert_rows(query_by_title("Harbor"), [(1991,), (2001,)])
    assert_rows(query_by_title("x' OR 'a' = 'a"), [])


def test_conversion_casts_all_tables_and_overwrites_existing_output(
    spark, dump, tmp_path
):
    spark.range(9).write.parquet(str(tmp_path / "typed" / "title_ratings.parquet"))
    catalog = conversion.convert_dump_to_parquet(spark, dump, tmp_path / "typed")
    expected_types = {"tconst": "string", "averageRating": "double", "numVotes": "int"}
    assert dict(catalog.raw(RATINGS).dtypes) == expected_types
    totals = conversion.compute_control_totals(catalog, [RATINGS, CREW])
    assert_rows(totals, [("title_ratings", 6, 1, 25, 13), ("title_crew", 2, 4, 0, 20)])
    for name, expected in sample_dump.REPORTS.items():
        assert_rows(REPORTS[name].build(catalog), expected)


def test_only_large_gzip_files_are_repartitioned(spark, dump):
    df = Catalog.open(spark, dump).raw(TITLES)
    path = f"{dump}/title.basics.tsv.gz"
    files = data_files(spark, path)
    assert conversion.repartition_large_gzip(df, files).rdd.getNumPartitions() == 1
    assert (
        conversion.repartition_large_gzip(
            df, files, large_bytes=50
        ).rdd.getNumPartitions()
        > 1
    )


def test_text_order_report_can_be_written_alongside_default_report(
    spark, dump, tmp_path
):
    names = ["top_titles_by_genre", "top_titles_text_order"]
    _, text_report = run_reports(
        spark, str(dump), str(tmp_path / "out"), names, preview_rows=0
    )
    expected = QUERIES["top_titles_text_order"](spark, str(dump)).replace("\\N", None)
    assert_rows(text_report.rows, expected.collect())
