"""Test each CLI command against the synthetic sample dump."""

import pyarrow.parquet as pq
import pytest

from screenlake import cli
from screenlake.sources.schemas import ALIASES
from tests import sample_dump
from tests.catalogs import arrow_table, write_tsv


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(*args, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


@pytest.fixture
def dump(tmp_path):
    return sample_dump.write_dump(tmp_path / "dump")


def read_csv_text(directory) -> str:
    return "".join(file.read_text() for file in sorted(directory.glob("*.csv")))


def test_list_describes_every_query(run):
    assert len(run("list").splitlines()) == len(cli.QUERIES)


def test_reports_writes_plain_csv(run, dump, tmp_path):
    run(
        "reports", dump, tmp_path / "out", "--only", "series_by_episodes", "--plain-csv"
    )
    assert (
        read_csv_text(tmp_path / "out" / "series_by_episodes")
        == "Evening,3\nLantern,1\n"
    )


def test_missing_file_exits_with_error_message(run, tmp_path):
    assert "name.basics.tsv.gz" in run("reports", tmp_path, tmp_path / "out", status=1)


def test_invalid_sql_exits_with_error_message(run, dump):
    assert "error: [UNRESOLVED_COLUMN" in run(
        "sql", dump, "SELECT no FROM title_crew", status=1
    )
    assert "error: [PARSE_SYNTAX_ERROR" in run("sql", dump, "SELEKT 1", status=1)


def test_convert_then_query_with_parameter(run, dump, tmp_path):
    assert "title_principals" in run("convert", dump, tmp_path / "typed")
    output_dir = tmp_path / "out"
    run(
        "query",
        "titles_in_region",
        tmp_path / "typed",
        "--set",
        "region=ua",
        "--csv",
        output_dir,
    )
    assert read_csv_text(output_dir) == "title\nLamp\n"


def test_sql_loads_only_referenced_tables(run, tmp_path):
    write_tsv(
        tmp_path / "title.basics.tsv.gz", sample_dump.FILES["title.basics.tsv.gz"]
    )
    statement = "SELECT primaryTitle FROM dated WHERE startYear < :year"
    view = "dated=SELECT * FROM title_basics"
    assert "Pebble" in run(
        "sql", tmp_path, statement, "--view", view, "--set", "year=1990"
    )


def test_build_index_then_search(run, dump, tmp_path):
    run("query", "title_search_index", dump, "--set", f"output={tmp_path / 'index'}")
    assert "t2" in run("search", tmp_path / "index", "ліхтар")


def test_intake_summarizes_rejected_lines(run, tmp_path):
    write_tsv(tmp_path / "inbox" / "a.tsv.gz", "tconst\nt1\nt1")
    assert "repeated_key" in run("intake", tmp_path / "inbox", tmp_path / "out")


def test_stream_processes_available_input_files(run, dump, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        arrow_table(ALIASES, [{"titleId": "t3", "region": "NZ"}]),
        input_dir / "1.parquet",
    )
    assert "NZ" in run(
        "stream", "adult_titles_by_region", dump, input_dir, tmp_path / "job"
    )
