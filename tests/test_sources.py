"""Test readers, writers, versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from screenlake import Catalog, CatalogError
from screenlake.sources import scratch
from screenlake.sources.schemas import RATINGS
from screenlake.sources.sinks import PLAIN_CSV, overwrite_csv
from screenlake.sources.tsv import read_tsv
from screenlake.sources.versioned import VersionedTable
from tests.catalogs import write_tsv
from tests.comparing import assert_rows

# Synthetic, intentionally malformed rows.
RAGGED_TSV = r"""
    tconst|name|year
    t1|"Open Road|1990
    t2|"Closed"|\N
    t3

    t4|Long|2000|surplus
    #5|back\slash|
"""


def test_read_tsv_keeps_literal_quotes_and_ragged_rows(spark, tmp_path):
    write_tsv(tmp_path / "titles.tsv.gz", RAGGED_TSV)
    expected = [
        ("t1", '"Open Road', "1990"),
        ("t2", '"Closed"', "\\N"),
        ("t3", None, None),
        ("t4", "Long", "2000"),
        ("#5", "back\\slash", None),
    ]
    assert_rows(read_tsv(spark, tmp_path / "titles.tsv.gz"), expected)


def test_quoting_can_be_enabled(spark, tmp_path):
    write_tsv(tmp_path / "titles.tsv.gz", '"tconst"|name\nt2|"Closed"')
    assert_rows(read_tsv(spark, tmp_path, ["tconst"], quote='"'), [("t2", "Closed")])


def test_each_file_in_directory_is_parsed_with_its_own_header(spark, tmp_path):
    write_tsv(tmp_path / "a.tsv.gz", "tconst|year\nt1|1990")
    write_tsv(tmp_path / "later" / "b [2].tsv.gz", "year|a.b|tconst|year\n1991|x|t2|0")
    (tmp_path / "c.tsv").write_text("\N{BYTE ORDER MARK}tconst\tyear\r\nt3\t1992\r\n")
    (tmp_path / "empty.tsv").touch()
    (tmp_path / "_notes").write_text("not data")
    df = read_tsv(spark, tmp_path, ["tconst", "year"])
    assert df.columns == ["tconst", "year", "a.b"]
    assert_rows(df, [("t1", "1990", None), ("t2", "1991", "x"), ("t3", "1992", None)])


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    write_tsv(tmp_path / "title.ratings.tsv.gz", "tconst|averageRating\nt1|7.0")
    with pytest.raises(
        CatalogError, match="title.ratings.tsv.gz lacks the column.* numVotes"
    ):
        Catalog.from_dump(spark, tmp_path).ratings()
    with pytest.raises(CatalogError, match="title.basics.tsv.gz"):
        Catalog.from_dump(spark, tmp_path).titles()
    with pytest.raises(CatalogError, match="title_basics"):
        Catalog.open(spark, tmp_path).titles()


def test_catalog_returns_same_rows_for_all_source_types(spark, tmp_path):
    write_tsv(
        tmp_path / "title.ratings.tsv.gz", "numVotes|tconst|note\n2k|t1|\\N\n05|t2|kept"
    )
    expected = [(None, "t1", None), (5, "t2", "kept")]
    dump_catalog = Catalog.open(spark, tmp_path)
    dump_catalog.register_views([RATINGS])
    dump_catalog.ratings().write.parquet(
        str(tmp_path / "typed" / "title_ratings.parquet")
    )
    for catalog in (
        dump_catalog,
        Catalog.from_views(spark),
        Catalog.open(spark, tmp_path / "typed"),
        Catalog.from_frames({"title_ratings": dump_catalog.raw(RATINGS)}),
    ):
        assert_rows(catalog.ratings(), expected)
        assert_rows(catalog.ratings(tconst="t2"), expected[1:])


_EDGE_CASE_TEXT = st.text(',"\\ \t\r\nN#a\0Ж🎬', max_size=6) | st.text(max_size=6)
_CELLS = st.none() | _EDGE_CASE_TEXT.filter(lambda text: text != "\\N")


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_CELLS, _CELLS), min_size=40, max_size=80))
@example(
    [
        (None, None),
        ("", ""),
        (" ", '"'),
        ("a", "b"),
        ("\r\n", "\r"),
        ('""', "x" * 100_000),
    ]
)
def test_csv_round_trip_is_lossless(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string").coalesce(2)
    path = scratch.new_scratch_path(spark, "csv")
    assert_rows(overwrite_csv(df, path), rows)
    assert_rows(overwrite_csv(df.select("a"), path), [row[:1] for row in rows])


def test_plain_csv_has_no_header(spark, tmp_path):
    PLAIN_CSV.write(spark.createDataFrame([("a,b", 7.0)]).coalesce(1), tmp_path / "out")
    assert [file.read_text() for file in tmp_path.glob("out/*.csv")] == ['"a,b",7.0\n']


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(CatalogError, match="no version"):
        table.read()
    table.commit(spark.range(3), "first: a/b")
    with pytest.raises(PySparkException, match="midway"):
        table.commit(
            table.read().selectExpr("if(id < 2, id, raise_error('midway')) AS id"),
            "bad",
        )
    assert_rows(table.read(), [(0,), (1,), (2,)])

    reopened = VersionedTable(spark, tmp_path)
    reopened.commit(reopened.read().filter("id > 1"), "second")
    assert table.labels() == ["first: a/b", "second"]
    assert_rows(table.read(), [(2,)])
    assert table.read(version=1).count() == 3


def test_add_once_is_idempotent_per_label(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    df = spark.createDataFrame([("a", 1), (None, 2), ("a", 3)], "key string, n bigint")
    for label in ("monday", "tuesday", "monday"):
        table.add_once(df, ["key"], label)
    assert_rows(table.read(), [("a", 8), (None, 4)])


def test_scratch_table_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    other_df = scratch.materialize(spark.range(2))
    table = scratch.ScratchTable(spark.range(5), top=F.max("id"))
    data_file = Path(table.rows.inputFiles()[0].removeprefix("file://"))
    assert (table.count, table.measured) == (5, {"top": 4})
    assert data_file.is_relative_to(checkpoint_dir)
    table.discard()
    assert not data_file.exists()
    assert other_df.count() == 2


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
