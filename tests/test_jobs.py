"""Tests for job outputs, idempotency and recovery from interruption."""

import csv
import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from screenlake import Catalog, CatalogError
from screenlake.plans import exports, intake, queries, upkeep
from screenlake.sources import versioned
from screenlake.sources.schemas import ALIASES, PEOPLE, RATINGS, RATING_UPDATES, TITLES
from screenlake.sources.versioned import VersionedTable
from tests.catalogs import START, to_records, typed, write_catalog, write_tsv
from tests.comparing import assert_rows


@pytest.fixture
def delivery(spark, tmp_path):
    # Synthetic input files, deliberately malformed.
    header = "tconst|startYear|remark"
    files = {
        "a.tsv.gz": f'{header}\nt1|19??|\nt1|1990|"open\n\n{header}\nt2',
        "b.tsv.gz": "startYear|tconst\n1991|t1\n1992|t3\n1993|t4|surplus\n1994|\\N",
        "c.tsv.gz": "titleKey\nt5",
    }
    for name, text in files.items():
        write_tsv(tmp_path / "inbox" / name, text)
    return intake.LineBatch(intake.read_lines(spark, tmp_path / "inbox"))


def test_permissive_load_keeps_all_rows_from_files_with_key_column(delivery, caplog):
    rows = [
        ("t1", None),
        ("t1", 1990),
        ("t2", None),
        ("t1", 1991),
        ("t3", 1992),
        ("t4", 1993),
    ]
    assert_rows(delivery.load().select("tconst", "startYear"), [*rows, (None, 1994)])
    assert_rows(delivery.files_without_key(), [("c.tsv.gz",)])
    delivery.warn_of_files_without_key()
    assert "c.tsv.gz" in caplog.text


def test_validation_splits_accepted_and_rejected_rows_and_is_idempotent(
    delivery, tmp_path
):
    delivery.validate(tmp_path / "out")
    result = delivery.validate(tmp_path / "out")
    accepted = result.accepted.select("tconst", "startYear", "remark")
    assert_rows(accepted, [("t1", 1990, '"open'), ("t3", 1992, None)])
    expected_reasons = [
        (2, "bad_number"),
        (6, "too_few_fields"),
        (8, "repeated_key"),
        (10, "too_many_fields"),
        (11, "missing_key"),
        (13, "no_key_column"),
    ]
    assert_rows(result.rejected.select("lineId", "reason"), expected_reasons)


def test_load_writes_list_of_files_missing_key_column(spark, awkward_folder, tmp_path):
    queries.load_title_files(spark, awkward_folder, str(tmp_path))
    assert_rows(spark.read.csv(str(tmp_path), header=True), [("file-3",), ("file-5",)])


def test_line_order_is_preserved_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    (tmp_path / "long.tsv").write_text("".join(f"line {n}\n" for n in range(1, 400)))
    expected = [(n, "long.tsv", f"line {n}") for n in range(1, 400)]
    assert_rows(intake.read_lines(spark, tmp_path), expected)


@pytest.mark.usefixtures("many_partitions")
def test_sorted_export_is_globally_ordered_across_files(spark, small_folder, tmp_path):
    (tmp_path / "part-00000-stale.csv").write_text("position\n0\n")
    row_count = queries.export_sorted_titles(spark, small_folder, str(tmp_path)).count()
    files = sorted(tmp_path.glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [int(row["position"]) for row in rows] == list(range(1, row_count + 1))


def test_character_list_parsing_and_quarantine_match_stdlib_json(
    spark, awkward_folder, tmp_path
):
    roles, malformed = set(), []
    for credit in Catalog.open(spark, awkward_folder).credits().collect():
        if credit.category in ("actor", "actress") and credit.characters is not None:
            try:
                names = json.loads(credit.characters)
            except json.JSONDecodeError:
                names = None
            if isinstance(names, list) and all(isinstance(name, str) for name in names):
                roles |= {
                    (credit.tconst, credit.nconst, name) for name in names if name
                }
            else:
                malformed.append(credit)
    assert_rows(queries.character_roles(spark, awkward_folder, str(tmp_path)), roles)
    assert_rows(spark.read.parquet(str(tmp_path / "quarantine")), malformed)


def test_search_matches_all_tokens_in_any_unicode_script(spark, tmp_path):
    titles = typed(
        spark, TITLES, "tconst primaryTitle", [("t1", "Open Road"), ("t2", "The Road")]
    )
    aliases = typed(spark, ALIASES, "titleId title", [("t1", "ΟΔΟΣ"), ("t9", "Road")])
    ratings = typed(spark, RATINGS, "tconst numVotes", [("t2", "5")])
    index = exports.build_search_index(titles, aliases, ratings, tmp_path)
    assert index.count() == 5
    assert_rows(
        exports.search_titles(index, "ROAD!"), [("t2", 5), ("t1", None)], ordered=True
    )
    assert_rows(exports.search_titles(index, "οδος road"), [("t1", None)])
    assert_rows(exports.search_titles(index, "..."), [])


def test_merge_soft_deletes_restores_and_versions_titles_across_dumps(spark, tmp_path):
    def make_dump(*rows):
        return typed(spark, TITLES, "tconst startYear", rows)

    def read_titles():
        return table.read().select("tconst", "startYear", "withdrawn", "version")

    table = VersionedTable(spark, tmp_path)
    upkeep.initialize_titles(
        table, make_dump(("same", "1990"), ("blanked", "1991"), ("gone", "1992"))
    )
    second_dump = make_dump(("same", "01990"), ("blanked", "\\N"), ("new", "1993"))
    expected = [
        ("same", 1990, False, 1),
        ("blanked", None, False, 2),
        ("new", 1993, False, 1),
    ]
    for _ in range(2):
        upkeep.initialize_titles(table, make_dump())
        upkeep.merge_title_dump(table, second_dump)
        assert_rows(read_titles(), [*expected, ("gone", 1992, True, 2)])
    upkeep.merge_title_dump(table, second_dump.union(make_dump(("gone", "1992"))))
    assert_rows(read_titles(), [*expected, ("gone", 1992, False, 3)])


@pytest.mark.parametrize("keys", [["t1", "t1"], ["t1", "\\N"]])
def test_dump_with_duplicate_or_null_key_leaves_table_unchanged(spark, tmp_path, keys):
    tables = {
        "title_basics": [{"tconst": "t1"}],
        "title_basics_next": to_records("tconst", zip(keys)),
    }
    folder = write_catalog(tmp_path, tables)
    output = str(tmp_path / "stored")
    with pytest.raises(CatalogError, match="repeats or lacks"):
        queries.merge_title_dump(spark, folder, output)
    assert_rows(
        VersionedTable(spark, output).read().select("tconst", "version"), [("t1", 1)]
    )


def test_region_totals_refresh_is_idempotent(spark, tmp_path):
    releases = [
        ("t1", "US"),
        ("t1", "US"),
        ("t1", "UA"),
        ("t2", "US"),
        ("t2", "FR"),
        ("t2", ""),
    ]
    aliases = typed(spark, ALIASES, "titleId region", releases)
    first_dump = typed(spark, TITLES, "tconst isAdult", [("t1", "1"), ("t2", "0")])
    second_dump = typed(spark, TITLES, "tconst isAdult", [("t2", "01")])
    table = VersionedTable(spark, tmp_path)
    upkeep.initialize_region_totals(table, first_dump, aliases)
    for _ in range(2):
        upkeep.refresh_region_totals(table, first_dump, second_dump, aliases)
        assert_rows(
            table.read(), [("US", 2, 1, 2, 1), ("UA", 1, 0, 1, 0), ("FR", 0, 1, 0, 1)]
        )
    upkeep.refresh_region_totals(table, second_dump, second_dump, aliases)
    assert_rows(table.read(), [("US", 1, 0, 0, 1), ("FR", 1, 0, 0, 1)])


def test_incremental_refreshes_match_full_recompute(spark, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("totals"))
    # The third refresh replays the first; the last does not start from the previous end state.
    for old, new in [(1, 2), (2, 1), (1, 2), (1, 3)]:
        tables = {
            "title_basics": to_records(
                "tconst isAdult", [(f"t{n}", "1") for n in range(old)]
            ),
            "title_basics_next": to_records(
                "tconst isAdult", [(f"t{n}", "1") for n in range(new)]
            ),
            "title_akas": to_records(
                "titleId region", [(f"t{n}", "US") for n in range(3)]
            ),
        }
        folder = write_catalog(tmp_path_factory.mktemp("dump"), tables)
        totals = queries.refresh_region_totals(spark, folder, output)
        assert_rows(totals.select("old_total", "new_total"), [(old, new)])


def test_upserting_a_week_in_two_batches_matches_a_single_batch(
    spark, tmp_path_factory
):
    output = tmp_path_factory.mktemp("ratings")
    for batch in ([(1, "84"), (2, "6.0")], [(3, "n/a"), (4, "9.0")]):
        rows = [
            (update_id, "t1", rating, "1", START, START) for update_id, rating in batch
        ]
        tables = {"rating_updates": to_records(" ".join(RATING_UPDATES.columns), rows)}
        folder = write_catalog(tmp_path_factory.mktemp("half"), tables)
        current = queries.upsert_ratings(spark, folder, str(output))
    assert_rows(current, [("t1", 9.0, 1, START)])
    assert_rows(
        spark.read.parquet(str(output / "quarantine")).select("updateId"), [(1,), (3,)]
    )


def test_upsert_writes_only_delta_rows_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PENDING_UPSERTS", 2)
    table = VersionedTable(spark, tmp_path)
    table.commit(spark.range(100).selectExpr("id", "5L AS time"), "start")
    for key, time in [(1, 9), (2, 3), (100, 1), (1, 7)]:
        table.upsert(
            spark.createDataFrame([(key, time)] * 2, ["id", "time"]), "id", ["time"], ""
        )
    counts = [
        spark.read.parquet(str(path)).count()
        for path in sorted(tmp_path.glob("version*"))
    ]
    assert counts == [100, 1, 1, 101, 1]
    assert_rows(
        VersionedTable(spark, tmp_path).read().filter("time <> 5"), [(1, 9), (100, 1)]
    )
    assert_rows(table.read(version=3).filter("time <> 5"), [(1, 9)])


@pytest.mark.usefixtures("many_partitions")
def test_skewed_title_credits_are_paginated_across_partitions(spark):
    credits = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'epic', string(id)) AS tconst",
        "int(id) AS ordering",
        "'n1' AS nconst",
        "'actor' AS category",
    )
    pages = exports.paginate_title_credits(
        credits, credits, typed(spark, PEOPLE, "", []), 300
    )
    rows = (
        pages.withColumn("task", F.spark_partition_id())
        .filter("tconst = 'epic'")
        .collect()
    )
    rows.sort(key=lambda row: row.page)
    assert [len(row.credits) for row in rows] == [300] * 33 + [100]
    assert [credit.ordering for row in rows for credit in row.credits] == list(
        range(0, 30_000, 3)
    )
    assert len({row.task for row in rows}) > 4


class FailOnThirdVersion(VersionedTable):
    def upsert(self, *args):
        if len(self.labels()) == 2:
            raise InterruptedError
        super().upsert(*args)


def test_upserts_resume_after_failure_and_ignore_stale_updates(spark, tmp_path):
    def day(n):
        return START + timedelta(days=n)

    def make_updates(rows):
        return typed(spark, RATING_UPDATES, " ".join(RATING_UPDATES.columns), rows)

    rows = [
        (1, "t1", "6.0", "10", day(1), day(1)),
        (3, "t1", "7.0", "\\N", day(8), day(8)),
        (2, "t1", "8.0", "30", day(8), day(15)),
        (4, "t1", "84", "40", day(16), day(16)),
        (5, "t3", "5.0", "50", None, day(2)),
    ]
    table = VersionedTable(spark, tmp_path / "ratings")
    quarantine = tmp_path / "quarantine"
    dump = typed(spark, RATINGS, "tconst numVotes", [("t1", "1"), ("t2", "2")])
    upkeep.initialize_ratings(table, dump)
    with pytest.raises(InterruptedError):
        upkeep.upsert_weekly(
            FailOnThirdVersion(spark, table.path), make_updates(rows), quarantine
        )
    assert_rows(table.read().select("tconst", "numVotes"), [("t1", 10), ("t2", 2)])

    assert len(upkeep.upsert_weekly(table, make_updates(rows), quarantine)) == 2
    assert upkeep.upsert_weekly(table, make_updates(rows), quarantine) == []
    extended_rows = [*rows, (6, "t4", "4.0", "60", day(17), day(17))]
    assert (
        len(upkeep.upsert_weekly(table, make_updates(extended_rows), quarantine)) == 1
    )
    current = table.read().select("tconst", "averageRating", "numVotes")
    assert_rows(current, [("t1", 7.0, None), ("t2", None, 2), ("t4", 4.0, 60)])
    quarantined = spark.read.parquet(str(quarantine)).select("updateId", "reason")
    assert_rows(quarantined, [(4, "rating_out_of_range"), (5, "no_time")])
