"""Test that streams match a full recomputation after each batch, across restarts and replays."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from screenlake import Catalog
from screenlake.sources.schemas import ALIASES, CREDITS, RATINGS, RATING_UPDATES, TITLES
from screenlake.streaming import batches
from screenlake.streaming.activity import AttentionBursts, DailyActivity
from screenlake.streaming.alerts import RatingJumps
from screenlake.streaming.batches import (
    run_available_now,
    foreach_batch_writer,
    deduplicate_stream,
    read_file_stream,
)
from screenlake.streaming.charts import AdultRegionChart, GenreChart
from screenlake.streaming.credits import CastList
from tests.catalogs import START, arrow_table, make_edge_case_tables, typed, write_tsv
from tests.comparing import assert_rows, collect_rows

EDGE_CASE_TABLES = make_edge_case_tables()


@pytest.fixture(scope="module")
def catalog(spark, awkward_folder):
    return Catalog.open(spark, awkward_folder)


class Feed:
    """Test harness that writes input files for a streaming job and restarts it for each file."""

    def __init__(self, spark, folder, job_cls, table, *static_dfs, **options):
        self.spark = spark
        self.table = table
        self.at_rest = static_dfs
        self.inbox = folder / "inbox"
        self.folder = folder / "job"
        self.start_job = lambda: job_cls(spark, str(self.folder), **options)
        self.inbox.mkdir()

    def deliver(self, rows: list[dict]):
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(
            arrow_table(self.table, rows), self.inbox / f"{file_index}.parquet"
        )
        return self.run()

    def run(self):
        job = self.start_job()
        run_available_now(
            job.writer(
                read_file_stream(self.spark, self.inbox, self.table), *self.at_rest
            )
        )
        return job.read()

    def replay(self):
        """Replay the last batch, simulating a crash between its write and checkpoint commit."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        for file in [last_commit, *commits_dir.glob(f".{last_commit.name}.crc")]:
            file.unlink()
        return self.run()

    def check_against(self, compute_expected) -> None:
        """Stream the edge-case table in out-of-order batches, checking the result after each.

        ``compute_expected(rows)`` returns the expected output for all rows ingested so far.
        """
        for batch_index in range(3):
            result = self.deliver(EDGE_CASE_TABLES[self.table.name][batch_index::3])
            ingested_df = self.table.typed(
                self.spark.read.parquet(str(self.inbox)), ["ordering"]
            )
            expected = compute_expected(collect_rows(ingested_df))
            assert expected
            assert_rows(result, expected)
            if batch_index == 1:
                assert_rows(self.replay(), expected)


def reading(
    update_id: int, minute: float, rating: str = "5", title: str = "t1"
) -> dict:
    timestamp = START + timedelta(minutes=minute)
    return dict(
        zip(
            RATING_UPDATES.columns,
            (update_id, title, rating, "1", timestamp, timestamp),
        )
    )


def build_rating_histories(rows, only_usable: bool = True) -> dict[str, list[tuple]]:
    """Return sorted, deduplicated (event time, update ID, rating, arrival time) rows per title."""
    histories = defaultdict(list)
    for update_id, title, rating, _, observed_at, received_at in set(rows):
        if observed_at and (not only_usable or 1 <= (rating or 0) <= 10):
            histories[title].append((observed_at, update_id, rating, received_at))
    return {title: sorted(history) for title, history in histories.items()}


def test_cast_list(spark, catalog, tmp_path):
    titles = dict(collect_rows(catalog.titles().select("tconst", "primaryTitle")))
    people = dict(collect_rows(catalog.people().select("nconst", "primaryName")))

    def compute_expected(rows):
        return [
            (title, ordering, people[person], titles[title], role)
            for title, ordering, person, category, _, role in set(rows)
            if category in ("actor", "actress")
            and role
            and title in titles
            and person in people
        ]

    feed = Feed(spark, tmp_path, CastList, CREDITS, catalog.titles(), catalog.people())
    feed.check_against(compute_expected)


def test_deduplicates_across_micro_batches_of_one_run(spark, tmp_path):
    input_dir, ids_by_batch = tmp_path / "inbox", {}
    input_dir.mkdir()
    for i in range(1, 4):
        rows = [reading(0, 0)] * 500 + [reading(i, 0)]
        pq.write_table(arrow_table(RATING_UPDATES, rows), input_dir / f"{i}.parquet")

    def record_ids(batch_df, batch_id):
        ids_by_batch[batch_id] = [row.updateId for row in batch_df.collect()]

    stream_df = read_file_stream(spark, input_dir, RATING_UPDATES, maxFilesPerTrigger=1)
    run_available_now(
        foreach_batch_writer(
            deduplicate_stream(stream_df), record_ids, tmp_path / "job"
        )
    )
    assert len(ids_by_batch) == 3 and sorted(sum(ids_by_batch.values(), [])) == [
        0,
        1,
        2,
        3,
    ]


def test_adult_region_chart(spark, catalog, tmp_path):
    adult_ids = {row.tconst for row in catalog.titles().filter("isAdult = 1").collect()}

    def compute_expected(rows):
        totals = Counter(row[3] for row in rows if row[0] in adult_ids and row[3])
        return sorted(totals.items(), key=lambda entry: (-entry[1], entry[0]))[:6]

    Feed(
        spark, tmp_path, AdultRegionChart, ALIASES, catalog.titles(), k=6
    ).check_against(compute_expected)


@pytest.mark.parametrize("reserve", [0, 8])
def test_genre_chart(spark, catalog, tmp_path, reserve):
    genres = dict(collect_rows(catalog.titles().select("tconst", "genres").dropna()))
    baseline = dict(
        collect_rows(catalog.ratings().select("tconst", "averageRating").dropna())
    )

    def compute_expected(rows):
        current = baseline | {
            title: history[-1][2]
            for title, history in build_rating_histories(rows).items()
        }
        rankings = defaultdict(list)
        for title in sorted(
            current.keys() & genres, key=lambda key: (-current[key], key)
        ):
            for genre in set(genres[title].split(",")) - {"", "\\N"}:
                rankings[genre].append(
                    (genre, len(rankings[genre]) + 1, title, current[title])
                )
        return [entry for ranking in rankings.values() for entry in ranking[:3]]

    static_dfs = catalog.titles(), catalog.ratings()
    feed = Feed(
        spark, tmp_path, GenreChart, RATING_UPDATES, *static_dfs, n=3, reserve=reserve
    )
    feed.check_against(compute_expected)


def test_genre_chart_promotes_title_outside_reserve_when_top_ratings_drop(
    spark, tmp_path
):
    titles = typed(
        spark, TITLES, "tconst genres", [(f"t{n}", "Drama") for n in range(5, 10)]
    )
    ratings = typed(
        spark, RATINGS, "tconst averageRating", [(f"t{n}", f"{n}") for n in range(10)]
    )
    feed = Feed(
        spark, tmp_path, GenreChart, RATING_UPDATES, titles, ratings, n=1, reserve=1
    )
    assert_rows(feed.deliver([reading(1, 0, "n/a", "t9")]), [("Drama", 1, "t9", 9.0)])
    assert_rows(feed.deliver([reading(2, 9, "1", "t9")]), [("Drama", 1, "t8", 8.0)])
    updates = [
        reading(3, 9, "1", "t8"),
        reading(4, 9, "2", "t7"),
        reading(5, 5, "10", "t9"),
    ]
    assert_rows(feed.deliver(updates), [("Drama", 1, "t6", 6.0)])


def test_daily_activity(spark, catalog, tmp_path):
    title_types = dict(collect_rows(catalog.titles().select("tconst", "titleType")))

    def compute_expected(rows):
        groups = defaultdict(list)
        for title, history in build_rating_histories(rows).items():
            for observed_at, _, rating, received_at in history:
                is_late = received_at - observed_at > timedelta(hours=1)
                groups[observed_at.date(), title_types.get(title)].append(
                    (title, rating, is_late)
                )
        columns = {key: list(zip(*entries)) for key, entries in groups.items()}
        return [
            (
                *key,
                len(titles),
                len(set(titles)),
                sum(ratings) / len(ratings),
                sum(late_flags),
            )
            for key, (titles, ratings, late_flags) in columns.items()
        ]

    Feed(
        spark, tmp_path, DailyActivity, RATING_UPDATES, catalog.titles()
    ).check_against(compute_expected)


def test_activity_sessions(spark, tmp_path):
    def compute_expected(rows):
        expected = []
        for title, history in build_rating_histories(rows, only_usable=False).items():
            sessions = []
            for event_time, *_ in history:
                if not sessions or event_time - sessions[-1][-1] > timedelta(hours=1):
                    sessions.append([])
                sessions[-1].append(event_time)
            expected += [(title, s[0], s[-1], len(s)) for s in sessions if len(s) >= 2]
        return expected

    Feed(
        spark, tmp_path, AttentionBursts, RATING_UPDATES, min_readings=2
    ).check_against(compute_expected)


def test_late_event_merges_sessions_at_exact_gap_boundary(spark, tmp_path):
    feed = Feed(spark, tmp_path, AttentionBursts, RATING_UPDATES)
    minutes = [0, 10, 130, 190, 250.001]
    assert_rows(
        feed.deliver([reading(n, minute) for n, minute in enumerate(minutes)]), []
    )
    merged_session = ("t1", START, START + timedelta(minutes=190), 5)
    assert_rows(feed.deliver([reading(9, 70), reading(0, 0)]), [merged_session])


def test_rating_jumps(spark, tmp_path):
    def compute_expected(rows):
        return [
            (curr[1], title, curr[0], prev[2], curr[2])
            for title, history in build_rating_histories(rows).items()
            for prev, curr in pairwise(history)
            if abs(Decimal(str(curr[2])) - Decimal(str(prev[2]))) >= Decimal("0.5")
        ]

    Feed(spark, tmp_path, RatingJumps, RATING_UPDATES).check_against(compute_expected)


def test_late_event_retracts_invalidated_alert(spark, tmp_path):
    feed = Feed(spark, tmp_path, RatingJumps, RATING_UPDATES)
    alert = (2, "t1", START + timedelta(minutes=20), 3.6, 4.1)
    assert_rows(feed.deliver([reading(1, 0, "3.6"), reading(2, 20, "4.1")]), [alert])
    assert_rows(feed.deliver([reading(3, 10, "3.8")]), [])
    assert_rows(feed.deliver([reading(4, 15, "3.5")]), [(*alert[:3], 3.5, 4.1)])


def test_in_order_events_do_not_scan_batch_log(spark, tmp_path):
    feed = Feed(spark, tmp_path, RatingJumps, RATING_UPDATES)
    feed.deliver([reading(1, 0, "3.0"), reading(2, 10, "3.2")])
    log_files = list((feed.folder / "readings").glob("*/*.parquet"))
    for file in log_files:
        file.write_text("spoilt on purpose, so that reading it fails")
    alert = (3, "t1", START + timedelta(minutes=20), 3.2, 4.0)
    assert log_files
    assert_rows(
        feed.deliver([reading(3, 20, "4.0"), reading(4, 0, "9", "t2")]), [alert]
    )


def test_batch_log_reads_from_compacted_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MERGED_AT_ONCE", 2)
    log = batches.BatchLog(spark, str(tmp_path / "log"), "id bigint")
    for batch_id in [0, 1, 2, 3, 4, 4, 5, 6]:
        log.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_rows(log.read(), [(batch_id, batch_id) for batch_id in range(7)])
    assert_rows(log.read(before=3), [(batch_id, batch_id) for batch_id in range(3)])
    directories = {file.split("/")[-2] for file in log.read().inputFiles()}
    assert directories == {"0-to-3", "4-to-5", "batch=6"}


def test_stream_setup_leaves_session_config_unchanged(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    original_conf = session.conf.getAll
    foreach_batch_writer(
        read_file_stream(session, tmp_path, RATING_UPDATES), print, tmp_path / "job"
    )
    assert session.conf.getAll == original_conf


def test_tsv_stream_requires_header_to_match_schema(spark, tmp_path):
    titles = typed(spark, TITLES, "tconst isAdult", [("t1", "1")])
    job = AdultRegionChart(spark, str(tmp_path / "job"))

    def ingest_file(name: str, columns: list[str]) -> None:
        write_tsv(tmp_path / "inbox" / name, "|".join(columns) + '\nt1|1|"Open|UA')
        run_available_now(
            job.writer(
                read_file_stream(spark, tmp_path / "inbox", ALIASES, "tsv"), titles
            )
        )

    ingest_file("usual.tsv.gz", list(ALIASES.columns))
    with pytest.raises(StreamingQueryException, match="reordered.tsv.gz"):
        ingest_file("reordered.tsv.gz", sorted(ALIASES.columns))
    assert_rows(job.read(), [("UA", 1)])
