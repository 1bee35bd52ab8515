import pytest
from pyspark.sql import functions as F

from screenlake.llm.lines import LineRuns, drop_common_lines, line_hashes
from tests.comparing import assert_rows
from tests.llm.corpora import make_df

LINE = "é" + "a" * 39


@pytest.mark.parametrize("batches", [1, 7])
def test_common_line_is_kept_only_in_last_document(spark, batches):
    short_line, rare_line = "é" * 39, "r" * 40
    texts = {
        1: f"{LINE}\n{short_line}\n{LINE}\n{rare_line}\n{rare_line}",
        2: f"\x0b é{'A' * 39}\r\n{short_line}\n{rare_line}",
        3: f"{short_line}\n{LINE}\n\n{rare_line}",
        4: LINE,
        5: f"{LINE.upper()}\n\xa0{LINE}\n{short_line}",
        6: f"{LINE}\n{short_line}\n{rare_line}\n{LINE}\n",
        7: None,
    }
    expected = [
        (1, f"{short_line}\n{rare_line}\n{rare_line}", 5, [0, 2]),
        (2, f"{short_line}\n{rare_line}", 3, [0]),
        (3, f"{short_line}\n\n{rare_line}", 4, [1]),
        (4, "", 1, [0]),
        (5, texts[5], 3, []),
        (6, texts[6], 5, []),
        (7, None, 1, []),
    ]
    cleaned_df = drop_common_lines(make_df(spark, "documents", texts), batches=batches)
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "dropped_lines"), expected
    )


def test_runs_are_compacted_and_can_be_reopened(spark, tmp_path):
    def add_document(store: LineRuns, doc_id: int) -> list[tuple]:
        store.add(
            line_hashes(
                make_df(spark, "documents", {doc_id: f"all\nall\nonly {doc_id}"}), 1
            )
        )
        return [run[:3] for run in store.runs]

    runs_dir = tmp_path / "the corpus's runs"
    store = LineRuns(spark, str(runs_dir), fan_in=2)
    assert [add_document(store, doc_id) for doc_id in (5, 9, 1)][1:] == [
        [(1, 0, 1)],
        [(1, 0, 1), (0, 2, 2)],
    ]

    # Simulate a job that failed mid-write, leaving a run directory with no commit marker.
    (runs_dir / store.runs[-1]._replace(first=3, last=3).name).mkdir()
    store = LineRuns(spark, str(runs_dir), fan_in=2)
    assert add_document(store, 7) == [(2, 0, 3)]
    assert_rows(store.totals().drop("hash"), [(4, 5), (1, 5), (1, 9), (1, 1), (1, 7)])
    assert (
        "Exchange" not in store.totals()._jdf.queryExecution().executedPlan().toString()
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_incremental_load_drops_lines_seen_in_earlier_load(spark, tmp_path):
    def ingest(*doc_ids: int):
        docs_df = make_df(spark, "documents", dict.fromkeys(doc_ids, LINE))
        cleaned_df = drop_common_lines(docs_df, batches=1, folder=str(tmp_path))
        return cleaned_df.select("doc_id", F.length("text"))

    assert_rows(ingest(1, 2, 3), [(1, 40), (2, 40), (3, 40)])
    assert_rows(ingest(4, 5), [(4, 0), (5, 0)])
