import numpy as np
import pyarrow as pa
import pytest

from screenlake.llm import decontamination
from screenlake.llm.arrays import TokenizedTexts
from screenlake.llm.decontamination import decontaminate, find_contamination
from tests.comparing import assert_rows
from tests.llm.corpora import make_df

ITEMS = [
    (10, "a b c d e f g h i j k"),
    (9, "B c d e f g h i j k"),
    (3, "Süß? Yes"),
    (4, "..."),
]
TEXTS = {
    1: "é A, b-c d_e f g h i j k l",
    2: "a b c d e f g h i",
    3: "j k süß",
    4: "yes: SÜß yes, süß YES süß yes! no süß\nyes",
    5: None,
}


@pytest.mark.parametrize("max_broadcast_bytes", [10, 1 << 20])
def test_hits_are_independent_of_benchmark_chunking(spark, max_broadcast_bytes):
    docs_df = make_df(spark, "documents", TEXTS).coalesce(1)
    benchmark_df = make_df(spark, "benchmark", ITEMS)
    result_df = find_contamination(
        docs_df, benchmark_df, max_broadcast_bytes=max_broadcast_bytes
    )
    expected = [
        (1, 13, 11, ["10", "9"], [(3, 25, 1, 11)]),
        (2, 9, 0, [], []),
        (3, 3, 0, [], []),
        (4, 10, 6, ["3"], [(16, 35, 3, 4), (40, 49, 8, 2)]),
        (5, 0, 0, [], []),
    ]
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "hit_spans"),
        expected,
    )


def test_removes_contaminated_documents_or_spans(spark):
    docs_df = make_df(spark, "documents", TEXTS)
    benchmark_df = make_df(spark, "benchmark", ITEMS)
    clean_df = decontaminate(docs_df, benchmark_df)
    assert_rows(clean_df.select("doc_id"), [(2,), (3,), (5,)])
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()
    expected_texts = TEXTS | {1: "é  l", 4: "yes: SÜß yes, ! no "}
    assert_rows(
        decontaminate(docs_df, benchmark_df, "spans").select("doc_id", "text"),
        expected_texts.items(),
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    def constant_hashes(values, width):
        return np.zeros(max(len(values) - width + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "rolling_hashes", constant_hashes)
    items = pa.table({"item_id": ["1", "2", "3"], "text": [b"x y", b"y z", b"w"]})
    index = decontamination._NgramIndex(items, 10)
    matches = index.occurrences(TokenizedTexts([b"x z y z x", b"y"], b" \n"))
    assert matches.places.tolist() == [2] and list(
        index.item_ids(matches.windows[0])
    ) == ["2"]
