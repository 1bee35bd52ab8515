"""Test every report against typical, edge-case and empty corpora."""

import zlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from screenlake.definitions import list_defined_queries, load_query_definition
from screenlake.llm import queries
from tests.comparing import connect_duckdb, collect_rows
from tests.llm import by_definition
from tests.llm.corpora import read_rows

COLUMNS = {
    "common_line_report": "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    "secret_report": (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,"
        "spans:string,n_random:bigint"
    ),
    "pseudonymized_documents": (
        "doc_id:bigint,text:string,n_replaced:bigint,pii_kinds:array<string>"
    ),
    "contamination_report": (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
        "contaminated:boolean"
    ),
    "language_report": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "near_vector_report": "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    "near_duplicate_report": "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    "quality_report": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "repeat_report": (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    "mix_report": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
}


@pytest.fixture(
    scope="module", params=["medium_folder", "awkward_corpus", "empty_corpus"]
)
def corpus(request, spark):
    """Run all reports concurrently and return the input data along with each report's rows."""
    corpus_dir = request.getfixturevalue(request.param)

    def run_report(name: str) -> list[tuple]:
        report_df = getattr(queries, name)(spark, corpus_dir)
        assert report_df.schema.simpleString() == f"struct<{COLUMNS[name]}>"
        return sorted(collect_rows(report_df))

    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_report, name) for name in COLUMNS}
    documents = sorted(read_rows(corpus_dir, "documents"))
    return SimpleNamespace(
        folder=corpus_dir,
        is_ordinary=request.param == "medium_folder",
        documents=documents,
        texts={row[0]: row[1] for row in documents},
        report=lambda name: futures[name].result(),
    )


@pytest.mark.parametrize(
    "name", ["common_line_report", "near_duplicate_report", "repeat_report"]
)
def test_dedup_report_matches_reference(corpus, name):
    assert corpus.report(name) == getattr(by_definition, name)(corpus.texts)


@pytest.mark.parametrize("name", list_defined_queries("llm"))
def test_report_matches_sql_definition(corpus, name):
    expected = connect_duckdb(corpus.folder).sql(load_query_definition("llm", name))
    assert corpus.report(name) == sorted(expected.fetchall())


def test_contamination_report_matches_reference(corpus):
    benchmark_items = read_rows(corpus.folder, "benchmark")
    expected = by_definition.contamination_report(corpus.texts, benchmark_items)
    assert corpus.report("contamination_report") == expected


def test_near_vector_report_matches_reference(corpus):
    expected = by_definition.near_vector_report(read_rows(corpus.folder, "embeddings"))
    assert corpus.report("near_vector_report") == sorted(expected)


def test_pseudonymization_changes_only_texts_with_pii(corpus):
    rows = corpus.report("pseudonymized_documents")
    assert [row[0] for row in rows] == list(corpus.texts)
    for doc_id, text, n_replaced, _ in rows:
        original = corpus.texts[doc_id]
        assert (text != original) == (n_replaced > 0)
        assert not any(
            "@" in word and word in text for word in (original or "").split()
        )


def test_language_accuracy_on_held_out_documents(corpus):
    is_correct = []
    for row, (doc_id, text, lang, _) in zip(
        corpus.report("language_report"), corpus.documents, strict=True
    ):
        assert (
            row[:2] == (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= row[3] <= 1
        )
        assert (row[2] == "und") == (not any(map(str.isalpha, text or "")))
        is_correct += [row[2] == lang] * row[1]
    assert not corpus.is_ordinary or sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_accuracy_on_held_out_documents(corpus):
    labels = dict(read_rows(corpus.folder, "labels"))
    is_correct = []
    for row, doc_id in zip(corpus.report("quality_report"), corpus.texts, strict=True):
        assert row[:2] == (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row[2] <= 1 and row[3] == (row[2] >= 0.3)
        if row[1] and labels.get(doc_id) is not None:
            is_correct.append(row[3] == labels[doc_id])
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_each_source_is_sampled_within_one_document_of_target(corpus):
    rows_by_source = defaultdict(list)
    for row, (doc_id, text, _, source) in zip(
        corpus.report("mix_report"), corpus.documents, strict=True
    ):
        size = len((text or "").encode().split())
        assert row[:2] == (doc_id, size) and row[4] in (0, size, 2 * size)
        rows_by_source[source].append(row[1:])

    target_ratios, total_words, budget = [], 0, 0
    for i, source in enumerate(
        sorted(rows_by_source, key=lambda name: (name is None, name))
    ):
        sizes, source_sizes, targets, sampled_sizes = zip(*rows_by_source[source])
        assert set(source_sizes) == {sum(sizes)} and len(set(targets)) == 1
        assert abs(sum(sampled_sizes) - targets[0]) <= max(sizes) / 2 + 1 and targets[
            0
        ] <= 2 * sum(sizes)
        target_ratios.append(
            (targets[0] / [5, 2, 1][i % 3], targets[0] == 2 * sum(sizes))
        )
        total_words = total_words + sum(sizes)
        budget = budget + targets[0]
    assert budget == pytest.approx(1.5 * total_words)
    assert all(
        is_capped or ratio == pytest.approx(max(target_ratios)[0])
        for ratio, is_capped in target_ratios
    )
