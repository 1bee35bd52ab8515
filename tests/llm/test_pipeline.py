"""End-to-end tests that the corpus pipeline's stages compose as specified."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import by_definition
from tests.llm.corpora import replace_random_words, make_df, generate_text, write_tables


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    boilerplate = generate_text("notice", 40)
    benchmark_item = generate_text("item", 12)
    texts = {doc_id: generate_text(doc_id, 60) for doc_id in range(40)}
    low_quality = {
        doc_id: generate_text(doc_id, 60).upper().replace(" ", "!! ")
        for doc_id in range(100, 120)
    }
    # These become near-duplicates only after their common line is removed.
    texts |= {
        doc_id: f"{replace_random_words(texts[doc_id - 50], 1, doc_id)}\n{boilerplate}"
        for doc_id in range(50, 55)
    }
    texts |= {
        60: f"{generate_text(60, 60)}\n{boilerplate}",
        61: texts[7],
        62: f"{generate_text(62, 60)} {benchmark_item}",
    }
    texts[8] += f"\n{boilerplate}"
    tables = {
        "documents": [
            (doc_id, text, "xx", "web")
            for doc_id, text in (texts | low_quality).items()
        ],
        "labels": [(doc_id, int(doc_id in texts)) for doc_id in texts | low_quality],
        "benchmark": [(1, benchmark_item)],
    }
    mix_rows = corpus_pipeline.run(spark, write_tables(tmp_path, tables)).collect()

    expected_texts = {doc_id: generate_text(doc_id, 60) for doc_id in range(40)} | {
        60: texts[60]
    }
    assert {row.doc_id: row.text for row in mix_rows} == expected_texts
    assert set(Counter(row.doc_id for row in mix_rows).values()) == {1, 2}
    assert abs(sum(row.size for row in mix_rows) - 1.5 * (41 * 60 + 40)) <= 50
    assert not by_definition.similar_pairs(expected_texts)


def test_empty_corpus_produces_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0


def test_dedup_lines_updates_character_counts(spark, empty_corpus):
    docs_df = make_df(
        spark, "documents", {doc_id: f"own\n{'common ' * 9}" for doc_id in range(5)}
    )
    deduped_df = corpus_pipeline.dedup_lines(
        spark, docs_df.withColumn("n_chars", F.lit(67)), empty_corpus
    )
    assert [row.n_chars for row in deduped_df.orderBy("doc_id").collect()] == [
        3,
        3,
        3,
        3,
        67,
    ]
