"""Edge cases for operators and stages: null or duplicate IDs, duplicate rows, column conflicts."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from screenlake.llm.vectors import link_near_vectors
from tests.comparing import assert_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, make_df

TEXT = "one two three four five six"
ROWS = [(1, TEXT), (1, TEXT), (2, "a lesser text"), (2, TEXT), (None, TEXT), (3, None)]
EXTRA_COLUMNS = [*CONFLICTING_COLUMNS, "dotted.name"]


def with_extra_columns(df, *additional_columns: str):
    return df.withColumns(
        {name: F.lit("mine") for name in [*EXTRA_COLUMNS, *additional_columns]}
    )


def table(docs_df, name: str, rows=()):
    return make_df(docs_df.sparkSession, name, rows)


# Document IDs expected in the output of each pipeline stage.
STAGES = {
    "quality_classifier": [1, 1, 2, 2, None, 3],
    "line_dedup": [1, 2, None, 3],
    "ngram_jaccard_join": [1, None, 3],
    "benchmark_decontamination": [1, 1, 2, 2, None, 3],
}


def test_link_near_vectors_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, [1, 0], 0),
        (1, [1, 0], 0),
        (2, [0, 1], 0),
        (2, [2, 0], 0),
        (None, [1, 0], 0),
    ]
    vectors_df = with_extra_columns(make_df(spark, "embeddings", rows), "kept")
    linked_df = link_near_vectors(vectors_df).select(
        "vec_id", "n_links", "component_id", "kept", "count"
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)]
    assert_rows(linked_df, [(*row, "mine") for row in expected])
