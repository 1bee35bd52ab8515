import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from screenlake.llm.quality import fit_quality, filter_by_quality, text_statistics
from screenlake.llm.rules import fit_rules
from tests.llm.corpora import make_df, generate_text


def test_learns_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 6)), columns=list("abcdef"))
    true_labels = (
        ((features.a > 0.4) & (features.b <= 0.7)) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = (true_labels ^ (rng.random(len(features)) < 0.1)).astype(int)
    model = fit_rules(
        {name: features[name].to_numpy()[:4000] for name in features},
        noisy_labels[:4000],
    )

    held_out_df = spark.createDataFrame(features[4000:]).select(
        model.probability(F.struct("*"))
    )
    scores = np.array(held_out_df.collect())[:, 0]
    assert ((scores > 0.5) == true_labels[4000:]).mean() > 0.98
    assert scores[true_labels[4000:]].mean() == pytest.approx(0.9, abs=0.03)
    assert len(model.weights) < 60 and " if " in str(model)


@pytest.mark.parametrize(("labels", "odds"), [([], 1), ([1] * 4, 9), ([0], 1 / 3)])
def test_single_class_labels_produce_intercept_only_model(labels, odds):
    model = fit_rules({"a": np.arange(len(labels))}, np.array(labels))
    assert not model.weights and np.exp(model.intercept) == pytest.approx(odds)


def test_constant_feature_predicts_base_rate():
    model = fit_rules({"a": np.zeros(40)}, np.arange(40) % 4 // 3)
    assert not model.weights and np.exp(model.intercept) == pytest.approx(
        1 / 3, rel=0.01
    )


def test_text_statistics_match_hand_computed_values(spark):
    stat_columns = text_statistics(F.lit("Éa b! 1$\n\nb.\nb."))
    actual = spark.range(1).withColumns(stat_columns).drop("id").first().asDict()
    assert actual == pytest.approx(
        {
            "characters": 15,
            "words": 5,
            "lines": 3,
            "characters_per_word": 3,
            "words_per_line": 5 / 3,
            "distinct_word_share": 4 / 5,
            "distinct_line_share": 2 / 3,
            "capital_share": 1 / 15,
            "digit_share": 1 / 15,
            "symbol_share": 1 / 15,
            "punctuation_share": 3 / 15,
            "stops_per_word": 2 / 5,
            "exclamations_per_word": 1 / 5,
        }
    )


def test_quality_filter_runs_without_shuffle_or_python_udf(spark):
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    docs_df = make_df(
        spark,
        "documents",
        {n: transforms[n % 5](generate_text(n, 20 + n % 31)) for n in range(400)},
    )
    labels_df = make_df(
        spark, "labels", [(n, int(n % 5 < 3)) for n in range(-200, 300)]
    )
    filtered_df = filter_by_quality(
        docs_df, fit_quality(docs_df, labels_df, max_labels=150)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(400) if n % 5 < 3
    ]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
