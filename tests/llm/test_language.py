import numpy as np
import pytest

from screenlake.llm import gru
from screenlake.llm.language import fit_languages, identify_languages
from tests.comparing import assert_rows
from tests.llm.corpora import make_df, generate_text

# Both languages have the same letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"up": "abc def ghi", "down": "cba fed ihg"}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    sequences, labels = rng.integers(3, size=(2, 5, 7))

    def compute_loss() -> float:
        probabilities = gru.predict_probabilities(network, sequences)
        return -np.log(
            np.take_along_axis(probabilities, labels.T[:, None, :], axis=1)
        ).mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, sequences, labels)
    ):
        delta = rng.normal(0, 1e-6, weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weights += delta


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_text(n, 20, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(60)
    ]
    return make_df(spark, "documents", rows)


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training, max_docs_per_language=40, steps=120)


def test_language_shares_reflect_per_byte_predictions(spark, model):
    up_text, down_text = (
        generate_text("new", 3000, syllables) for syllables in SYLLABLES.values()
    )
    texts = {1: f"{up_text[:5000]} {down_text[:15000]}", 2: "GHI", 3: "12 + 3", 4: None}
    predictions = (
        identify_languages(make_df(spark, "documents", texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == ["down", "up", "und", "und"]
    assert predictions[0].lang_shares == pytest.approx(
        {"up": 0.25, "down": 0.75}, abs=0.01
    )


def test_predictions_are_independent_of_batching(model):
    texts = [
        generate_text(size, size, SYLLABLES["up"]).encode() for size in (1, 27, 300)
    ]
    unbatched = np.concatenate([model.pooled([text]) for text in texts])
    assert model.pooled(texts) == pytest.approx(unbatched, abs=1e-5)


def test_training_is_independent_of_ids_and_partitioning(training, model):
    shuffled_df = training.selectExpr("0L AS doc_id", "text", "lang").repartition(3)
    retrained_model = fit_languages(shuffled_df, max_docs_per_language=40, steps=120)
    assert all(map(np.array_equal, model.network, retrained_model.network))


def test_single_language_model_predicts_that_language(spark):
    docs_df = make_df(
        spark, "documents", [(1, "word", "xx"), (2, "other", None), (3, "123", "yy")]
    )
    predictions_df = identify_languages(docs_df, fit_languages(docs_df)).select(
        "doc_id", "lang_pred", "score"
    )
    assert_rows(predictions_df, [(1, "xx", 1.0), (2, "xx", 1.0), (3, "und", 0.0)])
