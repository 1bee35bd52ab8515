"""Language identification with a byte-level recurrent neural network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.llm.arrays import sizes_to_offsets, apply_text_kernel, expand_segments
from screenlake.llm.frames import with_derived_columns
from screenlake.llm.gru import Network, init_network, predict_probabilities, train
from screenlake.operators.joins import skew_join
from screenlake.operators.ranking import top_n_per_group
from screenlake.operators.sampling import hash_to_unit_interval
from screenlake.sources.scratch import ScratchTable

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SNIPPET_BYTES = 48
_SNIPPETS_PER_TEXT = 8
# Texts are split into windows for batched inference. Each window labels _STRIDE bytes and reads
# _MARGIN extra bytes on both sides as context.
_STRIDE, _MARGIN, _WINDOWS_AT_ONCE = 240, 8, 512


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Network

    def pooled(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the mean probability and the fraction of bytes labelled, per text and language."""
        sizes = np.array([len(text) for text in texts], np.int64)
        padding = b" " * (_STRIDE + _MARGIN)
        data = np.frombuffer(padding.join([b"", *texts, padding]).lower(), np.uint8)
        text_ids, window_ids = expand_segments(-(-sizes // _STRIDE))
        starts = (
            sizes_to_offsets(sizes + len(padding))[text_ids]
            + len(padding)
            - _MARGIN
            + window_ids * _STRIDE
        )
        remaining = sizes[text_ids] - window_ids * _STRIDE
        windows = sliding_window_view(data, _STRIDE + 2 * _MARGIN)

        totals = np.zeros((len(texts), len(self.languages), 2))
        for batch_start in range(0, len(text_ids), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            probs = predict_probabilities(self.network, windows[starts[batch]])[
                _MARGIN:-_MARGIN
            ]
            in_text = np.arange(_STRIDE)[:, None, None] < remaining[batch]
            labelled = (probs == probs.max(axis=1, keepdims=True)) & in_text
            sums = np.stack(
                [(probs * in_text).sum(axis=0), labelled.sum(axis=0, dtype=np.int16)]
            )
            np.add.at(totals, text_ids[batch], sums.T)
        return totals / np.maximum(sizes, 1)[:, None, None]


def fit_languages(
    docs: DataFrame,
    max_docs_per_language: int = 1_000,
    units: int = 12,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling up to ``max_docs_per_language`` documents each.

    Only a few short snippets at random offsets are collected per document, so the sample size is
    independent of text length. Rows with a null language or no letters are skipped, and duplicates
    count once. Increase ``units`` and ``steps`` as the number of languages grows.
    """
    sample = sorted(
        map(tuple, _sample_snippets(docs, max_docs_per_language, seed).collect())
    )
    languages, labels = np.unique([lang for lang, _ in sample], return_inverse=True)
    rng = np.random.default_rng(seed)
    network = init_network(len(languages), units, rng)
    if len(languages) > 1:
        # Pad short texts to the snippet length by repeating them.
        padded = (
            ((bytes(snippet) + b" ") * _SNIPPET_BYTES)[:_SNIPPET_BYTES]
            for _, snippet in sample
        )
        snippets = np.frombuffer(b"".join(padded).lower(), np.uint8).reshape(
            len(sample), -1
        )
        train(network, _generate_batches(snippets, labels, rng), steps)
    return LanguageModel(tuple(languages.tolist()), network)


def _sample_snippets(docs: DataFrame, max_docs: int, seed: int) -> DataFrame:
    labelled_docs = docs.filter("lang IS NOT NULL").select("lang", "text")
    lang_counts = ScratchTable(labelled_docs.groupBy("lang").count())
    if lang_counts.count > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {lang_counts.count} values, and at most {MAX_LANGUAGES} are learned"
        )
    candidates = (
        skew_join(labelled_docs.filter(_has_letter()), lang_counts.rows, "lang")
        .withColumn("ticket", hash_to_unit_interval(F.lit(seed), "text"))
        .filter(F.col("ticket") * F.col("count") < 2 * max_docs)
    )
    text_bytes = F.col("text").cast("binary")
    num_offsets = F.greatest(F.length(text_bytes) - _SNIPPET_BYTES + 1, F.lit(1))
    snippets = [
        F.substring(
            text_bytes,
            (hash_to_unit_interval("ticket", F.lit(i)) * num_offsets + 1).cast("int"),
            _SNIPPET_BYTES,
        )
        for i in range(_SNIPPETS_PER_TEXT)
    ]
    doc_snippets = candidates.select(
        "lang", "ticket", F.array(*snippets).alias("snippets")
    ).distinct()
    sampled = top_n_per_group(doc_snippets, ["lang"], ["ticket"], max_docs)
    return sampled.select("lang", F.explode("snippets"))


def _generate_batches(
    snippets: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
    batch_size: int = 96,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random snippets, some spliced so the model learns to use local context."""
    positions = np.arange(_SNIPPET_BYTES)
    while True:
        first, second = rng.integers(len(snippets), size=(2, batch_size, 1))
        splice_points = rng.integers(4 * _SNIPPET_BYTES, size=(batch_size, 1))
        snippet_ids = np.where(positions < splice_points, first, second)
        yield snippets[snippet_ids, positions], labels[snippet_ids]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares``, predicted from the full ``text`` only.

    The score is the predicted language's probability averaged over all bytes; ties go to the
    language that sorts first. ``lang_shares`` maps each language to the fraction of bytes labelled
    with it, which helps detect multilingual documents. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model has no languages. Rows are classified
    independently, regardless of id.
    """

    def predict_batch(texts: list[bytes]) -> list[tuple]:
        predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
        for i, pooled in enumerate(model.pooled(texts) if model.languages else ()):
            if texts[i]:
                means, shares = pooled.T.round(5)
                best = means.argmax()
                predictions[i] = (
                    model.languages[best],
                    means[best],
                    [*zip(model.languages, shares)],
                )
        return predictions

    return_type = (
        "struct<lang_pred: string, score: double, lang_shares: map<string, double>>"
    )
    return with_derived_columns(
        docs,
        apply_text_kernel(
            predict_batch, return_type, F.when(_has_letter(), F.col("text"))
        ),
        lambda prediction: {
            name: prediction[name] for name in ("lang_pred", "score", "lang_shares")
        },
    )
