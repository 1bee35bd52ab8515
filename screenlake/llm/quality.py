"""Document quality scoring with a sparse rule ensemble over text statistics."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.llm.frames import with_derived_columns, text_or_empty
from screenlake.llm.rules import RuleEnsemble, fit_rules
from screenlake.operators.sampling import bounded_sample


def text_statistics(text: Column) -> dict[str, Column]:
    """Return the text features available to rules. All are language-agnostic and non-null."""

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    num_chars = F.length(text)
    words = F.array_remove(F.split(text, r"\s+"), "")
    lines = F.array_remove(F.split(text, "\n"), "")
    return {
        "characters": num_chars,
        "words": F.size(words),
        "lines": F.size(lines),
        "characters_per_word": safe_ratio(num_chars, F.size(words)),
        "words_per_line": safe_ratio(F.size(words), F.size(lines)),
        "distinct_word_share": safe_ratio(
            F.size(F.array_distinct(words)), F.size(words)
        ),
        "distinct_line_share": safe_ratio(
            F.size(F.array_distinct(lines)), F.size(lines)
        ),
        "capital_share": safe_ratio(count_chars(r"\p{Lu}"), num_chars),
        "digit_share": safe_ratio(count_chars(r"\p{Nd}"), num_chars),
        "symbol_share": safe_ratio(count_chars(r"\p{S}#%&*@\\_"), num_chars),
        "punctuation_share": safe_ratio(count_chars(r"\p{P}"), num_chars),
        "stops_per_word": safe_ratio(count_chars(".。"), F.size(words)),
        "exclamations_per_word": safe_ratio(count_chars("!?"), F.size(words)),
    }


def _statistics_struct(names: Iterable[str]) -> Column:
    features = text_statistics(text_or_empty())
    return F.struct(*(features[name].cast("double").alias(name) for name in names))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, seed: int = 0
) -> RuleEnsemble:
    """Fit a rule ensemble on up to ``max_labels`` documents with a ``quality`` in ``labels``.

    Labels other than 0 and 1, and labels with no matching document, are skipped. Duplicate rows
    count once; a document with both labels counts once per class. With no labels, every text
    scores 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = F.broadcast(bounded_sample(matched_labels, max_labels, seed))
    feature_names = list(text_statistics(text_or_empty()))
    features_df = with_derived_columns(
        docs.select("doc_id", "text").join(sample, "doc_id"),
        _statistics_struct(feature_names),
        lambda statistics: {"statistics": statistics},
    )
    training_table = (
        features_df.groupBy("doc_id", "quality")
        .agg(F.max("statistics").alias("statistics"))
        .select("quality", "statistics.*")
        .toArrow()
        .sort_by([(name, "ascending") for name in ("quality", *feature_names)])
    )
    statistics = {name: training_table[name].to_numpy() for name in feature_names}
    return fit_rules(statistics, training_table["quality"].to_numpy(), seed=seed)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Runs in a single scan with no Python UDFs and computes only the statistics the rules use. Rows
    are scored independently from their full text, regardless of id; a null text is scored as empty.
    """

    def prediction_columns(statistics: Column) -> dict[str, Column]:
        score = model.probability(statistics)
        return {"score": score, "predicted": (score >= threshold).cast("int")}

    return with_derived_columns(
        docs, _statistics_struct(model.statistics), prediction_columns
    )


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Return the documents that pass ``score_quality``, with their original columns unchanged."""
    packed = docs.select("text", F.struct("*").alias("row"))
    return (
        score_quality(packed, model, threshold).filter("predicted = 1").select("row.*")
    )
