"""Per-document reports that run the corpus operators over a folder of Parquet tables.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label). Large values are
reported as SHA-256 digests so that runs can be compared cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from screenlake.llm.decontamination import find_contamination
from screenlake.llm.frames import text_or_empty
from screenlake.llm.jaccard import group_near_duplicates
from screenlake.llm.language import fit_languages, identify_languages
from screenlake.llm.lines import drop_common_lines
from screenlake.llm.mixing import plan_mix
from screenlake.llm.quality import fit_quality, score_quality
from screenlake.llm.repeats import remove_repeats
from screenlake.llm.surrogates import pseudonymize
from screenlake.llm.vectors import link_near_vectors
from screenlake.sources import files

# Source weights, cycled over the sources in name order.
MIX_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Fold assignment is deterministic."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _count(array: Column | str) -> Column:
    return F.size(array).cast("long")


def common_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report dropped line counts (lines in five or more documents) and a digest of the kept text."""
    return drop_common_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_lines",
        _count("dropped_lines").alias("n_dropped"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def pseudonymized_documents(
    spark: SparkSession, folder: str, key: str = "screenlake"
) -> DataFrame:
    """Return each text with PII replaced by surrogates. Pass a secret ``key`` before publishing."""
    return pseudonymize(read_table(spark, folder, "documents"), key).select(
        "doc_id", "text", _count("pii_kinds").alias("n_replaced"), "pii_kinds"
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and how many items match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted language, holding out a quarter of them from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score, holding out a fifth of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each embedding's near-duplicate count within its label, and whether it is kept."""
    linked = link_near_vectors(read_table(spark, folder, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shingle count and near-duplicate cluster."""
    grouped = group_near_duplicates(read_table(spark, folder, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's bytes in long repeated substrings, and a digest of the kept bytes."""
    num_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        _count("removed_spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def mix_report(
    spark: SparkSession, folder: str, weights: Sequence[float] = MIX_WEIGHTS
) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    return plan_mix(read_table(spark, folder, "documents"), weights).select(
        "doc_id",
        "size",
        F.col("quotas")[0]["source_size"].alias("source_size"),
        F.col("quotas")[0]["target"].alias("target"),
        "taken",
    )
