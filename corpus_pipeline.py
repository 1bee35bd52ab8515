"""Five-stage pipeline that builds a training data mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes the previous stage's output and the table directory for any additional inputs.
All stages except the last preserve their input columns. Handling of null or empty text, duplicate
or null ids and extra columns is defined by each stage's underlying operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake import build_session
from screenlake.functions.values import quoted
from screenlake.llm.decontamination import decontaminate
from screenlake.llm.jaccard import drop_near_duplicates
from screenlake.llm.lines import drop_common_lines
from screenlake.llm.mixing import apply_mix_plan, plan_mix
from screenlake.llm.quality import fit_quality, filter_by_quality
from screenlake.llm.queries import MIX_WEIGHTS, in_fold, read_table
from screenlake.sources.scratch import ScratchTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules fitted on ``labels``, holding out one of five folds."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    return filter_by_quality(docs, fit_quality(docs, train_labels))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines shared by five or more documents in only one of them, and update ``n_chars``."""
    columns = list(map(quoted, docs.columns))
    metadata = F.col("others")
    packed = docs.select(
        "doc_id", "text", F.struct(*columns).dropFields("text").alias("others")
    )
    if "n_chars" in docs.columns:
        new_length = F.when(F.size("dropped_lines") > 0, F.length("text"))
        metadata = metadata.withField(
            "n_chars", new_length.otherwise(metadata["n_chars"])
        )
    return (
        drop_common_lines(packed)
        .select("text", F.inline(F.array(metadata)))
        .select(*columns)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a row each time a document is sampled."""
    return apply_mix_plan(plan_mix(docs, MIX_WEIGHTS))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    table = None
    for _, stage in STAGES:
        previous_table = table
        table = ScratchTable(stage(spark, docs, sf_dir))
        docs = table.rows
        if previous_table:
            previous_table.discard()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
