"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.operators.joins import skew_join
from screenlake.sources.scratch import ScratchTable, materialize

# Broadcast up to this many ids when filtering documents, to avoid shuffling their texts.
MAX_BROADCAST_IDS = 2_000_000


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    name = f"_{base_name}"
    return (
        unique_column_name(rows, name) if name in map(str.lower, rows.columns) else name
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def digest(value: Column) -> Column:
    """Return the first 128 bits of the value's SHA-256 hash, for use as a compact shuffle key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def with_derived_columns(
    rows: DataFrame, value: Column, columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add ``columns`` derived from an expensive ``value``, evaluating it once per row.

    The value is passed through ``explode`` because the optimizer would otherwise inline its
    expression into every downstream filter that references it.
    """
    temp_col = unique_column_name(rows, "derived")
    with_value = rows.withColumn(temp_col, value).withColumn(
        temp_col, F.explode(F.array(temp_col))
    )
    return with_value.withColumns(dict(columns(F.col(temp_col)))).drop(temp_col)


def with_lookup_columns(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df``, whose first column matches ``key``, and add derived ``columns``.

    ``columns`` receives the matched row as a struct, or null if there is no match. The lookup is
    materialized so Spark can split skewed keys. It grows with the corpus and is never broadcast.
    """
    key_col = unique_column_name(rows, "key")
    match_col = unique_column_name(rows, "found")
    lookup_key, *value_cols = lookup_df.columns
    packed = materialize(lookup_df).select(
        F.col(lookup_key).alias(key_col), F.struct(*value_cols).alias(match_col)
    )
    joined = rows.join(packed.hint("merge"), key == F.col(key_col), "left")
    return joined.withColumns(dict(columns(F.col(match_col)))).drop(key_col, match_col)


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value per ``key``, plus all null-key rows."""
    keyed = rows.filter(F.col(key).isNotNull())
    if keyed.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    sort_key = F.struct(order_by, F.to_json(F.struct("*")))
    packed = keyed.select(key, F.struct("*").alias("row"), sort_key.alias("preference"))
    deduped = (
        packed.groupBy(key)
        .agg(F.max_by("row", "preference").alias("row"))
        .select("row.*")
    )
    return materialize(deduped.union(rows.filter(F.col(key).isNull())))


def pick(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Filter documents to ``ids``, or exclude them with ``left_anti``. Cheap to read repeatedly."""
    id_table = ScratchTable(ids.toDF(unique_column_name(docs, "picked")))
    join_condition = F.col("doc_id") == id_table.rows[0]
    if id_table.count <= MAX_BROADCAST_IDS:
        return docs.join(F.broadcast(id_table.rows), join_condition, how)
    return materialize(docs.join(id_table.rows, join_condition, how))


class DistinctTexts(NamedTuple):
    """Distinct texts keyed by their lowest ``doc_id``, and each duplicate's ``original`` id."""

    texts: DataFrame
    copies: DataFrame


def deduplicate_texts(docs: DataFrame) -> DistinctTexts:
    """Split documents into distinct texts and exact duplicates. Ids must be unique or null."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    digests = materialize(texts.select("doc_id", digest(F.col("text")).alias("digest")))
    originals = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    duplicates = materialize(
        skew_join(digests, originals, "digest")
        .filter("doc_id <> original")
        .select("doc_id", "original")
    )
    return DistinctTexts(
        pick(texts, duplicates.select("doc_id"), "left_anti"), duplicates
    )
