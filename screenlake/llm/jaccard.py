"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping based on it.

Candidate pairs are generated from the signatures in ``shingles``. A rare token occurs in a bounded
number of documents, which are paired directly. A combination of frequent tokens may occur in a
large fraction of the corpus, so those documents are partitioned into blocks, and each pair of
blocks that shares a combination (a *tile*) is verified in its own task.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.llm.arrays import as_bytes, apply_text_kernel
from screenlake.llm.components import find_local_components, find_connected_components
from screenlake.llm.frames import (
    with_lookup_columns,
    deduplicate_texts,
    deduplicate_by_key,
    pick,
)
from screenlake.llm.shingles import shingle_sets, compute_text_signatures
from screenlake.operators.joins import skew_join
from screenlake.session import get_shuffle_partitions
from screenlake.sources.scratch import ScratchTable, materialize

_TOKENS_PER_BLOCK = 1 << 19
_TOKEN_BATCH_SIZE = 4096


class JaccardConfig(NamedTuple):
    """Join settings: ``width``-word shingle sets match at ``percent`` Jaccard similarity or more.

    The other settings only affect performance: the document frequency at which a token counts as
    frequent, the maximum number of frequent tokens to broadcast, and the documents per block.
    """

    percent: int = 80
    width: int = 5
    frequent_from: int = 16
    max_broadcast_tokens: int = 2_000_000
    block_size: int = 256

    def links(self, overlap, size_a, size_b):
        """Return whether the similarity threshold is met. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


class SimilarPairs(NamedTuple):
    """All matching ``pairs`` of distinct texts, and the ``original`` of each exact duplicate."""

    pairs: DataFrame
    copies: DataFrame


class _PreparedJoin(NamedTuple):
    copies: DataFrame
    sizes: DataFrame
    rare_pairs: DataFrame
    combined: DataFrame


def _prepare_join(docs: DataFrame, search: JaccardConfig) -> _PreparedJoin:
    if not 0 < search.percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts, duplicates = deduplicate_texts(docs)
    signatures = materialize(
        compute_text_signatures(
            texts,
            search.percent,
            search.width,
            search.frequent_from,
            search.max_broadcast_tokens,
        )
    )
    return _PreparedJoin(
        duplicates,
        signatures.select("doc_id", "size"),
        materialize(
            _verify_candidates(
                _rare_token_candidates(signatures, search), texts, search
            )
        ),
        _with_cohorts(signatures.filter("tokens IS NOT NULL").drop("singles")),
    )


def _rare_token_candidates(signatures: DataFrame, search: JaccardConfig) -> DataFrame:
    """Return candidate pairs whose prefixes share enough rare tokens (prefix filtering).

    For the prefix that ends first in token order, any token missing from the other prefix is also
    missing from the other set. This gives an upper bound on the overlap.
    """
    num_unindexed = (F.col("size") - F.size("singles")).alias("unlisted")
    postings = signatures.select(
        "doc_id", "size", num_unindexed, F.explode("singles").alias("token")
    )
    left = postings.toDF("a", "size_a", "unlisted_a", "token")
    right = postings.toDF("b", "size_b", "unlisted_b", "token")
    sizes = F.col("size_a").cast("long"), F.col("size_b").cast("long")
    return (
        left.join(right.hint("merge"), "token")
        .filter((F.col("a") < F.col("b")) & search.links(F.least(*sizes), *sizes))
        .groupBy("a", "b", "size_a", "size_b")
        .agg(
            (F.count("*") + F.max(F.greatest("unlisted_a", "unlisted_b"))).alias(
                "at_most"
            )
        )
        .filter(search.links(F.col("at_most"), *sizes))
        .select("a", "b")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, search: JaccardConfig
) -> DataFrame:
    def verify_pairs(texts_a: list[bytes], texts_b: pa.Array) -> list[bool]:
        sets = (
            shingle_sets(side, search.width) for side in (texts_a, texts_b.to_pylist())
        )
        return [
            search.links(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in zip(*sets)
        ]

    candidates = materialize(candidates)
    candidate_texts = pick(
        texts, candidates.select(F.explode(F.array("a", "b"))).distinct()
    )
    text_pairs = candidates.join(candidate_texts.toDF("a", "text_a"), "a").join(
        candidate_texts.toDF("b", "text_b"), "b"
    )
    is_match = apply_text_kernel(
        verify_pairs, "boolean", F.col("text_a"), as_bytes(F.col("text_b"))
    )
    return text_pairs.filter(is_match).select("a", "b")


def _with_cohorts(signatures: DataFrame) -> DataFrame:
    """Add each document's most common combination as ``cohort``, to co-locate similar documents."""
    postings = signatures.select("doc_id", F.explode("combinations").alias("cohort"))
    cohorts = (
        skew_join(
            postings, postings.groupBy("cohort").count().filter("count > 1"), "cohort"
        )
        .groupBy("doc_id")
        .agg(F.max(F.struct("count", "cohort"))["cohort"].alias("cohort"))
    )
    return materialize(
        signatures.join(cohorts, "doc_id").withColumn("settled", F.lit(False))
    )


def _assign_blocks(members: DataFrame, search: JaccardConfig) -> ScratchTable:
    """Hash-partition each cohort into parts of bounded size and assign each member a ``block``."""
    num_parts = F.greatest(
        F.count("*") / search.block_size, F.sum("size") / _TOKENS_PER_BLOCK
    )
    part_counts = members.groupBy("settled", "cohort").agg(
        F.ceil(num_parts).alias("parts")
    )
    block = F.struct(
        F.struct("settled", F.col("cohort").alias("id")).alias("cohort"),
        F.pmod(F.xxhash64("doc_id"), "parts").alias("part"),
    )
    joined = skew_join(members, part_counts, ["settled", "cohort"])
    return ScratchTable(
        joined.select(block.alias("block"), "doc_id", "tokens", "combinations"),
        is_split=F.count_if(F.col("block.part") > 0) > 0,
    )


def _candidate_block_pairs(members: DataFrame) -> DataFrame:
    """Return block pairs that share a combination, excluding pairs within a ``settled`` cohort."""
    # Members of a block are similar, so deduplicate their combinations before exploding.
    distinct_keys = F.array_distinct(F.flatten(F.collect_list("combinations"))).alias(
        "keys"
    )
    blocks = members.groupBy("block").agg(distinct_keys)
    postings = materialize(blocks.select(F.explode("keys").alias("key"), "block.*"))
    cohorts = postings.select("key", F.col("cohort").alias("other")).distinct()
    # Join on cohorts before expanding to parts, so a settled cohort is never self-joined.
    cohort_matches = postings.join(cohorts, "key").filter(
        "cohort < other OR (cohort = other AND NOT cohort.settled)"
    )
    return (
        cohort_matches.join(
            postings.toDF("key", "other", "other_part"), ["key", "other"]
        )
        .selectExpr(
            "struct(cohort, part) AS low",
            "struct(other AS cohort, other_part AS part) AS high",
        )
        .filter("low <= high")
        .distinct()
    )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between ``left`` and ``right`` sets."""
    sets = left + right
    set_ids = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    _, token_ids = np.unique(np.concatenate(sets), return_inverse=True)
    left_counts = np.bincount(token_ids, set_ids < len(left))
    total_counts = np.bincount(token_ids)
    is_shared = (left_counts > 0) & (left_counts < total_counts)
    mask = is_shared[token_ids]
    batch_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[token_ids[mask]], _TOKEN_BATCH_SIZE
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for batch_id in np.unique(batch_ids):
        incidence = np.zeros((len(sets), columns.max() + 1), np.float32)
        incidence[
            set_ids[mask][batch_ids == batch_id], columns[batch_ids == batch_id]
        ] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps


def _block_links(
    members: DataFrame, tiles: DataFrame, search: JaccardConfig, spanning: bool
) -> DataFrame:
    """Return each tile's matching pairs or, if ``spanning``, a forest with the same components."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids, sets = [], []
        for side in (tile.filter(tile["is_low"]), tile.filter(tile["is_high"])):
            ids.append(side["doc_id"].to_numpy())
            sets.append(
                [np.frombuffer(buf, np.uint64) for buf in side["tokens"].to_pylist()]
            )
        sizes = np.ix_(*([len(tokens) for tokens in side] for side in sets))
        rows, columns = np.nonzero(search.links(_intersection_sizes(*sets), *sizes))
        a, b = ids[0][rows], ids[1][columns]
        a, b = (
            find_local_components(a, b)[::-1]
            if spanning
            else np.unique(np.sort([a, b], axis=0), axis=1)
        )
        return pa.table({"a": a[a < b], "b": b[a < b]})

    tile_blocks = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )
    return (
        tile_blocks.join(members, "block")
        .selectExpr(
            "low",
            "high",
            "block = low AS is_low",
            "block = high AS is_high",
            "bigint(doc_id) AS doc_id",
            "tokens",
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(verify_tile, "a long, b long")
    )


def _find_components(prepared: _PreparedJoin, search: JaccardConfig) -> DataFrame:
    """Return each matched ``node``'s ``component``, avoiding all-pairs comparison in large groups.

    The first pass compares each additional block only with the first block of its cohort, which
    connects most of a large group at linear cost. Those members are marked ``settled`` and are not
    compared with each other again. A second pass compares the remaining pairs, so no edge between
    two components is missed.
    """
    members = _assign_blocks(prepared.combined, search)
    star_tiles = members.rows.filter("block.part > 0").selectExpr(
        "struct(block.cohort, 0L AS part) AS low", "block AS high"
    )
    tiles = _candidate_block_pairs(members.rows.filter("block.part = 0")).union(
        star_tiles.distinct()
    )
    edges = prepared.rare_pairs.union(
        _block_links(members.rows, tiles, search, spanning=True)
    )
    components = find_connected_components(edges)
    if not members.measured["is_split"]:
        return components

    large_components = (
        components.groupBy("component")
        .count()
        .filter(F.col("count") > search.block_size)
    )
    settled_docs = skew_join(
        components, large_components, "component"
    ).withColumnRenamed("node", "doc_id")
    regrouped = prepared.combined.join(settled_docs, "doc_id", "left").withColumns(
        {
            "settled": F.col("component").isNotNull(),
            "cohort": F.coalesce("component", "cohort"),
        }
    )
    reassigned = _assign_blocks(regrouped, search).rows
    edges = _block_links(
        reassigned, _candidate_block_pairs(reassigned), search, spanning=True
    )
    return find_connected_components(components.union(edges))


def find_similar_pairs(
    docs: DataFrame, search: JaccardConfig = JaccardConfig()
) -> SimilarPairs:
    """Return all matching pairs ``a`` < ``b`` of distinct texts, and the exact duplicates.

    Shingle sets are built as in ``group_near_duplicates``. The number of pairs is quadratic in the
    size of a near-duplicate group, so prefer that function if only the groups are needed.
    """
    prepared = _prepare_join(deduplicate_by_key(docs), search)
    members = _assign_blocks(prepared.combined, search).rows
    block_matches = _block_links(
        members, _candidate_block_pairs(members), search, spanning=False
    )
    return SimilarPairs(
        prepared.rare_pairs.union(block_matches).distinct(), prepared.copies
    )


def _find_duplicate_groups(docs: DataFrame, search: JaccardConfig) -> DataFrame:
    prepared = _prepare_join(docs, search)
    originals = prepared.sizes.toDF("node", "size").join(
        _find_components(prepared, search), "node", "left"
    )
    doc_to_node = prepared.copies.toDF("doc_id", "node").union(
        prepared.sizes.select("doc_id", "doc_id")
    )
    component = F.when(F.col("size") > 0, F.coalesce("component", "node"))
    return skew_join(doc_to_node, originals, "node").select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce(component, "doc_id").alias("component_id"),
    )


def group_near_duplicates(
    docs: DataFrame, search: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    set of 64-bit shingle hashes; a text too short for a full shingle is hashed as a whole. Null
    texts and texts without words have an empty set and match nothing, not even each other.

    If several rows share a ``doc_id``, only the one with the greatest text is returned. Rows with
    a null id get nulls in both new columns.
    """
    docs = deduplicate_by_key(docs)

    def get_group_columns(group: Column) -> dict[str, Column]:
        return {name: group[name] for name in ("n_shingles", "component_id")}

    return with_lookup_columns(
        docs, F.col("doc_id"), _find_duplicate_groups(docs, search), get_group_columns
    )


def drop_near_duplicates(
    docs: DataFrame, search: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each ``group_near_duplicates`` group, plus null-id rows."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = (
        _find_duplicate_groups(docs, search)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return pick(docs, duplicate_ids, "left_anti")
