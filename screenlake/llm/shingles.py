"""Word shingle tokens, their document frequencies, and prefix signatures for similarity joins.

Signatures use partitioned k-wise prefix filtering (Wang et al., SIGMOD 2016). With tokens ordered
from rare to frequent, the prefixes of two similar sets must share either a rare token or a
combination of frequent tokens.
"""

from collections.abc import Iterator
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.llm.arrays import (
    WHITESPACE,
    KeySet,
    TokenizedTexts,
    as_bytes,
    iter_chunks,
    sizes_to_offsets,
    apply_text_kernel,
    rolling_hashes,
)
from screenlake.operators.joins import skew_join
from screenlake.session import get_shuffle_partitions
from screenlake.sources.scratch import ScratchTable

# Document frequency at which frequent tokens are combined into triples instead of pairs.
_TRIPLES_THRESHOLD = 1024
_TEXT_BYTES_PER_RANGE = 8 << 20
_SIGNATURE_SCHEMA = (
    "struct<size: int, singles: array<long>, combinations: array<long>, tokens: binary>"
)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingle hashes. Texts under ``width`` words get one."""
    words = TokenizedTexts(texts, WHITESPACE.encode())
    word_hashes = words.hashes()
    shingles = rolling_hashes(word_hashes, width)

    def distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return rolling_hashes(word_hashes[start:end], end - start) + np.uint64(
                end - start
            )
        hashes = np.sort(shingles[start : end - width + 1])
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    return [
        distinct_shingles(start, end) for start, end in pairwise(words.firsts.tolist())
    ]


def _frequent_keys(
    texts: DataFrame, width: int, shift: int, min_doc_freq: int
) -> DataFrame:
    """Return each ``key`` whose document frequency (``holders``) is at least ``min_doc_freq``.

    A key is the leading bits of a token. Counts are pre-aggregated map-side and packed into one
    row per key range, so a key takes four bytes in the shuffle and a hot key is sent only once per
    chunk of texts.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[0][part]
            for batch in batches
            for part in iter_chunks(batch[0], 8 << 20)
        )
        for part in parts:
            token_sets = [
                shingle_sets(part[chunk].to_pylist(), width)
                for chunk in iter_chunks(part)
            ]
            tokens = np.concatenate(
                [tokens for chunk in token_sets for tokens in chunk]
            )
            keys, counts = np.unique(tokens >> np.uint64(shift), return_counts=True)
            range_ids = (keys >> np.uint64(32)).astype(np.int64)
            offsets = np.flatnonzero(np.diff(range_ids, prepend=-1))
            packed = [
                pa.array(
                    [segment.tobytes() for segment in np.split(column, offsets)[1:]],
                    pa.binary(),
                )
                for column in (keys.astype(np.uint32), counts.astype(np.uint32))
            ]
            yield pa.record_batch(
                [pa.array(range_ids[offsets]), *packed], ["range", "keys", "counts"]
            )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        keys, counts = (
            np.frombuffer(b"".join(partial_counts[name].to_pylist()), np.uint32).astype(
                np.uint64
            )
            for name in ("keys", "counts")
        )
        entries = np.sort(keys << np.uint64(32) | counts)
        keys = (entries >> np.uint64(32)).astype(np.int64)
        offsets = np.flatnonzero(np.diff(keys, prepend=-1))
        doc_freqs = np.add.reduceat(entries.astype(np.uint32), offsets, dtype=np.int64)
        is_frequent = doc_freqs >= min_doc_freq
        keys = keys[offsets[is_frequent]] | partial_counts["range"][0].as_py() << 32
        return pa.table({"key": keys, "holders": doc_freqs[is_frequent]})

    return (
        texts.select(as_bytes(F.col("text")))
        .mapInArrow(compute_partial_counts, "range long, keys binary, counts binary")
        .groupBy("range")
        .applyInArrow(merge_counts, "key long, holders long")
    )


def compute_prefix_signatures(
    tokens: np.ndarray, doc_freqs: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, list]:
    """Return the rare tokens and frequent-token combinations in the prefix of a sorted token set.

    ``doc_freqs`` is 0 for rare tokens. Two sets that are at least ``threshold_pct`` percent similar
    share a rare token or a combination.
    """
    min_overlap = -(-len(tokens) * threshold_pct // 100)
    coverage = len(tokens) - min_overlap + 1
    rare_tokens = tokens[doc_freqs == 0][:coverage]
    coverage -= len(rare_tokens)
    if not coverage or not len(tokens):
        return rare_tokens, []

    # Round frequencies down to a power of four so that tokens from one passage share a class.
    freq_classes = 4 ** (np.log2(doc_freqs[doc_freqs > 0]).astype(int) // 2)
    order = np.argsort(freq_classes, kind="stable")
    frequent_tokens = tokens[doc_freqs > 0][order].tolist()
    freq_classes = freq_classes[order].tolist()
    signatures = set()
    # A candidate pair is matched in the size band of its smaller set.
    for band in range(min_overlap.bit_length() - 1, len(tokens).bit_length()):
        signatures.update(
            _extended_prefix(frequent_tokens, freq_classes, coverage, band)
        )
    return rare_tokens, sorted(signatures)


def _extended_prefix(
    tokens: list[int], freq_classes: list[int], coverage: int, band: int
) -> Iterator[int]:
    """Yield the hashed token combinations of the shortest prefix that reaches ``coverage``.

    Coverage is the number of tokens that must be removed to eliminate every combination. Tokens
    are combined within groups keyed by frequency class and hash range, and the ``k``-combinations
    of a group of ``m`` tokens have coverage ``m - k + 1``. Higher size bands use more hash ranges
    to keep the groups small.
    """
    num_ranges = max((1 << band) // 3, 1)
    remaining = coverage
    grouped = groupby(
        zip(freq_classes, tokens), lambda pair: (pair[0], pair[1] * num_ranges >> 64)
    )
    for (frequency, _), members in grouped:
        k = 3 if frequency >= _TRIPLES_THRESHOLD else 2
        group = [token for _, token in members][: remaining + k - 1]
        yield from (sum(combo) % (1 << 63) for combo in combinations(group, k))
        remaining -= max(len(group) - k + 1, 0)
        if not remaining:
            return
    # The full set cannot reach the coverage. Emit the plain prefix to match other such sets.
    yield from (token % (1 << 63) for token in tokens[:coverage])


def _iter_signatures(
    token_sets: list[np.ndarray],
    keys: KeySet,
    counts: np.ndarray,
    shift: int,
    threshold_pct: int,
):
    offsets = sizes_to_offsets([len(tokens) for tokens in token_sets])
    doc_freqs = np.zeros(offsets[-1], np.int64)
    token_indices, key_indices = keys.matches(
        np.concatenate(token_sets) >> np.uint64(shift)
    )
    doc_freqs[token_indices] = counts[key_indices]
    for tokens, start in zip(token_sets, offsets):
        rare_tokens, combos = compute_prefix_signatures(
            tokens, doc_freqs[start : start + len(tokens)], threshold_pct
        )
        yield len(tokens), rare_tokens.view(np.int64), combos, (
            tokens.tobytes() if combos else None
        )


def compute_text_signatures(
    texts: DataFrame,
    threshold_pct: int,
    width: int,
    min_doc_freq: int,
    max_broadcast_tokens: int,
) -> DataFrame:
    """Return the token set ``size`` and the ``singles`` and ``combinations`` signatures for each
    ``doc_id``, plus the packed ``tokens`` for documents that have combinations.

    Document frequencies are computed over all texts, and ``singles`` holds tokens found in fewer
    than ``min_doc_freq`` of them. Frequent tokens are broadcast if there are at most
    ``max_broadcast_tokens``, and joined otherwise.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_ranges = max(
        total_bytes // _TEXT_BYTES_PER_RANGE, 2 * get_shuffle_partitions(spark)
    )
    # Tokens with the same leading bits share a count, which can only overestimate their frequency.
    shift = 32 - num_ranges.bit_length()
    frequent_keys = ScratchTable(_frequent_keys(texts, width, shift, min_doc_freq))

    if frequent_keys.count <= max_broadcast_tokens:
        table = frequent_keys.rows.toArrow().sort_by("key")
        broadcast_freqs = spark.sparkContext.broadcast(
            [column.to_numpy() for column in table.columns]
        )
        key_set_cache: list[KeySet] = []

        def compute_from_broadcast(chunk: list[bytes]) -> list[tuple]:
            keys, counts = broadcast_freqs.value
            if not key_set_cache:
                key_set_cache.append(KeySet(keys.view(np.uint64)))
            return list(
                _iter_signatures(
                    shingle_sets(chunk, width),
                    key_set_cache[0],
                    counts,
                    shift,
                    threshold_pct,
                )
            )

        signatures = apply_text_kernel(
            compute_from_broadcast, _SIGNATURE_SCHEMA, F.col("text")
        )
    else:

        def compute_from_join(
            chunk: list[bytes], freq_lists: pa.ListArray
        ) -> list[tuple]:
            keys, counts = (
                column.to_numpy() for column in freq_lists.flatten().flatten()
            )
            keys, first_indices = np.unique(keys.view(np.uint64), return_index=True)
            token_sets = shingle_sets(chunk, width)
            return list(
                _iter_signatures(
                    token_sets,
                    KeySet(keys),
                    counts[first_indices],
                    shift,
                    threshold_pct,
                )
            )

        doc_keys = texts.select("doc_id", F.explode(_keys(width, shift)).alias("key"))
        freq_lists = (
            skew_join(doc_keys, frequent_keys.rows, "key")
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("key", "holders")).alias("frequent"))
        )
        texts = texts.join(freq_lists, "doc_id", "left")
        signatures = apply_text_kernel(
            compute_from_join, _SIGNATURE_SCHEMA, F.col("text"), F.col("frequent")
        )
    return texts.select("doc_id", signatures.alias("signed")).select(
        "doc_id", "signed.*"
    )


def _keys(width: int, shift: int) -> Column:
    def compute_keys(chunk: list[bytes]) -> list[np.ndarray]:
        return [
            (tokens >> np.uint64(shift)).view(np.int64)
            for tokens in shingle_sets(chunk, width)
        ]

    return apply_text_kernel(compute_keys, "array<long>", F.col("text"))
