"""Detect and remove benchmark contamination in training documents using word n-gram matching."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.llm.arrays import (
    KeySet,
    TokenizedTexts,
    as_bytes,
    build_struct_lists,
    apply_text_kernel,
    rolling_hashes,
    expand_segments,
    remove_spans,
)
from screenlake.llm.frames import unique_column_name
from screenlake.sources.scratch import ScratchTable

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCHES_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>, "
    "hit_spans: array<struct<start: long, end: long, first_word: long, n_words: long>>>"
)


class _NgramOccurrences(NamedTuple):
    """N-gram matches: first word position, word count and id of the matched benchmark n-gram."""

    places: np.ndarray
    widths: np.ndarray
    windows: np.ndarray


def _ngrams_equal(
    left: TokenizedTexts,
    places: np.ndarray,
    right: TokenizedTexts,
    others: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    """Compare the n-grams of ``widths`` words at positions ``places`` and ``others`` pairwise."""
    all_equal = np.ones(len(places), bool)
    for offset in range(widths.max(initial=0)):
        offsets = np.minimum(offset, widths - 1)
        words_equal = pc.equal(
            left.spellings(places + offsets), right.spellings(others + offsets)
        )
        all_equal &= words_equal.to_numpy(zero_copy_only=False)
    return all_equal


class _NgramIndex:
    """Hash-based inverted index from distinct word n-grams to the items that contain them."""

    def __init__(self, items: pa.Table, width: int):
        self._words = words = TokenizedTexts(items["text"].to_pylist(), _SEPARATORS)
        self._item_ids = items["item_id"].to_pylist()
        item_widths = np.minimum(words.counts, width)
        item_idx, offsets = expand_segments(
            np.where(item_widths > 0, words.counts - item_widths + 1, 0)
        )
        starts = words.firsts[item_idx] + offsets
        widths = item_widths[item_idx]
        self._distinct_widths = np.unique(widths).tolist()

        word_hashes = words.hashes()
        hashes = np.empty(len(starts), np.uint64)
        for n in self._distinct_widths:
            hashes[widths == n] = rolling_hashes(word_hashes, n)[starts[widths == n]]
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        widths = widths[order]

        same_hash = (
            np.flatnonzero((hashes[1:] == hashes[:-1]) & (widths[1:] == widths[:-1]))
            + 1
        )
        duplicates = same_hash[
            _ngrams_equal(
                words,
                starts[same_hash],
                words,
                starts[same_hash - 1],
                widths[same_hash],
            )
        ]
        unique_idx = np.delete(np.arange(len(order)), duplicates)
        self._hashes = KeySet(hashes[unique_idx])
        self._places = starts[unique_idx]
        self._widths = widths[unique_idx]
        self._holders = item_idx[order]
        self._first_holders = np.append(unique_idx, len(order))

    def occurrences(self, words: TokenizedTexts) -> _NgramOccurrences:
        """Find indexed n-grams in the texts, comparing words to rule out hash collisions."""
        word_hashes = words.hashes()
        candidates = [np.empty((3, 0), np.int64)]
        for width in self._distinct_widths:
            starts, ngram_ids = self._hashes.matches(rolling_hashes(word_hashes, width))
            in_bounds = starts + width <= words.firsts[words.owners(starts) + 1]
            widths = self._widths[ngram_ids]
            candidates.append(
                np.stack([starts, widths, ngram_ids])[:, in_bounds & (widths == width)]
            )
        starts, widths, ngram_ids = matches = np.concatenate(candidates, axis=1)
        is_verified = _ngrams_equal(
            words, starts, self._words, self._places[ngram_ids], widths
        )
        return _NgramOccurrences(*matches[:, is_verified])

    def item_ids(self, ngram_id: int) -> Iterator[str | None]:
        postings = self._holders[
            self._first_holders[ngram_id] : self._first_holders[ngram_id + 1]
        ]
        return (self._item_ids[item_idx] for item_idx in postings)


def _scan_texts(
    index: _NgramIndex, texts: list[bytes], previous: pa.StructArray
) -> pa.StructArray:
    """Scan ``texts`` for indexed n-grams and merge the matches with the ``previous`` results."""
    words = TokenizedTexts(texts, _SEPARATORS)
    matches = index.occurrences(words)
    item_ids = [
        set(ids or ()) for ids in pc.struct_field(previous, "item_ids").to_pylist()
    ]
    for i, ngram_id in set(
        zip(words.owners(matches.places).tolist(), matches.windows.tolist())
    ):
        item_ids[i].update(index.item_ids(ngram_id))

    is_hit = np.zeros(len(words.starts), bool)
    match_idx, offsets = expand_segments(matches.widths)
    is_hit[matches.places[match_idx] + offsets] = True
    for text_offset, spans in zip(
        words.firsts, pc.struct_field(previous, "hit_spans").to_pylist()
    ):
        for span in spans or ():
            is_hit[text_offset + span["first_word"] :][: span["n_words"]] = True

    hits = np.flatnonzero(is_hit)
    hit_texts = words.owners(hits)
    # Offset each position by its text index so that spans never merge across texts.
    run_starts = np.flatnonzero(np.diff(hits + hit_texts, prepend=-2) > 1)
    first_words = hits[run_starts]
    lengths = np.diff(run_starts, append=len(hits))
    span_texts = hit_texts[run_starts]
    fields = {
        "n_words": words.counts,
        "n_hit": np.bincount(hit_texts, minlength=len(texts)),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "hit_spans": build_struct_lists(
            span_texts,
            len(texts),
            start=words.starts[first_words] - words.text_starts[span_texts],
            end=words.ends[first_words + lengths - 1] - words.text_starts[span_texts],
            first_word=first_words - words.firsts[span_texts],
            n_words=lengths,
        ),
    }
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )


def _scan_column(broadcast_index: Broadcast, previous: Column) -> Column:
    index_cache: list[_NgramIndex] = []

    def scan_batch(
        texts: list[bytes], previous_matches: pa.StructArray
    ) -> pa.StructArray:
        if not index_cache:
            index_cache.append(cloudpickle.loads(broadcast_index.value))
        return _scan_texts(index_cache[0], texts, previous_matches)

    return apply_text_kernel(scan_batch, _MATCHES_SCHEMA, F.col("text"), previous)


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the items into shards of at most ``max_bytes``, excluding each shard's largest item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), as_bytes(F.col("text")).alias("text")
    ).distinct()
    item_size = F.length("text") + F.coalesce(F.length("item_id"), F.lit(0))
    num_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_size) - F.max(item_size)).alias("load")
        )
        if shard_sizes.filter(F.col("load") > max_bytes).isEmpty():
            return [items.filter(shard_id == i) for i in range(num_shards)]
        num_shards *= 2


def _with_benchmark_matches(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    width: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    docs = docs.withColumn(name, F.lit(None).cast(_MATCHES_SCHEMA))
    table = None
    shards = _shard_benchmark(benchmark, max_broadcast_bytes)
    for shard in shards:
        pickled_index = cloudpickle.dumps(_NgramIndex(shard.toArrow(), width))
        broadcast_index = docs.sparkSession.sparkContext.broadcast(pickled_index)
        docs = docs.withColumn(name, _scan_column(broadcast_index, F.col(name)))
        if shard is not shards[-1]:
            prev_table, table = table, ScratchTable(docs)
            docs = table.rows
            broadcast_index.unpersist()
            if prev_table:
                prev_table.discard()
    return docs


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans`` (byte and word offsets).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Every n-gram
    of ``width`` words in a benchmark item is indexed; a shorter item is indexed as one n-gram. A
    document word counts as a hit if it is part of a matching n-gram.

    The n-gram index is broadcast, so documents are never shuffled. A benchmark larger than
    ``max_broadcast_bytes`` is split into shards, with one scan per shard and the same result.

    Rows are scanned independently, regardless of id. Null texts have no words. Duplicate item ids
    are listed once, and items with a null id produce hits but are omitted from ``item_ids``.
    """
    matches_col = unique_column_name(docs, "found")
    scanned_df = _with_benchmark_matches(
        docs, matches_col, benchmark, width, max_broadcast_bytes
    )
    fields = scanned_df.schema[matches_col].dataType.names
    return scanned_df.withColumns(
        {field: F.col(matches_col)[field] for field in fields}
    ).drop(matches_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    width: int = 10,
    max_broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove the ``documents`` flagged by ``find_contamination``, or only the matching ``spans``.

    The columns are preserved, and documents without a hit are returned unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    matches_col = unique_column_name(docs, "found")
    scanned_df = _with_benchmark_matches(
        docs, matches_col, benchmark, width, max_broadcast_bytes
    )
    if remove == "documents":
        return scanned_df.filter(F.col(matches_col)["n_hit"] == 0).drop(matches_col)
    clean_text = remove_spans(F.col("text"), F.col(matches_col)["hit_spans"]).cast(
        "string"
    )
    return scanned_df.withColumn(
        "text", F.when(F.col("text").isNotNull(), clean_text)
    ).drop(matches_col)
