"""Exact substring deduplication: remove long repeated strings from a corpus using suffix sorting.

A single index over the whole corpus would be rewritten once per column, so the corpus is
partitioned into collections that cannot share a repeat. Every window of the target length has an
anchor (minimizer): its substring with the smallest hash. Identical windows have the same anchor.
Texts are split into overlapping pieces whose windows share an anchor, and all pieces with the same
anchor go into one ``bwt`` collection. Its longest common prefixes then identify the repeated
windows. No window starts after its anchor, so the remainder of each piece is passed to the index
only as an ending.
"""

import math
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.llm.arrays import (
    build_struct_lists,
    sizes_to_offsets,
    apply_text_kernel,
    rolling_hashes,
    rolling_minima,
    remove_spans,
)
from screenlake.llm.bwt import (
    MAX_STRING_BYTES,
    Index,
    build_indexes,
    longest_repeats,
    iter_batch_rows,
)
from screenlake.llm.frames import (
    with_lookup_columns,
    deduplicate_texts,
    deduplicate_by_key,
    pick,
)
from screenlake.operators.joins import skew_join, union_all
from screenlake.session import get_shuffle_partitions
from screenlake.sources.scratch import ScratchTable, materialize

_OFFSET_SENTINEL = 1 << 62
_WINDOW_BATCH_SIZE = 1 << 15
_COLLECTIONS_PER_TASK = 8
_PIECES_SCHEMA = "array<struct<start: int, size: int, anchor: long, offset: int, piece: binary, sequel: int>>"
_CONTENTS_SCHEMA = "array<struct<piece: binary, anchor: long, crowded: boolean, offset: int, text: binary>>"


def _split_into_pieces(texts: list[bytes], length: int, slack: int) -> pa.Array:
    """Split each text into pieces, using anchors that are ``slack`` bytes shorter than a window.

    In every window of a piece, the anchor first occurs at the piece's ``offset``, so the windows
    are all distinct. ``piece`` is a digest of the content. Periodic text produces consecutive
    identical pieces: only the first is emitted, and its ``sequel`` is the number of additional
    bytes covered by the rest.
    """
    data = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    window_ends = np.maximum(text_offsets[1:] - length + 1, text_offsets[:-1])
    boundaries = np.concatenate([text_offsets, window_ends])
    piece_batches = [np.empty((6, 0), np.int64)]
    digests = []
    for batch_start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        chunk = data[batch_start : batch_start + _WINDOW_BATCH_SIZE + length - 1]
        pieces = _find_anchored_runs(chunk, boundaries - batch_start, length, slack)
        pieces[0] += batch_start
        text_ids = np.searchsorted(text_offsets, pieces[0], "right") - 1
        pieces = np.vstack([pieces, text_ids])[:, pieces[0] < window_ends[text_ids]]
        starts, sizes, _, _, text_ids = pieces.tolist()

        content_hashes = (
            xxhash.xxh3_128_digest(data[start : start + size])
            for start, size in zip(starts, sizes)
        )
        runs = [
            (piece, len(list(run)))
            for (_, piece), run in groupby(zip(text_ids, content_hashes))
        ]
        run_offsets = sizes_to_offsets([count for _, count in runs])
        extra_bytes = pieces[0, run_offsets[1:] - 1] - pieces[0, run_offsets[:-1]]
        piece_batches.append(np.vstack([pieces[:, run_offsets[:-1]], extra_bytes]))
        digests += [piece for piece, _ in runs]

    starts, sizes, anchors, offsets, text_ids, extra_bytes = np.concatenate(
        piece_batches, axis=1
    )
    return build_struct_lists(
        text_ids,
        len(texts),
        start=starts - text_offsets[text_ids],
        size=sizes,
        anchor=anchors,
        offset=offsets,
        piece=digests,
        sequel=extra_bytes,
    )


def _find_anchored_runs(
    data: bytes, boundaries: np.ndarray, length: int, slack: int
) -> np.ndarray:
    """Return the start, size, anchor and offset of each piece, also splitting at ``boundaries``."""
    hashes = rolling_hashes(np.frombuffer(data, np.uint8), length - slack).view(
        np.int64
    )
    anchors = rolling_minima(hashes, slack + 1)
    anchor_expires = hashes[: len(anchors) - 1] == anchors[:-1]
    is_start = np.append(True, anchor_expires | (anchors[1:] != anchors[:-1]))
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(is_start)) + length - 1
    offsets = sliding_window_view(hashes, slack + 1)[starts].argmin(axis=1)
    return np.stack([starts, sizes, anchors[starts], offsets])


def _extract_piece_contents(text: bytes, requests: list[dict]) -> Iterator[tuple]:
    for request in requests:
        content = text[request["start"] : request["start"] + request["size"]]
        yield request["piece"], request["anchor"], request["crowded"], request[
            "offset"
        ], content


class _PieceTables(NamedTuple):
    """Occurrences of pieces with a shared anchor (``places``), spans of pieces that are duplicated
    in full (``twice``), and the text of the distinct pieces to index (``contents``)."""

    places: DataFrame
    twice: DataFrame
    contents: ScratchTable


def _build_piece_tables(
    texts: DataFrame, length: int, slack: int, collection_size: int
) -> _PieceTables:
    pieces_col = apply_text_kernel(
        lambda batch: _split_into_pieces(batch, length, slack),
        _PIECES_SCHEMA,
        F.col("text"),
    )
    all_pieces = ScratchTable(texts.select("doc_id", F.inline(pieces_col)))
    copy_count = F.expr("sum(if(sequel > 0, 2, 1)) AS copies")
    shared_anchors = (
        all_pieces.rows.groupBy("anchor")
        .agg(copy_count)
        .filter("copies > 1")
        .drop("copies")
    )
    occurrences = materialize(skew_join(all_pieces.rows, shared_anchors, "anchor"))
    all_pieces.discard()

    distinct_pieces = materialize(
        occurrences.groupBy("anchor", "piece", "size", "offset").agg(
            copy_count, F.min(F.struct("doc_id", "start")).alias("place")
        )
    )
    multi_piece_anchors = (
        distinct_pieces.groupBy("anchor")
        .agg(F.count("*").alias("pieces"))
        .filter("pieces > 1")
    )
    request = F.struct(
        "piece",
        "anchor",
        ((F.col("pieces") > collection_size) & (slack > 0)).alias("crowded"),
        "offset",
        "place.start",
        "size",
    )
    requests_by_doc = materialize(
        skew_join(distinct_pieces, multi_piece_anchors, "anchor")
        .groupBy("place.doc_id")
        .agg(F.collect_list(request).alias("wanted"))
    )

    def extract_batch(batch: list[bytes], requests: pa.Array) -> list[list[tuple]]:
        return [
            list(_extract_piece_contents(*pair))
            for pair in zip(batch, requests.to_pylist())
        ]

    contents = ScratchTable(
        pick(texts, requests_by_doc.select("doc_id"))
        .join(requests_by_doc, "doc_id")
        .select(
            F.inline(
                apply_text_kernel(
                    extract_batch, _CONTENTS_SCHEMA, F.col("text"), F.col("wanted")
                )
            )
        ),
        crowded=F.count_if("crowded"),
    )
    duplicate_spans = distinct_pieces.filter("copies > 1").selectExpr(
        "piece", "0L AS low", "bigint(size) AS high"
    )
    return _PieceTables(occurrences, duplicate_spans, contents)


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[low, high)`` spans into maximal ``runs`` per ``doc_id``."""
    sorted_bounds = [
        F.sort_array(F.collect_list(name)).alias(name) for name in ("low", "high")
    ]
    starts = "filter(low, (edge, i) -> i = 0 OR edge > high[i - 1])"
    ends = "filter(high, (edge, i) -> i = size(low) - 1 OR edge < low[i + 1])"
    runs = f"zip_with({starts}, {ends}, (a, b) -> struct(a AS start, b AS end)) AS runs"
    return spans.groupBy("doc_id").agg(*sorted_bounds).selectExpr("doc_id", runs)


def _find_spans_with_index(
    levels: list[_PieceTables], length: int, collection_size: int
) -> DataFrame:
    """Return the repeated ``[low, high)`` spans within each ``piece`` not flagged ``crowded``."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in iter_batch_rows(batch)):
            spans = []
            for piece, repeat_lengths in zip(
                row["pieces"], longest_repeats(Index.stored_in(row))
            ):
                runs = re.finditer(b"\x01+", (repeat_lengths >= length).tobytes())
                spans += [(piece, run.start(), run.end() + length - 1) for run in runs]
            if spans:
                yield pa.record_batch(
                    list(map(pa.array, zip(*spans))), ["piece", "low", "high"]
                )

    tables = [level.contents for level in levels]
    pieces = union_all(table.rows for table in tables).filter("NOT crowded")
    num_collections = (
        sum(table.count - table.measured["crowded"] for table in tables)
        // collection_size
        + 1
    )
    num_tasks = max(
        get_shuffle_partitions(pieces.sparkSession),
        math.ceil(num_collections / _COLLECTIONS_PER_TASK),
    )
    indexes = build_indexes(
        pieces.withColumn(
            "collection", F.pmod(F.xxhash64("anchor"), F.lit(num_collections))
        )
        .repartition(min(num_tasks, num_collections), "collection")
        .withColumn("head", F.expr("substr(text, 1, offset + 1)"))
        .withColumn("rest", F.expr("substr(text, offset + 2)"))
        .groupBy("collection")
        .agg(F.collect_list(F.struct("piece", "head", "rest")).alias("members"))
        .selectExpr(
            "members.piece AS pieces",
            "members.head AS strings",
            "members.rest AS endings",
        )
    )
    spans = materialize(
        indexes.rows.mapInArrow(extract_spans, "piece binary, low long, high long")
    )
    indexes.discard()
    return spans


def _find_repeated_spans(
    texts: DataFrame, length: int, collection_size: int
) -> DataFrame:
    """Return possibly overlapping ``[low, high)`` spans that cover each ``doc_id``'s repeats.

    If a skewed anchor has too many pieces for one collection, its pieces are treated as documents
    and split again with longer anchors. At the last level the anchor is the whole window, so each
    anchor has only one distinct piece.
    """
    levels = []
    for slack in sorted({length * 2 // 3, length // 12, 0}, reverse=True):
        levels.append(_build_piece_tables(texts, length, slack, collection_size))
        contents = levels[-1].contents
        if not contents.measured["crowded"]:
            break
        texts = contents.rows.filter("crowded").select(
            F.col("piece").alias("doc_id"), "text"
        )

    indexed_spans = _find_spans_with_index(levels, length, collection_size)
    spans = None
    for occurrences, duplicate_spans, _ in reversed(levels):
        piece_spans = indexed_spans.union(duplicate_spans)
        if spans:
            piece_spans = piece_spans.union(
                _merged(spans).select("doc_id", F.inline("runs"))
            )
        spans = skew_join(occurrences, piece_spans, "piece").selectExpr(
            "doc_id", "start + low AS low", "start + high + sequel AS high"
        )
    return spans


def remove_repeats(
    docs: DataFrame, length: int = 400, collection_size: int = 384
) -> DataFrame:
    """Add ``removed_spans`` (UTF-8 byte offsets) and ``kept`` (the remaining bytes) for each text.

    A byte is removed if it is part of a ``length``-byte substring that also occurs at any other
    position, in the same document or another. Overlapping matches count, and every occurrence is
    removed. Spans are maximal and may split a multi-byte character. ``collection_size`` is the
    target number of pieces per index and does not affect the result.

    A null text is treated as empty. Rows are deduplicated by ``doc_id``, keeping the greatest text.
    Rows with a null id are excluded from matching and keep all their bytes.
    """
    if not 0 < length <= MAX_STRING_BYTES // 4:
        raise ValueError(f"length must be from 1 to {MAX_STRING_BYTES // 4}")
    docs = deduplicate_by_key(docs)
    texts, duplicates = deduplicate_texts(docs.filter(F.octet_length("text") >= length))
    # Exact duplicates are removed in full. The sentinel end is clamped to the text length below.
    duplicate_spans = duplicates.select(
        F.explode(F.array("doc_id", "original")), F.lit(0), F.lit(_OFFSET_SENTINEL)
    )
    merged_spans = _merged(
        _find_repeated_spans(texts, length, collection_size).union(
            duplicate_spans.distinct()
        )
    )

    def output_columns(row: Column) -> dict[str, Column]:
        spans = F.transform(
            F.coalesce(row["runs"], F.array()),
            lambda run: run.withField(
                "end", F.least(run["end"], F.octet_length("text"))
            ),
        )
        return {"removed_spans": spans, "kept": remove_spans(F.col("text"), spans)}

    return with_lookup_columns(docs, F.col("doc_id"), merged_spans, output_columns)
