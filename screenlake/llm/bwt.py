"""Column-wise Burrows-Wheeler transform (BWT) and LCP array construction for string collections.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (WABI 2012). The strings form the rows
of a matrix, and each step inserts one column, from last to first, adding one suffix per string.
Each collection is an independent row of a table. A pass reads the table's files sequentially,
inserts a batch of columns into every collection and writes new files, so only a few collections
are in memory at once and losing an executor only requires recomputing part of one pass.

Each string is followed by an *ending*, which replaces the usual end marker. Endings affect sort
order and longest common prefix (LCP) values, but suffixes that start inside them are not indexed.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.sources.scratch import ScratchTable

# LCP values are stored as uint16.
MAX_STRING_BYTES = (1 << 16) - 1

_SYMBOL_BITS = 9


class Index(NamedTuple):
    """Sorted index of the suffixes inserted so far, preceded by one row per string ending.

    ``bwt`` holds the byte before each suffix plus 1, or 0 if unknown. ``lcp`` holds the length of
    the prefix shared with the previous row. ``shortest`` and ``longest`` hold the row indices of
    each string's ending and longest suffix, respectively.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    @staticmethod
    def of_endings(endings: Sequence[bytes]) -> "Index":
        order = sorted(range(len(endings)), key=endings.__getitem__)
        lcp = [
            0,
            *(
                _common_prefix_length(endings[a], endings[b])
                for a, b in pairwise(order)
            ),
        ]
        rows = np.argsort(order)
        return Index(
            np.zeros(len(rows), np.uint16), np.array(lcp, np.uint16), rows, rows.copy()
        )

    @staticmethod
    def stored_in(row: dict) -> "Index":
        if row["bwt"] is None:
            return Index.of_endings(row["endings"])
        dtypes = zip(Index._fields, [np.uint16, np.uint16, np.int64, np.int64])
        return Index(
            *(np.frombuffer(row[name], dtype).copy() for name, dtype in dtypes)
        )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size], "big") ^ int.from_bytes(right[:size], "big")
    return size - (diff_bits.bit_length() + 7) // 8


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each inclusive range ``[start, end]``."""
    # Sort descending so the gaps between ranges are empty and add no work to reduceat.
    order = np.argsort(-starts)
    bounds = np.stack([starts[order], ends[order]], axis=1).ravel()
    minima = np.empty(len(starts), values.dtype)
    minima[order] = np.minimum.reduceat(values, bounds)[::2]
    return np.minimum(minima, values[ends])


def insert_column(index: Index, column: np.ndarray) -> Index:
    """Prepend a symbol to each string's longest suffix; 0 marks a string not yet started."""
    bwt, lcp, shortest, longest = index
    active = np.flatnonzero(column)
    bwt[longest] = column

    # Sorting by (symbol, row) gives the order of the suffixes that start with those symbols.
    dtype = np.uint32 if len(bwt) < 1 << (32 - _SYMBOL_BITS) else np.uint64
    row_bits = 32 - _SYMBOL_BITS if dtype is np.uint32 else 48
    keys = np.left_shift(bwt, row_bits, dtype=dtype)
    keys |= np.arange(len(bwt), dtype=dtype)
    inserted_keys = keys[longest[active]]
    keys.sort()
    ranks = np.searchsorted(keys, inserted_keys)
    new_rows = ranks + len(active)

    # For adjacent suffixes with the same first symbol, the LCP is 1 plus that of their remainders.
    lcp_ranks = np.concatenate([ranks, ranks + 1])
    lcp_ranks = lcp_ranks[(lcp_ranks > 0) & (lcp_ranks < len(keys))]
    symbols, old_rows = np.divmod(
        keys[[lcp_ranks - 1, lcp_ranks]].astype(np.int64), 1 << row_bits
    )
    is_match = symbols[0] == symbols[1]
    lcp_values = np.zeros(len(lcp_ranks), lcp.dtype)
    lcp_values[is_match] = 1 + _range_minima(
        lcp, old_rows[0, is_match] + 1, old_rows[1, is_match]
    )

    is_old = np.ones(len(bwt) + len(new_rows), bool)
    is_old[new_rows] = False
    new_bwt, new_lcp = np.zeros((2, len(is_old)), np.uint16)
    new_bwt[is_old], new_lcp[is_old] = bwt, lcp
    new_lcp[lcp_ranks + len(active)] = lcp_values
    longest[active] = new_rows
    return Index(new_bwt, new_lcp, shortest, longest)


def insert_columns(index: Index, strings: Sequence[bytes], start: int) -> Index:
    """Insert the columns of ``strings`` from the last one down to ``start``."""
    columns = np.zeros(
        (max(max(map(len, strings)) - start, 0), len(strings)), np.uint16
    )
    for i, string in enumerate(strings):
        suffix = np.frombuffer(string[start:], np.uint8)
        columns[: len(suffix), i] = suffix.astype(np.uint16) + 1
    for column in columns[::-1]:
        index = insert_column(index, column)
    return index


def longest_repeats(index: Index) -> list[np.ndarray]:
    """Return the length of the longest repeated substring at each offset of each string."""
    num_strings = len(index.longest)
    repeat_lengths = np.maximum(index.lcp, np.append(index.lcp[1:], 0))
    lf_mapping = np.empty(len(index.bwt), np.int64)
    lf_mapping[np.argsort(index.bwt, kind="stable")] = np.arange(len(lf_mapping))
    lf_mapping[index.longest] = index.longest

    rows, lengths, by_step = index.shortest, np.zeros(num_strings, int), []
    while (is_active := rows != index.longest).any():
        rows, lengths = lf_mapping[rows], lengths + is_active
        by_step.append(repeat_lengths[rows])
    by_string = np.reshape(by_step, (-1, num_strings)).T
    return [repeats[:length][::-1] for repeats, length in zip(by_string, lengths)]


def _run_insertion_pass(collections: DataFrame, start: int) -> DataFrame:
    def update_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in iter_batch_rows(batch):
                index = insert_columns(Index.stored_in(row), row["strings"], start)
                row |= {
                    name: array.tobytes() for name, array in index._asdict().items()
                }
                row |= {
                    "strings": [string[:start] for string in row["strings"]],
                    "endings": [],
                }
                yield pa.RecordBatch.from_pylist([row], batch.schema)

    return collections.mapInArrow(update_indexes, collections.schema)


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over the rows of a batch, converting one row at a time to a dict."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))


def build_indexes(collections: DataFrame, columns_per_pass: int = 160) -> ScratchTable:
    """Build an ``Index`` per row, consuming ``strings`` and ``endings``. Keep all other columns."""
    initial_df = collections.withColumns(
        dict.fromkeys(Index._fields, F.lit(None).cast("binary"))
    )
    input_cols = ("strings", "endings")
    max_lengths = {
        name: F.max(F.array_max(F.transform(name, F.length))) for name in input_cols
    }
    table = ScratchTable(initial_df, **max_lengths)
    max_string_len, max_ending_len = (table.measured[name] or 0 for name in max_lengths)
    if max_string_len + max_ending_len > MAX_STRING_BYTES:
        raise ValueError(f"strings may have at most {MAX_STRING_BYTES} bytes")
    for start in reversed(range(0, max_string_len, columns_per_pass)):
        prev_table, table = table, ScratchTable(_run_insertion_pass(table.rows, start))
        prev_table.discard()
    return table
