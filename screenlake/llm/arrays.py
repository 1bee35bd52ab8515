"""Vectorised work on texts inside tasks: chunks, words and rolling hashes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITESPACE = " \t\n\x0b\x0c\r"

# Odd multipliers, those of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def as_bytes(text: Column) -> Column:
    """A text in UTF-8; null is empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def iter_chunks(texts: pa.Array, size: int = 1 << 19) -> Iterator[slice]:
    """Consecutive slices of about ``size`` bytes, so that work arrays stay small."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return (slice(*bounds) for bounds in pairwise([0, *cuts.tolist(), len(texts)]))


def apply_text_kernel(
    kernel: Callable, returns: str, text: Column, *others: Column
) -> Column:
    """A column of type ``returns``, computed by ``kernel`` for one chunk of texts at a time.

    The kernel gets a list of UTF-8 texts and an Arrow array for each of ``others``. It returns one
    value per text, in a list or an Arrow array.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *rest = columns
        results = (
            kernel(texts[part].to_pylist(), *(column[part] for column in rest))
            for part in iter_chunks(texts)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return F.arrow_udf(apply, returns)(as_bytes(text), *others)


def remove_spans(text: Column, spans: Column) -> Column:
    """The bytes of a text outside ``spans``, which are ordered and have a ``start`` and ``end``."""

    def cut(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    return apply_text_kernel(
        lambda texts, found: list(map(cut, texts, found.to_pylist())),
        "binary",
        text,
        spans,
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of stretches of these sizes: its stretch, and its place within it."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def build_struct_lists(owners: np.ndarray, count: int, **fields) -> pa.Array:
    """``count`` lists of structs. ``owners``, ascending, names the list of each struct."""
    structs = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)), structs
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values in which every bit affects all others."""
    for multiplier in _SPLITMIX64_MULTIPLIERS:
        values = values * multiplier
        values ^= values >> np.uint64(31)
    return values


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce every ``width`` consecutive values, doubling the covered stretch at each step."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:])
        covered += shift
    return values


def rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    return _rolling_reduce(values, width, np.minimum)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * _GOLDEN_RATIO_64
        mixed += right
        mixed *= _SPLITMIX64_MULTIPLIERS[0]
        mixed ^= mixed >> np.uint64(29)
        return mixed

    return _rolling_reduce(values.astype(np.uint64, copy=False), width, combine)


class TokenizedTexts:
    """The words of several texts in one sequence, with A to Z in lower case.

    A word is a run of bytes other than ``separators``, which must include the line feed. The
    words of text ``i`` are those from ``firsts[i]`` up to ``firsts[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes):
        self._data = b"\n".join([b"", *texts, b"\n" * 8]).lower()
        is_inside = bytes(byte not in separators for byte in range(256))
        inside = np.frombuffer(self._data.translate(is_inside), bool)
        self._edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The text to which each of these words belongs."""
        return np.searchsorted(self.firsts, places, "right") - 1

    def spellings(self, places: np.ndarray) -> pa.Array:
        """The bytes of these words."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return words_and_gaps.take(2 * places)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, summed from its blocks of eight bytes."""
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)

        def block_hashes(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            surplus = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return mix64(
                (blocks[starts] << surplus)
                + remaining.view(np.uint64) * _GOLDEN_RATIO_64
            )

        lengths = self.ends - self.starts
        hashes = block_hashes(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        which, block = expand_segments((lengths[long] - 1) // 8)
        words, skipped = long[which], 8 * block + 8
        later = block_hashes(self.starts[words] + skipped, lengths[words] - skipped)
        np.add.at(hashes, words, later)
        return hashes


class KeySet:
    """Sorted 64-bit keys behind a bitmap that turns most absent keys away without a search."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._bitmap = np.zeros(8 << len(keys).bit_length(), bool)
        self._bitmap[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._bitmap) - 1)

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``probes`` and in ``keys`` of all pairs that are equal."""
        likely = np.flatnonzero(self._bitmap[self._slots(probes)])
        first = np.searchsorted(self.keys, probes[likely])
        which, step = expand_segments(
            np.searchsorted(self.keys, probes[likely], "right") - first
        )
        return likely[which], first[which] + step
