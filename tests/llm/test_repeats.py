import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screenlake.llm.bwt import Index, build_indexes, insert_columns, longest_repeats
from screenlake.llm.repeats import remove_repeats
from tests.comparing import assert_rows
from tests.llm import by_definition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    generate_text,
)

STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=14).map(bytes)


def assert_is_index_of(
    index: Index, strings: list[bytes], endings: list[bytes]
) -> None:
    def compute_lcp(previous: tuple, current: tuple) -> int:
        ending_lcp = (
            len(commonprefix([previous[1], current[1]]))
            if previous[0] == current[0]
            else 0
        )
        return len(commonprefix([previous[0], current[0]])) + ending_lcp

    suffixes = sorted(
        (string[start:], endings[string_id], string_id, start)
        for string_id, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    lcp = [0, *map(compute_lcp, suffixes, suffixes[1:])]
    assert index.bwt.tolist() == [
        strings[n][pos - 1] + 1 if pos else 0 for *_, n, pos in suffixes
    ]
    assert index.lcp.tolist() == lcp
    max_lcp = {
        suffix[2:]: max(lcp[rank : rank + 2]) for rank, suffix in enumerate(suffixes)
    }
    expected = [
        [max_lcp[n, pos] for pos in range(len(string))]
        for n, string in enumerate(strings)
    ]
    assert [lengths.tolist() for lengths in longest_repeats(index)] == expected


@given(st.lists(st.tuples(STRINGS, STRINGS), min_size=1, max_size=6))
@settings(deadline=None, max_examples=300)
def test_insert_columns_matches_naive_suffix_sort(string_ending_pairs):
    strings, endings = zip(*string_ending_pairs)
    assert_is_index_of(
        insert_columns(Index.of_endings(endings), strings, 0), strings, endings
    )


def test_index_is_persisted_between_passes(spark):
    collections = [
        (0, [b"banana", b"bandana", b""], [b"s", b"s!", b""]),
        (1, [b"aa"], [b""]),
    ]
    schema = "id int, strings array<binary>, endings array<binary>"
    indexes = build_indexes(
        spark.createDataFrame(collections, schema), columns_per_pass=2
    )
    for row in indexes.rows.collect():
        assert_is_index_of(Index.stored_in(row.asDict()), *collections[row.id][1:])


def test_repeats_respect_min_length_and_document_boundaries(spark):
    texts = {
        1: "xabcdey",
        2: "abcdez",
        3: "pqrs",
        4: "tpqrs",
        5: "-lm",
        6: "nop",
        7: "lmnop",
    }
    texts |= {8: "ööö", 9: "!ééééé?", 10: "uuuuu", 11: "vvvvvv"}
    removals = {1: ([(1, 6)], b"xy"), 2: ([(0, 5)], b"z")}
    removals |= {9: ([(1, 11)], b"!?"), 11: ([(0, 6)], b"")}
    expected = [
        (doc_id, *removals.get(doc_id, ([], text.encode())))
        for doc_id, text in texts.items()
    ]
    result_df = remove_repeats(make_df(spark, "documents", texts).coalesce(1), length=5)
    assert_rows(result_df.select("doc_id", "removed_spans", "kept"), expected)


@pytest.mark.parametrize(("length", "collection_size"), [(14, 500), (36, 3), (400, 4)])
def test_repeats_are_independent_of_corpus_partitioning(spark, length, collection_size):
    rng = random.Random(length)
    passage = generate_text("passage", length // 4)
    texts = [
        f"{generate_text(n, 9)} {passage[n % 5 :]} {generate_text(n // 2, 9)}"
        for n in range(30)
    ]
    texts += [
        replace_random_words(generate_text("long", 2 * length), n % 4, n)
        for n in range(6)
    ]
    texts += ["".join(rng.choices("ab", k=60)) for _ in range(8)]
    texts += [(generate_text(n, n) * length)[: length + 9 * n] for n in range(1, 6)]
    texts += [*EDGE_CASE_TEXTS, generate_text("twice", length) * 2, "z" * 70_000]
    texts = dict(enumerate(texts))
    result_df = remove_repeats(
        make_df(spark, "documents", texts), length, collection_size
    )
    expected = by_definition.repeats(texts, length)
    assert_rows(result_df.select("doc_id", "removed_spans", "kept"), expected)
