"""Tests for the executor-side array helpers and the helpers that combine their results."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screenlake.llm import frames
from screenlake.llm.arrays import KeySet, TokenizedTexts, rolling_hashes, rolling_minima
from screenlake.llm.components import find_connected_components
from tests.comparing import assert_rows
from tests.llm import by_definition
from tests.llm.corpora import make_df

TEXTS = st.lists(
    st.text("aAb\x00é \n", max_size=60).map(str.encode), min_size=1, max_size=5
)


@given(TEXTS)
@settings(deadline=None)
def test_token_hashes_match_iff_tokens_match(texts):
    tokens = TokenizedTexts(texts, b" \n")
    expected = [word for text in texts for word in text.lower().split()]
    assert tokens.counts.tolist() == [len(text.split()) for text in texts]
    hashes = tokens.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 20))
@settings(deadline=None)
def test_rolling_functions_depend_only_on_window_contents(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint8), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert rolling_minima(np.array(values), width).tolist() == list(map(min, windows))


def test_key_set_matches_duplicate_keys():
    keys = KeySet(np.array([3, 3, 9, 2**63 + 1], np.uint64))
    query_indices, key_indices = keys.matches(
        np.array([2**63 + 1, 1, 3, 3 + 2**40], np.uint64)
    )
    assert list(zip(query_indices, key_indices)) == [(0, 3), (2, 0), (2, 1)]


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_are_independent_of_partitioning(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 200), 300)
    links = list(zip(chain, chain[1:])) + [(500, 500)]
    links += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(150)
    ]
    expected = by_definition.connected_components(
        {node for link in links for node in link}, links
    )
    assert_rows(
        find_connected_components(spark.createDataFrame(links), links_per_task),
        expected.items(),
    )


def test_deduplicates_texts_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 1)
    docs_df = make_df(spark, "documents", {1: "a", 2: "b", 3: "a", 4: None, 5: ""})
    unique_df, duplicates_df = frames.deduplicate_texts(docs_df)
    assert_rows(unique_df, [(1, "a"), (2, "b"), (4, "")])
    assert_rows(duplicates_df, [(3, 1), (5, 4)])
