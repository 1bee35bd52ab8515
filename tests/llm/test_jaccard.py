import random

import numpy as np
import pytest

from screenlake.llm import jaccard
from screenlake.llm.jaccard import (
    JaccardConfig,
    group_near_duplicates,
    find_similar_pairs,
)
from screenlake.llm.shingles import compute_prefix_signatures
from tests.comparing import assert_rows
from tests.llm import by_definition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    generate_text,
)

COLUMNS = ["doc_id", "n_shingles", "component_id"]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_sets_at_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for _ in range(3000):
        union_size = int(rng.integers(1, rng.choice([12, 200])))
        tokens = np.sort(rng.integers(1 << 64, size=union_size, dtype=np.uint64))
        doc_freqs = rng.choice(
            [0, 16, 70, 1024, 10**6], union_size, p=rng.dirichlet([0.5] * 5)
        )
        # Worst case for prefix filtering: the tokens unique to one set sort first.
        unshared = np.argsort(doc_freqs, kind="stable")[
            : union_size * (100 - percent) // 100
        ]
        drop_from_first = rng.random(len(unshared)) < rng.choice([0, 0.5])
        first, second = (
            compute_prefix_signatures(
                np.delete(tokens, dropped), np.delete(doc_freqs, dropped), percent
            )
            for dropped in (unshared[drop_from_first], unshared[~drop_from_first])
        )
        assert set(first[0]) & set(second[0]) or set(first[1]) & set(second[1])


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Build test texts keyed by document ID.

    Includes large and small clusters near the similarity threshold, a chain of successive
    edits, and short texts that share long boilerplate.
    """
    boilerplate = generate_text("notice", 50)
    chain = [generate_text("chain", 60)]
    texts = [
        replace_random_words(generate_text(n % 2, 100), n % 4, n) for n in range(160)
    ]
    texts += [
        replace_random_words(generate_text(10 + n // 3, 70), n % 3, n)
        for n in range(60)
    ]
    texts += [f"{generate_text(n, n % 12)} {boilerplate}" for n in range(100, 160)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 1, step))
    texts += [
        *chain,
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A\tb  c D",
        "a b c d e",
        "a a a a a",
        "a " * 50,
    ]
    return dict(zip(random.Random(2).sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "search",
    [
        JaccardConfig(),
        JaccardConfig(frequent_from=2, block_size=8),
        JaccardConfig(60, max_broadcast_tokens=0),
    ],
    ids=["usual", "small blocks", "joined frequencies"],
)
def test_groups_match_brute_force(spark, search):
    texts = make_near_duplicate_texts()
    grouped_df = group_near_duplicates(make_df(spark, "documents", texts), search)
    assert_rows(
        grouped_df.select(COLUMNS),
        by_definition.near_duplicate_report(texts, search.percent),
    )


def test_join_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = make_near_duplicate_texts()
    min_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    pairs_df, duplicates_df = find_similar_pairs(
        make_df(spark, "documents", texts), JaccardConfig(block_size=16)
    )
    assert_rows(
        pairs_df,
        by_definition.similar_pairs(
            {doc_id: text for text, doc_id in min_id_by_text.items()}
        ),
    )
    canonical_ids = [
        (doc_id, min_id_by_text[text or ""]) for doc_id, text in texts.items()
    ]
    assert_rows(
        duplicates_df,
        [(doc_id, min_id) for doc_id, min_id in canonical_ids if doc_id != min_id],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    words_by_doc = {1: words[:12], 2: words[:14], 3: words[20:31], 4: words[20:33]}
    docs_df = make_df(
        spark,
        "documents",
        {doc_id: " ".join(tokens) for doc_id, tokens in words_by_doc.items()},
    )
    expected = [(1, 8, 1), (2, 10, 1), (3, 7, 3), (4, 9, 4)]
    assert_rows(group_near_duplicates(docs_df).select(COLUMNS), expected)


def test_large_near_duplicate_cluster_needs_few_comparisons_per_block(
    spark, monkeypatch
):
    original_block_links = jaccard._block_links
    tile_counts = []

    def block_links_spy(members_df, tiles_df, search, spanning):
        tile_counts.append(tiles_df.count())
        return original_block_links(members_df, tiles_df, search, spanning)

    monkeypatch.setattr(jaccard, "_block_links", block_links_spy)
    docs_df = make_df(
        spark,
        "documents",
        {n: replace_random_words(generate_text(0, 110), 1, n) for n in range(3200)},
    )
    grouped_df = group_near_duplicates(docs_df, JaccardConfig(block_size=32))
    assert_rows(grouped_df.groupBy("component_id").count(), [(0, 3200)])
    assert sum(tile_counts) < 2 * 3200 / 32
