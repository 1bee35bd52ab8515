"""Test the operators against plain Python reference results on multi-partition data."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenlake.operators import ordered
from screenlake.operators import pairs as pair_search
from screenlake.operators.inspection import preview, profile
from screenlake.operators.joins import (
    TILE_COLUMNS,
    fan_out_join,
    assign_tiles,
    skew_join,
)
from screenlake.operators.pairs import generate_candidate_pairs, set_similarity_join
from screenlake.operators.quantiles import histogram, quantile
from screenlake.operators.ranking import (
    explode_range,
    top_n_excluding,
    top_k,
    top_n_per_group,
)
from screenlake.operators.sampling import bounded_sample
from tests.comparing import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows(size: int) -> list[tuple]:
    """Generate (group, unique step, value) rows. About half share a hot key; some keys are null."""
    rng = random.Random(size)
    groups = ["hot"] * 8 + [None, None, *"abcxyz"]
    return [
        (rng.choice(groups), step, rng.choice([None, *range(6)]))
        for step in rng.sample(range(10 * size), size)
    ]


def group_rows(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: -row[1]):
        groups[row[0]].append(row)
    return groups


def make_df(spark, rows):
    return spark.createDataFrame(rows, "g string, step int, value int")


@pytest.mark.parametrize(("size", "partitions"), [(400, 8), (40, 32), (1, 8)])
def test_window_measures_span_partition_boundaries(spark, configure, size, partitions):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    rows = make_skewed_rows(size)
    result = ordered.with_window_measures(
        make_df(spark, rows),
        ["g"],
        [F.desc("step")],
        place=ordered.position(),
        size=ordered.group_size(),
        best=ordered.running_max("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        recent=ordered.trailing_values("value", 4),
    )
    expected = []
    for members in group_rows(rows).values():
        values = [row[2] for row in members]
        for i, row in enumerate(members):
            max_value = max(
                (value for value in values[: i + 1] if value is not None), default=None
            )
            lag_lead = [None, *values][i], [*values, None][i + 1]
            expected.append(
                (*row, i + 1, len(values), max_value, *lag_lead, values[: i + 1][-4:])
            )
    assert_rows(result, expected)


def test_global_row_number_preserves_order_across_partitions(spark):
    rows = make_skewed_rows(300)
    numbered_df = ordered.add_global_row_number(make_df(spark, rows), ["step"])
    expected = [
        (*row, n) for n, row in enumerate(sorted(rows, key=lambda row: row[1]), 1)
    ]
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows(numbered_df, expected, ordered=True)


@pytest.mark.parametrize("n", [0, 3, 1200])
def test_top_n_per_group_handles_small_and_large_n(spark, n):
    rows = make_skewed_rows(3000)
    ranked_df = top_n_per_group(make_df(spark, rows), ["g"], [F.desc("step")], n)
    groups = group_rows(rows).values()
    assert dict(ranked_df.dtypes)["row_num"] == "int"
    assert_rows(
        ranked_df, [(*row, i) for group in groups for i, row in enumerate(group[:n], 1)]
    )


def test_top_k_and_preview_are_deterministic(spark):
    rows = make_skewed_rows(50)
    top_rows = sorted(rows, key=lambda row: row[1])[:4]
    ranked_df = top_k(make_df(spark, rows), ["step"], 4, rank="place")
    assert_rows(
        ranked_df, [(*row, i) for i, row in enumerate(top_rows, 1)], ordered=True
    )
    assert_rows(preview(make_df(spark, rows), 4, ["step"]), top_rows, ordered=True)
    assert preview(make_df(spark, rows), 4).count() == 4


def test_explode_range_spans_block_boundaries(spark):
    bounds_df = spark.createDataFrame(
        [(0,), (1,), (4096,), (9000,), (None,)], "last int"
    )
    expected = [(last, n) for last in (1, 4096, 9000) for n in range(1, last + 1)]
    assert_rows(explode_range(bounds_df, F.col("last"), "n"), expected)


def test_top_n_excluding_skips_any_number_of_exclusions(spark):
    entries = [f"e{rank}" for rank in range(1, 301)]
    excludes = {
        "nothing": [],
        "others": ["off the chart"],
        "alternate": entries[::2],
        "nearly all": entries[:150] + entries[151:299],
        "all": entries,
    }
    result = top_n_excluding(
        spark.createDataFrame([(owner,) for owner in excludes], "owner string"),
        spark.createDataFrame(
            [(o, e) for o in excludes for e in excludes[o]], ["owner", "entry"]
        ),
        spark.createDataFrame(list(enumerate(entries, 1)), ["position", "entry"]),
        3,
    )
    expected = [
        (owner, rank, entry)
        for owner, excluded in excludes.items()
        for rank, entry in enumerate([e for e in entries if e not in excluded][:3], 1)
    ]
    assert_rows(result.select("owner", "row_num", "entry"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    left = make_df(spark, make_skewed_rows(60))
    right = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("a", 3), (None, 4)], "g string, n int"
    )
    expected_df = left.join(right, "g", how)
    assert skew_join(left, right, "g", how).columns == expected_df.columns
    assert_rows(skew_join(left, right, "g", how), collect_rows(expected_df))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_fan_out_join_matches_plain_join_and_bounds_tile_size(spark):
    left = make_df(spark, make_skewed_rows(60))
    right = left.toDF("g", "other_step", "other_value").filter("other_step % 2 = 0")
    assert_rows(
        fan_out_join(left, right, ["g"], block=4), collect_rows(left.join(right, "g"))
    )
    for side in assign_tiles(left, right, ["g"], block=4):
        assert side.groupBy("g", *TILE_COLUMNS).count().filter("count > 12").isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("if(id % 3 = 0, 0, id) AS value")
    sample = collect_rows(bounded_sample(df, 100))
    assert len(set(sample)) == 100
    assert_rows(bounded_sample(df.repartition(3), 100), sample)


def test_quantiles_interpolate_like_numpy(spark):
    rows = [row for row in make_skewed_rows(70) if row[2] is not None] + [
        ("single", 0, 9)
    ]
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    histogram_df = histogram(make_df(spark, rows), ["g"], "value")
    result = histogram_df.groupBy("g").agg(
        *(quantile("value", p) for p in probabilities)
    )
    expected = [
        (group, *np.quantile([row[2] for row in members], probabilities).tolist())
        for group, members in group_rows(rows).items()
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("tile", [4, 512])
def test_candidate_pairs_are_emitted_once_for_any_tile_size(spark, tile):
    rows = make_skewed_rows(60)
    pairs_df = generate_candidate_pairs(make_df(spark, rows), ["g"], "step", tile)
    expected = [
        (group, low[1:], high[1:])
        for group, members in group_rows(rows).items()
        for high, low in combinations(members, 2)
        if group is not None
    ]
    assert_rows(pairs_df, expected)


@pytest.mark.parametrize("few_owners", [1, 25])
@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(1, 0), (2, 0), (4, 0), (3, 0.6), (1, 1)]
)
def test_set_similarity_join_matches_brute_force(
    spark, min_shared, min_jaccard, few_owners
):
    rng = random.Random(5)
    sets = {
        set_id: {int(rng.expovariate(0.25)) for _ in range(rng.randint(1, 12))}
        for set_id in range(90)
    }
    sets[90] = set(sets[0])
    sets |= {set_id: set(rng.sample(range(24), 19)) for set_id in range(91, 96)}
    memberships = spark.createDataFrame(
        [(o, i) for o in sets for i in sets[o]], "o int, i int"
    )
    expected = []
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        jaccard = overlap / len(sets[a] | sets[b])
        if overlap >= min_shared and jaccard >= min_jaccard:
            expected.append((a, b, overlap, jaccard, len(sets[a]), len(sets[b])))
    assert expected
    result = set_similarity_join(
        memberships, "o", "i", min_shared, min_jaccard, few_owners
    )
    assert_rows(result, expected)


def test_item_shared_by_all_sets_generates_no_candidates(spark):
    # Enumerating the 20 billion pairs of sets that share this item would not finish.
    set_ids = spark.range(200_000)
    memberships = set_ids.selectExpr("id", "explode(array(-1L, id div 2)) AS item")
    pairs_df = set_similarity_join(memberships, "id", "item", min_shared=2)
    assert_rows(
        pairs_df.selectExpr("count(*)", "bool_and(b = a + 1)"), [(100_000, True)]
    )


def test_frequent_items_generate_candidates_only_for_sets_sharing_two(
    spark, monkeypatch
):
    original = pair_search._meetings
    candidate_dfs = []

    def spy(entries):
        candidate_dfs.append(original(entries))
        return candidate_dfs[-1]

    monkeypatch.setattr(pair_search, "_meetings", spy)
    cells = spark.range(250 * 250 + 7).selectExpr("id", "id % 62500 AS cell")
    memberships = cells.selectExpr(
        "id", "explode(array(cell div 250, 250 + cell % 250)) AS item"
    )
    assert set_similarity_join(memberships, "id", "item", min_shared=2).count() == 7
    assert candidate_dfs[0].count() == 7


def test_profile_distinguishes_missing_from_malformed_values(spark):
    rows = [
        ("01", "-0.0", 1),
        ("1", "0", 1),
        ("x", "\\N", None),
        ("", "0,5", 2),
        (None, "2", 2),
    ]
    df = spark.createDataFrame(rows, "n string, `a.b` string, typed int")
    types = {"n": "int", "a.b": "double"}
    expected = [
        ("n", "int", 5, 2, 1, 1),
        ("a.b", "double", 5, 1, 1, 2),
        ("typed", "int", 5, 1, 0, 2),
    ]
    assert_rows(profile(df, types), expected)
    assert_rows(
        profile(df.limit(0), types), [(*row[:2], 0, 0, 0, 0) for row in expected]
    )
