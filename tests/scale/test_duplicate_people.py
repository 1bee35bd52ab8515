"""Shuffle volume and correctness tests for duplicate person detection. All names are synthetic."""

from itertools import product

import pytest

from screenlake.quality import duplicates
from tests.comparing import assert_rows, collect_rows


def test_patterns_unique_to_one_name_are_not_shuffled(spark, shuffled_bytes):
    people_df = spark.range(10_000, numPartitions=2).selectExpr(
        "string(id) AS nconst",
        "1950 AS birthYear",
        "left(md5(string(id)), 20) AS primaryName",
    )
    assert_rows(duplicates.likely_duplicate_people(people_df), [])
    assert shuffled_bytes() / 10_000 < 700


@pytest.mark.parametrize("halves_per_task", [60, 125_000])
def test_detects_single_edit_at_any_position(spark, monkeypatch, halves_per_task):
    monkeypatch.setattr(duplicates, "_HALVES_PER_TASK", halves_per_task)
    names = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé🎬", repeat=length)
    ]
    rows = [(f"n{i}", 1950, name) for i, name in enumerate([*names, "a"])]
    people_df = spark.createDataFrame(
        rows, "nconst string, birthYear int, primaryName string"
    )
    all_pairs_df = spark.sql(
        "SELECT a.nconst, b.nconst, 1950, levenshtein(a.primaryName, b.primaryName) AS distance"
        " FROM {people} a JOIN {people} b ON a.nconst < b.nconst",
        people=people_df.coalesce(1),
    )
    assert_rows(
        duplicates.likely_duplicate_people(people_df),
        collect_rows(all_pairs_df.filter("distance < 2")),
    )
