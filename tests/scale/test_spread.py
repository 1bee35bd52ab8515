"""Tests for skew-resistant joins and aggregations that bound the rows per task."""

import pytest
from pyspark.sql import functions as F

from screenlake.operators.spread import KeyPartitioner
from tests.comparing import assert_rows, collect_rows


@pytest.fixture
def rows(spark):
    """Return skewed rows, each duplicated: a third share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    unique_df = spark.range(6000, numPartitions=1).selectExpr(
        key_expr, "id", "id % 2 AS parity"
    )
    return unique_df.union(unique_df)


def test_join_preserves_rows_and_splits_hot_and_null_keys(spark, rows):
    right_df = spark.range(600, numPartitions=1).selectExpr(
        "id % 400 AS key", "id AS value"
    )
    joined_df = KeyPartitioner(rows, ["key"], 1000).join(
        rows, right_df, "left", distinct=True
    )
    assert_rows(joined_df, collect_rows(rows.distinct().join(right_df, "key", "left")))
    assert max(joined_df.rdd.glom().map(len).collect()) < 2000


def test_sums_are_correct_when_key_is_split_across_partitions(rows):
    sums_df = KeyPartitioner(rows, ["key"], 1000).sums(
        rows, "parity", total=F.sum("id")
    )
    assert_rows(sums_df, collect_rows(rows.groupBy("key", "parity").sum("id")))
