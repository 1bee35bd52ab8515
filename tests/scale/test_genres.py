"""Partitioning tests for genre prediction."""

import re

from screenlake.models.genres import predict_title_genres
from tests.test_plans import get_physical_plan


def test_vote_aggregation_is_explicitly_partitioned(spark, credits):
    titles_df = spark.range(8000, numPartitions=2).selectExpr(
        "concat('t', id) AS tconst",
        "concat('Part ', id) AS primaryTitle",
        "'movie' AS titleType",
        "0 AS isAdult",
        "2000 AS startYear",
        "concat('Genre', id % 20) AS genres",
    )
    plan = get_physical_plan(predict_title_genres(titles_df, credits))
    assert not re.search(
        r"hashpartitioning\(.*(tconst|kind).*ENSURE_REQUIREMENTS", plan
    )
