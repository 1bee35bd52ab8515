"""Shuffle volume tests for credit pagination."""

from screenlake.plans.exports import paginate_title_credits
from screenlake.sources.schemas import PEOPLE
from tests.catalogs import typed
from tests.comparing import assert_rows


def test_only_multi_page_titles_need_row_numbering(spark, credits, shuffled_bytes):
    duplicates_df = credits.filter("tconst = 't1'")
    overflow_df = credits.filter("tconst = 't2' AND ordering = '0'").replace(
        "actor", "writer"
    )
    titles_df = spark.range(1, 4000, numPartitions=1).selectExpr(
        "concat('t', id) AS tconst"
    )
    people_df = typed(spark, PEOPLE, "nconst primaryName", [("n1-1", "Ann")])
    pages_df = paginate_title_credits(
        titles_df,
        credits.union(duplicates_df).union(overflow_df),
        people_df,
        page_size=10,
    )
    expected = [(f"t{title_id}", 1, 10) for title_id in range(1, 4000)] + [("t2", 2, 1)]
    assert_rows(pages_df.selectExpr("tconst", "page", "size(credits)"), expected)
    assert shuffled_bytes() / 40_000 < 90
