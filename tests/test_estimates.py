"""Compare sketch estimates with exact results on synthetic data that exceeds sketch capacity."""

from pyspark.sql import functions as F

from screenlake.analyses import estimates, queries
from tests.comparing import assert_rows, connect_duckdb, collect_rows


def test_counts_distinct_people_per_genre_and_decade(spark, awkward_folder):
    exact_counts = connect_duckdb(awkward_folder).sql(r"""
        SELECT genre, floor(try_cast(startYear AS INT) / 10)::BIGINT * 10 AS decade,
               count(DISTINCT nconst)
        FROM title_principals JOIN title_basics USING (tconst),
             unnest(string_split(genres, ',')) AS piece(genre)
        WHERE genre NOT IN ('', '\N') AND regexp_full_match(startYear, ' *[+-]?[0-9]+ *')
          AND try_cast(startYear AS INT) IS NOT NULL
        GROUP BY GROUPING SETS ((genre, decade), (genre))
    """)
    expected = {row[:2]: row[2] for row in exact_counts.fetchall()}
    actual = collect_rows(queries.approx_people_by_genre_decade(spark, awkward_folder))
    assert len(actual) == len(expected)
    assert all(abs(row[2] - expected[row[:2]]) <= 2 for row in actual)


def test_large_distinct_counts_are_within_three_percent(spark):
    titles = spark.createDataFrame(
        [("0", 1990, "Drama"), ("1", 2001, "Drama,Drama")],
        ["tconst", "startYear", "genres"],
    )
    credits = spark.range(600_000).selectExpr(
        "string(id div 300000) AS tconst", "string(id % 400000) AS nconst"
    )
    expected = {1990: 300_000, 2000: 300_000, None: 400_000}
    actual = collect_rows(estimates.approx_people_by_genre_decade(credits, titles))
    assert len(actual) == 3
    assert all(
        abs(estimate / expected[decade] - 1) < 0.03 for _, decade, estimate in actual
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    df = spark.range(200_001).selectExpr(
        "string(id) AS tconst",
        "if(id < 200000, 'movie', NULL) AS titleType",
        "int(id * 7919 % 200000 * 3) AS numVotes",
    )
    result = estimates.approx_vote_quantiles(df.drop("numVotes"), df.drop("titleType"))
    stats_by_type = {row[0]: row[1:] for row in collect_rows(result)}
    assert stats_by_type[None] == (1, 0, 0, 0)
    assert stats_by_type["movie"][0] == 200_000
    for probability, votes in zip([0.5, 0.9, 0.99], stats_by_type["movie"][1:]):
        assert votes % 3 == 0 and abs(votes / 600_000 - probability) <= 0.001


def test_finds_frequent_roles_in_high_cardinality_data(spark):
    role_expr = """CASE WHEN id < 30000 THEN 'Self'
                   WHEN id >= 100000 THEN NULL WHEN id >= 99800 THEN 'Last'
                   WHEN id % 350 = 0 THEN 'Scattered' WHEN id % 1000 = 1 THEN 'Rare'
                   ELSE string(id) END AS characters"""
    credits = spark.range(120_000).selectExpr(role_expr)
    expected = [("Self", 30_000), ("Last", 200), ("Scattered", 200)]
    assert_rows(estimates.approx_common_roles(credits), expected)


def test_region_jaccard_similarity_is_within_two_percentage_points(spark):
    spans = {
        "A": (0, 200_000),
        "B": (0, 200_000),
        "C": (100_000, 300_000),
        "a": (0, 90_000),
    }
    spans |= {"tiny": (5, 8), "tiny too": (7, 9), "apart": (400_000, 400_001)}
    rows = [*spans.items(), (None, (0, 9))]
    spans_df = spark.createDataFrame(rows, "region string, span array<int>")
    aliases = spans_df.select(
        "region", F.explode(F.expr("sequence(span[0], span[1] - 1)"))
    )
    aliases = aliases.selectExpr("region", "string(col) AS titleId")

    actual = collect_rows(estimates.approx_region_overlap(aliases.union(aliases)))
    assert sorted(row[:2] for row in actual) == sorted(
        (a, b) for a in spans for b in spans if a < b
    )
    for region_a, region_b, overlap in actual:
        a, b = set(range(*spans[region_a])), set(range(*spans[region_b]))
        assert 0 <= overlap <= 1 and abs(overlap - len(a & b) / len(a | b)) <= 0.02
