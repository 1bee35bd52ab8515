"""Approximate aggregations using sketches, which bound shuffle size regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.analyses.genres import with_genre_sets
from screenlake.functions.periods import decade
from screenlake.operators.joins import skew_join
from screenlake.operators.pairs import generate_candidate_pairs


def approx_people_by_genre_decade(
    credits: DataFrame, titles: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct people per genre and decade. Rows with a null decade are genre totals.

    Uses HyperLogLog sketches with ``2 ** sketch_bits`` registers, for a standard error of 0.8% by
    default. Totals are computed by merging the per-decade sketches, so credits are scanned once.
    """
    dated_titles = with_genre_sets(
        titles.filter(F.col("startYear").isNotNull())
    ).select("tconst", "genres", decade("startYear").alias("decade"))
    sketches = (
        skew_join(credits.select("tconst", "nconst"), dated_titles, "tconst")
        .withColumn("genre", F.explode("genres"))
        .groupBy("genre", "decade")
        .agg(F.hll_sketch_agg("nconst", sketch_bits).alias("sketch"))
    )
    return sketches.groupingSets(
        [["genre", "decade"], ["genre"]], "genre", "decade"
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"))


def approx_vote_quantiles(
    titles: DataFrame, ratings: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 vote counts per title type, for choosing thresholds.

    Each quantile is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx("numVotes", [0.5, 0.9, 0.99], accuracy)
    return (
        titles.join(ratings.filter(F.col("numVotes").isNotNull()), "tconst")
        .groupBy("titleType")
        .agg(F.count("*").alias("titles"), quantiles.alias("q"))
        .selectExpr("titleType", "titles", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def approx_common_roles(credits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the ``characters`` values that make up at least ``min_share`` of non-null values.

    A frequent-items sketch finds at most ``2 / min_share`` candidates in one pass, which avoids
    shuffling the long tail of rare roles. A second pass counts the candidates.
    """
    roles = credits.select("characters").dropna()
    candidates = roles.freqItems(["characters"], min_share / 2).select(
        F.explode("characters_freqItems").alias("candidate")
    )
    # Non-candidate roles are grouped under a null key so that they still count toward the total.
    counts = (
        roles.join(
            F.broadcast(candidates), F.col("characters") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("characters"))
        .agg(F.count("*").alias("credits"))
        .agg(
            F.sum("credits").alias("total"),
            F.collect_list(F.struct("*")).alias("counts"),
        )
        .select("total", F.inline("counts"))
    )
    is_common = F.col("credits") / F.col("total") >= min_share
    return counts.filter(F.col("characters").isNotNull() & is_common).drop("total")


def approx_region_overlap(aliases: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the Jaccard similarity between the title sets of each pair of regions.

    Each region is aggregated into a theta sketch of ``2 ** sketch_bits`` entries, and only the
    sketches are compared. Results are exact for regions with fewer titles than the sketch size.
    """
    sketches = (
        aliases.select("region", "titleId")
        .dropna()
        .groupBy("region")
        .agg(F.theta_sketch_agg("titleId", sketch_bits).alias("sketch"))
        .withColumn("titles", F.theta_sketch_estimate("sketch"))
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    jaccard = F.col("in_both") / (
        F.col("a.titles") + F.col("b.titles") - F.col("in_both")
    )
    return (
        generate_candidate_pairs(sketches, [], "region", tile=16)
        .withColumn("in_both", F.least(intersection_size, "a.titles", "b.titles"))
        .select(
            F.col("a.region").alias("region_a"),
            F.col("b.region").alias("region_b"),
            jaccard.alias("overlap"),
        )
    )
