"""The co-star graph, which connects performers who share a title, and its k-core."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.analyses.people import title_performer_pairs
from screenlake.functions.aggregates import set_digest
from screenlake.operators.joins import skew_join
from screenlake.operators.pairs import generate_candidate_pairs
from screenlake.sources.scratch import ScratchTable, materialize

# Largest cast that is expanded into explicit edges. Bounds the pairs and triples per appearance.
LARGE_CAST_THRESHOLD = 64


@dataclass(frozen=True)
class CoStarGraph:
    """A compressed co-star graph that never enumerates the pairs within a large cast.

    Pairs and triples within a large cast are counted in closed form. People who are in exactly
    the same large casts form a *cohort*. Two cohorts are *linked* if they share a large cast,
    which gives an *implicit* edge between every pair of their members. Only the remaining pairs
    are stored, as *explicit* edges.

    ``people``: ``nconst``, ``cohort`` (null if in no large cast) and the degree, ``co_stars``.
    ``edges``: ``src``, ``dst``, ``src_cohort`` and ``dst_cohort``, in both directions.
    ``links``: ``cohort``, ``other``, ``size`` and ``other_size``, in both directions and with a
    self-loop for each cohort.
    """

    people: DataFrame
    edges: DataFrame
    links: DataFrame


def build_co_star_graph(
    credits: DataFrame, crowd_above: int = LARGE_CAST_THRESHOLD
) -> CoStarGraph:
    """Build the graph. The large-cast threshold ``crowd_above`` affects only its representation."""
    cast = materialize(title_performer_pairs(credits))
    cast_sizes = cast.groupBy("tconst").count()
    large_titles = materialize(
        cast_sizes.filter(F.col("count") > crowd_above).select("tconst")
    )
    cohorts, links = _build_cohorts(
        skew_join(cast, large_titles, "tconst", "left_semi")
    )

    small_casts = skew_join(cast, large_titles, "tconst", "left_anti")
    members = skew_join(small_casts, cohorts, "nconst", "left")
    pairs = generate_candidate_pairs(members, ["tconst"], "nconst").selectExpr(
        "a.nconst AS a", "b.nconst AS b", "a.cohort AS cohort", "b.cohort AS other"
    )
    explicit_pairs = skew_join(
        pairs, links, ["cohort", "other"], "left_anti"
    ).distinct()
    symmetric_pairs = explicit_pairs.selectExpr(
        "stack(2, a, b, cohort, other, b, a, other, cohort)"
    )
    edges = materialize(symmetric_pairs.toDF("src", "dst", "src_cohort", "dst_cohort"))

    implicit_degrees = links.groupBy("cohort").agg(
        (F.sum("other_size") - 1).alias("co_stars")
    )
    people = (
        edges.selectExpr("src AS nconst", "src_cohort AS cohort", "1L AS co_stars")
        .unionByName(skew_join(cohorts, implicit_degrees, "cohort"))
        .groupBy("nconst", "cohort")
        .agg(F.sum("co_stars").alias("co_stars"))
        .filter(F.col("co_stars") > 0)
    )
    return CoStarGraph(materialize(people), edges, links)


def _build_cohorts(large_casts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cohort of each member of a large cast, and the links between cohorts."""
    cohorts = materialize(
        large_casts.groupBy("nconst").agg(set_digest("tconst").alias("cohort"))
    )
    # Every member of a cohort appears in each of its titles, so any per-title count is its size.
    title_cohorts = (
        skew_join(large_casts, cohorts, "nconst").groupBy("tconst", "cohort").count()
    )
    cross_links = generate_candidate_pairs(
        title_cohorts, ["tconst"], "cohort"
    ).selectExpr(
        "stack(2, a.cohort, b.cohort, a.count, b.count, b.cohort, a.cohort, b.count, a.count)"
    )
    self_loops = title_cohorts.select("cohort", "cohort", "count", "count")
    links = (
        cross_links.union(self_loops)
        .toDF("cohort", "other", "size", "other_size")
        .distinct()
    )
    return cohorts, materialize(links)


def co_star_core(graph: CoStarGraph, k: int = 10) -> DataFrame:
    """Return the k-core: the largest subgraph in which everyone has at least ``k`` co-stars.

    Nodes with degree below ``k`` are removed iteratively, since each removal can push others
    below ``k``. Each iteration follows only the edges of the nodes just removed. The edge table is
    compacted whenever half of the edges are gone, so later iterations scan less data.
    """
    is_below_k = F.col("core_co_stars") < k
    remaining = graph.people.withColumn("core_co_stars", F.col("co_stars"))
    edges = graph.edges
    stored_degree_sum = remaining.agg(F.sum("co_stars")).first()[0]
    previous_table = None
    while True:
        table = ScratchTable(
            _peel_nodes(edges, graph.links, remaining, is_below_k),
            weak=F.count_if(is_below_k),
            ends=F.sum("core_co_stars"),
        )
        if previous_table:
            previous_table.discard()
        if not table.measured["weak"]:
            return table.rows.select("nconst", "co_stars", "core_co_stars")
        remaining, previous_table = table.rows, table
        if table.measured["ends"] <= stored_degree_sum / 2:
            for endpoint in ("src", "dst"):
                edges = skew_join(
                    edges,
                    remaining.select("nconst").toDF(endpoint),
                    endpoint,
                    "left_semi",
                )
            edges = materialize(edges)
            stored_degree_sum = table.measured["ends"]


def _peel_nodes(
    edges: DataFrame, links: DataFrame, nodes: DataFrame, should_remove: Column
) -> DataFrame:
    """Drop the nodes matching ``should_remove`` and decrement the degrees of their neighbours."""
    removed_nodes = nodes.filter(should_remove)
    explicit_decrements = skew_join(
        edges, removed_nodes.selectExpr("nconst AS src"), "src"
    ).selectExpr(
        "dst AS nconst",
        "dst_cohort AS cohort",
        "bigint(NULL) AS co_stars",
        "-1L AS core_co_stars",
    )
    implicit_decrements = (
        links.join(
            removed_nodes.groupBy(F.col("cohort").alias("other")).count(), "other"
        )
        .groupBy("cohort")
        .agg(F.sum("count").alias("lost"))
    )
    remaining = (
        nodes.filter(~should_remove)
        .unionByName(explicit_decrements)
        .groupBy("nconst", "cohort")
        .agg(
            F.max("co_stars").alias("co_stars"),
            F.sum("core_co_stars").alias("core_co_stars"),
        )
        .filter(F.col("co_stars").isNotNull())
    )
    return skew_join(remaining, implicit_decrements, "cohort", "left").selectExpr(
        "nconst",
        "cohort",
        "co_stars",
        "core_co_stars - coalesce(lost, 0) AS core_co_stars",
    )
