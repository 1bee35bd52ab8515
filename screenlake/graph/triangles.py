"""Triangle counts and local clustering coefficients on the co-star graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.graph.costars import CoStarGraph
from screenlake.operators.joins import fan_out_join, skew_join, union_all
from screenlake.operators.pairs import generate_candidate_pairs
from screenlake.sources.scratch import materialize


def co_star_triangles(graph: CoStarGraph) -> DataFrame:
    """Count each performer's triangles: pairs of their co-stars who are co-stars of each other.

    ``clustering`` is the local clustering coefficient, the fraction of co-star pairs that close a
    triangle. Each edge of a triangle is either explicit or implicit (from a large cast), and each
    combination is counted separately.
    """
    partial_counts = union_all(
        [
            _triangles_with_three_explicit_edges(graph),
            _triangles_with_two_explicit_edges(graph),
            _triangles_at_explicit_edge_endpoints(graph),
        ]
    )
    person_counts = partial_counts.groupBy("nconst").agg(
        F.sum("triangles").alias("own")
    )
    with_cohort_counts = skew_join(
        graph.people, _triangles_with_two_implicit_edges(graph), "cohort", "left"
    )
    triangles = F.coalesce("own", F.lit(0)) + F.coalesce("of_cohort", F.lit(0))
    possible_triangles = F.col("co_stars") * (F.col("co_stars") - 1.0) / 2
    return with_cohort_counts.join(person_counts, "nconst", "left").select(
        "nconst",
        "co_stars",
        triangles.alias("triangles"),
        F.coalesce(F.try_divide(triangles, possible_triangles), F.lit(0.0)).alias(
            "clustering"
        ),
    )


def _triangles_with_three_explicit_edges(graph: CoStarGraph) -> DataFrame:
    """Enumerate triangles of explicit edges, each once from its lowest-degree node.

    Orienting every edge towards its higher-degree endpoint leaves hubs with few wedges to check.
    """
    degrees = graph.people.select("nconst", "co_stars")
    with_degrees = skew_join(graph.edges, degrees.toDF("src", "src_degree"), "src")
    with_degrees = skew_join(with_degrees, degrees.toDF("dst", "dst_degree"), "dst")
    oriented_edges = materialize(
        with_degrees.filter("(src_degree, src) < (dst_degree, dst)").select(
            "src", "dst"
        )
    )
    wedges = generate_candidate_pairs(oriented_edges, ["src"], "dst").selectExpr(
        "src AS corner", "a.dst AS src", "b.dst AS dst"
    )
    closed_wedges = skew_join(wedges, graph.edges, ["src", "dst"], "left_semi")
    return closed_wedges.selectExpr(
        "explode(array(corner, src, dst)) AS nconst", "1L AS triangles"
    )


def _triangles_with_two_explicit_edges(graph: CoStarGraph) -> DataFrame:
    """Count triangles in which two explicit edges lead from one person into linked cohorts."""
    edges_to_cohorts = graph.edges.selectExpr(
        "src", "dst", "dst_cohort AS cohort"
    ).dropna()
    edge_counts = edges_to_cohorts.groupBy(
        "src", F.col("cohort").alias("other")
    ).count()
    closing_counts = (
        skew_join(edge_counts, graph.links, "other")
        .groupBy("src", "cohort")
        .agg((F.sum("count") - 1).alias("triangles"))
    )
    per_edge_counts = skew_join(edges_to_cohorts, closing_counts, ["src", "cohort"])
    # The centre of the wedge counts each triangle twice, once per explicit edge.
    centre_counts = per_edge_counts.groupBy("src").agg(F.expr("sum(triangles) div 2"))
    return centre_counts.union(per_edge_counts.select("dst", "triangles")).toDF(
        "nconst", "triangles"
    )


def _edges_between_cohorts(graph: CoStarGraph) -> DataFrame:
    return graph.edges.selectExpr(
        "src", "src_cohort AS first", "dst_cohort AS second"
    ).dropna()


def _with_common_neighbours(cohort_pairs: DataFrame, graph: CoStarGraph) -> DataFrame:
    """Join each (``first``, ``second``) pair to every ``cohort`` linked to both, with its size.

    Expanding from the lower-degree cohort limits the fan-out for people in many large casts.
    """
    cohort_degrees = graph.links.groupBy("cohort").count()
    with_first_degree = skew_join(
        cohort_pairs, cohort_degrees.toDF("first", "first_span"), "first"
    )
    oriented_pairs = skew_join(
        with_first_degree, cohort_degrees.toDF("second", "second_span"), "second"
    ).selectExpr(
        *cohort_pairs.columns,
        "if(first_span <= second_span, first, second) AS narrow",
        "if(first_span <= second_span, second, first) AS wide",
    )
    low_degree_links = graph.links.selectExpr("cohort", "size", "other AS narrow")
    high_degree_links = graph.links.selectExpr("cohort", "other AS wide")
    candidates = fan_out_join(oriented_pairs, low_degree_links, ["narrow"])
    return skew_join(candidates, high_degree_links, ["cohort", "wide"], "left_semi")


def _triangles_at_explicit_edge_endpoints(graph: CoStarGraph) -> DataFrame:
    """Count, for each endpoint of an explicit edge, the triangles closed by two implicit edges."""
    edges = _edges_between_cohorts(graph)
    common_neighbour_counts = (
        _with_common_neighbours(edges.select("first", "second").distinct(), graph)
        .groupBy("first", "second")
        .agg(F.sum("size").alias("triangles"))
    )
    return skew_join(edges, common_neighbour_counts, ["first", "second"]).selectExpr(
        "src AS nconst", "triangles"
    )


def _triangles_with_two_implicit_edges(graph: CoStarGraph) -> DataFrame:
    """Count triangles where both of a person's incident edges are implicit; same across a cohort."""
    explicit_counts = _edges_between_cohorts(graph).groupBy("first", "second").count()
    implicit_counts = graph.links.selectExpr(
        "cohort", "other", "size * (other_size - int(cohort = other))"
    )
    ordered_pairs = explicit_counts.union(implicit_counts).toDF(
        "first", "second", "pairs"
    )
    # Count pairs among a member's implicit neighbours, subtracting those that include the member.
    own_pair_correction = graph.links.selectExpr(
        "cohort", "-2 * (other_size - int(cohort = other))"
    )
    return (
        _with_common_neighbours(ordered_pairs, graph)
        .select("cohort", "pairs")
        .union(own_pair_correction)
        .groupBy("cohort")
        .agg(F.expr("sum(pairs) div 2").alias("of_cohort"))
    )
