"""Compare the graph algorithms with pure-Python references on small synthetic graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenlake.graph import reach
from screenlake.graph.communities import co_star_communities
from screenlake.graph.costars import co_star_core, build_co_star_graph
from screenlake.graph.network import Network
from screenlake.graph.triangles import co_star_triangles
from screenlake.sources.schemas import CREDITS, RATINGS
from tests.catalogs import typed
from tests.comparing import assert_rows, collect_rows


def make_casts() -> dict[str, set[str]]:
    """Generate casts by title.

    Includes small casts around a hub node, three large overlapping casts, a path,
    a disconnected component and an isolated node.
    """
    rng = random.Random(3)
    people = [f"n{i}" for i in range(90)]
    casts = [rng.sample(people, rng.randint(1, 4)) for _ in range(45)]
    casts += [["n7", *rng.sample(people, 2)] for _ in range(15)]
    casts += [people[:14], people[10:22], people[20:27] + people[:2]]
    casts += [["n1", "c0"], *([f"c{i}", f"c{i + 1}"] for i in range(5))]
    casts += [["i2", "i10"], ["i10", "i3"], ["loner"]]
    return {f"t{i}": set(cast) for i, cast in enumerate(casts)}


CASTS = make_casts()
PEOPLE = sorted(set().union(*CASTS.values()))


def build_adjacency(casts: dict) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for cast in casts.values():
        for person in cast:
            adjacency[person] |= cast - {person}
    return dict(adjacency)


NEIGHBOURS = build_adjacency(CASTS)


def make_credits_df(spark, casts: dict):
    rows = [
        (title, person, "actor")
        for title, cast in casts.items()
        for person in sorted(cast)
    ]
    dirty_rows = [*rows[:9], ("t0", "\\N", "actor"), ("", "n1", "actress")]
    return typed(spark, CREDITS, "tconst nconst category", rows + dirty_rows)


def bfs_distances(source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for person in queue:
        for neighbour in NEIGHBOURS[person] - distances.keys():
            distances[neighbour] = distances[person] + 1
            queue.append(neighbour)
    return distances


def build_incidence_matrix(titles) -> np.ndarray:
    return np.array(
        [[person in CASTS[title] for person in PEOPLE] for title in titles], float
    )


def modularity(adjacency: dict, community: dict) -> float:
    total_degree = sum(map(len, adjacency.values()))
    internal_degree = sum(
        community[a] == community[b] for a in adjacency for b in adjacency[a]
    )
    volumes = Counter(community[a] for a in adjacency for _ in adjacency[a])
    return internal_degree / total_degree - sum(
        (v / total_degree) ** 2 for v in volumes.values()
    )


def test_skewed_key_is_spread_across_partitions_without_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    links = spark.range(400_000).selectExpr(
        "string(id) AS tconst", "string(id > 9) AS nconst"
    )
    values = spark.createDataFrame(
        [("true", 1), ("false", 2)], "nconst string, value int"
    )
    with Network(links) as network:
        messages = network.to_titles(values).withColumn("task", F.spark_partition_id())
        assert_rows(messages.groupBy("value").count(), [(1, 399_990), (2, 10)])
        assert (
            max(size for _, size in collect_rows(messages.groupBy("task").count()))
            < 150_000
        )


def test_connected_components(spark):
    components = {person: bfs_distances(person) for person in PEOPLE}
    expected = [
        (person, min(members), len(members)) for person, members in components.items()
    ]
    assert_rows(reach.collaboration_components(make_credits_df(spark, CASTS)), expected)


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_converge_on_long_paths(spark):
    edges = (
        spark.range(2000).filter("id <> 999").selectExpr("string(id)", "string(id + 1)")
    )
    labels = reach.label_connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count("*"), F.min(F.col("node").cast("int")))
    assert_rows(sizes.drop("label"), [(1000, 0), (1001, 1000)])


@pytest.mark.parametrize(
    ("given", "source"), [(None, "n7"), ("i2", "i2"), ("nobody", None)]
)
def test_degrees_of_separation(spark, given, source):
    distance = bfs_distances(source) if source else {}
    expected = []
    for person in PEOPLE:
        parents = [
            n
            for n in NEIGHBOURS[person]
            if distance.get(n, 0) < distance.get(person, 0)
        ]
        expected.append((person, distance.get(person), min(parents, default=None)))
    assert_rows(
        reach.degrees_of_separation(make_credits_df(spark, CASTS), given), expected
    )


@pytest.fixture(
    scope="module", params=[100, 8, 2], ids=["no crowds", "few crowds", "many crowds"]
)
def graph(request, spark):
    return build_co_star_graph(make_credits_df(spark, CASTS), crowd_above=request.param)


def test_triangle_counts_and_clustering_coefficients(graph):
    expected = []
    for person, neighbours in NEIGHBOURS.items():
        closed = [b in NEIGHBOURS[a] for a, b in combinations(neighbours, 2)]
        if neighbours:
            expected.append(
                (
                    person,
                    len(neighbours),
                    sum(closed),
                    sum(closed) / max(len(closed), 1),
                )
            )
    assert_rows(co_star_triangles(graph), expected)


@pytest.mark.parametrize("k", [4, 12])
def test_k_core(graph, k):
    core = set(PEOPLE)
    while low_degree := {
        person for person in core if len(NEIGHBOURS[person] & core) < k
    }:
        core -= low_degree
    assert core
    expected = [(p, len(NEIGHBOURS[p]), len(NEIGHBOURS[p] & core)) for p in core]
    assert_rows(co_star_core(graph, k), expected)


def test_large_cast_is_counted_exactly_without_materializing_pairs(spark):
    size = 100_000
    large_cast = spark.range(size).selectExpr(
        "'epic' AS tconst", "string(id) AS nconst"
    )
    small_cast = spark.createDataFrame(
        [("short", "0"), ("short", "1"), ("short", "guest")]
    )
    graph = build_co_star_graph(
        large_cast.union(small_cast).withColumn("category", F.lit("actor"))
    )
    triangles = (size - 1) * (size - 2) // 2
    assert graph.edges.count() == 4
    summary = co_star_triangles(graph).groupBy("co_stars", "triangles").count()
    assert_rows(
        summary, [(2, 1, 1), (size, triangles + 1, 2), (size - 1, triangles, size - 2)]
    )
    core = co_star_core(graph).groupBy("core_co_stars").count()
    assert_rows(core, [(size - 1, size)])


def test_candidate_triangles_do_not_grow_cubically_with_cast_size(spark):
    large_casts = spark.range(4 * 536).selectExpr("string(id % 4)", "string(id % 2001)")
    small_casts = spark.range(150_000).selectExpr("string(9 + id div 3)", "string(id)")
    credits = large_casts.union(small_casts).toDF("tconst", "nconst")
    graph = build_co_star_graph(credits.withColumn("category", F.lit("actor")))
    wedge_count = (
        graph.edges.groupBy("src").count().selectExpr("sum(count * (count - 1) / 2)")
    )
    assert wedge_count.first()[0] <= 150_000 and graph.links.count() < 50


@pytest.mark.parametrize("crowd_above", [64, 12])
def test_cast_spanning_communities_does_not_merge_them(spark, crowd_above):
    casts = {
        f"t{title}": {f"n{title}-{member}" for member in range(13)}
        for title in range(6)
    }
    casts["gala"] = {f"n{title}-{member}" for title in range(6) for member in range(3)}
    actual = collect_rows(
        co_star_communities(
            build_co_star_graph(make_credits_df(spark, casts), crowd_above)
        )
    )
    assert modularity(build_adjacency(casts), {row[0]: row[2] for row in actual}) > 0.6


@pytest.mark.parametrize("crowd_above", [100, 6])
def test_communities_match_planted_partition_and_are_deterministic(
    spark, configure, crowd_above
):
    rng = random.Random(6)
    groups = [[f"n{group}-{member}" for member in range(16)] for group in range(8)]
    casts = [rng.sample(group, size) for group in groups for size in [8, *[3] * 14]]
    casts += [["star", *rng.sample(group, 2)] for group in groups]
    casts += [[rng.choice(group) for group in rng.sample(groups, 2)] for _ in range(40)]
    casts = {f"t{i}": set(cast) for i, cast in enumerate(casts)}
    adjacency = build_adjacency(casts)

    actual = collect_rows(
        co_star_communities(
            build_co_star_graph(make_credits_df(spark, casts), crowd_above)
        )
    )
    community = {person: label for person, _, label in actual}
    planted_modularity = modularity(
        adjacency, {person: person[:2] for person in adjacency}
    )
    assert sorted(row[:2] for row in actual) == sorted(
        (p, len(n)) for p, n in adjacency.items()
    )
    assert all(
        community[label] == label <= person for person, label in community.items()
    )
    assert modularity(adjacency, community) >= planted_modularity - 0.02 > 0.6

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned = make_credits_df(spark, casts).repartition(5)
    assert_rows(
        co_star_communities(build_co_star_graph(repartitioned, crowd_above)), actual
    )


def test_detects_communities_when_a_third_of_edges_are_inter_community(spark):
    rng = random.Random(7)
    casts = {}
    for title in range(15_000):
        src_group = rng.randrange(30)
        dst_group = src_group if rng.random() < 0.645 else rng.randrange(30)
        casts[f"t{title}"] = {
            f"n{group}-{rng.randrange(100)}" for group in (src_group, dst_group)
        }
    adjacency = build_adjacency(casts)
    planted_modularity = modularity(adjacency, {p: p.split("-")[0] for p in adjacency})
    actual = collect_rows(
        co_star_communities(build_co_star_graph(make_credits_df(spark, casts)))
    )
    assert (
        modularity(adjacency, {row[0]: row[2] for row in actual})
        >= planted_modularity - 0.05
        > 0.55
    )
