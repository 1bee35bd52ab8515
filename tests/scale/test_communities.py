"""Shuffle volume tests for community detection."""

from screenlake.graph.communities import co_star_communities
from screenlake.graph.costars import build_co_star_graph
from tests.comparing import assert_rows, collect_rows


def test_iterations_do_not_shuffle_edges(credits, shuffled_bytes):
    graph = build_co_star_graph(credits)
    edge_count = graph.edges.count()
    shuffled_bytes()
    rows = collect_rows(co_star_communities(graph))
    assert len(rows) == 1000 and all(
        row[2] == row[0].split("-")[0] + "-0" for row in rows
    )
    assert shuffled_bytes() / edge_count < 80
