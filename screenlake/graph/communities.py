"""Louvain community detection on the co-star graph."""

import logging
import math
from contextlib import ExitStack
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.graph.costars import CoStarGraph
from screenlake.graph.reach import relabel
from screenlake.operators.blocks import BlockedLinks, Side, posted
from screenlake.operators.joins import fan_out_join, skew_join, union_all
from screenlake.operators.ranking import top_n_per_group
from screenlake.sources.scratch import ScratchTable, materialize

log = logging.getLogger(__name__)

# Nodes move synchronously, so two can oscillate between each other's communities. To break such
# cycles, one in five nodes skips its move in each iteration.
_SKIP_MOVE_ONE_IN = 5

_COMMUNITY_MESSAGE_COLUMNS = ["community", "volume", "is_lone"]
_MOVES_SCHEMA = "node long, key string, degree double, community long, gain double, home_gain double"


def co_star_communities(graph: CoStarGraph, tolerance: float = 0.005) -> DataFrame:
    """Assign each performer to a community, labelled by its lowest ``nconst``. Deterministic.

    Uses the Louvain method (Blondel et al., 2008) with refinement. Communities are merged level by
    level, then individual nodes are moved to correct early assignments. Both phases repeat until
    neither improves modularity by more than ``tolerance``. Every node can move independently,
    including members of large casts.
    """
    # Node IDs are 64-bit hashes. A collision would only put two people in the same community.
    people = graph.people.withColumn("node", F.xxhash64("nconst"))
    node_keys = materialize(people.groupBy("node").agg(F.min("nconst").alias("key")))
    memberships = people.selectExpr("node", "cohort", "1L AS members").dropna()
    implicit_edges = (
        None
        if memberships.isEmpty()
        else _Crowds(materialize(memberships), graph.links)
    )
    edges = graph.edges.selectExpr(
        "xxhash64(src) AS src", "xxhash64(dst) AS dst", "1D AS weight"
    )
    with ExitStack() as exit_stack:
        state = _LouvainState(
            _Level(edges, implicit_edges, node_keys, exit_stack), tolerance
        )
        seeds = count()
        while state.merge(next(seeds)) or state.refine(next(seeds)):
            log.info("modularity %.4f", state.level.modularity)

    members = materialize(relabel(people, ["node"], state.grouping))
    labels = members.groupBy("node").agg(F.min("nconst").alias("community"))
    return skew_join(members, labels, "node").select("nconst", "co_stars", "community")


class _Crowds:
    """Implicit edges of large casts, derived from the ``members`` per ``node`` and ``cohort``.

    A cohort's ``reach`` into a node or community is the number of people in it who share a large
    cast with that cohort.
    """

    def __init__(self, memberships: DataFrame, links: DataFrame):
        self._links = links
        self._seats = materialize(
            memberships.join(self._reach(memberships), ["node", "cohort"])
        )

    def merged(self, assignments: DataFrame) -> "_Crowds":
        return _Crowds(self._regrouped(assignments), self._links)

    def edges_of_members(self, edges: DataFrame) -> DataFrame:
        """Return the explicit edges whose source node has a member in a large cast."""
        member_nodes = self._seats.selectExpr("node AS src")
        return materialize(
            skew_join(edges, member_nodes, "src", "left_semi").select("src", "dst")
        )

    def weights(self) -> DataFrame:
        """Return per-cohort terms of each node's ``degree`` and internal weight (``inside``)."""
        neighbourhood_sizes = self._links.groupBy("cohort").agg(
            F.sum("other_size").alias("span")
        )
        return skew_join(self._seats, neighbourhood_sizes, "cohort").selectExpr(
            "node",
            "members * (span - 1D) AS degree",
            "members * (reach - 1D) AS inside",
        )

    def ties(self, assignments: DataFrame, explicit_edges: DataFrame) -> DataFrame:
        """Return the implicit edge weight from each node to its candidate communities.

        Candidates are the communities the node has explicit edges to, plus the top few by reach
        for each of its cohorts. Ties in reach are broken both by lowest volume, which gives the
        highest gain, and by highest volume, which any singleton node is allowed to join.
        """
        member_nodes = materialize(
            skew_join(assignments, self._seats, "node", "left_semi")
        )
        node_communities = member_nodes.select("node", "community")
        reach = self._reach(self._regrouped(node_communities)).toDF(
            "community", "cohort", "mates"
        )
        reach = materialize(
            skew_join(
                reach,
                member_nodes.select(_COMMUNITY_MESSAGE_COLUMNS).distinct(),
                "community",
            )
        )
        top_communities = union_all(
            top_n_per_group(
                reach,
                ["cohort"],
                [F.desc("mates"), volume_order, F.desc("community")],
                3,
            )
            for volume_order in (F.asc("volume"), F.desc("volume"))
        )
        candidates = skew_join(self._seats, top_communities, "cohort").select(
            "node", "community"
        )
        explicit_candidates = skew_join(
            explicit_edges, assignments.selectExpr("node AS dst", "community"), "dst"
        )
        candidates = candidates.union(
            explicit_candidates.select("src", "community")
        ).distinct()
        memberships = skew_join(
            self._seats, node_communities.toDF("node", "home"), "node"
        )
        weight_expr = (
            "members * double(mates - if(community = home, reach, 0)) AS weight"
        )
        joined = skew_join(
            skew_join(candidates, memberships, "node"), reach, ["cohort", "community"]
        )
        return joined.selectExpr("node", *_COMMUNITY_MESSAGE_COLUMNS, weight_expr)

    def _regrouped(self, assignments: DataFrame) -> DataFrame:
        grouped = relabel(self._seats, ["node"], assignments).groupBy("node", "cohort")
        return materialize(grouped.agg(F.sum("members").alias("members")))

    def _reach(self, memberships: DataFrame) -> DataFrame:
        linked_members = fan_out_join(
            memberships.withColumnRenamed("cohort", "other"), self._links, ["other"]
        )
        return linked_members.groupBy("node", "cohort").agg(
            F.sum("members").alias("reach")
        )


class _Level:
    """One Louvain level: a weighted graph and its ``modularity`` with one community per node.

    ``node_keys`` maps each ``node`` to its person's ``key``. ``exit_stack`` releases cached data.
    """

    def __init__(
        self,
        edges: DataFrame,
        implicit_edges: _Crowds | None,
        node_keys: DataFrame,
        exit_stack: ExitStack,
    ):
        self._edges = edges
        self._crowds = implicit_edges
        self._keys = node_keys
        self._caches = exit_stack
        weights = self._edges.selectExpr(
            "src AS node", "weight AS degree", "if(src = dst, weight, 0) AS inside"
        )
        nodes = ScratchTable(
            (weights.union(implicit_edges.weights()) if implicit_edges else weights)
            .groupBy("node")
            .agg(F.sum("degree").alias("degree"), F.sum("inside").alias("inside"))
            .join(node_keys, "node"),
            total=F.sum("degree"),
            inside=F.sum("inside"),
            squares=F.expr("sum(degree * degree)"),
        )
        self.nodes = nodes.rows.drop("inside")
        self._total = nodes.measured["total"]
        self._inside = nodes.measured["inside"]
        self.modularity = 0.0
        if self._total:
            self.modularity = (
                self._inside - nodes.measured["squares"] / self._total
            ) / self._total

    def _choices(self) -> DataFrame:
        """Return inter-node edges, plus zero-weight self-loops so each node can stay in place."""
        return self._edges.filter("src <> dst").union(
            self.nodes.selectExpr("node", "node", "0D")
        )

    @cached_property
    def _network(self) -> BlockedLinks:
        return self._caches.enter_context(
            BlockedLinks(self._choices(), spread_hubs=False)
        )

    @cached_property
    def _choices_in_crowds(self) -> DataFrame:
        return self._crowds.edges_of_members(self._choices())

    def _announced(self, nodes: DataFrame, columns: list[str]) -> list[RDD]:
        """Build messages that send each block its ``nodes`` and their neighbours' ``columns``."""
        node_messages = self._network.deliver(nodes, "nodes")
        return [
            node_messages,
            posted(
                self._network.at_members(
                    partial(_send_node_columns, columns), node_messages
                )
            ),
        ]

    def merged(self, assignments: DataFrame) -> "_Level":
        """Build the next level by contracting each community in ``assignments`` into one node."""
        implicit_edges = self._crowds and self._crowds.merged(assignments)
        community_edges = self._network.at_groups(
            _merge_edges, *self._announced(assignments, ["community"])
        )
        self_loops = relabel(self._edges.filter("src = dst"), ["src"], assignments)
        edges = (
            self._network.rows(community_edges, "src long, dst long, weight double")
            .union(self_loops.select("src", "src", "weight"))
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )
        return _Level(materialize(edges), implicit_edges, self._keys, self._caches)

    def regroup(
        self, initial_assignments: DataFrame | None, tolerance: float, seed: int
    ) -> DataFrame | None:
        """Run local moves to convergence. Return ``node`` and ``community``, or None if none moved.

        Nodes start from ``initial_assignments`` if given, otherwise as singletons. Iteration stops
        when the estimated modularity gain of all moves, or the actual gain over two consecutive
        iterations, is at most ``tolerance``.
        """
        if self._inside == self._total:
            return None
        if initial_assignments is None:
            assignments = self.nodes.selectExpr(
                "*", "node AS community", "degree AS volume"
            )
        else:
            assignments = _with_volumes(
                materialize(self.nodes.join(initial_assignments, "node"))
            )
        latest_table = None
        score_history = [-math.inf] * 2
        for iteration in count():
            skip_move = (
                F.pmod(
                    F.xxhash64(F.lit(seed), F.lit(iteration), "key"), _SKIP_MOVE_ONE_IN
                )
                == 0
            )
            table = ScratchTable(
                self._move(assignments, skip_move if iteration else F.lit(False)),
                reached=F.sum("home_gain") / self._total,
                promised=2 * F.sum(F.col("gain") - F.col("home_gain")) / self._total,
            )
            if table.measured["promised"]:
                if latest_table:
                    latest_table.discard()
                latest_table = table
                assignments = _with_volumes(table.rows)
            score_history.append(table.measured["reached"])
            if (
                min(table.measured["promised"], score_history[-1] - score_history[-3])
                <= tolerance
            ):
                return latest_table and latest_table.rows.select("node", "community")

    def _move(self, assignments: DataFrame, skip_move: Column) -> DataFrame:
        """Run one iteration, moving each node to the adjacent community with the highest gain."""
        is_singleton = F.expr("volume = degree AS is_lone")
        nodes = assignments.select(
            "node",
            "key",
            "degree",
            "community",
            "volume",
            is_singleton,
            skip_move.alias("resting"),
        )
        implicit_messages = []
        if self._crowds:
            nodes = materialize(nodes)
            implicit_weights = self._crowds.ties(
                nodes.select("node", *_COMMUNITY_MESSAGE_COLUMNS),
                self._choices_in_crowds,
            )
            implicit_messages.append(self._network.deliver(implicit_weights, "implied"))
        moves = self._network.at_groups(
            partial(_find_best_moves, self._total),
            *self._announced(nodes, _COMMUNITY_MESSAGE_COLUMNS),
            *implicit_messages,
        )
        return self._network.rows(moves, _MOVES_SCHEMA)


def _send_node_columns(columns: list[str], side: Side, mail: dict):
    nodes = side.aligned(mail["nodes"].select(["node", *columns]))
    return side.send(
        np.array([nodes[name].to_numpy().astype(np.int64) for name in columns])
    )


def _sum_edge_weights(edges: pa.Table) -> pa.Table:
    """Group by all columns before ``weight`` and sum the weights."""
    keys = edges.column_names[:-1]
    sums = edges.group_by(keys, use_threads=False).aggregate([("weight", "sum")])
    return sums.select([*keys, "weight_sum"]).rename_columns(edges.column_names)


def _merge_edges(side: Side, mail: dict) -> pa.Table:
    edges = side.by_link(mail, ["dst"])
    node_communities = side.aligned(mail["nodes"])["community"]
    return _sum_edge_weights(
        edges.set_column(0, "src", node_communities.take(edges["place"]))
    )


def _find_best_moves(total: float, side: Side, mail: dict) -> pa.Table:
    """Pick each node's best community in a block. Ties favour its current one, then highest ID."""
    nodes, edges = side.aligned(mail["nodes"]), side.by_link(
        mail, _COMMUNITY_MESSAGE_COLUMNS
    )
    if implicit_edges := mail.get("implied"):
        implicit_edges = implicit_edges.set_column(
            0, "place", [side.places_of(implicit_edges["node"])]
        )
        edges = pa.concat_tables([edges, implicit_edges.cast(edges.schema)])
    node_idx, community, volume, target_is_singleton, weight = (
        column.to_numpy() for column in _sum_edge_weights(edges).columns
    )
    degree, current_community, node_is_singleton, skip_move = (
        nodes[name].to_numpy()[node_idx]
        for name in ("degree", "community", "is_lone", "resting")
    )

    is_current = community == current_community
    gain = weight - degree * np.where(is_current, volume - degree, volume) / total
    # If two singletons would join each other, only the lower-degree one moves, to avoid a swap.
    has_lower_degree = (degree < volume) | (
        (degree == volume) & (current_community < community)
    )
    can_move = (
        ~np.logical_and(target_is_singleton, node_is_singleton) | has_lower_degree
    )
    gain[~(is_current | (can_move & ~skip_move))] = -np.inf

    best_gain, current_gain = np.full((2, len(nodes)), -np.inf)
    np.maximum.at(best_gain, node_idx, gain)
    current_gain[node_idx[is_current]] = gain[is_current]
    best_community = np.full(len(nodes), community.min())
    is_best = gain == best_gain[node_idx]
    np.maximum.at(best_community, node_idx[is_best], community[is_best])
    best_community = np.where(
        current_gain == best_gain, nodes["community"].to_numpy(), best_community
    )
    passthrough_columns = {name: nodes[name] for name in ("node", "key", "degree")}
    return pa.table(
        passthrough_columns
        | {"community": best_community, "gain": best_gain, "home_gain": current_gain}
    )


def _with_volumes(nodes: DataFrame) -> DataFrame:
    """Add the ``volume`` of each node's community, which is the sum of its members' degrees."""
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    return skew_join(nodes, volumes, "community")


class _LouvainState:
    """The best community assignment so far (``grouping``) and its contracted graph (``level``).

    Each step keeps its result only if modularity improves, and returns whether the improvement
    exceeded the tolerance.
    """

    def __init__(self, base_level: _Level, tolerance: float):
        self._finest = base_level
        self._tolerance = tolerance
        self.level = base_level
        self.grouping = base_level.nodes.selectExpr("node", "node AS community")

    def merge(self, seed: int) -> bool:
        merges = self.level.regroup(None, self._tolerance, seed)
        if merges is None:
            return False
        return self._offer(
            relabel(self.grouping, ["community"], merges), self.level.merged(merges)
        )

    def refine(self, seed: int) -> bool:
        assignments = self._finest.regroup(self.grouping, self._tolerance, seed)
        if assignments is None:
            return False
        return self._offer(assignments, self._finest.merged(assignments))

    def _offer(self, assignments: DataFrame, level: _Level) -> bool:
        gain = level.modularity - self.level.modularity
        if gain > 0:
            self.grouping, self.level = assignments, level
        return gain > self._tolerance
