"""Connected components for grouping duplicates, each labelled with its smallest node id."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.graph.reach import label_connected_components
from screenlake.operators.joins import skew_join
from screenlake.sources.scratch import ScratchTable, materialize


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids of an edge list and the smallest id in each node's component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 250_000
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges``, which has two integer id columns.

    Each task first contracts a bounded bucket of edges in memory. Only edges between components
    from different tasks go through the slower join-based contraction.
    """

    def contract_bucket(bucket: pa.Table) -> pa.Table:
        nodes, roots = find_local_components(
            bucket["a"].to_numpy(), bucket["b"].to_numpy()
        )
        return pa.table({"node": nodes, "root": roots})

    table = ScratchTable(
        edges.toDF("a", "b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    num_buckets = max(math.ceil(table.count / edges_per_task), 1)
    local_roots = materialize(
        table.rows.withColumn("share", F.pmod(F.xxhash64("a", "b"), F.lit(num_buckets)))
        .groupBy("share")
        .applyInArrow(contract_bucket, "node long, root long")
    )
    if num_buckets == 1:
        return local_roots.toDF("node", "component")

    min_roots = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    root_edges = skew_join(local_roots, min_roots, "node").select("root", "lowest")
    labels = materialize(label_connected_components(root_edges).toDF("lowest", "label"))
    min_ids = labels.groupBy("label").agg(F.min("lowest").alias("smallest"))
    root_components = skew_join(labels, min_ids, "label")
    return skew_join(min_roots, root_components, "lowest", "left").select(
        "node", F.coalesce("smallest", "lowest").alias("component")
    )
